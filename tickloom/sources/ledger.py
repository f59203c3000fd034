"""Merge-on-read storage for partial results, from which a serving table can always be rebuilt.

A job that updates a serving table never reads the partitions it overwrites. It appends each
batch's partial results to a ledger and recomputes the affected partitions from there, so a failure
at any point loses no data. Recent batches rotate through a fixed set of partitions, and older
batches are compacted.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit

from tickloom.sources.folders import Counters
from tickloom.sources.store import Partition, Store, Table, partition_filter

RECENT_BATCHES = 8


@dataclass(frozen=True)
class MergeOnReadTable:
    """Partial results stored as a compacted base table plus recent batches.

    `merged` is the base table. `merge` combines partial results into fewer, equivalent rows.
    """

    merged: Table
    merge: Callable[[DataFrame], DataFrame]

    @cached_property
    def recent(self) -> Table:
        """The table of recent batches, with each original batch ID in `batch_no`."""
        return replace(
            self.merged,
            name=f"{self.merged.name}_recent",
            columns=f"{self.merged.columns}, batch_no bigint, batch_id bigint",
            partition_by=("batch_id",),
            sort_by=self.merged.partition_by,
            rebalance=False,
        )

    @cached_property
    def staged(self) -> Table:
        """The staging table that holds compaction output before it overwrites the base table."""
        return replace(self.recent, name=f"{self.merged.name}_staged")

    @property
    def tables(self) -> tuple[Table, ...]:
        """The base, recent and staging tables."""
        return self.merged, self.recent, self.staged

    def revise(
        self,
        store: Store,
        serving_table: Table,
        parts: DataFrame,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> list[Partition]:
        """Append a batch, then recompute and return the affected partitions of `serving_table`."""
        affected_partitions = self.append(store, parts, batch_id)
        store.replace_partitions(
            serving_table,
            transform(self.merge(self.read(store, affected_partitions))),
            affected_partitions,
        )
        return affected_partitions

    def append(self, store: Store, parts: DataFrame, batch_id: int) -> list[Partition]:
        """Write a batch, replacing any previous attempt, and return the affected partitions."""
        counters = store.counters(self.recent)
        if batch_id < counters["staged"]:
            raise ValueError(
                f"batch {batch_id} is already merged into {self.merged.name}"
            )
        if batch_id - counters["staged"] >= RECENT_BATCHES:
            self._merge_before(store, counters, batch_id)
        counters["appended"] = max(counters["appended"], batch_id + 1)
        observation = Observation()
        parts = self.merged.completed(parts).observe(
            observation, self.merged.partition_set()
        )
        batch_df = parts.withColumn("batch_no", lit(batch_id))
        store.write_batch(self.recent, batch_df, batch_id % RECENT_BATCHES)
        return self.merged.as_partitions(observation.get.get("partitions", ()))

    def read(
        self, store: Store, partitions: Collection[Partition], before: int | None = None
    ) -> DataFrame:
        """Read the partial results in the given partitions.

        If `before` is set, uncompacted batches with that ID or higher are excluded.
        """
        counters = store.counters(self.recent)
        self._finish_merge(store, counters)
        first_unmerged_id = counters["merged"]
        batch_filter = lit(True) if before is None else col("batch_no") < before
        recent_df = store.read(self.recent).filter(
            (col("batch_no") >= first_unmerged_id) & batch_filter
        )
        parts = recent_df.drop("batch_no", "batch_id")
        return (
            parts.union(store.read(self.merged)) if first_unmerged_id else parts
        ).filter(partition_filter(partitions))

    def read_batch(self, store: Store, batch_id: int) -> DataFrame:
        """Read the partial results appended by one recent batch."""
        parts = store.read_batch(self.recent, batch_id % RECENT_BATCHES)
        return parts.filter(col("batch_no") == batch_id).drop("batch_no")

    def restate(
        self, store: Store, parts: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Replace everything appended to the given partitions so far with `parts`."""
        counters = store.counters(self.recent)
        self._merge_before(store, counters, counters["appended"])
        store.replace_partitions(self.merged, parts, partitions)

    def _merge_before(self, store: Store, counters: Counters, batch_id: int) -> None:
        """Compact all recent batches, which must precede `batch_id`, into the base table."""
        self._finish_merge(store, counters)
        if counters["merged"] < batch_id:
            recent_df = store.read(self.recent).filter(
                col("batch_no") >= counters["merged"]
            )
            merged_df = self.merge(
                self.read(store, self.merged.partitions_of(recent_df))
            )
            staged_df = self.merged.completed(merged_df).withColumn(
                "batch_no", lit(batch_id)
            )
            store.write_batch(self.staged, staged_df, 0)
            counters["staged"] = batch_id
            self._finish_merge(store, counters)

    def _finish_merge(self, store: Store, counters: Counters) -> None:
        """Commit the staged compaction to the base table if it is still pending."""
        if counters["merged"] < counters["staged"]:
            staged_df = store.read(self.staged)
            store.replace_partitions(
                self.merged, staged_df, self.merged.partitions_of(staged_df)
            )
            counters["merged"] = counters["staged"]
