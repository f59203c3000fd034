"""Incremental trade deduplication whose cost scales with batch size rather than table size.

Each trade table is append-only, with an index of the trade id ranges per file and symbol. Ids are
increasing, so a batch overlaps few of these ranges. Only the overlapping files are scanned to find
duplicates, regardless of their age.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, shiftright, struct

from tickloom.functions.clock import to_utc_date
from tickloom.operators.quality import valid_trades
from tickloom.plans.tables import SUPERSEDED_VERSIONS, TRADE_VERSIONS
from tickloom.session import run_concurrently
from tickloom.sources.ledger import MergeOnReadTable
from tickloom.sources.store import SYMBOL_BUCKETS, Store, Table, partition_filter

TRADE_KEYS = ["symbol", "trade_id"]
# Versions of the same trade are ordered by these columns.
DELIVERY_COLS = ["ingest_time", "trade_ts", "price", "quantity", "is_buyer_maker"]

# Ranges are split at multiples of 2**20 so that an outlier id does not widen its file's range.
_STORED_RANGE_BITS = 20
_LOOKUP_RANGE_BITS = 10
_RANGE_KEYS = ["symbol", "id_block", "day", "stored_in", "file"]


@dataclass(frozen=True)
class TradeIdIndex:
    """Data-skipping index of trade id ranges for a `table` partitioned by day and batch id."""

    table: Table

    @cached_property
    def ranges(self) -> MergeOnReadTable:
        """Index table of the minimum and maximum trade id per symbol, id block and file."""
        index_table = Table(
            f"{self.table.name}_ids",
            self.table.quality,
            f"The ranges of trade ids in each file of {self.table.name}.",
            "symbol string, id_block bigint, day date, stored_in bigint, file string, "
            "lo bigint, hi bigint, bucket int",
            partition_by=("bucket",),
        )
        return MergeOnReadTable(index_table, merge=lambda ranges: ranges)

    def add_batch(self, store: Store, batch_id: int) -> None:
        """Index the files written by a batch."""
        trades = store.read(self.table).filter(
            f"batch_id = {batch_id} AND trade_id IS NOT NULL"
        )
        index_cols = {
            "id_block": _id_block(_STORED_RANGE_BITS),
            "stored_in": col("batch_id"),
            "file": col("_metadata.file_name"),
        }
        ranges = (
            trades.withColumns(index_cols)
            .groupBy(*_RANGE_KEYS)
            .agg(*_id_range_aggs("lo", "hi"))
        )
        self.ranges.append(store, ranges, batch_id)

    def rows_near(self, store: Store, trades: DataFrame, batch_id: int) -> DataFrame:
        """Read rows from earlier batches, pruned to files that may contain a key in `trades`."""
        lookup_ranges = trades.groupBy(
            col("symbol").alias("wanted_symbol"),
            _id_block(_STORED_RANGE_BITS).alias("wanted_block"),
            _id_block(_LOOKUP_RANGE_BITS),
        ).agg(*_id_range_aggs("wanted_lo", "wanted_hi"))
        overlap_condition = expr(
            "symbol = wanted_symbol AND id_block = wanted_block "
            "AND lo <= wanted_hi AND wanted_lo <= hi"
        )
        buckets = [{"bucket": str(bucket)} for bucket in range(SYMBOL_BUCKETS)]
        ranges = self.ranges.read(store, buckets, before=batch_id)
        matches = ranges.join(
            lookup_ranges, overlap_condition, "semi"
        ).withColumnRenamed("stored_in", "batch_id")
        partitions, files = matches.agg(
            self.table.partition_set(), collect_set("file")
        ).first()
        candidates = store.read(self.table).filter(
            partition_filter(self.table.as_partitions(partitions))
        )
        return candidates.filter(col("_metadata.file_name").isin(files))


VERSION_INDEX = TradeIdIndex(TRADE_VERSIONS)


def upsert_trades(store: Store, ticks: DataFrame) -> None:
    """Upsert ticks by trade key; arrival order and duplicates do not affect `read_latest_trades`.

    A version newer than the stored one is appended, and the stored one is marked as superseded.
    """
    counters = store.counters(TRADE_VERSIONS)
    batch_id = counters["batches"]
    incoming = (
        valid_trades(ticks)
        .filter("trade_id IS NOT NULL")
        .select(*TRADE_KEYS, *DELIVERY_COLS)
    )
    stored = VERSION_INDEX.rows_near(store, incoming, batch_id).select(
        *TRADE_KEYS, *DELIVERY_COLS, "batch_id"
    )
    # Ties keep the stored version: incoming rows have a null batch_id, which sorts first.
    new_versions = (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*TRADE_KEYS)
        .agg(
            F.max(struct(*DELIVERY_COLS, "batch_id")).alias("winner"),
            F.max("batch_id").alias("old"),
        )
        .filter("winner.batch_id IS NULL")
        .select(*TRADE_KEYS, "winner.*", col("old").alias("replaces"))
        .withColumn("day", to_utc_date("trade_ts"))
    )
    store.write_batch(TRADE_VERSIONS, new_versions, batch_id)
    updates = store.read_batch(TRADE_VERSIONS, batch_id).filter("replaces IS NOT NULL")
    run_concurrently(
        store.spark,
        lambda: store.write_batch(SUPERSEDED_VERSIONS, updates, batch_id),
        lambda: VERSION_INDEX.add_batch(store, batch_id),
    )
    counters["batches"] = batch_id + 1


def read_latest_trades(store: Store) -> DataFrame:
    """Return the most recently delivered version of each trade, as of the last committed batch."""
    is_committed = col("batch_id") < store.counters(TRADE_VERSIONS)["batches"]
    superseded = store.read(SUPERSEDED_VERSIONS).filter(is_committed)
    return (
        store.read(TRADE_VERSIONS)
        .filter(is_committed)
        .join(
            superseded.selectExpr(*TRADE_KEYS, "replaces AS batch_id"),
            [*TRADE_KEYS, "batch_id"],
            "anti",
        )
        .drop(*TRADE_VERSIONS.internal)
    )


def _id_block(bits: int) -> Column:
    return shiftright("trade_id", bits)


def _id_range_aggs(min_alias: str, max_alias: str) -> list[Column]:
    return [F.min("trade_id").alias(min_alias), F.max("trade_id").alias(max_alias)]
