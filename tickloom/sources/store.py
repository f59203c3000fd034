"""Parquet tables in a single catalog schema, with idempotent writes."""

import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, isnull, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom.execution import make_scratch_path
from tickloom.functions import ColumnOrName
from tickloom.session import int64_parquet_timestamps, run_concurrently
from tickloom.sources import folders

SYMBOL_BUCKETS = 4

_PUBLISHED_MARKER = "_PUBLISHED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition spec: maps each partition column to its value as a string.
Partition = dict[str, str | None]


def symbol_bucket(symbol: ColumnOrName = "symbol") -> Column:
    """Hash a symbol to its `bucket` partition, so updating it leaves most symbols untouched."""
    return pmod(xxhash64(symbol), lit(SYMBOL_BUCKETS)).cast("int")


@dataclass(frozen=True)
class Table:
    """The schema and file layout of a stored table.

    `rebalance` shuffles rows into a few files per partition; adaptive query execution splits large
    partitions. Disable it when the writer distributes the rows itself. A `bucket` partition column
    is derived from the symbol. `internal` columns are used only for table maintenance.
    """

    name: str
    quality: str
    comment: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True
    internal: tuple[str, ...] = ()

    @cached_property
    def column_names(self) -> list[str]:
        """The column names parsed from the `columns` DDL string."""
        return StructType.fromDDL(self.columns).names

    def completed(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` column if the table is partitioned by it."""
        return (
            df.withColumn("bucket", symbol_bucket())
            if "bucket" in self.partition_by
            else df
        )

    def partition_set(self) -> Column:
        """Return an aggregate that collects distinct partition values for `as_partitions`."""
        values = array(*(col(name).cast("string") for name in self.partition_by))
        return collect_set(values).alias("partitions")

    def as_partitions(
        self, partition_set: Collection[Sequence[str | None]]
    ) -> list[Partition]:
        """Convert the result of the `partition_set` aggregate to partition specs."""
        return [dict(zip(self.partition_by, values)) for values in partition_set]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct table partitions that the rows of `df` belong to."""
        return self.as_partitions(
            self.completed(df).agg(self.partition_set()).first()[0]
        )


def partition_filter(partitions: Collection[Partition]) -> Column:
    """Build a predicate that matches the given partitions and supports partition pruning."""
    grouped_values = defaultdict(list)
    for (first_col, value), *other_items in map(dict.items, partitions):
        grouped_values[first_col, tuple(other_items)].append(value)
    conditions = []
    for (first_col, other_items), values in grouped_values.items():
        first_condition = col(first_col).isin(
            [value for value in values if value is not None]
        )
        first_condition = (
            first_condition | isnull(first_col) if None in values else first_condition
        )
        other_conditions = (col(name).eqNullSafe(value) for name, value in other_items)
        conditions.append(reduce(lambda a, b: a & b, other_conditions, first_condition))
    return reduce(lambda a, b: a | b, conditions, lit(False))


class Store:
    """A catalog schema, created if missing, whose tables are stored under `root`.

    Tables are external, at `<root>/<table>/v<number>`. Replacing a table writes the next version
    directory before updating the catalog, so a failed rebuild leaves the current version
    available. Earlier versions are never deleted. Tables missing from the session's catalog are
    recovered from `root`. Only one job may write to a table at a time.
    """

    def __init__(self, spark: SparkSession, schema: str, root: str | None = None):
        if not re.fullmatch(r"\w+(\.\w+)?", schema, re.ASCII):
            raise ValueError(f"not a schema name: {schema!r}")
        root = root and folders.qualify_path(spark, root)
        location_clause = f"LOCATION {_quote_sql_string(root)}" if root else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}")
        self.spark = spark
        self.schema = schema
        self.root = (root or self._described(f"SCHEMA {schema}", "Location")).rstrip(
            "/"
        )
        self._draft_suffix = ""
        self._registered: set[str] = set()
        self._registering = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch directory."""
        return cls(
            spark, f"tickloom_{uuid.uuid4().hex}", make_scratch_path(spark, "store")
        )

    def name(self, table: Table) -> str:
        """Return the schema-qualified table name."""
        return f"{self.schema}.{table.name}{self._draft_suffix}"

    def open(self, table: Table) -> str:
        """Register the table if needed, refresh its cached metadata and return its name."""
        self._ensure(table)
        self.spark.catalog.refreshTable(self.name(table))
        return self.name(table)

    def location(self, table: Table) -> str:
        """Return the table's current storage location."""
        self._ensure(table)
        return self._described(f"TABLE EXTENDED {self.name(table)}", "Location")

    def claim(self, table: Table, job_name: str) -> str:
        """Register a job as the table's only writer and return its checkpoint location.

        Jobs assign batch IDs independently, so a second job would overwrite or skip data; it gets
        a `RuntimeError` instead. Replacing the table releases the claim and resets the checkpoint.
        """
        checkpoint_root = f"{self.location(table)}/_checkpoint"
        if other_jobs := set(folders.list_children(self.spark, checkpoint_root)) - {
            job_name
        }:
            raise RuntimeError(
                f"{table.name} is fed by {min(other_jobs)}; give {job_name} another store"
            )
        folders.create(self.spark, f"{checkpoint_root}/{job_name}")
        return f"{checkpoint_root}/{job_name}"

    def counters(self, table: Table) -> folders.Counters:
        """Return the persistent counters that jobs use to track their progress on a table."""
        return folders.Counters(self.spark, f"{self.location(table)}/_counters")

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows. The result is empty if it was never written."""
        return self.spark.table(self.open(table)).selectExpr(*table.column_names)

    def served(self, table: Table) -> DataFrame:
        """Read a table's current rows without its internal columns."""
        return self.read(table).drop(*table.internal)

    def read_batch(self, table: Table, batch_id: int) -> DataFrame:
        """Read the rows that `write_batch` wrote for `batch_id`."""
        return self.read(table).filter(col("batch_id") == batch_id).drop("batch_id")

    def partitions(self, table: Table, **partition_spec: object) -> list[Partition]:
        """List a table's partitions in the catalog, optionally filtered by `partition_spec`."""
        self._ensure(table)
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name(table)} {_partition_clause(partition_spec)}"
        ).collect()
        return [
            {
                column: None if value == _NULL_PARTITION else value
                for column, value in (segment.split("=") for segment in path.split("/"))
            }
            for (path,) in rows
        ]

    def reset(self, table: Table) -> None:
        """Replace a table with a new, empty version."""
        self._publish(table, self._next_folder(table))

    def replace(
        self, table: Table, df: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Replace a table's rows, validating the count before publishing if one is expected."""
        folder = self._next_folder(table)
        with int64_parquet_timestamps(df.sparkSession):
            _apply_table_layout(table, df).write.partitionBy(
                *table.partition_by
            ).parquet(folder)
        if expected_rows is not None:
            row_count = self.spark.read.schema(table.columns).parquet(folder).count()
            if row_count != expected_rows:
                raise RuntimeError(
                    f"{table.name}: wrote {row_count} rows, expected {expected_rows}"
                )
        self._publish(table, folder)

    @contextmanager
    def replacing(self, tables: Collection[Table]) -> Iterator["Store"]:
        """Yield a staging store for rebuilding `tables`, and publish them if the block succeeds."""
        staging_store = Store(self.spark, self.schema, self.root)
        staging_store._draft_suffix = f"_draft_{uuid.uuid4().hex}"

        def publish_table(table: Table) -> None:
            if table.name in staging_store._registered or self._versions(table):
                self._publish(table, staging_store.location(table))

        try:
            yield staging_store
            run_concurrently(
                self.spark, *(partial(publish_table, table) for table in tables)
            )
        finally:
            for name in staging_store._registered:
                self.spark.sql(
                    f"DROP TABLE {self.schema}.{name}{staging_store._draft_suffix}"
                )

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Replace the contents of `partitions` with `df`, which must not read from `table`."""
        if partitions:
            self.overwrite(table, df, partitions)

    def write_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Append rows under a batch ID. Retrying a batch overwrites the previous attempt."""
        df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        self.overwrite(table, df, self.partitions(table, batch_id=batch_id))

    def append_stream(
        self, table: Table, df: DataFrame, job_name: str
    ) -> DataStreamWriter:
        """Return a writer that appends a stream to an unpartitioned table exactly once.

        Spark's file sink records each committed batch's files in a metadata log that readers use,
        so rows from an interrupted batch are never visible and a restart does not duplicate them.
        """
        return df.writeStream.format("parquet").options(
            path=self.location(table), checkpointLocation=self.claim(table, job_name)
        )

    def adopt_partition(self, table: Table, partition: Partition) -> None:
        """Register a partition in the catalog after its directory has been moved into place."""
        self.spark.sql(
            f"ALTER TABLE {self.open(table)} ADD IF NOT EXISTS {_partition_clause(partition)}"
        )

    def forget_partitions(
        self, table: Table, partitions: Collection[Partition]
    ) -> None:
        """Drop the given partitions, which no longer contain rows, from the catalog."""
        if partitions:
            specs = ", ".join(map(_partition_clause, partitions))
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")

    def overwrite(
        self, table: Table, df: DataFrame, stale_partitions: Collection[Partition]
    ) -> None:
        """Overwrite the partitions present in `df` and clear any remaining `stale_partitions`."""
        self._ensure(table)
        df = _apply_table_layout(table, df)
        observation = Observation()
        if stale_partitions:
            df = df.observe(observation, table.partition_set())
        with int64_parquet_timestamps(df.sparkSession):
            df.write.insertInto(self.name(table), overwrite=True)
        written_partitions = (
            table.as_partitions(observation.get.get("partitions", ()))
            if stale_partitions
            else []
        )
        partitions_to_clear = self._existing(
            table, [spec for spec in stale_partitions if spec not in written_partitions]
        )
        nulls = ", ".join(
            ["NULL"] * (len(table.column_names) - len(table.partition_by))
        )
        for partition in partitions_to_clear:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name(table)} {_partition_clause(partition)} SELECT {nulls} WHERE false"
            )
        self.forget_partitions(table, partitions_to_clear)

    def _existing(self, table: Table, partitions: list[Partition]) -> list[Partition]:
        def format_path(partition: Partition) -> str:
            return "/".join(
                f"{name}={partition[name] or _NULL_PARTITION}" for name in partition
            )

        folder = partitions and self.location(table)
        return [
            spec
            for spec in partitions
            if folders.exists(self.spark, f"{folder}/{format_path(spec)}")
        ]

    def _ensure(self, table: Table) -> None:
        """Register a missing table from its latest published version, or create it empty."""
        with self._registering:
            if table.name in self._registered or self.spark.catalog.tableExists(
                self.name(table)
            ):
                return
            for version in (
                [] if self._draft_suffix else reversed(self._versions(table))
            ):
                folder = self._folder(table, version)
                if folders.exists(self.spark, f"{folder}/{_PUBLISHED_MARKER}"):
                    self._register(table, folder)
                    return
            self.reset(table)

    def _versions(self, table: Table) -> list[int]:
        names = folders.list_children(self.spark, f"{self.root}/{table.name}")
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def _folder(self, table: Table, version: int) -> str:
        return f"{self.root}/{table.name}/v{version}"

    def _next_folder(self, table: Table) -> str:
        return self._folder(table, max(self._versions(table), default=0) + 1)

    def _publish(self, table: Table, folder: str) -> None:
        folders.create(self.spark, folder)
        if not self._draft_suffix:
            folders.touch(self.spark, f"{folder}/{_PUBLISHED_MARKER}")
        if self.spark.catalog.tableExists(self.name(table)):
            if (
                self._described(f"TABLE EXTENDED {self.name(table)}", "Type")
                != "EXTERNAL"
            ):
                raise RuntimeError(
                    f"{self.name(table)} was not created by this library"
                )
            self._registered.discard(table.name)
            self.spark.sql(f"DROP TABLE {self.name(table)}")
        self._register(table, folder)

    def _register(self, table: Table, folder: str) -> None:
        partition_cols = ", ".join(table.partition_by)
        self.spark.sql(f"""
            CREATE TABLE {self.name(table)} ({table.columns})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            {f"PARTITIONED BY ({partition_cols})" if partition_cols else ""}
            LOCATION {_quote_sql_string(folder)}
            COMMENT {_quote_sql_string(table.comment)}
            TBLPROPERTIES ('quality' = {_quote_sql_string(table.quality)})
        """)
        if partition_cols and folders.count_files(
            self.spark, f"{folder}/{table.partition_by[0]}=*"
        ):
            self.spark.catalog.recoverPartitions(self.name(table))
        self._registered.add(table.name)

    def _described(self, target: str, property_name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE {target}").collect()
        return next(row[1] for row in reversed(rows) if row[0] == property_name)


def _apply_table_layout(table: Table, df: DataFrame) -> DataFrame:
    """Select columns in catalog order, then apply the table's rebalance and sort settings."""
    data_columns = [
        name for name in table.column_names if name not in table.partition_by
    ]
    df = table.completed(df).selectExpr(*data_columns, *table.partition_by)
    if table.rebalance:
        df = df.hint(
            "rebalance", *(name for name in table.partition_by if name != "batch_id")
        )
    if table.sort_by:
        df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
    return df


def _partition_clause(spec: dict[str, object]) -> str:
    """Build a SQL PARTITION clause, or an empty string if `spec` is empty."""
    pairs = (
        f"{name} = {'NULL' if v is None else _quote_sql_string(str(v))}"
        for name, v in spec.items()
    )
    return f"PARTITION ({', '.join(pairs)})" if spec else ""


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
