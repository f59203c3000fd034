"""Execution utilities shared by all jobs: scratch storage, checkpoints and size-aware broadcasts."""

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tickloom.session import settings
from tickloom.sources import folders

BROADCAST_THRESHOLD_BYTES = 32 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so that plans can reuse it without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query. Use when results are written to storage."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Stage `df` as Parquet in a temporary directory that is deleted when the context exits."""
    spark = df.sparkSession
    with folders.temporary(spark, f"{get_shared_dir(spark)}/tickloom") as temp_dir:
        df.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` until the context exits. Lost blocks are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def broadcast_if_small(
    lookup_df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Mark a lookup table for broadcast if its measured size is at most `limit` bytes.

    Larger tables use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    size_bytes = lookup_df.agg(estimate_total_bytes(lookup_df)).first()[0]
    return broadcast(lookup_df) if size_bytes <= limit else lookup_df.hint("merge")


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    sizes = (
        _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    )
    return zeroifnull(F.sum(sum(sizes, lit(8)))).alias("bytes")


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size of a value in bytes in Spark's internal row format."""
    slot_bytes = lit(8).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            slot_bytes,
        )
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return coalesce(slot_bytes * (1 + array_size(value)), slot_bytes)
    if isinstance(dtype, ArrayType):
        size = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return coalesce(size, slot_bytes)
    if isinstance(dtype, StringType | BinaryType):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    return slot_bytes


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)


def create_single_row_df(spark: SparkSession, /, **values: object) -> DataFrame:
    """Create a single-row DataFrame from the given column values."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
