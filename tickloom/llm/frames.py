"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickloom.execution import (
    broadcast_if_small,
    materialize,
    shuffle_cleanup,
    estimate_total_bytes,
)

BATCH_BYTES = 2 << 20
LOOKUP_BYTES = 16 << 20
NUM_SALTS = 64
ROW_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"

_TASK_BYTES = 16 << 20
_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already configures one.

    Spark's default 64 MB batches are held in several copies off-heap on the executors. The setting
    must persist after the call because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SIZE_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF_KEY, BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Return `column` as decodable `text`: nulls become empty and invalid UTF-8 is replaced."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def row_key(id_column: str = "doc_id") -> Column:
    """Build a compact (id, text hash) key to distinguish rows with null or duplicate ids."""
    return struct(
        col(id_column).cast("bigint").alias("id"), xxhash64("text").alias("text_hash")
    )


def packed(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `columns`, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing any fields with the same name."""
    row_fields = {
        name.lower() if name.lower() in columns else name: col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(value.alias(name) for name, value in (row_fields | columns).items())
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and clean up its upstream shuffle files.

    Most intermediate results are far smaller than the corpus, so the result is coalesced to a
    partition count based on its measured size.
    """
    return _measure_and_coalesce(df)[0]


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if its measured size allows.

    Broadcasting avoids shuffling the texts on the other side; otherwise both sides are shuffled.
    """
    df, size = _measure_and_coalesce(df)
    return broadcast(df) if size <= LOOKUP_BYTES else df.hint("merge")


def prepare_stored_lookup(df: DataFrame) -> DataFrame:
    """Broadcast an already materialized lookup if it is small. See `materialize_lookup`."""
    return broadcast_if_small(df, LOOKUP_BYTES)


def compute_salt(*columns: Column | str) -> Column:
    """Compute a `salt` that splits skewed groups by hashing columns that vary within a group."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int").alias("salt")


def salt_bitmask() -> Column:
    """Aggregate a group's salts into a `salts` bitmask, with one bit set per distinct salt."""
    return expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group's row once per salt it uses, for joining back on key and salt.

    This spreads a hot key across many tasks without replicating single-row groups.
    """
    salted = groups.withColumn("salt", explode(sequence(lit(0), lit(NUM_SALTS - 1))))
    return salted.filter("bit_get(salts, salt) = 1").drop("salts")


def add_group_aggregates(df: DataFrame, *keys: str, **agg_exprs: Column) -> DataFrame:
    """Add per-group aggregates to a salted `df` without shuffling a whole group to one task."""
    aggregates = (value.alias(name) for name, value in agg_exprs.items())
    groups = df.groupBy(*keys).agg(salt_bitmask(), *aggregates)
    return df.join(materialize_lookup(explode_salts(groups)), [*keys, "salt"])


def salted_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join a salted `df`, which may be skewed on `key`, with `other`."""
    matched = df.groupBy(key).agg(salt_bitmask()).join(other, key)
    return df.join(materialize_lookup(explode_salts(matched)), [key, "salt"])


def join_unsorted(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Run an inner shuffle hash join, sorting neither side. `keys` must be unique in `other`."""
    return _repartition_and_join(df, *_measure_and_coalesce(other), list(keys))


def join_lookup(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Join like `join_unsorted`, but broadcast `other` if its measured size allows."""
    other, size = _measure_and_coalesce(other)
    if size <= LOOKUP_BYTES:
        return df.join(broadcast(other), list(keys))
    return _repartition_and_join(df, other, size, list(keys))


def _repartition_and_join(
    df: DataFrame, other: DataFrame, size: int, keys: list[str]
) -> DataFrame:
    # Each task holds a partition of `other` in memory, so scale the partition count with its size.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, 1 + size // _TASK_BYTES)
    build_side = other.repartition(num_partitions, *keys).hint("shuffle_hash")
    return df.repartition(num_partitions, *keys).join(build_side, keys)


def _measure_and_coalesce(df: DataFrame) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    observation = Observation()
    with shuffle_cleanup(spark):
        df = materialize(df.observe(observation, estimate_total_bytes(df)))
    size = observation.get.get("bytes", 0)
    return (
        df.coalesce(spark.sparkContext.defaultParallelism + size // _TASK_BYTES),
        size,
    )
