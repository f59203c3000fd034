"""Running totals, ranks and gap detection for sequences too large to sort in one task.

A sequence is split into consecutive blocks. Rows are sorted only within their block, and the
contribution of preceding blocks is computed from one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    try_add,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.execution import materialize

_BITS_PER_LEVEL = 16
ROWS_PER_SAMPLE = 1024


def with_tiebreak(df: DataFrame) -> DataFrame:
    """Add a `tiebreak` column so range partitioning can split a run of identical rows.

    `df` must come from a file scan without a shuffle, so that a retried task assigns the
    same ids.
    """
    return df.withColumn("tiebreak", monotonically_increasing_id())


def with_running_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    block_col: str,
    order: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
    block_count: int | None = None,
    before: bool = False,
) -> DataFrame:
    """Add the running sum (or `F.min`, or `F.max`) of each of the named `values` per key.

    `block_col` must be non-decreasing in `order`. `df` is read twice: a carry row holding the
    aggregate of all preceding blocks is prepended to each block. If `block_count` is set, block
    ids must be below it, and each block gets its own partition instead of being hash partitioned.
    If `before` is true, the current row is excluded from the aggregate.
    """
    df = df.withColumns(dict(values))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(block_col, *keys).orderBy(
        asc_nulls_last("carried"), *order
    )
    frame = block_window.rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow
    )
    carry_rows = (
        df.groupBy(*keys, block_col)
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns({name: agg_func(name).over(preceding_blocks) for name in values})
        .withColumn("carried", lit(True))
    )
    df = df.unionByName(carry_rows, allowMissingColumns=True)
    return (
        (df.repartitionById(block_count, block_col) if block_count else df)
        .withColumns({name: agg_func(name).over(frame) for name in values})
        .filter("carried IS NULL")
        .drop("carried")
    )


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running sums using range partitions, which stay balanced regardless of key skew.

    Partition boundaries are sampled, so a checkpoint keeps them stable across reads.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "slice", spark_partition_id()
    )
    totals = with_running_aggregates(
        materialize(partitioned),
        values,
        keys,
        "slice",
        order,
        block_count=num_partitions,
    )
    return totals.drop("slice")


def with_slices(df: DataFrame, order: Sequence[str], num_slices: int) -> DataFrame:
    """Add a `slice` id below `num_slices`, non-decreasing in `order`, without shuffling `df`.

    Slices are of similar size. Their boundaries are sampled and materialized, so the result is
    stable across reads. `df` must have a `tiebreak` column, listed last in `order`.
    """
    sort_key = struct(*order)
    sample = df.filter(xxhash64("tiebreak") % ROWS_PER_SAMPLE == 0).select(*order)
    boundaries = materialize(
        materialize(sample)
        .repartitionByRange(num_slices, *order)
        .groupBy(spark_partition_id())
        .agg(F.min(sort_key).alias("start"))
        .agg(F.slice(sort_array(collect_list("start")), 2, num_slices))
    ).scalar()
    df = df.withColumns({"key": sort_key, "slice": lit(0)})
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate_slice = col("slice") + (1 << bit)
        reaches_boundary = col("key") >= try_element_at(boundaries, candidate_slice)
        df = df.withColumn(
            "slice", when(reaches_boundary, candidate_slice).otherwise(col("slice"))
        )
    return df.drop("key")


def find_gaps(
    intervals: DataFrame, keys: Sequence[str], wider_than: int, block_bits: int
) -> DataFrame:
    """Return the gaps (`gap_from`, `gap_until`) between adjacent intervals (`lo`, `hi`) per key.

    Intervals must not overlap. They are first compared within blocks of `2**block_bits` values;
    each block is then merged into one interval of a block 65,536 times as wide, and so on.
    """
    block_exprs = [
        shiftright("lo", bits) for bits in range(block_bits, 64, _BITS_PER_LEVEL)
    ]
    group_keys = [*keys, "block"]
    gap_from = lag("hi").over(Window.partitionBy(*group_keys).orderBy("lo"))
    gaps_by_level = []
    for block_expr in [*block_exprs, lit(0)]:
        intervals = intervals.withColumn("block", block_expr).repartition(*group_keys)
        gaps_by_level.append(
            intervals.select(
                *keys, gap_from.alias("gap_from"), col("lo").alias("gap_until")
            )
        )
        intervals = intervals.groupBy(*group_keys).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi")
        )
    exceeds_threshold = col("gap_until") > try_add("gap_from", lit(wider_than))
    return reduce(DataFrame.union, gaps_by_level).filter(exceeds_threshold)
