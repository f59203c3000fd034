"""Window functions over a symbol's full history, without loading it into a single task.

A series has at most one row per `symbol` and `minute`, plus the minute's UTC `day`. Windows are
partitioned by symbol and day, so each covers at most 1,440 rows plus a few lookback rows.
"""

import math
from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    reverse,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tickloom.functions.amounts import integer_divide
from tickloom.functions.clock import DAY, MINUTE, millis_between, millis_into_period

SYMBOL_DAY = ["symbol", "day"]


def intraday_window() -> WindowSpec:
    """Return a window partitioned by symbol and day, ordered by minute."""
    return Window.partitionBy(*SYMBOL_DAY).orderBy("minute")


def cross_day_window() -> WindowSpec:
    """Return a per-symbol window ordered by day, for tables with one row per symbol and day."""
    return Window.partitionBy("symbol").orderBy("day")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from its first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(num_rows: int) -> WindowSpec:
    """Return an intraday window over the current row and the preceding `num_rows - 1` rows."""
    return intraday_window().rowsBetween(1 - num_rows, Window.currentRow)


def preceding_window(num_rows: int) -> WindowSpec:
    """Return an intraday window over the preceding `num_rows` rows, excluding the current row."""
    return intraday_window().rowsBetween(-num_rows, -1)


def previous_value(col_name: str) -> Column:
    """Return a column's value from the previous row."""
    return lag(col_name).over(intraday_window())


def minutes_since_previous() -> Column:
    """Return the minutes elapsed since the previous row."""
    return integer_divide(millis_between(previous_value("minute"), "minute"), MINUTE)


def position() -> Column:
    """Return the row number within the symbol-day, including lookback rows."""
    return row_number().over(intraday_window())


def position_from_end() -> Column:
    """Return the row number within the symbol-day, in descending time order."""
    return row_number().over(Window.partitionBy(*SYMBOL_DAY).orderBy(desc("minute")))


def with_lookback_rows(series: DataFrame, num_rows: int) -> DataFrame:
    """Copy the preceding `num_rows` rows into each symbol-day, regardless of their age.

    These lookback rows are flagged as `borrowed` and have `day` set to the target day.
    """
    value_cols = [
        name for name in series.columns if name not in (*SYMBOL_DAY, "minute")
    ]
    daily_tails = (
        series.withColumn("from_end", position_from_end())
        .filter(col("from_end") <= num_rows)
        .groupBy(*SYMBOL_DAY)
        .agg(sort_array(collect_list(struct("minute", *value_cols))).alias("tail"))
    )
    # Each day present has at least one row, so the previous `num_rows` tails cover the lookback.
    preceding_tails = collect_list("tail").over(
        cross_day_window().rowsBetween(-max(num_rows, 1), -1)
    )
    lookback_rows = daily_tails.withColumn(
        "earlier", F.slice(reverse(flatten(preceding_tails)), 1, num_rows)
    ).select(*SYMBOL_DAY, inline("earlier"), lit(True).alias("borrowed"))
    return series.withColumn("borrowed", lit(False)).unionByName(lookback_rows)


def with_lookback_minutes(series: DataFrame, minutes: int) -> DataFrame:
    """Like `with_lookback_rows`, but copy the rows up to `minutes` minutes before each day."""
    max_days_ahead = integer_divide(
        millis_into_period("minute", DAY) + minutes * MINUTE, DAY
    ).cast("int")
    return (
        series.withColumn("days_ahead", explode(sequence(lit(0), max_days_ahead)))
        .withColumns(
            {"day": date_add("day", "days_ahead"), "borrowed": expr("days_ahead > 0")}
        )
        .drop("days_ahead")
    )


def with_trailing_sums(
    rows: DataFrame, col_names: Collection[str], spans: Collection[int]
) -> DataFrame:
    """Add `position` and `<name>_<span>`, each column's rolling sum over `span` rows.

    Spark recomputes a sliding frame for every row. Summing only short frames and combining them
    into longer ones reduces the work per row to roughly the square root of the longest span.
    """
    stride = math.isqrt(max(spans))
    stride_sums = {
        f"{name}_stride": F.sum(name).over(trailing_window(stride))
        for name in col_names
    }
    trailing_sums = {
        f"{name}_{span}": _trailing_sum(name, span, stride)
        for name in col_names
        for span in spans
    }
    return (
        rows.withColumns({"position": position(), **stride_sums})
        .withColumns(trailing_sums)
        .drop(*stride_sums)
    )


def rows_in_span(span: int) -> Column:
    """Return the row count of a `with_trailing_sums` frame, less than `span` during warm-up."""
    return least("position", lit(span))


def own_rows(rows: DataFrame) -> DataFrame:
    """Drop the lookback rows once the window functions have been computed."""
    return rows.filter("NOT borrowed").drop("borrowed")


@cache
def _trailing_sum(col_name: str, span: int, stride: int) -> Column:
    """Build a trailing sum from full-stride partial sums and the remaining individual rows."""
    full_stride_rows = span - span % stride
    window = intraday_window()
    terms = [
        (f"{col_name}_stride", offset) for offset in range(0, full_stride_rows, stride)
    ]
    terms += [(col_name, offset) for offset in range(full_stride_rows, span)]
    return sum(lag(column, offset, 0).over(window) for column, offset in terms)
