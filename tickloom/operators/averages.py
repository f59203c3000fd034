"""Per-symbol moving averages and stale-day detection for incremental refreshes."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, expr, lit, when

from tickloom.functions.amounts import rounded_mean, split_cents
from tickloom.operators.series import (
    SYMBOL_DAY,
    cross_day_window,
    own_rows,
    rows_in_span,
    with_lookback_rows,
    with_trailing_sums,
)

FAST_SPAN = 7
SLOW_SPAN = 25


def moving_averages(
    candles: DataFrame, spans: Sequence[int] = (FAST_SPAN, SLOW_SPAN)
) -> DataFrame:
    """Return each candle's close, volume and range, with `ma_<span>` rounded to cents.

    Spans count candles, not clock minutes. A symbol's first candles are averaged over a partial
    window.
    """
    averages = own_rows(with_averages(candles, spans))
    return averages.select(
        "symbol",
        "minute",
        "close",
        *(f"ma_{span}" for span in spans),
        "volume",
        "range",
        "day",
    )


def with_averages(
    candles: DataFrame, spans: Sequence[int] = (FAST_SPAN, SLOW_SPAN)
) -> DataFrame:
    """Compute `moving_averages`, retaining the unrounded `mean_<span>` and the lookback rows.

    The means are also valid on each day's last lookback row.
    """
    series = candles.selectExpr(
        "symbol", "day", "minute", "close", "volume", "high - low AS range"
    )
    padded_series = with_lookback_rows(series, max(spans)).withColumns(
        split_cents(col("close"))
    )

    def rounded_ma(span: int) -> Column:
        return rounded_mean(
            col(f"cents_{span}"), col(f"fraction_{span}"), rows_in_span(span)
        )

    sums = with_trailing_sums(padded_series, ["cents", "fraction", "close"], spans)
    return sums.withColumns(
        {f"ma_{span}": rounded_ma(span) for span in spans} | simple_means(spans)
    )


def simple_means(spans: Collection[int]) -> dict[str, Column]:
    """Build the `mean_<span>` expressions from the trailing sums of the close."""
    return {f"mean_{span}": col(f"close_{span}") / rows_in_span(span) for span in spans}


def affected_days(
    candle_counts: DataFrame, changed_days: DataFrame, span: int, bucket: Column
) -> DataFrame:
    """Return the symbol-days to read after the candles in `changed_days` were rewritten.

    `candle_counts` holds the current `candle_count` of every symbol-day. `stale` flags the days
    whose averages must be recomputed: changed days and days containing any of the next
    `span - 1` candles. The flag extends to all symbols in the same day and `bucket`, because
    they are stored together. The remaining days only provide lookback closes.
    """
    symbol_days = (
        candle_counts.selectExpr(*SYMBOL_DAY, "candle_count", "false AS changed")
        .union(changed_days.selectExpr(*SYMBOL_DAY, "0", "true"))
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.sum("candle_count").alias("candle_count"),
            bool_or("changed").alias("changed"),
        )
        .withColumn("through_day", F.sum("candle_count").over(cross_day_window()))
    )
    end_offset = col("through_day")
    start_offset = expr("through_day - candle_count")
    reverse_window = Window.partitionBy("symbol").orderBy(desc("day"))
    last_change_end = F.max(when(col("changed"), end_offset)).over(cross_day_window())
    next_stale_start = F.min(when(col("stale"), start_offset)).over(reverse_window)
    return (
        symbol_days.withColumn(
            "stale", coalesce(start_offset - last_change_end < span - 1, lit(False))
        )
        .withColumn("stale", bool_or("stale").over(Window.partitionBy("day", bucket)))
        .withColumn("needed", next_stale_start - end_offset < span - 1)
        .filter("needed")
        .select(*SYMBOL_DAY, "stale")
    )
