"""Moving-average crossover signals and strategy backtests."""

import itertools
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    get,
    inline,
    lit,
    ln,
    signum,
    struct,
    when,
)

from tickloom.execution import materialize
from tickloom.operators.averages import FAST_SPAN, SLOW_SPAN, simple_means
from tickloom.operators.candles import closes
from tickloom.operators.ordering import with_running_aggregates
from tickloom.operators.series import (
    own_rows,
    previous_value,
    with_lookback_rows,
    with_trailing_sums,
)

# Averages within this fraction of the close count as equal, so a flat price triggers no signal.
_TREND_TOLERANCE = 1e-10


def crossovers(
    candles: DataFrame, fast_span: int = FAST_SPAN, slow_span: int = SLOW_SPAN
) -> DataFrame:
    """Return the candles where the fast average crosses above (BUY) or below (SELL) the slow one.

    No signal is emitted until a symbol has `slow_span` candles.
    """
    return crossovers_from_means(
        _with_means(candles, [fast_span, slow_span]), fast_span, slow_span
    )


def crossovers_from_means(
    means: DataFrame, fast_span: int = FAST_SPAN, slow_span: int = SLOW_SPAN
) -> DataFrame:
    """Compute `crossovers` from precomputed moving averages, such as `with_averages` output."""
    trend = col("trend")
    ma_cols = (
        col(f"mean_{span}").alias(f"ma_{span}") for span in (fast_span, slow_span)
    )
    return (
        means.withColumn("trend", _trend(fast_span, slow_span))
        .withColumn("turned", (trend != 0) & (trend != previous_value("trend")))
        .transform(own_rows)
        .filter(col("turned") & (col("position") >= slow_span))
        .withColumn("signal", when(trend > 0, "BUY").otherwise("SELL"))
        .select("symbol", "minute", "signal", "close", *ma_cols, "day")
    )


def round_trips(signals: DataFrame) -> DataFrame:
    """Return the positions of a long-only strategy that enters on BUY and exits on SELL.

    Each SELL ends a group of consecutive signals; a group containing a BUY is one position,
    entered at its first BUY. Open positions have null exit columns.
    """
    signals = materialize(signals.select("symbol", "day", "minute", "signal", "close"))
    is_sell = col("signal") == "SELL"
    candle = struct("minute", "close")
    return (
        with_running_aggregates(
            signals, {"sells": is_sell.cast("long")}, ["symbol"], "day", ["minute"]
        )
        .groupBy("symbol", (col("sells") - is_sell.cast("long")).alias("stretch"))
        .agg(
            F.min(when(~is_sell, candle)).alias("bought"),
            F.min(when(is_sell, candle)).alias("sold"),
        )
        .filter("bought IS NOT NULL")
        .selectExpr(
            "symbol",
            "bought.minute AS entry_minute",
            "bought.close AS entry_price",
            "sold.minute AS exit_minute",
            "sold.close AS exit_price",
            "100 * (sold.close - bought.close) / bought.close AS return_pct",
        )
    )


def backtest_span_grid(
    candles: DataFrame,
    fast_spans: Sequence[int] = (3, 7, 12),
    slow_spans: Sequence[int] = (25, 50, 100),
) -> DataFrame:
    """Backtest "long while the fast average is above the slow one" for every pair of spans.

    All pairs share one sort and one aggregation; only the per-symbol result is exploded into rows.
    """
    span_pairs = list(itertools.product(fast_spans, slow_spans))
    long_flags = [
        (col("position") >= slow) & (_trend(fast, slow) > 0)
        for fast, slow in span_pairs
    ]

    def build_metrics(index: int, fast_span: int, slow_span: int) -> Column:
        is_long = get("is_long", index)
        was_long = get("was_long", index).eqNullSafe(True)
        return struct(
            lit(fast_span).alias("fast_span"),
            lit(slow_span).alias("slow_span"),
            count_if(is_long).alias("long_candles"),
            count_if(is_long & ~was_long).alias("entries"),
            exp(F.sum(when(was_long, col("log_growth")).otherwise(0.0))).alias(
                "growth"
            ),
        )

    metrics = [build_metrics(index, *pair) for index, pair in enumerate(span_pairs)]
    log_growth = ln(col("close") / previous_value("close"))
    return (
        _with_means(candles, {*fast_spans, *slow_spans})
        .withColumn("is_long", array(*long_flags))
        .withColumns({"was_long": previous_value("is_long"), "log_growth": log_growth})
        .transform(own_rows)
        .groupBy("symbol")
        .agg(array(*metrics).alias("outcomes"))
        .select("symbol", inline("outcomes"))
    )


def _with_means(candles: DataFrame, spans: Collection[int]) -> DataFrame:
    """Return closes with unrounded moving averages, also valid on each day's last lookback row."""
    trailing_sums = with_trailing_sums(
        with_lookback_rows(closes(candles), max(spans)), ["close"], spans
    )
    return trailing_sums.withColumns(simple_means(spans))


def _trend(fast_span: int, slow_span: int) -> Column:
    """Return 1, -1 or 0 when the fast average is above, below or equal to the slow one."""
    ma_diff = col(f"mean_{fast_span}") - col(f"mean_{slow_span}")
    return when(
        F.abs(ma_diff) > _TREND_TOLERANCE * col("close"), signum(ma_diff)
    ).otherwise(0.0)
