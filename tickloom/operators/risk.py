"""Minute returns, realized volatility and drawdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, ln, min_by, sqrt, when

from tickloom.execution import materialize
from tickloom.operators.candles import closes
from tickloom.operators.ordering import with_running_aggregates
from tickloom.operators.series import (
    minutes_since_previous,
    own_rows,
    previous_value,
    with_lookback_minutes,
)

# One-minute log returns above this magnitude are treated as bad prints.
MAX_RETURN = 0.1

# Drawdowns within this tolerance are treated as equal.
_DRAWDOWN_TOLERANCE = 1e-12


def minute_returns(candles: DataFrame) -> DataFrame:
    """Compute the close-to-close `log_return` between consecutive clock minutes."""
    log_return = when(
        minutes_since_previous() == 1, ln(col("close") / previous_value("close"))
    )
    return (
        with_lookback_minutes(closes(candles), 1)
        .withColumn("log_return", log_return)
        .transform(own_rows)
        .filter(F.abs("log_return") <= MAX_RETURN)
        .select("symbol", "day", "minute", "log_return")
    )


def realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute realized and downside volatility (root sum of squared returns) per symbol and day."""
    log_return = col("log_return")
    downside_return = least("log_return", lit(0.0))
    return returns.groupBy("symbol", "day").agg(
        count("*").alias("return_count"),
        sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
        sqrt(F.sum(downside_return * downside_return)).alias("downside_volatility"),
    )


def max_drawdowns(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown from its running peak close, and when it recovered."""
    minute = col("minute")
    drawdown = col("drawdown")
    max_drawdown = col("max_drawdown")
    candidates = materialize(_peaks_and_daily_troughs(candles))
    symbol_drawdowns = candidates.groupBy("symbol").agg(
        F.max(drawdown).alias("max_drawdown")
    )
    trough_minute = when(
        (max_drawdown > 0) & (drawdown >= max_drawdown - _DRAWDOWN_TOLERANCE), minute
    )
    troughs = (
        candidates.join(symbol_drawdowns, "symbol")
        .groupBy("symbol", "max_drawdown")
        .agg(
            F.min(trough_minute).alias("trough_minute"),
            min_by("peak", trough_minute).alias("peak_close"),
        )
    )
    is_recovered = expr("minute > trough_minute AND close >= peak_close")
    return (
        candidates.join(troughs, "symbol")
        .groupBy("symbol", "max_drawdown")
        .agg(
            F.min(when(expr("close = peak_close"), minute)).alias("peak_minute"),
            F.max("peak_close").alias("peak_close"),
            F.max("trough_minute").alias("trough_minute"),
            F.min(when(is_recovered, minute)).alias("recovery_minute"),
        )
    )


def _peaks_and_daily_troughs(candles: DataFrame) -> DataFrame:
    """Return the candidate peak, trough and recovery closes, each with its running `peak`."""
    daily_max_drawdown = F.max("drawdown").over(Window.partitionBy("day", "symbol"))
    series = materialize(closes(candles))
    return (
        with_running_aggregates(
            series, {"peak": col("close")}, ["symbol"], "day", ["minute"], F.max
        )
        .withColumn("drawdown", expr("1 - close / peak"))
        .withColumn(
            "is_trough", col("drawdown") >= daily_max_drawdown - _DRAWDOWN_TOLERANCE
        )
        .filter("close = peak OR is_trough")
        .select("symbol", "minute", "close", "peak", "drawdown")
    )
