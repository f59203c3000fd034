"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_millis,
    xxhash64,
)

from tickloom.execution import ensure_parallelism
from tickloom.functions.clock import HOUR, MAX_EPOCH_MILLIS, floor_time, to_utc_date
from tickloom.operators.parsing import with_payload

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2500

# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
_THETA_BITS = 14


def trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trade notional per symbol."""
    return trades.groupBy("symbol").agg(
        count("*").alias("trade_count"),
        *_quantiles(col("notional"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def distinct_trades(ticks: DataFrame) -> DataFrame:
    """Count deliveries and estimate daily and cumulative distinct trades per ingest day.

    A theta sketch keeps the smallest hashes, so it is unaffected by duplicates and row order.
    The running union reads one sketch per calendar day.
    """
    daily_sketches = (
        ticks.filter("symbol IS NOT NULL AND trade_id IS NOT NULL")
        .groupBy(to_utc_date("ingest_time").alias("ingest_day"))
        .agg(
            count("*").alias("deliveries"),
            theta_sketch_agg(xxhash64("symbol", "trade_id"), _THETA_BITS).alias(
                "sketch"
            ),
        )
    )
    cumulative_sketch = theta_union_agg("sketch", _THETA_BITS).over(
        Window.orderBy("ingest_day")
    )
    return daily_sketches.select(
        "ingest_day",
        "deliveries",
        theta_sketch_estimate("sketch").alias("distinct_trades"),
        theta_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def frequent_prices(trades: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the prices that account for at least a `min_support` fraction of their symbol's trades.

    Prices below half that fraction are never returned. A frequent-items sketch with `k` counters
    has an error below `3.5 / k` of the trade count. It is sized for an error below a quarter of
    `min_support`, and the filter threshold is three quarters of `min_support`.
    """
    num_candidates = lit(round(2 / min_support))
    num_counters = lit(round(16 / min_support))
    top_prices = call_function(
        "approx_top_k", col("price"), num_candidates, num_counters
    )
    return (
        trades.groupBy("symbol")
        .agg(count("*").alias("symbol_trades"), top_prices.alias("top"))
        .select(
            "symbol", inline("top").alias("price", "estimated_count"), "symbol_trades"
        )
        .filter(col("estimated_count") >= 0.75 * min_support * col("symbol_trades"))
    )


def feed_latency(messages: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of send-to-receive latency in milliseconds."""
    latency = unix_millis("received_at") - col("sent_time")
    return (
        with_payload(ensure_parallelism(messages), "raw_message", {"sent_time": ("E",)})
        .filter(col("sent_time").between(0, MAX_EPOCH_MILLIS))
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            F.max(latency).alias("max_ms"),
            *_quantiles(
                latency.cast("double"), {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def _quantiles(column: Column, probabilities: Mapping[str, float]) -> list[Column]:
    """Return one column per named quantile; Spark computes them all from a single sketch."""
    estimates = percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
