"""Approximate reports with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import sketches
from tickloom.queries import inputs
from tickloom.sources.datasets import FEED_MESSAGES, REPLAY_TICKS


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value quantiles per symbol.

    The median, 90th and 99th percentiles each have a rank error of at most 0.1%.
    """
    return sketches.trade_size_quantiles(inputs.load_trades(spark, data_dir))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade counts per ingestion day and cumulatively.

    The difference from the exact delivery count approximates the number of duplicates. Distinct
    counts are accurate to within a few percent.
    """
    return sketches.distinct_trades(REPLAY_TICKS.read(spark, data_dir))


def approx_busiest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent prices that account for roughly 1% or more of a symbol's trades.

    These price levels attract orders. The count error is at most 0.25% of the symbol's trades.
    """
    return sketches.frequent_prices(inputs.load_trades(spark, data_dir))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of feed latency (arrival time minus send time).

    Negative values are retained because they reveal clock skew.
    """
    return sketches.feed_latency(FEED_MESSAGES.read(spark, data_dir))
