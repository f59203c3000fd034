"""Queries for the dashboard's tiles and charts, each reading a stored table by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, max_by

from tickloom.functions.amounts import rounded_total
from tickloom.operators.candles import MEASURES, PRICES
from tickloom.sources.store import symbol_bucket


def latest_kpis(spark: SparkSession, summary_table: str) -> DataFrame:
    """Return each symbol's close, return, volume and VWAP for its latest trading day."""
    kpi_cols = ("day_close", "day_return_pct", "day_volume", "vwap")
    return (
        spark.table(summary_table)
        .groupBy("symbol")
        .agg(
            F.max("day").alias("day"),
            *(max_by(name, "day").alias(name) for name in kpi_cols)
        )
    )


def volume_by_symbol(spark: SparkSession, summary_table: str) -> DataFrame:
    """Return the total traded volume per symbol, in descending order."""
    return (
        spark.table(summary_table)
        .groupBy("symbol")
        .agg(rounded_total("day_volume", "exact_volume", 2).alias("total_volume"))
        .orderBy(desc("total_volume"), "symbol")
    )


def volatility_ranking(spark: SparkSession, summary_table: str) -> DataFrame:
    """Return all symbol-days by descending volatility, with single-candle days last."""
    return (
        spark.table(summary_table)
        .select(
            "symbol", "day", F.round("minute_close_volatility", 4).alias("volatility")
        )
        .orderBy(desc_nulls_last("volatility"), "symbol", "day")
    )


def moving_average_history(
    spark: SparkSession, averages_table: str, symbol: str
) -> DataFrame:
    """Return a symbol's closes and moving averages, ordered by time."""
    return _read_symbol_history(spark, averages_table, symbol).select(
        "minute", "close", "ma_7", "ma_25"
    )


def candlesticks(spark: SparkSession, candle_table: str, symbol: str) -> DataFrame:
    """Return a symbol's candles, ordered by time."""
    return _read_symbol_history(spark, candle_table, symbol).select(
        "minute", *PRICES, "volume"
    )


def first_candles(candles: DataFrame, symbol: str, limit: int = 20) -> DataFrame:
    """Return a symbol's earliest candles to preview the result of a refresh."""
    symbol_candles = candles.filter(col("symbol") == symbol).select(
        "symbol", "minute", *MEASURES
    )
    return symbol_candles.orderBy("minute").limit(limit)


def _read_symbol_history(spark: SparkSession, table: str, symbol: str) -> DataFrame:
    bucket_filter = col("bucket") == symbol_bucket(lit(symbol))
    return (
        spark.table(table)
        .filter(bucket_filter & (col("symbol") == symbol))
        .orderBy("minute")
    )
