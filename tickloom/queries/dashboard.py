"""Dashboard queries. Each materializes its source table and queries it by name."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import dashboard
from tickloom.operators.averages import moving_averages
from tickloom.operators.summaries import daily_summary
from tickloom.plans import tables
from tickloom.queries import inputs
from tickloom.queries.inputs import LEAD_SYMBOL, SECOND_SYMBOL
from tickloom.queries.sql import (
    MOVING_AVERAGES_CTE,
    CANDLES_CTE,
    DAILY_SUMMARY_CTE,
    TRADES_CTE,
    rounded_ratio,
    to_fixed_point,
)
from tickloom.sources.store import Table


def _write_scratch_table(table: Table, df: DataFrame) -> str:
    return inputs.create_store_with_table(table, df).name(table)


def _write_summary_table(spark: SparkSession, data_dir: str) -> str:
    return _write_scratch_table(
        tables.DAILY_SUMMARY, daily_summary(inputs.load_candles(spark, data_dir))
    )


def dashboard_latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest daily close, return, volume and VWAP for the KPI tiles.

    A symbol that stopped trading reports the values from its last trading day.
    """
    return dashboard.latest_kpis(spark, _write_summary_table(spark, data_dir))


LATEST_DAY_SQL = """
SELECT symbol, day, day_close, day_return_pct, day_volume, vwap
FROM days WHERE (symbol, day) IN (SELECT (symbol, max(day)) FROM days GROUP BY symbol)"""

LATEST_KPIS_SQL = (
    f"WITH {TRADES_CTE}, {CANDLES_CTE}, {DAILY_SUMMARY_CTE} {LATEST_DAY_SQL}"
)


def dashboard_ma_line(
    spark: SparkSession, data_dir: str, symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """Return a symbol's closes and moving averages for a line chart.

    The result has one row per candle in time order. `symbol` must match exactly.
    """
    averages = moving_averages(inputs.load_candles(spark, data_dir))
    return dashboard.moving_average_history(
        spark, _write_scratch_table(tables.MOVING_AVERAGES, averages), symbol
    )


AVERAGE_LINE_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}, {MOVING_AVERAGES_CTE}
SELECT minute, close, ma_7, ma_25 FROM averages WHERE symbol = '{LEAD_SYMBOL}' ORDER BY minute"""


def dashboard_candlesticks(
    spark: SparkSession, data_dir: str, symbol: str = SECOND_SYMBOL
) -> DataFrame:
    """Return a symbol's full history for a candlestick chart.

    The result has one row per traded minute in time order; gaps are not filled.
    """
    table_name = _write_scratch_table(
        tables.CANDLES, inputs.load_candles(spark, data_dir)
    )
    return dashboard.candlesticks(spark, table_name, symbol)


CANDLESTICKS_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}
SELECT minute, open, high, low, close, volume
FROM candles WHERE symbol = '{SECOND_SYMBOL}' ORDER BY minute"""


def dashboard_volume_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's total volume for a bar chart.

    Volume is summed over all days, then rounded once to two decimals and sorted descending.
    """
    return dashboard.volume_by_symbol(spark, _write_summary_table(spark, data_dir))


VOLUME_BY_SYMBOL_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol,
       {rounded_ratio(f"sum({to_fixed_point('quantity')})", "1000000")} / 100 AS total_volume
FROM trades GROUP BY symbol ORDER BY total_volume DESC, symbol"""


def dashboard_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbol-days by the standard deviation of their minute closes.

    The metric is in price units, so it is biased towards high-priced symbols. Use
    `realized_volatility` to compare across symbols.
    """
    return dashboard.volatility_ranking(spark, _write_summary_table(spark, data_dir))


VOLATILITY_RANKING_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}
SELECT symbol, minute::DATE AS day, round(stddev_samp(close), 4) AS volatility
FROM candles GROUP BY ALL ORDER BY volatility DESC NULLS LAST, symbol, day"""


def verify_first_candles(
    spark: SparkSession, data_dir: str, symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """Return a symbol's first 20 candles.

    Intended for a manual spot check after a refresh.
    """
    return dashboard.first_candles(inputs.load_candles(spark, data_dir), symbol)


FIRST_CANDLES_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}
SELECT * FROM candles WHERE symbol = '{LEAD_SYMBOL}' ORDER BY minute LIMIT 20"""
