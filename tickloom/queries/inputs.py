"""Shared input loaders and setup helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.execution import make_scratch_path
from tickloom.operators.candles import minute_candles
from tickloom.operators.quality import valid_trades, filter_within_bands
from tickloom.operators.risk import minute_returns
from tickloom.sources.archive import restore_files
from tickloom.sources.datasets import LANDING_LINES, PRICE_BANDS, REPLAY_TICKS
from tickloom.sources.store import Store, Table

LEAD_SYMBOL = "ZORVUSD"
SECOND_SYMBOL = "QELMUSD"


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the replayed ticks and filter them to valid trades."""
    return valid_trades(REPLAY_TICKS.read(spark, data_dir))


def load_trades_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trades, excluding those outside their symbol's price band."""
    return filter_within_bands(
        load_trades(spark, data_dir), PRICE_BANDS.read(spark, data_dir)
    )


def load_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trades and aggregate them into one-minute candles."""
    return minute_candles(load_trades(spark, data_dir))


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trades and compute one-minute returns."""
    return minute_returns(load_candles(spark, data_dir))


def create_landing_folder(
    spark: SparkSession, data_dir: str, split_large: bool = True
) -> str:
    """Restore the archived files into a new landing folder and return its path."""
    landing_dir = make_scratch_path(spark, "landing")
    restore_files(LANDING_LINES.read(spark, data_dir), landing_dir, split_large)
    return landing_dir


def create_store_with_table(table: Table, df: DataFrame) -> Store:
    """Create a scratch store and write `df` to `table`."""
    store = Store.scratch(df.sparkSession)
    store.replace(table, df)
    return store
