"""Queries that build and maintain the Silver and Gold tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tickloom.execution import materialize, make_scratch_path
from tickloom.functions.clock import to_utc_date
from tickloom.operators.averages import moving_averages
from tickloom.operators.candles import minute_candles
from tickloom.operators.signals import crossovers
from tickloom.operators.summaries import daily_summary, summary_versions
from tickloom.operators.tick_checks import reconcile_layers
from tickloom.plans import gold, silver, tables, trade_ids
from tickloom.plans.medallion import Medallion
from tickloom.queries import inputs
from tickloom.queries.sql import (
    MOVING_AVERAGES_CTE,
    CANDLES_CTE,
    DAILY_SUMMARY_CTE,
    LANDED_TICKS_CTE,
    LANDED_TRADES_CTE,
    OUT_OF_BAND,
    OHLC_AGGS,
    SIGNALS_CTE,
    TOTAL_AGGS,
    TRADES_CTE,
)
from tickloom.sources import archive
from tickloom.sources.datasets import LANDING_LINES, PRICE_BANDS, REPLAY_TICKS
from tickloom.sources.store import Store
from tickloom.streaming.runner import build_delivery_filters, run_available_now


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the landed files, and return the stored daily summary.

    Used for a deployment's initial load and to recover from table corruption. One row per symbol
    and UTC day.
    """
    store = Store.scratch(spark)
    Medallion(store, inputs.create_landing_folder(spark, data_dir)).refresh(full=True)
    return store.served(tables.DAILY_SUMMARY)


LANDED_DAILY_SUMMARY_SQL = (
    f"WITH {LANDED_TRADES_CTE}, {CANDLES_CTE}, {DAILY_SUMMARY_CTE} SELECT * FROM days"
)


def medallion_incremental_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Land the files in batches, refresh after each, and return the stored moving averages.

    Simulates the scheduled job: each run reads only new files, and the final tables match a full
    refresh. One row per symbol and traded minute.
    """
    medallion = Medallion(Store.scratch(spark), make_scratch_path(spark, "landing"))
    for batch in archive.split_into_batches(
        LANDING_LINES.read(spark, data_dir), num_batches
    ):
        archive.restore_files(batch, medallion.landing)
        medallion.refresh()
    return medallion.store.served(tables.MOVING_AVERAGES)


LANDED_MOVING_AVERAGES_SQL = f"WITH {LANDED_TRADES_CTE}, {CANDLES_CTE}, {MOVING_AVERAGES_CTE} SELECT * FROM averages"


def silver_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines into the Silver table of typed trades that meet the expectations.

    One row per valid line, regardless of message format. Duplicates and trades with no id,
    timestamp or side are retained, since no expectation rejects them.
    """
    store = Store.scratch(spark)
    run_available_now(
        silver.refine_stream(
            store, archive.to_bronze(LANDING_LINES.stream(spark, data_dir))
        )
    )
    return store.served(tables.SILVER_TRADES)


SILVER_TRADES_SQL = f"""
WITH {LANDED_TICKS_CTE}
SELECT symbol, trade_id, price, quantity, trade_ts, is_buyer_maker, notional
FROM ticks WHERE is_valid"""


def silver_ohlc_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the one-minute candles.

    One row per symbol and minute with a trade. Downstream charts, summaries and indicators read
    this table instead of the ticks.
    """
    store = inputs.create_store_with_table(
        tables.CANDLES, inputs.load_candles(spark, data_dir)
    )
    return store.served(tables.CANDLES)


CANDLES_SQL = f"WITH {TRADES_CTE}, {CANDLES_CTE} SELECT * FROM candles"


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the candles aggregated by symbol and UTC day.

    Volatility is the sample standard deviation of the minute closes, in price units. The daily
    return is measured from open to close.
    """
    summary = daily_summary(inputs.load_candles(spark, data_dir))
    store = inputs.create_store_with_table(tables.DAILY_SUMMARY, summary)
    return store.served(tables.DAILY_SUMMARY)


DAILY_SUMMARY_SQL = (
    f"WITH {TRADES_CTE}, {CANDLES_CTE}, {DAILY_SUMMARY_CTE} SELECT * FROM days"
)


def daily_summary_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every hourly version of the daily summary.

    One row per symbol, trade day and ingestion hour. `summary_as_of` selects the point-in-time
    rows that dashboards showed; the other versions show restatements from late-arriving trades.
    """
    versions = summary_versions(inputs.load_trades(spark, data_dir))
    return inputs.create_store_with_table(tables.SUMMARY_VERSIONS, versions).read(
        tables.SUMMARY_VERSIONS
    )


def gold_moving_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the 7- and 25-candle moving averages.

    One row per candle. The windows span gaps and day boundaries. The averages are rounded to
    cents; they smooth the price chart and underlie the signals.
    """
    averages = moving_averages(inputs.load_candles(spark, data_dir))
    store = inputs.create_store_with_table(tables.MOVING_AVERAGES, averages)
    return store.served(tables.MOVING_AVERAGES)


MOVING_AVERAGES_SQL = (
    f"WITH {TRADES_CTE}, {CANDLES_CTE}, {MOVING_AVERAGES_CTE} SELECT * FROM averages"
)


def gold_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return moving average crossovers as buy and sell signals.

    One row per candle, from a symbol's 25th onward, where the 7-candle average crosses above (BUY)
    or below (SELL) the 25-candle average. The averages are not rounded.
    """
    signals = crossovers(inputs.load_candles(spark, data_dir))
    return inputs.create_store_with_table(tables.SIGNALS, signals).served(
        tables.SIGNALS
    )


SIGNALS_SQL = f"WITH {TRADES_CTE}, {CANDLES_CTE}, {SIGNALS_CTE} SELECT * FROM signals"


def late_ticks_refresh(
    spark: SparkSession, data_dir: str, late_minutes: int = 10
) -> DataFrame:
    """Build the tables from on-time trades, merge late arrivals, and return the changed candles.

    One row per candle that received a trade more than `late_minutes` late, so that consumers know
    which published values were revised.
    """
    store = Store.scratch(spark)
    trades = inputs.load_trades(spark, data_dir)
    is_late = f"unix_micros(ingest_time) - unix_micros(trade_ts) > {late_minutes * 60_000_000}"
    gold.merge_trades(store, trades.filter(f"NOT {is_late}"), batch_id=0)
    gold.merge_trades(store, trades.filter(is_late), batch_id=1)
    return gold.changed_candles(store, batch_id=1)


CANDLES_WITH_LATE_TRADES_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, minute, {OHLC_AGGS}, {TOTAL_AGGS},
       count(*) FILTER (epoch_us(ingest_time) - trade_time * 1000 > 600000000) AS late_count,
       if(late_count = trade_count, 'inserted', 'updated') AS change_type
FROM trades GROUP BY symbol, minute HAVING late_count > 0"""


def silver_backfill_from_bronze(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 4),
    end_date: date = date(2024, 3, 10),
) -> DataFrame:
    """Backfill a date range in Silver with price bands applied, and compare daily row counts.

    Applies a changed cleaning rule to historical data without a full refresh. One row per trade
    day; only days from `start_date` to `end_date`, inclusive, can lose rows.
    """
    store = Store.scratch(spark)
    bronze_lines = archive.to_bronze(LANDING_LINES.read(spark, data_dir))
    silver.append_batch(store, bronze_lines, silver.FIRST_BATCH)
    counts_before = materialize(store.read(tables.SILVER_TRADES).groupBy("day").count())
    silver.reprocess_days(
        store,
        bronze_lines,
        start_date,
        end_date,
        bands=PRICE_BANDS.read(spark, data_dir),
    )
    trades_after = store.read(tables.SILVER_TRADES).select("day", "notional")
    return (
        counts_before.unionByName(trades_after, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.sum("count").alias("rows_before"),
            count("notional").alias("rows_after"),
            zeroifnull(F.sum("notional")).alias("notional_after"),
        )
    )


BACKFILLED_DAYS_SQL = f"""
WITH {LANDED_TICKS_CTE}, judged AS (
    SELECT trade_ts::DATE AS day, notional,
           (day BETWEEN '2024-03-04' AND '2024-03-10' AND {OUT_OF_BAND}) IS NOT TRUE AS stays
    FROM ticks LEFT JOIN price_bands USING (symbol) WHERE is_valid)
SELECT day, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(notional) FILTER (stays), 0) AS notional_after
FROM judged GROUP BY day"""


def trades_latest_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert the ticks in batches into a table of each trade's latest version.

    Exchanges correct trades by resending them. One row per symbol and trade id: the version with
    the latest ingestion time, regardless of batch order.
    """
    store = Store.scratch(spark)
    ticks = REPLAY_TICKS.read(spark, data_dir)
    for batch_filter in build_delivery_filters(ticks, num_batches):
        trade_ids.upsert_trades(store, ticks.filter(batch_filter))
    return trade_ids.read_latest_trades(store)


LATEST_VERSIONS_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, trade_id, price, quantity, trade_ts, is_buyer_maker,
       make_timestamp(epoch_us(ingest_time)) AS ingest_time
FROM trades WHERE trade_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, trade_id
    ORDER BY trades.ingest_time DESC, trade_time DESC, price DESC, quantity DESC,
             is_buyer_maker DESC NULLS LAST)"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trades, candles and the daily summary, each built from its upstream, and reconcile them.

    One row per symbol and day; `agrees` is false where a layer lost, duplicated or altered trades.
    """
    store = Store.scratch(spark)
    trades = inputs.load_trades(spark, data_dir).withColumns(
        {"day": to_utc_date("trade_ts"), "_ingest_file": col("_metadata.file_path")}
    )
    store.write_batch(tables.SILVER_TRADES, trades, silver.FIRST_BATCH)
    stored_trades = store.read(tables.SILVER_TRADES)
    store.replace(tables.CANDLES, minute_candles(stored_trades))
    stored_candles = store.read(tables.CANDLES)
    store.replace(tables.DAILY_SUMMARY, daily_summary(stored_candles))
    return reconcile_layers(
        stored_trades, stored_candles, store.read(tables.DAILY_SUMMARY)
    )


LAYER_RECONCILIATION_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, day, count(*) AS trade_rows, sum(notional) / sum(quantity) AS direct_vwap,
       count(DISTINCT minute) AS candle_rows, count(*) AS candle_trades,
       count(*) AS summary_trades, direct_vwap AS summary_vwap, true AS agrees
FROM trades GROUP BY symbol, day"""
