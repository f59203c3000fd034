"""Medallion pipeline maintenance: run logs, compaction and data corrections."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    zeroifnull,
)

from tickloom.execution import materialize, make_scratch_path
from tickloom.operators.series import SYMBOL_DAY
from tickloom.plans import amendments, gold, silver, tables
from tickloom.plans.medallion import Medallion
from tickloom.queries import inputs
from tickloom.queries.sql import (
    CANDLES_CTE,
    DAILY_SUMMARY_CTE,
    FIELD_TYPES_CTE,
    LANDED_TICKS_CTE,
    LANDED_TRADES_CTE,
    NARROWEST_TYPE,
    OHLC_AGGS,
    SIGNALS_CTE,
    TOTAL_AGGS,
    select_ticks_sql,
)
from tickloom.sources import archive
from tickloom.sources.datasets import (
    FEED_MESSAGES,
    LANDING_FILES,
    LANDING_LINES,
    LINE_CORRECTIONS,
)
from tickloom.sources.store import Store

NUM_RUNS = 3

_RUNS_CTE = f"""runs AS (
    SELECT file_name,
           {NUM_RUNS} * (row_number() OVER (ORDER BY file_name) - 1) // count(*) OVER () + 1 AS run
    FROM landing_lines GROUP BY file_name)"""
_THIS_RUN_AND_LATER = f"unnest(range(run, {NUM_RUNS + 1}))::INT"
_TRADE_COLS = "symbol, trade_id, price, quantity, notional, trade_time, trade_ts"


def _create_medallion(spark: SparkSession) -> Medallion:
    return Medallion(Store.scratch(spark), make_scratch_path(spark, "landing"))


def _run_incremental_refreshes(medallion: Medallion, data_dir: str) -> Iterator[int]:
    """Land the files in batches, refresh after each, and yield each completed run's number."""
    lines = LANDING_LINES.read(medallion.store.spark, data_dir)
    for run_no, batch in enumerate(
        archive.split_into_batches(lines, NUM_RUNS), start=1
    ):
        archive.restore_files(batch, medallion.landing)
        medallion.refresh()
        yield run_no


def _build_refreshed_medallion(spark: SparkSession, data_dir: str) -> Medallion:
    medallion = _create_medallion(spark)
    list(_run_incremental_refreshes(medallion, data_dir))
    return medallion


def expectation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass/fail line counts per expectation and run from the stored log.

    Shows when a producer's data quality changed. Three runs each ingest a third of the files, and
    a fourth finds no new data and logs zeros.
    """
    medallion = _build_refreshed_medallion(spark, data_dir)
    medallion.refresh()
    return silver.expectation_history(medallion.store)


EXPECTATIONS_PER_RUN_SQL = f"""
WITH {LANDED_TICKS_CTE}, {_RUNS_CTE}, verdicts AS (
    SELECT run, file_name,
           unnest(['valid_price', 'valid_quantity', 'has_symbol', 'all_rules', 'has_time'])
               AS expectation,
           unnest([price > 0, quantity > 0, symbol IS NOT NULL, is_valid, trade_ts IS NOT NULL])
               AS met
    FROM ticks JOIN runs USING (file_name) RIGHT JOIN range(1, {NUM_RUNS + 2}) AS r(run) USING (run))
SELECT run::INT AS run_no, expectation, count(*) FILTER (met) AS passed,
       count(file_name) - passed AS failed
FROM verdicts GROUP BY run, expectation"""


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema of the landed JSON as stored after each of three runs.

    One row per run and field observed up to that run. `change_type` identifies the run in which a
    producer added a field or widened its type.
    """
    return (
        _build_refreshed_medallion(spark, data_dir)
        .store.served(tables.SCHEMA_VERSIONS)
        .drop("value_types")
    )


SCHEMA_PER_RUN_SQL = f"""
WITH {FIELD_TYPES_CTE}, {_RUNS_CTE}, versions AS (
    SELECT run_no, field_name, {NARROWEST_TYPE} AS inferred_type,
           count(*) FILTER (run = run_no) AS new_lines
    FROM (SELECT *, {_THIS_RUN_AND_LATER} AS run_no FROM kinds JOIN runs USING (file_name))
    GROUP BY run_no, field_name)
SELECT run_no, field_name, inferred_type,
       CASE inferred_type = lag(inferred_type) OVER (PARTITION BY field_name ORDER BY run_no)
           WHEN true THEN 'unchanged' WHEN false THEN 'retyped' ELSE 'added' END AS change_type,
       new_lines
FROM versions"""


def bronze_live_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze between the second and third runs, and return table metrics for each stage.

    The `before` and `after` rows may differ only in `data_files`, and `resumed` shows that the next
    run neither lost nor duplicated any lines.
    """
    medallion = _create_medallion(spark)
    stage_metrics = []

    def record_metrics(stage: str) -> None:
        store = medallion.store
        metrics = (
            store.read(tables.BRONZE_TICKS)
            .groupBy("_ingest_file", col("_metadata.file_path").alias("data_file"))
            .agg(
                count("*").alias("lines"),
                F.sum(octet_length("raw_line")).alias("bytes"),
            )
            .agg(
                lit(stage).alias("stage"),
                count_distinct(archive.archived_name("_ingest_file")).alias(
                    "source_files"
                ),
                zeroifnull(F.sum("lines")).alias("bronze_rows"),
                zeroifnull(F.sum("bytes")).alias("byte_count"),
                lit(store.read(tables.SILVER_TRADES).count())
                .cast("long")
                .alias("silver_rows"),
                count_distinct("data_file").alias("data_files"),
            )
        )
        stage_metrics.append(materialize(metrics))

    for run_no in _run_incremental_refreshes(medallion, data_dir):
        if run_no == NUM_RUNS - 1:
            record_metrics("before")
            medallion.compact_bronze()
            record_metrics("after")
    record_metrics("resumed")
    return reduce(DataFrame.union, stage_metrics)


def refresh_quarantine_and_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades, quarantined lines and signals per symbol after each of three runs.

    `withdrawn_signals` counts the signals invalidated by the run's late-arriving ticks, which
    matters to consumers that already acted on them.
    """
    medallion, reports = _create_medallion(spark), []
    previous_signals = materialize(medallion.store.served(tables.SIGNALS))
    for run_no in _run_incremental_refreshes(medallion, data_dir):
        report = medallion.inventory(previous_signals).select(
            lit(run_no).alias("run_no"), "*"
        )
        reports.append(materialize(report))
        previous_signals = materialize(medallion.store.served(tables.SIGNALS))
    return reduce(DataFrame.union, reports)


COUNTS_PER_RUN_SQL = f"""
WITH {LANDED_TICKS_CTE}, {_RUNS_CTE}, so_far AS (
    SELECT * REPLACE ({{'run_no': run_no, 'name': symbol}} AS symbol)
    FROM (SELECT {_TRADE_COLS}, is_valid, {_THIS_RUN_AND_LATER} AS run_no
          FROM ticks JOIN runs USING (file_name))
), trades AS (
    SELECT *, date_trunc('minute', trade_ts) AS minute
    FROM so_far WHERE is_valid AND trade_ts IS NOT NULL
), {CANDLES_CTE}, {SIGNALS_CTE}, counted AS (
    SELECT symbol.run_no, symbol.name, if(is_valid, 'trade', 'quarantined') AS kind FROM so_far
    UNION ALL SELECT symbol.run_no, symbol.name, signal FROM signals
    UNION ALL SELECT run_no, name, 'withdrawn' FROM (
        SELECT symbol.run_no + 1 AS run_no, symbol.name, minute, signal FROM signals
        EXCEPT SELECT symbol.run_no, symbol.name, minute, signal FROM signals))
SELECT run_no, name AS symbol, count(*) FILTER (kind = 'trade') AS trade_rows,
       count(*) FILTER (kind = 'quarantined') AS quarantined_rows,
       count(*) FILTER (kind = 'BUY') AS buy_signals,
       count(*) FILTER (kind = 'SELL') AS sell_signals,
       count(*) FILTER (kind = 'withdrawn') AS withdrawn_signals
FROM counted WHERE run_no <= {NUM_RUNS} GROUP BY run_no, name"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined lines with their latest corrections, and return the daily summary.

    Corrections go through the same validation as landed lines. `repaired_count` is the number of
    trades restored per symbol and day.
    """
    store = Store.scratch(spark)
    medallion = Medallion(
        store, archive.to_bronze(LANDING_LINES.stream(spark, data_dir))
    )
    medallion.refresh()
    medallion.repair(LINE_CORRECTIONS.read(spark, data_dir))
    grouped_repairs = store.read(tables.REPAIRS).groupBy(*SYMBOL_DAY)
    return (
        store.served(tables.DAILY_SUMMARY)
        .drop("day_return_pct")
        .join(
            grouped_repairs.agg(count("*").alias("repaired_count")), SYMBOL_DAY, "left"
        )
        .fillna(0, "repaired_count")
    )


REPAIRED_DAYS_SQL = f"""
WITH {LANDED_TICKS_CTE}, corrections AS (
    SELECT corrected_line FROM line_corrections JOIN ticks USING (file_name, line_no)
    WHERE NOT is_valid
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY file_name, line_no)
), trades AS (
    SELECT *, date_trunc('minute', trade_ts) AS minute
    FROM (SELECT {_TRADE_COLS}, is_valid, false AS repaired FROM ticks UNION ALL
          SELECT {_TRADE_COLS}, is_valid, true FROM {select_ticks_sql("corrections", "corrected_line")})
    WHERE is_valid AND trade_ts IS NOT NULL
), {CANDLES_CTE}, {DAILY_SUMMARY_CTE}
SELECT * EXCLUDE day_return_pct FROM days JOIN (
    SELECT symbol, minute::DATE AS day, count(*) FILTER (repaired) AS repaired_count
    FROM trades GROUP BY ALL) USING (symbol, day)"""


def withdrawn_files_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back files no longer in the landing folder's listing, and return the changed candles.

    One row per candle that lost a trade, in its post-rollback state; `deleted` candles have no
    remaining trades.
    """
    medallion = Medallion(
        Store.scratch(spark), inputs.create_landing_folder(spark, data_dir)
    )
    medallion.refresh()
    ingested_files = medallion.source_files().withColumn(
        "file_name", archive.archived_name("_ingest_file")
    )
    medallion.withdraw(
        ingested_files.join(LANDING_FILES.read(spark, data_dir), "file_name", "anti")
    )
    return amendments.withdrawn_candles(medallion.store)


CANDLES_AFTER_WITHDRAWAL_SQL = f"""
WITH {LANDED_TRADES_CTE}, remaining AS (
    SELECT symbol, minute, {OHLC_AGGS}, {TOTAL_AGGS}
    FROM trades SEMI JOIN landing_files USING (file_name) GROUP BY ALL
), removed AS (
    SELECT symbol, minute, count(*) AS removed_count
    FROM trades ANTI JOIN landing_files USING (file_name) GROUP BY ALL)
SELECT symbol, minute, open, high, low, close, volume, notional,
       coalesce(trade_count, 0) AS trade_count, removed_count,
       if(open IS NULL, 'deleted', 'updated') AS change_type
FROM removed LEFT JOIN remaining USING (symbol, minute)"""


def lost_trades_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trades missing from Silver using the recorded feed, and return the affected candles.

    One row per candle with a recovered trade. Existing Silver trades are never modified.
    """
    medallion = Medallion(
        Store.scratch(spark), inputs.create_landing_folder(spark, data_dir)
    )
    recovered_trades = medallion.recover(FEED_MESSAGES.read(spark, data_dir))
    recovered_counts = amendments.trades_per_minute(recovered_trades, "recovered_count")
    return gold.lookup_candles(medallion.store, recovered_counts)


RECOVERED_CANDLES_SQL = f"""
WITH {LANDED_TICKS_CTE}, silver AS (SELECT {_TRADE_COLS} FROM ticks WHERE is_valid), lost AS (
    SELECT {_TRADE_COLS}
    FROM {select_ticks_sql("feed_messages", "raw_message")} ANTI JOIN silver USING (symbol, trade_id)
    WHERE event = 'trade' AND is_valid AND trade_id IS NOT NULL AND trade_ts IS NOT NULL
    QUALIFY message_id = min(message_id) OVER (PARTITION BY symbol, trade_id))
SELECT symbol, date_trunc('minute', trade_ts) AS minute, {OHLC_AGGS}, {TOTAL_AGGS},
       count(*) FILTER (recovered) AS recovered_count
FROM (SELECT *, false AS recovered FROM silver UNION ALL SELECT *, true FROM lost)
GROUP BY symbol, minute HAVING recovered_count > 0"""
