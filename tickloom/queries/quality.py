"""Data-quality reports on landed lines and replayed ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import quality, tick_checks
from tickloom.operators.parsing import parse_ticks
from tickloom.plans import silver, tables
from tickloom.queries import inputs
from tickloom.queries.sql import (
    SYMBOL_MINUTE_WINDOW,
    CANDLES_CTE,
    LANDED_TICKS_CTE,
    OUT_OF_BAND,
    TRADES_CTE,
)
from tickloom.sources.datasets import LANDING_LINES, PRICE_BANDS, REPLAY_TICKS
from tickloom.sources.store import Store


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed ticks that pass and fail each Silver expectation.

    One row per expectation, plus `all_rules` for the ticks Silver retains. A line is counted under
    every rule it fails; `has_time` is warn-only.
    """
    lines = LANDING_LINES.read(spark, data_dir).select("raw_line")
    return quality.expectation_counts(parse_ticks(lines))


EXPECTATION_COUNTS_SQL = f"""
WITH {LANDED_TICKS_CTE}, verdicts AS (
    SELECT unnest(['valid_price', 'valid_quantity', 'has_symbol', 'all_rules', 'has_time'])
               AS expectation,
           unnest([price > 0, quantity > 0, symbol IS NOT NULL, is_valid, trade_ts IS NOT NULL])
               AS met
    FROM ticks)
SELECT expectation, count(*) FILTER (met) AS passed, count(*) - passed AS failed
FROM verdicts GROUP BY expectation"""


def rejected_ticks_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that Silver rejects, with the rules they failed.

    The file name and line number are retained so that each line can be traced and repaired.
    """
    rejected = silver.rejected_lines(LANDING_LINES.read(spark, data_dir))
    return inputs.create_store_with_table(tables.REJECTED_LINES, rejected).read(
        tables.REJECTED_LINES
    )


REJECTED_LINES_SQL = f"""
WITH {LANDED_TICKS_CTE}
SELECT file_name, line_no, raw_line,
       concat_ws(',', if(price > 0, NULL, 'valid_price'), if(quantity > 0, NULL, 'valid_quantity'),
                 if(symbol IS NULL, 'has_symbol', NULL)) AS failed_rules
FROM ticks WHERE NOT is_valid"""


def price_band_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trades outside their symbol's price band, and return pass/fail counts.

    Bands catch prices that are positive but off by a decimal place. One row per traded symbol; a
    missing band or limit is treated as unbounded.
    """
    trades = inputs.load_trades(spark, data_dir)
    bands = PRICE_BANDS.read(spark, data_dir)
    return silver.split_by_band(Store.scratch(spark), trades, bands)


BAND_OUTCOMES_SQL = f"""
WITH {TRADES_CTE}
SELECT trades.symbol, bands.symbol IS NOT NULL AS has_band,
       count(*) FILTER (price < lo AND NOT isnan(lo)) AS below_count,
       count(*) FILTER (price > hi) AS above_count,
       count(*) FILTER ({OUT_OF_BAND}) AS failed, count(*) FILTER (NOT {OUT_OF_BAND}) AS passed
FROM trades LEFT JOIN price_bands bands ON trades.symbol = bands.symbol GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per symbol and day, bucketed by arrival delay.

    The distribution helps size the grace period and shows the lookback needed by refreshes.
    """
    return tick_checks.arrival_delays(inputs.load_trades(spark, data_dir))


ARRIVAL_DELAYS_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, day, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 60000) AS within_minute,
       count(*) FILTER (delay BETWEEN 60001 AND 3600000) AS within_hour,
       count(*) FILTER (delay BETWEEN 3600001 AND 86400000) AS within_day,
       count(*) FILTER (delay > 86400000) AS beyond_day, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_us(ingest_time) // 1000 - trade_time AS delay FROM trades) GROUP BY ALL"""


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed trades and incomplete candles per day for each candidate grace period.

    Quantifies the completeness versus latency tradeoff of finalizing candles, to guide the choice.
    """
    return tick_checks.grace_tradeoff(inputs.load_trades(spark, data_dir))


MISSED_PER_GRACE_SQL = f"""
WITH {TRADES_CTE}, judged AS (
    SELECT *, epoch_us(ingest_time) >= epoch_us(minute + to_minutes(1 + grace_minutes)) AS missed
    FROM (SELECT *, unnest([0, 1, 2, 5, 15, 60, 1440]) AS grace_minutes FROM trades))
SELECT day, grace_minutes, count(*) AS trade_count, count(*) FILTER (missed) AS missed_trades,
       count(DISTINCT (symbol, minute)) AS candle_count,
       count(DISTINCT (symbol, minute)) FILTER (missed) AS incomplete_candles
FROM judged GROUP BY ALL"""


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing trade id ranges for each symbol, so they can be refetched.

    One row per gap between two observed ids, regardless of size. Ticks are included even if their
    other fields are invalid.
    """
    return tick_checks.missing_ids(REPLAY_TICKS.read(spark, data_dir))


MISSING_IDS_SQL = """
WITH neighbours AS (
    SELECT symbol, trade_id::HUGEINT AS higher,
           lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS lower
    FROM replay_ticks WHERE symbol IS NOT NULL AND trade_id IS NOT NULL)
SELECT symbol, lower + 1 AS first_missing, (higher - 1)::BIGINT AS last_missing,
       try_cast(higher - lower - 1 AS BIGINT) AS missing_count
FROM neighbours WHERE higher - lower > 1"""


def price_spike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced above twice or below half the median of the previous 25 closes.

    These bad prints pass every static rule. Trades with fewer than 25 preceding candles are
    skipped.
    """
    return tick_checks.price_spikes(
        inputs.load_trades(spark, data_dir), inputs.load_candles(spark, data_dir)
    )


PRICE_SPIKES_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}, usual AS (
    SELECT symbol, minute, median(close) OVER recent AS reference_price
    FROM candles WINDOW recent AS ({SYMBOL_MINUTE_WINDOW} ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 25)
SELECT symbol, trade_id, trade_ts, price, reference_price
FROM trades JOIN usual USING (symbol, minute)
WHERE price > 2 * reference_price OR price < reference_price / 2"""
