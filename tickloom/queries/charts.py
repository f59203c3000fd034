"""Time series and summaries for charts and reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import charts, summaries
from tickloom.queries import inputs
from tickloom.queries.sql import (
    SYMBOL_MINUTE_WINDOW,
    CANDLES_CTE,
    DAILY_SUMMARY_CTE,
    OHLC_AGGS,
    TOTAL_AGGS,
    TRADES_CTE,
)


def candles_multi_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample candles to 5-, 15-, 60- and 240-minute intervals.

    Returns one row per symbol, interval and non-empty epoch-aligned bucket, for chart zoom levels.
    """
    return charts.resample_candles(inputs.load_candles(spark, data_dir))


MULTI_INTERVAL_CANDLES_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, interval_minutes,
       epoch_ms(trade_time - trade_time % (interval_minutes * 60000)) AS bucket_start,
       {OHLC_AGGS}, {TOTAL_AGGS}, count(DISTINCT minute) AS traded_minutes
FROM (SELECT *, unnest([5, 15, 60, 240]) AS interval_minutes FROM trades) GROUP BY ALL"""


def candles_gap_filled(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = 60
) -> DataFrame:
    """Forward-fill short gaps in the candle series with the last close.

    Filled candles are flat, have zero volume and are flagged `is_filled`. Gaps longer than
    `max_gap_minutes` are left unfilled because a flat line would be misleading.
    """
    return charts.fill_gaps(inputs.load_candles(spark, data_dir), max_gap_minutes)


GAP_FILLED_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}, paused AS (
    SELECT *, date_diff('minute', minute, lead(minute) OVER ({SYMBOL_MINUTE_WINDOW})) AS pause FROM candles)
SELECT symbol, minute, open, high, low, close, volume, false AS is_filled FROM candles
UNION ALL
SELECT symbol, minute + to_minutes(unnest(range(1, pause))), close, close, close, close, 0, true
FROM paused WHERE pause <= 60"""


def local_calendar_summary(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Aggregate trades by day, week and month in a reporting time zone.

    Trades are assigned to their local date, so a DST transition day has 23 or 25 hours. Weeks start
    on Monday.
    """
    return summaries.calendar_summary(inputs.load_trades(spark, data_dir), time_zone)


CALENDAR_SUMMARY_SQL = f"""
WITH {TRADES_CTE}, dated AS (
    SELECT *, unnest(['day', 'week', 'month']) AS period_kind,
           timezone('America/New_York', timezone('UTC', trade_ts)) AS wall_time
    FROM trades)
SELECT symbol, period_kind, date_trunc(period_kind, wall_time)::DATE AS period_start, {OHLC_AGGS},
       sum(quantity) AS volume, sum(notional) / sum(quantity) AS vwap, count(*) AS trade_count
FROM dated GROUP BY ALL"""


def chart_downsample(spark: SparkSession, data_dir: str, width: int = 500) -> DataFrame:
    """Downsample each symbol's closes for a chart `width` pixels wide.

    Keeps at most four candles per pixel, including the symbol's highest and lowest close.
    """
    return charts.downsample(inputs.load_candles(spark, data_dir), width)


DOWNSAMPLED_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}, placed AS (
    SELECT symbol, minute,
           (500 * date_diff('minute', min(minute) OVER whole, minute)
            // (date_diff('minute', min(minute) OVER whole, max(minute) OVER whole) + 1))::INT
               AS pixel,
           close
    FROM candles WINDOW whole AS (PARTITION BY symbol))
SELECT * FROM placed
QUALIFY 1 IN (row_number() OVER (PARTITION BY symbol, pixel ORDER BY minute),
              row_number() OVER (PARTITION BY symbol, pixel ORDER BY minute DESC),
              row_number() OVER (PARTITION BY symbol, pixel ORDER BY close, minute),
              row_number() OVER (PARTITION BY symbol, pixel ORDER BY close DESC, minute))"""


def running_day_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running intraday VWAP, high and low.

    Returns one row per candle, resetting at UTC midnight. The VWAP is a benchmark for order fills.
    """
    return charts.day_to_date_stats(inputs.load_candles(spark, data_dir))


RUNNING_DAY_VWAP_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}
SELECT symbol, minute, close, sum(volume) OVER today AS running_volume,
       sum(notional) OVER today / running_volume AS running_vwap,
       max(high) OVER today AS running_high, min(low) OVER today AS running_low
FROM candles WINDOW today AS (PARTITION BY symbol, minute::DATE ORDER BY minute)"""


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour high, low, volume and price change for each candle.

    These are an exchange's ticker statistics as of each traded minute.
    """
    return charts.trailing_24_hours(inputs.load_candles(spark, data_dir))


TRAILING_24_HOURS_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}
SELECT symbol, minute, first_value(open) OVER span AS open_24h, max(high) OVER span AS high_24h,
       min(low) OVER span AS low_24h, close, sum(volume) OVER span AS volume_24h,
       (sum(trade_count) OVER span)::BIGINT AS trade_count_24h,
       100 * (close - open_24h) / open_24h AS change_pct
FROM candles WINDOW span AS ({SYMBOL_MINUTE_WINDOW} RANGE INTERVAL 1439 MINUTES PRECEDING)"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and top five losers.

    Symbols are ranked by rounded daily return, with ties broken by symbol in ascending order.
    """
    return summaries.top_movers(
        summaries.daily_summary(inputs.load_candles(spark, data_dir))
    )


TOP_MOVERS_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}, {DAILY_SUMMARY_CTE}
SELECT day, if(day_return_pct > 0, 'gainer', 'loser') AS direction,
       (row_number() OVER (PARTITION BY day, direction ORDER BY -abs(day_return_pct), symbol))::INT
           AS place,
       symbol, day_return_pct, day_close
FROM days WHERE day_return_pct != 0 QUALIFY place <= 5"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's trading activity and price range by hour of day.

    Returns one row per symbol and UTC hour, aggregated over all days, for timing large orders.
    """
    return summaries.hourly_profile(inputs.load_candles(spark, data_dir))


HOURLY_PROFILE_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}
SELECT symbol, hour(minute)::INT AS hour_of_day, count(DISTINCT minute::DATE) AS active_days,
       sum(trade_count)::BIGINT AS trade_count,
       sum(notional) / sum(sum(notional)) OVER (PARTITION BY symbol) AS notional_share,
       median((high - low) / low) AS median_range
FROM candles GROUP BY symbol, hour_of_day"""
