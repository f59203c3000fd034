"""Trade-level order flow reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import flow
from tickloom.queries import inputs
from tickloom.queries.sql import (
    TRADE_ORDER_BY,
    OHLC_AGGS,
    TRADES_CTE,
    TRADES_IN_BAND_CTE,
    to_fixed_point,
)


def daily_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily time- and volume-weighted average prices (TWAP and VWAP).

    TWAP weights each price by the time until the next trade, capped at midnight. The two averages
    diverge when volume is concentrated in time.
    """
    return flow.time_weighted_prices(inputs.load_trades(spark, data_dir))


TIME_WEIGHTED_PRICES_SQL = f"""
WITH {TRADES_CTE}, held AS (
    SELECT *, coalesce(lead(trade_time) OVER (PARTITION BY symbol, day {TRADE_ORDER_BY}),
                       epoch_ms(day + 1)) - trade_time AS millis
    FROM trades)
SELECT symbol, day, sum(price * millis) / sum(millis) AS twap,
       sum(notional) / sum(quantity) AS vwap, sum(millis)::BIGINT AS covered_ms
FROM held GROUP BY ALL"""


def notional_bars(
    spark: SparkSession, data_dir: str, bar_size: int = 50_000
) -> DataFrame:
    """Aggregate trades into OHLC bars of fixed notional value rather than fixed duration.

    Sampling frequency scales with trading activity. Trades are not split across bars, so a large
    trade may leave gaps in the bar numbers.
    """
    return flow.value_bars(inputs.load_trades(spark, data_dir), bar_size)


VALUE_BARS_SQL = f"""
WITH {TRADES_CTE}, placed AS (
    SELECT *, sum({to_fixed_point("price")} * {to_fixed_point("quantity")}) OVER (
                  PARTITION BY symbol {TRADE_ORDER_BY}, quantity
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM trades)
SELECT symbol, (coalesce(earlier, 0) // 10000000000000000 // 50000)::BIGINT AS bar_no,
       min(trade_ts) AS first_ts, max(trade_ts) AS last_ts, {OHLC_AGGS},
       sum(notional) AS notional, count(*) AS trade_count
FROM placed GROUP BY ALL"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's daily volume by price level.

    Returns one row per symbol, day and price truncated to three significant digits, with its share
    of the day's volume.
    """
    return flow.volume_by_price(inputs.load_trades(spark, data_dir))


VOLUME_BY_PRICE_SQL = f"""
WITH {TRADES_CTE}, levels AS (
    SELECT symbol, day,
           (digits[:3] || 'e' || (greatest(length(digits), 3) - 11))::DOUBLE AS price_level,
           sum(quantity) AS volume, count(*) AS trade_count
    FROM (SELECT *, {to_fixed_point("price")}::VARCHAR AS digits FROM trades) GROUP BY ALL)
SELECT *, volume / sum(volume) OVER whole AS volume_share,
       sum(volume) OVER (whole ORDER BY price_level) / sum(volume) OVER whole AS cumulative_share
FROM levels WINDOW whole AS (PARTITION BY symbol, day)"""


def taker_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly taker buy and sell volume, with the cumulative buy share.

    A trade is a taker sell if the buyer was the maker. A persistent imbalance indicates buying or
    selling pressure.
    """
    return flow.taker_flow(inputs.load_trades(spark, data_dir))


TAKER_FLOW_SQL = f"""
WITH {TRADES_CTE}, hours AS (
    SELECT symbol, date_trunc('hour', trade_ts) AS hour_start,
           coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
           coalesce(sum(quantity) FILTER (is_buyer_maker), 0) AS sell_volume,
           coalesce(sum(quantity) FILTER (is_buyer_maker IS NULL), 0) AS unknown_volume
    FROM trades GROUP BY ALL)
SELECT *, buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share,
       sum(buy_volume) OVER so_far / nullif(sum(buy_volume + sell_volume) OVER so_far, 0)
           AS running_buy_share
FROM hours WINDOW so_far AS (PARTITION BY symbol ORDER BY hour_start)"""


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades by notional value for each symbol and day.

    `day_share` is each trade's share of the symbol's daily notional.
    """
    return flow.largest_by_value(inputs.load_trades(spark, data_dir))


LARGEST_TRADES_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, day,
       (row_number() OVER (
           whole ORDER BY notional DESC, trade_time, trade_id NULLS FIRST, price, quantity
       ))::INT AS place,
       trade_id, trade_ts, price, quantity, notional,
       notional / sum(notional) OVER whole AS day_share
FROM trades WINDOW whole AS (PARTITION BY symbol, day) QUALIFY place <= 10"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute markouts: the post-trade price move in the taker's favour.

    Returns one row per symbol, day and side, in basis points. High markouts indicate that takers
    are better informed than makers. Trades outside the price bands are excluded.
    """
    return flow.markouts(inputs.load_trades_in_band(spark, data_dir))


MARKOUTS_SQL = f"""
WITH {TRADES_IN_BAND_CTE}, marks AS (
    SELECT symbol, trade_time, last(price {TRADE_ORDER_BY}) AS later FROM trades GROUP BY ALL
), moves AS (
    SELECT trades.symbol, day, if(is_buyer_maker, 'sell', 'buy') AS side,
           if(is_buyer_maker, -1, 1) * 10000 * (later - price) / price AS bps
    FROM trades ASOF JOIN marks
      ON trades.symbol = marks.symbol AND trades.trade_time + 60000 >= marks.trade_time
    WHERE is_buyer_maker IS NOT NULL)
SELECT symbol, day, side, count(*) AS trade_count, avg(bps) AS mean_markout_bps,
       count(*) FILTER (bps > 0) AS favourable_count
FROM moves GROUP BY ALL"""
