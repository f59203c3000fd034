"""Technical indicators, risk metrics and backtests computed from candles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators, risk, signals
from tickloom.operators.candles import minute_candles
from tickloom.queries import inputs
from tickloom.queries.sql import (
    SYMBOL_MINUTE_WINDOW,
    CANDLES_CTE,
    RETURNS_CTE,
    SIGNALS_CTE,
    TRADES_CTE,
    TRADES_IN_BAND_CTE,
)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 25-candle Bollinger Bands and flag breakouts.

    Returns one row per candle, starting at each symbol's 25th. The bands are two sample standard
    deviations from the moving average.
    """
    return indicators.bollinger(inputs.load_candles(spark, data_dir))


BOLLINGER_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}, banded AS (
    SELECT symbol, minute, close, avg(close) OVER recent AS middle,
           middle + 2 * stddev_samp(close) OVER recent AS upper_band,
           middle - 2 * stddev_samp(close) OVER recent AS lower_band
    FROM candles WINDOW recent AS ({SYMBOL_MINUTE_WINDOW} ROWS 24 PRECEDING)
    QUALIFY count(*) OVER recent = 25)
SELECT *, CASE WHEN close - upper_band > 1e-9 * close THEN 'above'
               WHEN lower_band - close > 1e-9 * close THEN 'below' ELSE 'none' END AS breakout
FROM banded"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) and MACD over the full history.

    Returns one row per candle, using spans of 12, 26 and 9 candles. The EMAs are seeded with each
    symbol's first close and neither reset nor decay across gaps.
    """
    return indicators.macd(inputs.load_candles(spark, data_dir))


def rsi_and_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI) and average true range (ATR).

    Returns one row per candle, starting at each symbol's 15th. RSI measures momentum and ATR
    measures the typical size of a price move.
    """
    return indicators.rsi_and_atr(inputs.load_candles(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from minute returns, comparable across price levels.

    Only returns between consecutive minutes are used; those above 10% are excluded as bad prints.
    """
    return risk.realized_volatility(inputs.load_returns(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {TRADES_CTE}, {CANDLES_CTE}, {RETURNS_CTE}
SELECT symbol, minute::DATE AS day, count(*) AS return_count,
       sqrt(sum(log_return ** 2)) AS realized_volatility,
       sqrt(sum(least(log_return, 0) ** 2)) AS downside_volatility
FROM returns GROUP BY ALL"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, excluding trades outside its price band.

    Returns one row per symbol, with the largest peak-to-trough loss and the peak, trough and
    recovery timestamps.
    """
    return risk.max_drawdowns(
        minute_candles(inputs.load_trades_in_band(spark, data_dir))
    )


DRAWDOWNS_SQL = f"""
WITH {TRADES_IN_BAND_CTE}, {CANDLES_CTE}, falls AS (
    SELECT symbol, minute, max(close) OVER ({SYMBOL_MINUTE_WINDOW}) AS peak, 1 - close / peak AS drawdown
    FROM candles
), deepest AS (
    SELECT *, max(drawdown) OVER (PARTITION BY symbol) AS max_drawdown
    FROM falls QUALIFY drawdown >= max_drawdown - 1e-12
), troughs AS (
    SELECT symbol, max_drawdown, arg_min(peak, minute) FILTER (max_drawdown > 0) AS peak_close,
           min(minute) FILTER (max_drawdown > 0) AS trough_minute
    FROM deepest GROUP BY ALL)
SELECT symbol, max_drawdown, min(minute) FILTER (close = peak_close) AS peak_minute, peak_close,
       trough_minute,
       min(minute) FILTER (minute > trough_minute AND close >= peak_close) AS recovery_minute
FROM troughs JOIN candles USING (symbol) GROUP BY ALL"""


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-only strategy on the crossover signals.

    Returns one row per position, priced at the signal candles' closes without fees. Open positions
    have a null exit. Trades outside the price bands are excluded.
    """
    candles = minute_candles(inputs.load_trades_in_band(spark, data_dir))
    return signals.round_trips(signals.crossovers(candles))


POSITIONS_SQL = f"""
WITH {TRADES_IN_BAND_CTE}, {CANDLES_CTE}, {SIGNALS_CTE}, turns AS (
    SELECT * FROM signals QUALIFY signal != lag(signal, 1, 'SELL') OVER ({SYMBOL_MINUTE_WINDOW}))
SELECT symbol, minute AS entry_minute, close AS entry_price,
       lead(minute) OVER ({SYMBOL_MINUTE_WINDOW}) AS exit_minute, lead(close) OVER ({SYMBOL_MINUTE_WINDOW}) AS exit_price,
       100 * (exit_price - entry_price) / entry_price AS return_pct
FROM turns QUALIFY signal = 'BUY'"""


def crossover_span_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine pairs of moving-average spans on every symbol.

    `growth` is the compounded growth factor, before fees, of being long while the fast average is
    above the slow one. Use it to evaluate the default spans of 7 and 25.
    """
    return signals.backtest_span_grid(
        minute_candles(inputs.load_trades_in_band(spark, data_dir))
    )


SPAN_SWEEP_SQL = f"""
WITH {TRADES_IN_BAND_CTE}, {CANDLES_CTE}, trials AS (
    SELECT *, unnest([25, 50, 100]) AS slow_span
    FROM (SELECT symbol, minute, close, unnest([3, 7, 12]) AS fast_span FROM candles)
), judged AS (
    SELECT *, lead(close) OVER trial / close AS step,
           row_number() OVER trial >= slow_span
           AND avg(close) OVER (trial ROWS fast_span - 1 PRECEDING)
               - avg(close) OVER (trial ROWS slow_span - 1 PRECEDING) > 1e-10 * close AS is_long
    FROM trials WINDOW trial AS (PARTITION BY symbol, fast_span, slow_span ORDER BY minute)
), entered AS (
    SELECT *, is_long AND NOT lag(is_long, 1, false) OVER trial AS enters
    FROM judged WINDOW trial AS (PARTITION BY symbol, fast_span, slow_span ORDER BY minute))
SELECT symbol, fast_span, slow_span, count(*) FILTER (is_long) AS long_candles,
       count(*) FILTER (enters) AS entries, coalesce(product(step) FILTER (is_long), 1) AS growth
FROM entered GROUP BY ALL"""
