"""Technical indicators over each symbol's candles. Periods count candles and ignore time gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    stddev_samp,
    when,
)

from tickloom.operators.averages import SLOW_SPAN
from tickloom.operators.candles import closes
from tickloom.operators.decay import Decay, with_decayed_states
from tickloom.operators.series import (
    own_rows,
    position,
    previous_value,
    trailing_window,
    with_lookback_rows,
)


def bollinger(
    candles: DataFrame, span: int = SLOW_SPAN, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands and flag closes that break out of them."""
    close = col("close")
    middle = col("middle")
    width = col("width")
    upper = middle + width
    lower = middle - width
    tolerance = 1e-9 * close
    window_cols = {
        "position": position(),
        "middle": avg(close).over(trailing_window(span)),
        "width": num_stddevs * stddev_samp(close).over(trailing_window(span)),
    }
    rolling_stats = own_rows(
        with_lookback_rows(closes(candles), span - 1).withColumns(window_cols)
    )
    return rolling_stats.filter(col("position") >= span).select(
        "symbol",
        "minute",
        close,
        middle,
        upper.alias("upper_band"),
        lower.alias("lower_band"),
        when(close - upper > tolerance, "above")
        .when(lower - close > tolerance, "below")
        .otherwise("none")
        .alias("breakout"),
    )


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    An EMA of an EMA is a fixed linear combination of the two individual EMAs:
    EMA_s(EMA_n(x)) = EMA_s(x) + (n - 1) / (n - s) * (EMA_n(x) - EMA_s(x)).
    The signal line therefore needs no second pass over the history.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("the three spans must differ")
    close = col("close")
    factors = {f"ema_{span}": (span - 1) / (span + 1) for span in (fast, slow, signal)}
    ema_states = {
        name: Decay(factor, (1 - factor) * close, initial=close)
        for name, factor in factors.items()
    }

    def ema(span: int) -> Column:
        return col(f"ema_{span}")

    def signal_term(span: int) -> Column:
        return (span - 1) / (span - signal) * (ema(span) - ema(signal))

    return with_decayed_states(closes(candles), ema_states).select(
        "symbol",
        "minute",
        close,
        ema(fast),
        ema(slow),
        (ema(fast) - ema(slow)).alias("macd"),
        (signal_term(fast) - signal_term(slow)).alias("macd_signal"),
    )


def rsi_and_atr(candles: DataFrame, span: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range from candle `span + 1` on."""
    close = col("close")
    prev_close = col("prior")
    row_number = col("position")
    price_moves = {
        "gain": greatest(close - prev_close, lit(0.0)),
        "loss": greatest(prev_close - close, lit(0.0)),
        "atr": greatest("high", prev_close) - least("low", prev_close),
    }
    factor = (span - 1) / span
    # Scale up the first `span` moves to offset their decay, seeding the state with a simple mean.
    weight = F.pow(factor, least(row_number - (span + 1), lit(0))) / span
    series = (
        with_lookback_rows(
            candles.select("symbol", "day", "minute", "high", "low", "close"), span
        )
        .withColumns({"position": position(), "prior": previous_value("close")})
        .transform(own_rows)
        .filter(row_number > 1)
    )
    states = {name: Decay(factor, move * weight) for name, move in price_moves.items()}
    avg_gain = col("gain")
    avg_abs_change = expr("gain + loss")
    rsi = when(avg_abs_change <= 1e-12 * close, 50.0).otherwise(
        100 * (avg_gain / avg_abs_change)
    )
    return (
        with_decayed_states(series, states)
        .filter(row_number > span)
        .select("symbol", "minute", rsi.alias("rsi"), "atr")
    )
