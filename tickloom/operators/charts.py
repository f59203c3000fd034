"""Candle series reshaped for charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tickloom.execution import materialize
from tickloom.functions import ColumnOrName
from tickloom.functions.amounts import integer_divide
from tickloom.functions.clock import (
    DAY,
    MINUTE,
    MINUTES_PER_DAY,
    floor_time,
    millis_into_period,
    periods_since_epoch,
    add_millis,
)
from tickloom.operators.candles import MEASURES, PRICES, rollup_aggregates
from tickloom.operators.series import (
    SYMBOL_DAY,
    intraday_window,
    minutes_since_previous,
    own_rows,
    previous_value,
    cumulative_window,
    with_lookback_minutes,
)


def resample_candles(
    candles: DataFrame, intervals: Sequence[int] = (5, 15, 60, 240)
) -> DataFrame:
    """Roll one-minute candles up to epoch-aligned buckets of each interval, in minutes."""
    group_keys = ["symbol", "interval_minutes", "bucket_start"]
    # If no bucket crosses midnight, each candle is shuffled once instead of once per interval.
    day_key = (
        ["day"]
        if all(MINUTES_PER_DAY % interval == 0 for interval in intervals)
        else []
    )
    candles = candles.repartition(*SYMBOL_DAY) if day_key else candles
    interval_ms = col("interval_minutes").cast("long") * MINUTE
    return (
        candles.withColumn("interval_minutes", explode(lit(list(intervals))))
        .withColumn("bucket_start", floor_time("minute", interval_ms))
        .groupBy(*group_keys, *day_key)
        .agg(*rollup_aggregates(), count("*").alias("traded_minutes"))
        .select(*group_keys, *MEASURES, "traded_minutes")
    )


def fill_gaps(candles: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Forward-fill the last close as flat candles between rows at most `max_gap_minutes` apart."""
    gap, minutes_back = col("pause"), col("back")
    fill_count = when(gap <= max_gap_minutes, gap - 1).otherwise(0)
    is_filled = minutes_back > 0
    return (
        with_lookback_minutes(candles, max_gap_minutes)
        .withColumns(
            {"pause": minutes_since_previous(), "carried": previous_value("close")}
        )
        .transform(own_rows)
        .withColumn("back", explode(sequence(lit(0), fill_count)))
        .select(
            "symbol",
            add_millis("minute", minutes_back * -MINUTE).alias("minute"),
            *(
                when(is_filled, col("carried")).otherwise(col(p)).alias(p)
                for p in PRICES
            ),
            when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("is_filled"),
        )
    )


def downsample(candles: DataFrame, width: int = 500) -> DataFrame:
    """Keep the first, last, lowest and highest close in each of a chart's `width` pixel columns.

    A line through these points covers the same pixels as the full series (M4 aggregation).
    """
    series = materialize(candles.select("symbol", "minute", "close"))
    epoch_minute = periods_since_epoch("minute", MINUTE)
    point = struct("minute", "close")
    extents = series.groupBy("symbol").agg(
        F.min(epoch_minute).alias("origin"),
        (F.max(epoch_minute) - F.min(epoch_minute) + 1).alias("length"),
    )
    pixel = integer_divide(width * (epoch_minute - col("origin")), col("length")).cast(
        "int"
    )
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct("close", "minute")),
        min_by(point, struct(-col("close"), "minute")),
    )
    return (
        series.join(extents, "symbol")
        .groupBy(pixel.alias("pixel"), "symbol")
        .agg(array_distinct(m4_points).alias("points"))
        .select("symbol", "pixel", inline("points"))
        .select("symbol", "minute", "pixel", "close")
    )


def day_to_date_stats(candles: DataFrame) -> DataFrame:
    """Compute the running volume, VWAP, high and low from UTC midnight through each candle."""
    running_window = cumulative_window(intraday_window())
    running_volume = F.sum("volume").over(running_window)
    return candles.select(
        "symbol",
        "minute",
        "close",
        running_volume.alias("running_volume"),
        (F.sum("notional").over(running_window) / running_volume).alias("running_vwap"),
        F.max("high").over(running_window).alias("running_high"),
        F.min("low").over(running_window).alias("running_low"),
    )


def trailing_24_hours(candles: DataFrame) -> DataFrame:
    """Compute open, high, low, volume and change over the 1,440 minutes ending with each candle.

    The window is split into today up to this time of day and yesterday after it. Both halves are
    running aggregates, so each candle takes two updates instead of 1,440 with a sliding frame.
    """
    is_lookback = col("borrowed")
    open_24h = coalesce("yesterday_open", "today_open")
    return (
        with_lookback_minutes(candles, MINUTES_PER_DAY)
        .withColumn("clock", millis_into_period("minute", DAY))
        .withColumns(
            _running_half("today", ~is_lookback, ["clock", is_lookback.desc()])
        )
        .withColumns(
            _running_half("yesterday", is_lookback, [desc("clock"), is_lookback])
        )
        .transform(own_rows)
        .select(
            "symbol",
            "minute",
            open_24h.alias("open_24h"),
            greatest("yesterday_high", "today_high").alias("high_24h"),
            least("yesterday_low", "today_low").alias("low_24h"),
            "close",
            expr("yesterday_volume + today_volume").alias("volume_24h"),
            expr("yesterday_trades + today_trades").alias("trade_count_24h"),
            (100 * (col("close") - open_24h) / open_24h).alias("change_pct"),
        )
    )


def _running_half(
    prefix: str, condition: Column, order_by: list[ColumnOrName]
) -> dict[str, Column]:
    window = cumulative_window(Window.partitionBy(*SYMBOL_DAY).orderBy(*order_by))

    def mask_column(name: str) -> Column:
        return when(condition, col(name))

    aggregates = {
        "open": min_by("open", mask_column("minute")),
        "high": F.max(mask_column("high")),
        "low": F.min(mask_column("low")),
        "volume": F.sum(mask_column("volume").otherwise(0.0)),
        "trades": F.sum(mask_column("trade_count").otherwise(0)),
    }
    return {
        f"{prefix}_{name}": aggregate.over(window)
        for name, aggregate in aggregates.items()
    }
