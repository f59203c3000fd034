"""Trading summaries by day, calendar period and hour of day."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
    from_utc_timestamp,
    isnull,
    lag,
    lead,
    median,
    row_number,
    size,
    sqrt,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.amounts import rounded_return_pct, sample_stddev
from tickloom.functions.clock import (
    HOUR,
    floor_time,
    periods_since_epoch,
    add_millis,
    to_utc_date,
)
from tickloom.operators.candles import (
    PRICES,
    rollup_aggregates,
    partial_candles,
    merge_aggregates,
    weighted_price,
    with_open_and_close,
)
from tickloom.operators.series import SYMBOL_DAY


def daily_summary(candles: DataFrame) -> DataFrame:
    """Compute OHLC prices, volume, VWAP, volatility and return per symbol and UTC day."""
    daily_aggs = candles.groupBy("symbol", "day").agg(
        *rollup_aggregates(),
        sample_stddev("close").alias("minute_close_volatility"),
        count("*").alias("candle_count"),
    )
    return daily_aggs.select(
        "symbol",
        "day",
        *(col(name).alias(f"day_{name}") for name in (*PRICES, "volume")),
        weighted_price(),
        "minute_close_volatility",
        col("trade_count").alias("day_trade_count"),
        rounded_return_pct(col("open"), col("close")).alias("day_return_pct"),
        "candle_count",
        "exact_volume",
    )


def summary_versions(trades: DataFrame) -> DataFrame:
    """Build the daily summary's SCD Type 2 history, one version per ingest hour with new trades.

    A version is valid from `valid_from`, the end of that hour, until `valid_to`, the next
    version's start or null. Trades are pre-aggregated into partial candles per minute and ingest
    hour. When a partial candle updates its minute's close, the old close is subtracted from the
    running sums used for volatility, so no version has to rescan the day's minutes.
    """
    valid_from = add_millis(floor_time("ingest_time", HOUR), HOUR)
    partials = partial_candles(
        trades.withColumn("valid_from", valid_from), "valid_from"
    )
    minute_window = Window.partitionBy(*SYMBOL_DAY, "minute").orderBy("valid_from")
    day_window = Window.partitionBy(*SYMBOL_DAY).orderBy("valid_from")
    # Subtract the first known close to keep the squares small, for numerical stability.
    close_offset = F.max("last").over(minute_window)["price"] - first(
        "last.price"
    ).over(day_window)
    previous_offset = zeroifnull("replaced")
    hourly_deltas = (
        partials.repartition(*SYMBOL_DAY)
        .withColumn("offset", close_offset)
        .withColumn("replaced", lag("offset").over(minute_window))
        .groupBy(*SYMBOL_DAY, "valid_from")
        .agg(
            *merge_aggregates(),
            count_if(isnull("replaced")).alias("minutes"),
            F.sum(col("offset") - previous_offset).alias("total"),
            F.sum(F.pow("offset", 2) - F.pow(previous_offset, 2)).alias("squares"),
        )
    )
    sum_cols = ("volume", "notional", "trade_count", "minutes", "total", "squares")
    min_max_funcs = {"first": F.min, "low": F.min, "last": F.max, "high": F.max}
    agg_funcs = min_max_funcs | dict.fromkeys(sum_cols, F.sum)
    variance = expr(
        "try_divide(greatest(squares - total * total / minutes, 0), minutes - 1)"
    )
    return (
        hourly_deltas.withColumns(
            {
                name: agg_func(name).over(day_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .transform(with_open_and_close)
        .select(
            *SYMBOL_DAY,
            "valid_from",
            lead("valid_from").over(day_window).alias("valid_to"),
            *(col(name).alias(f"day_{name}") for name in (*PRICES, "volume")),
            weighted_price(),
            sqrt(variance).alias("minute_close_volatility"),
            col("trade_count").alias("day_trade_count"),
        )
    )


def summary_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the `summary_versions` rows valid at `as_of`, as dashboards showed them then."""
    is_unexpired = isnull("valid_to") | (col("valid_to") > as_of)
    return versions.filter((col("valid_from") <= as_of) & is_unexpired)


def calendar_summary(trades: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate trades into daily, weekly (starting Monday) and monthly candles in `time_zone`."""
    localized_trades = trades.withColumn(
        "local_day", to_utc_date(from_utc_timestamp("trade_ts", time_zone))
    )
    daily_aggs = (
        partial_candles(localized_trades, "local_day")
        .groupBy("symbol", "local_day")
        .agg(*merge_aggregates())
    )
    period_starts = {
        "day": col("local_day"),
        "week": trunc("local_day", "week"),
        "month": trunc("local_day", "month"),
    }
    group_keys = ["symbol", "period_kind", "period_start"]
    return (
        daily_aggs.withColumns(period_starts)
        .unpivot(daily_aggs.columns, list(period_starts), "period_kind", "period_start")
        .groupBy(*group_keys)
        .agg(*merge_aggregates())
        .transform(with_open_and_close)
        .select(*group_keys, *PRICES, "volume", weighted_price(), "trade_count")
    )


def top_movers(summary: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's `top_n` gainers and losers from the daily summary."""
    return_pct = col("day_return_pct")
    rank_window = Window.partitionBy("day", "direction").orderBy(
        F.abs(return_pct).desc(), "symbol"
    )
    return (
        summary.filter(return_pct != 0)
        .withColumn("direction", when(return_pct > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("day", "direction", "place", "symbol", "day_return_pct", "day_close")
    )


def hourly_profile(candles: DataFrame) -> DataFrame:
    """Compute activity and the exact median minute range per symbol and UTC hour across all days.

    Each median processes at most 60 values per calendar day, regardless of the trade count.
    """
    hour_of_day = (periods_since_epoch("minute", HOUR) % 24).cast("int")
    symbol_notional = F.sum("notional").over(Window.partitionBy("symbol"))
    hourly_aggs = candles.groupBy("symbol", hour_of_day.alias("hour_of_day")).agg(
        size(collect_set("day")).cast("long").alias("active_days"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("notional").alias("notional"),
        median(expr("(high - low) / low")).alias("median_range"),
    )
    return hourly_aggs.select(
        "symbol",
        "hour_of_day",
        "active_days",
        "trade_count",
        try_divide("notional", symbol_notional).alias("notional_share"),
        "median_range",
    )
