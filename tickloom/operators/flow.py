"""Analytics that require trade-level data rather than candles."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from tickloom.functions.amounts import (
    PRODUCT_DIGITS,
    exact_product,
    truncate_significant_digits,
    integer_divide,
)
from tickloom.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    millis_into_period,
    to_utc_date,
)
from tickloom.operators.ordering import (
    with_running_aggregates,
    with_slices,
    with_tiebreak,
)
from tickloom.operators.series import SYMBOL_DAY, cumulative_window

# Length of a markout time block, in horizons. One horizon per block overlaps and is read twice.
_HORIZONS_PER_BLOCK = 10


def time_weighted_prices(trades: DataFrame) -> DataFrame:
    """Compute the TWAP and VWAP per symbol and UTC day.

    A price applies until the next trade or midnight. Trades are aggregated per millisecond and
    sorted within each hour; an hour's last price is then carried forward to the next traded hour.
    """
    totals = [F.sum("quantity").alias("quantity"), F.sum("notional").alias("notional")]
    millisecond_totals = (
        trades.groupBy("trade_ts", "symbol")
        .agg(F.max(struct("trade_id", "price"))["price"].alias("price"), *totals)
        .withColumns(
            {
                "hour": floor_time("trade_ts", HOUR),
                "clock": millis_into_period("trade_ts", DAY),
            }
        )
    )
    next_trade_ms = lead("clock").over(
        Window.partitionBy("hour", "symbol").orderBy("clock")
    )
    hourly_totals = (
        millisecond_totals.withColumn("held", next_trade_ms - col("clock"))
        .groupBy("symbol", "hour")
        .agg(
            zeroifnull(F.sum(expr("price * held"))).alias("area"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            max_by("price", "clock").alias("last_price"),
            *totals,
        )
        .withColumn("day", to_utc_date("hour"))
    )
    next_open_ms = lead("first_clock", 1, DAY).over(
        Window.partitionBy(*SYMBOL_DAY).orderBy("hour")
    )
    covered_ms = DAY - F.min("first_clock")
    return (
        hourly_totals.withColumn("held", next_open_ms - col("last_clock"))
        .groupBy(*SYMBOL_DAY)
        .agg(
            (F.sum(expr("area + last_price * held")) / covered_ms).alias("twap"),
            (F.sum("notional") / F.sum("quantity")).alias("vwap"),
            covered_ms.alias("covered_ms"),
        )
    )


def value_bars(trades: DataFrame, bar_size: int = 50_000) -> DataFrame:
    """Aggregate trades into bars of `bar_size` notional, never splitting a trade between bars.

    Cumulative notional is summed as decimals over range slices. This spreads a skewed symbol, or
    even one heavily duplicated trade, across many tasks and shuffles the trades only once.
    Trades whose bar number would overflow a bigint share a final bar with a null `bar_no`.
    """
    order_by = ["trade_ts", "trade_id", "price", "quantity", "tiebreak"]
    notional_parts = exact_product(col("price"), col("quantity"))
    num_slices = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trades = with_slices(
        with_tiebreak(trades).select("symbol", *order_by),
        ["symbol", *order_by],
        num_slices,
    )
    sum_cols = {**notional_parts, "place": lit(1)}
    prefix_sums = with_running_aggregates(
        trades,
        sum_cols,
        ["symbol"],
        "slice",
        order_by,
        block_count=num_slices,
        before=True,
    )
    prior_notional = zeroifnull(col("whole") + floor("fraction"))
    overflow_limit = lit(Decimal(min(bar_size << 63, 10**PRODUCT_DIGITS)))
    return (
        prefix_sums.fillna(0, "place")
        .groupBy(
            "symbol",
            when(
                prior_notional < overflow_limit,
                integer_divide(prior_notional, bar_size),
            ).alias("bar_no"),
        )
        .agg(
            F.min("trade_ts").alias("first_ts"),
            F.max("trade_ts").alias("last_ts"),
            min_by("price", "place").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", "place").alias("close"),
            F.sum(expr("price * quantity")).alias("notional"),
            count("*").alias("trade_count"),
        )
    )


def volume_by_price(trades: DataFrame, digits: int = 3) -> DataFrame:
    """Compute each symbol-day's volume profile, truncating prices to `digits` significant digits."""
    # Truncating a price is expensive, so pre-aggregate to do it once per distinct price and day.
    price_levels = (
        trades.groupBy("symbol", to_utc_date("trade_ts").alias("day"), "price")
        .agg(F.sum("quantity").alias("volume"), count("*").alias("trade_count"))
        .groupBy(
            *SYMBOL_DAY,
            truncate_significant_digits(col("price"), digits).alias("price_level"),
        )
        .agg(F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count"))
    )
    price_window = Window.partitionBy(*SYMBOL_DAY).orderBy("price_level")
    full_day_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_volume = F.sum("volume").over(full_day_window)
    return price_levels.select(
        "*",
        (col("volume") / day_volume).alias("volume_share"),
        (F.sum("volume").over(cumulative_window(price_window)) / day_volume).alias(
            "cumulative_share"
        ),
    )


def taker_flow(trades: DataFrame) -> DataFrame:
    """Compute hourly volume by taker side, with the hourly and cumulative buy share.

    The cumulative window reads 24 rows per symbol and calendar day, regardless of trade count.
    """
    is_buyer_maker = col("is_buyer_maker")
    quantity = col("quantity")
    side_filters = {
        "buy": ~is_buyer_maker,
        "sell": is_buyer_maker,
        "unknown": is_buyer_maker.isNull(),
    }
    volume_aggs = [
        F.sum(when(condition, quantity).otherwise(0.0)).alias(f"{side}_volume")
        for side, condition in side_filters.items()
    ]
    hourly_volumes = trades.groupBy(
        "symbol", floor_time("trade_ts", HOUR).alias("hour_start")
    ).agg(*volume_aggs)
    running_window = cumulative_window(
        Window.partitionBy("symbol").orderBy("hour_start")
    )
    known_volume = expr("buy_volume + sell_volume")
    running_share = try_divide(
        F.sum("buy_volume").over(running_window),
        F.sum(known_volume).over(running_window),
    )
    return hourly_volumes.withColumns(
        {
            "buy_share": try_divide("buy_volume", known_volume),
            "running_buy_share": running_share,
        }
    )


def largest_by_value(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each symbol-day's `top_n` trades by notional, with their share of the daily total.

    Spark applies the rank limit before the shuffle, so each task emits `top_n` rows per group.
    """
    trades = trades.withColumn("day", to_utc_date("trade_ts"))
    daily_totals = trades.groupBy(*SYMBOL_DAY).agg(
        F.sum("notional").alias("day_notional")
    )
    rank_window = Window.partitionBy(*SYMBOL_DAY).orderBy(
        desc("notional"), "trade_ts", "trade_id", "price", "quantity"
    )
    trade_cols = ["trade_id", "trade_ts", "price", "quantity", "notional"]
    return (
        trades.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(daily_totals, SYMBOL_DAY)
        .withColumn("day_share", try_divide("notional", "day_notional"))
        .select(*SYMBOL_DAY, "place", *trade_cols, "day_share")
    )


def markouts(trades: DataFrame, horizon_seconds: int = 60) -> DataFrame:
    """Measure the price move in the taker's favour over the horizon after each trade.

    Trades are pre-aggregated by symbol, time, price and side. The as-of lookup then runs as a
    window partitioned by short time blocks, each including a copy of the next block's start.
    """
    horizon_ms = horizon_seconds * SECOND
    block_ms = horizon_ms * _HORIZONS_PER_BLOCK
    epoch_ms = col("millis")
    is_buyer_maker = col("is_buyer_maker")
    grouped_trades = trades.groupBy(
        "symbol", unix_millis("trade_ts").alias("millis"), "price", "is_buyer_maker"
    ).agg(count("*").alias("trades"), F.max("trade_id").alias("last_id"))

    trade_block = integer_divide(epoch_ms, block_ms)
    blocks = sequence(integer_divide(epoch_ms - horizon_ms, block_ms), trade_block)
    horizon_window = (
        Window.partitionBy("block", "symbol")
        .orderBy("millis")
        .rangeBetween(Window.unboundedPreceding, horizon_ms)
    )
    marked_trades = (
        grouped_trades.withColumn("block", explode(blocks))
        .withColumn(
            "mark", F.max(struct("millis", "last_id", "price")).over(horizon_window)
        )
        .filter((col("block") == trade_block) & is_buyer_maker.isNotNull())
    )
    markout_bps = when(is_buyer_maker, -10_000).otherwise(10_000) * expr(
        "(mark.price - price) / price"
    )
    return marked_trades.groupBy(
        "symbol",
        to_utc_date(timestamp_millis(epoch_ms)).alias("day"),
        when(is_buyer_maker, "sell").otherwise("buy").alias("side"),
    ).agg(
        F.sum("trades").alias("trade_count"),
        (F.sum(markout_bps * col("trades")) / F.sum("trades")).alias(
            "mean_markout_bps"
        ),
        F.sum(when(markout_bps > 0, col("trades")).otherwise(0)).alias(
            "favourable_count"
        ),
    )
