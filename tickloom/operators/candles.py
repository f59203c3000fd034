"""Aggregation of ticks into one-minute candles, at most 1,440 rows per symbol and day.

Trades are ordered by time, then id (nulls first), then price, so open and close do not depend
on read order. A partial candle (`parts`) aggregates a subset of a candle's trades. It retains
its `first` and `last` trade as structs, so it can be merged with other partial candles.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    log10,
    max_by,
    min_by,
    rint,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_sum,
    when,
    zeroifnull,
)

from tickloom.functions.amounts import exact_sum
from tickloom.functions.clock import MINUTE, floor_time, millis_into_period, to_utc_date

PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume", "notional", "trade_count")

# With 16 bits for the millisecond of the minute, these fill the 63 bits of a positive bigint.
_ID_BITS = 21
_PRICE_BITS = 26


def minute_candles(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one candle per symbol and minute, omitting minutes without trades.

    `exact_volume` is the volume as a decimal, for totals that are later rounded.
    """
    return as_candles(partial_candles(trades))


def partial_candles(trades: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate trades into one partial candle per symbol, minute and `extra_keys`; add `day`."""
    trades = trades.filter("trade_ts IS NOT NULL")
    trades = trades.withColumn("minute", floor_time("trade_ts", MINUTE))
    # Struct aggregates use sort-based aggregation, which is fastest with time as the leading key.
    group_keys = ["minute", "symbol", *extra_keys]
    parts = (
        _hash_aggregate_trades(trades, group_keys)
        .groupBy(*group_keys)
        .agg(*merge_aggregates())
    )
    return parts.withColumn("day", to_utc_date("minute"))


def merged_parts(parts: DataFrame) -> DataFrame:
    """Merge partial candles from any number of batches into one row per symbol and minute."""
    return parts.groupBy("minute", "symbol", "day").agg(*merge_aggregates())


def as_candles(parts: DataFrame) -> DataFrame:
    """Convert partial candles to final candles. Each must cover all trades in its minute."""
    return with_open_and_close(parts).select(
        "symbol", "minute", *MEASURES, "exact_volume", "day"
    )


def closes(candles: DataFrame) -> DataFrame:
    """Select the closing price series."""
    return candles.select("symbol", "day", "minute", "close")


def with_open_and_close(parts: DataFrame) -> DataFrame:
    """Add `open` and `close` from each partial candle's first and last trade."""
    return parts.withColumns({"open": col("first.price"), "close": col("last.price")})


def weighted_price() -> Column:
    """Return a candle's `vwap`, clamped to its low and high to guard against rounding errors."""
    return least(greatest(F.expr("notional / volume"), "low"), "high").alias("vwap")


def trade_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce a group of trades to one partial candle."""
    trade = struct("trade_ts", "trade_id", "price")
    return [F.min(trade).alias("first"), F.max(trade).alias("last"), *_trade_totals()]


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a group of partial candles."""
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *_combined_totals(),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll a symbol's candles up to a longer interval."""
    return [
        min_by("open", "minute").alias("open"),
        max_by("close", "minute").alias("close"),
        *_combined_totals(),
    ]


def _hash_aggregate_trades(trades: DataFrame, group_keys: list[str]) -> DataFrame:
    """Pre-aggregate each minute's trades into a few partial candles without sorting.

    The sort key is packed into one bigint, which enables hash aggregation and is more than twice
    as fast on high-volume symbols. To keep the ordering exact, values that do not fit are added
    to the grouping key: the id's high bits, the price's scale, and any price over seven digits.
    """
    rank_columns, overflow_keys, first_last_aggs = _packed_order()
    for name, expr in rank_columns.items():
        trades = trades.withColumn(name, expr)
    return trades.groupBy(*group_keys, *overflow_keys).agg(
        *first_last_aggs, *_trade_totals()
    )


@cache
def _packed_order() -> tuple[Mapping[str, Column], Sequence[Column], Sequence[Column]]:
    """Build the columns that derive `rank`, the overflow keys and the first/last aggregates.

    Cached because every batch needs them and building them takes hundreds of JVM calls.
    """
    price, scale = col("price"), col("scale")
    scaled = rint(price * scale)
    is_packable = (
        (scaled < 1 << _PRICE_BITS) & (try_divide(scaled, scale) == price) & (price > 0)
    )
    price_digits = when(is_packable, scaled.cast("long"))
    id_low_bits = col("trade_id").bitwiseAND((1 << _ID_BITS) - 1)
    rank = (
        shiftleft(millis_into_period("trade_ts", MINUTE), _ID_BITS + _PRICE_BITS)
        .bitwiseOR(shiftleft(zeroifnull(id_low_bits), _PRICE_BITS))
        .bitwiseOR(zeroifnull("digits"))
    )
    first_last_aggs = [
        struct(
            agg_fn("trade_ts").alias("trade_ts"),
            agg_by_fn("trade_id", "rank").alias("trade_id"),
            agg_by_fn("price", "rank").alias("price"),
        ).alias(name)
        for name, agg_fn, agg_by_fn in (
            ("first", F.min, min_by),
            ("last", F.max, max_by),
        )
    ]
    overflow_keys = [
        shiftright("trade_id", _ID_BITS),
        scale,
        when(isnull("digits"), price),
    ]
    decimals = floor(math.log10(1 << _PRICE_BITS) - log10(price))
    return (
        {"scale": F.pow(10, decimals), "digits": price_digits, "rank": rank},
        overflow_keys,
        first_last_aggs,
    )


@cache
def _trade_totals() -> Sequence[Column]:
    return [
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("quantity").alias("volume"),
        exact_sum("quantity").alias("exact_volume"),
        F.sum("notional").alias("notional"),
        count("*").alias("trade_count"),
    ]


@cache
def _combined_totals() -> Sequence[Column]:
    return [
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        try_sum("exact_volume").alias("exact_volume"),
        F.sum("notional").alias("notional"),
        F.sum("trade_count").alias("trade_count"),
    ]
