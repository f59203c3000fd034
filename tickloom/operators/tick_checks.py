"""Dataset-level checks on ingested ticks: late arrivals, missing ids and price spikes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickloom.execution import broadcast_if_small, materialize
from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    millis_between,
    to_utc_date,
)
from tickloom.operators.candles import PRICES, trade_aggregates, with_open_and_close
from tickloom.operators.ordering import find_gaps
from tickloom.operators.series import (
    SYMBOL_DAY,
    own_rows,
    preceding_window,
    with_lookback_rows,
)

_MASK_BITS = 64


def arrival_delays(trades: DataFrame) -> DataFrame:
    """Count trades by arrival delay bucket per symbol and trade day."""
    delay = col("delay")
    return (
        trades.withColumn("delay", millis_between("trade_ts", "ingest_time"))
        .groupBy("symbol", to_utc_date("trade_ts").alias("day"))
        .agg(
            count_if(delay < 0).alias("early"),
            count_if(delay.between(0, MINUTE)).alias("within_minute"),
            count_if(delay.between(MINUTE + 1, HOUR)).alias("within_hour"),
            count_if(delay.between(HOUR + 1, DAY)).alias("within_day"),
            count_if(delay > DAY).alias("beyond_day"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def grace_tradeoff(
    trades: DataFrame, grace_minutes: Sequence[int] = (0, 1, 2, 5, 15, 60, 1440)
) -> DataFrame:
    """Count missed trades and incomplete candles per trade day for each candidate grace period.

    A trade is missed if it arrives at or after its minute's end plus the grace period; a candle
    is incomplete if it misses any trade. All grace periods are evaluated in a single pass.
    """
    lateness_ms = millis_between("minute", "ingest_time") - MINUTE
    missed_counts = [
        struct(
            lit(grace).alias("grace_minutes"),
            count_if(lateness_ms >= grace * MINUTE).alias("missed"),
        )
        for grace in grace_minutes
    ]
    return (
        trades.withColumn("minute", floor_time("trade_ts", MINUTE))
        .groupBy("symbol", "minute")
        .agg(count("*").alias("trades"), array(*missed_counts).alias("verdicts"))
        .select(to_utc_date("minute").alias("day"), "trades", inline("verdicts"))
        .groupBy("day", "grace_minutes")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum("missed").alias("missed_trades"),
            count("*").alias("candle_count"),
            count_if(col("missed") > 0).alias("incomplete_candles"),
        )
    )


def missing_ids(ticks: DataFrame) -> DataFrame:
    """Find the ranges of missing ids between each symbol's minimum and maximum trade id.

    Ids are packed into 64-bit masks before the shuffle, then decoded into runs of consecutive ids.
    """
    mask = col("mask")
    masks = (
        ticks.filter("symbol IS NOT NULL AND trade_id IS NOT NULL")
        .withColumn("bit", pmod("trade_id", _MASK_BITS).cast("int"))
        .groupBy("symbol", expr("trade_id - bit").alias("base"))
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("mask"))
    )

    def find_run_boundaries(shifted_mask: Column, full_mask_boundary: int) -> Column:
        boundary_mask = mask.bitwiseAND(bitwise_not(shifted_mask))
        bit_positions = sequence(lit(0), lit(_MASK_BITS - 1))
        boundaries = F.filter(
            bit_positions, lambda bit: getbit(boundary_mask, bit) == 1
        )
        return when(mask == -1, lit([full_mask_boundary])).otherwise(boundaries)

    runs = arrays_zip(
        find_run_boundaries(shiftleft(mask, 1), 0).alias("first_bit"),
        find_run_boundaries(shiftrightunsigned(mask, 1), _MASK_BITS - 1).alias(
            "last_bit"
        ),
    )
    id_ranges = masks.select("symbol", "base", inline(runs)).selectExpr(
        "symbol", "base + first_bit AS lo", "base + last_bit AS hi"
    )
    return find_gaps(id_ranges, ["symbol"], wider_than=1, block_bits=16).selectExpr(
        "symbol",
        "gap_from + 1 AS first_missing",
        "gap_until - 1 AS last_missing",
        "try_subtract(gap_until - 1, gap_from) AS missing_count",
    )


def price_spikes(
    trades: DataFrame, candles: DataFrame, span: int = 25, max_ratio: float = 2.0
) -> DataFrame:
    """Find trades priced beyond a factor of `max_ratio` from the median of the prior `span` closes.

    Candle highs and lows identify the few minutes with a spike; only those are joined to trades.
    """
    reference_price = col("reference_price")

    def is_outlier(low_col: str, high_col: str) -> Column:
        return (col(high_col) > reference_price * max_ratio) | (
            col(low_col) < reference_price / max_ratio
        )

    sorted_closes = sort_array("recent")
    median = get(sorted_closes, (span - 1) // 2) / 2 + get(sorted_closes, span // 2) / 2
    # Most candles are near all their recent closes, so a min/max prefilter skips their median.
    max_price = greatest("high", array_max("recent"))
    min_price = least("low", array_min("recent"))
    spike_minutes = materialize(
        with_lookback_rows(
            candles.select("symbol", "day", "minute", "high", "low", "close"), span
        )
        .withColumn("recent", collect_list("close").over(preceding_window(span)))
        .transform(own_rows)
        .filter((size("recent") == span) & (max_price >= max_ratio * min_price))
        .withColumn("reference_price", median)
        .filter(is_outlier("low", "high"))
        .select("symbol", "minute", "reference_price")
    )
    return (
        trades.withColumn("minute", floor_time("trade_ts", MINUTE))
        .join(broadcast_if_small(spike_minutes), ["symbol", "minute"])
        .filter(is_outlier("price", "price"))
        .select("symbol", "trade_id", "trade_ts", "price", "reference_price")
    )


def reconcile_layers(
    trades: DataFrame, candles: DataFrame, summary: DataFrame
) -> DataFrame:
    """Reconcile trades, candles and daily summary per symbol-day; a missing row is a mismatch."""
    trade_aggs = (
        trades.filter("trade_ts IS NOT NULL")
        .groupBy("symbol", to_utc_date("trade_ts").alias("day"))
        .agg(*trade_aggregates())
        .transform(with_open_and_close)
        .withColumn("direct_vwap", expr("notional / volume"))
    )
    candle_counts = candles.groupBy(*SYMBOL_DAY).agg(
        count("*").alias("candle_rows"), F.sum("trade_count").alias("candle_trades")
    )
    column_mapping = {"direct_vwap": "vwap"} | {
        name: f"day_{name}" for name in (*PRICES, "volume")
    }
    is_match = expr("trade_count = candle_trades AND trade_count = day_trade_count")
    for trade_col, summary_col in column_mapping.items():
        expected = col(trade_col)
        actual = col(summary_col)
        is_match &= (actual == expected) | (F.abs(actual - expected) <= 1e-9 * expected)
    joined = trade_aggs.join(candle_counts, SYMBOL_DAY, "full").join(
        summary, SYMBOL_DAY, "full"
    )
    return joined.select(
        *SYMBOL_DAY,
        zeroifnull("trade_count").alias("trade_rows"),
        "direct_vwap",
        zeroifnull("candle_rows").alias("candle_rows"),
        zeroifnull("candle_trades").alias("candle_trades"),
        zeroifnull("day_trade_count").alias("summary_trades"),
        col("vwap").alias("summary_vwap"),
        is_match.eqNullSafe(True).alias("agrees"),
    )
