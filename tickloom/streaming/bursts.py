"""Incremental sessionization of trades into bursts, with support for out-of-order arrivals.

A liquid symbol's burst can last for months, so bursts are never recomputed from raw trades.
Trades are pre-aggregated into time buckets no longer than the maximum gap, then merged into daily
segments. Segments near midnight, two per symbol and day, are carried forward to the next day, so a
batch only processes the days it affects and the consecutive trading days that follow them.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from tickloom.execution import cached, materialize
from tickloom.functions.clock import (
    DAY,
    SECOND,
    millis_between,
    millis_into_period,
    day_partition_filter,
    periods_since_epoch,
    to_utc_date,
)
from tickloom.operators.quality import valid_trades
from tickloom.operators.series import SYMBOL_DAY
from tickloom.plans.tables import DAY_BUCKET_PARTITION_COLS
from tickloom.session import run_concurrently
from tickloom.sources.ledger import MergeOnReadTable
from tickloom.sources.store import Store, Table
from tickloom.streaming.runner import foreach_batch

_BURST_SCHEMA = (
    "symbol string, first_ts timestamp, last_ts timestamp, trade_count bigint, volume double, "
    "high double, low double, day date"
)
BURSTS = Table(
    "trading_bursts",
    "gold",
    "Runs of trades without a long pause, by their last day and, away from midnight, by symbol.",
    f"{_BURST_SCHEMA}, shard int",
    partition_by=("day", "shard"),
    internal=("day", "shard"),
)
_PARTIAL_BURSTS = Table(
    "trading_bursts_cells",
    "gold",
    "Trades summed into stretches without a pause that would end a burst.",
    f"{_BURST_SCHEMA}, bucket int",
    partition_by=DAY_BUCKET_PARTITION_COLS,
)
_BOUNDARY_SEGMENTS = replace(
    _PARTIAL_BURSTS,
    name="trading_bursts_edges",
    comment="The pieces that may continue on another day.",
)
_CUMULATIVE_SEGMENTS = Table(
    "trading_bursts_carried",
    "gold",
    "Each piece near a midnight, together with all of its burst that came before it.",
    _BURST_SCHEMA,
    partition_by=("day",),
)

# Shard for bursts near midnight; all other bursts are sharded by symbol bucket.
_MIDNIGHT_SHARD = -1
_MERGE_AGGS = {
    "first_ts": F.min,
    "last_ts": F.max,
    "trade_count": F.sum,
    "volume": F.sum,
    "high": F.max,
    "low": F.min,
}


def trading_bursts(
    store: Store, ticks: DataFrame, pause_seconds: int = 30
) -> DataStreamWriter:
    """Sessionize each symbol's trades with a maximum gap of `pause_seconds` (up to one day).

    A late trade may extend a stored burst or merge two bursts into one.
    """
    pause = pause_seconds * SECOND
    if not 0 <= pause <= DAY:
        raise ValueError("the pause must lie between zero and one day")
    near_day_start = millis_into_period("first_ts", DAY) < pause
    near_midnight = near_day_start | (millis_into_period("last_ts", DAY) >= DAY - pause)
    partials_table = MergeOnReadTable(
        _PARTIAL_BURSTS, partial(_merge_daily_segments, pause=pause)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_partitions = partials_table.append(
            store, _aggregate_partial_bursts(valid_trades(batch), pause), batch_id
        )
        shards = [
            {"day": partition["day"], "shard": partition["bucket"]}
            for partition in affected_partitions
        ]
        with cached(
            _PARTIAL_BURSTS.completed(
                partials_table.merge(partials_table.read(store, affected_partitions))
            )
        ) as segments:
            intraday_bursts = segments.filter(~near_midnight).withColumnRenamed(
                "bucket", "shard"
            )
            run_concurrently(
                store.spark,
                lambda: store.replace_partitions(
                    _BOUNDARY_SEGMENTS,
                    segments.filter(near_midnight),
                    affected_partitions,
                ),
                lambda: store.replace_partitions(BURSTS, intraday_bursts, shards),
            )
        _merge_across_days(
            store,
            {date.fromisoformat(partition["day"]) for partition in affected_partitions},
            pause,
        )

    return foreach_batch(
        ticks, process_batch, store.claim(BURSTS, f"trading_bursts_{pause_seconds}")
    )


def _merge_across_days(
    store: Store, affected_days: Collection[date], pause: int
) -> None:
    """Merge boundary segments forward from each affected day until a day has none."""
    days = set(affected_days)
    one_day = timedelta(days=1)
    for day in affected_days:
        while day < date.max and (day := day + one_day) not in days:
            if not store.partitions(_BOUNDARY_SEGMENTS, day=day):
                break
            days.add(day)
    previous_days = {day - one_day for day in days} - days
    boundary_segments = (
        store.read(_BOUNDARY_SEGMENTS).filter(day_partition_filter(days)).drop("bucket")
    )
    segments = _assign_burst_ids(
        boundary_segments.union(
            store.read(_CUMULATIVE_SEGMENTS).filter(day_partition_filter(previous_days))
        ),
        ["symbol"],
        pause,
    )
    burst_window = Window.partitionBy("symbol", "burst").orderBy("first_ts")
    cumulative_aggs = {
        name: agg_func(name).over(burst_window)
        for name, agg_func in _MERGE_AGGS.items()
    }
    cumulative_segments = materialize(
        segments.withColumns(
            {**cumulative_aggs, "next": lead("day").over(burst_window)}
        )
    )
    merged_bursts = cumulative_segments.filter("next IS NULL").withColumn(
        "shard", lit(_MIDNIGHT_SHARD)
    )
    shards = [
        {"day": str(day), "shard": str(_MIDNIGHT_SHARD)} for day in days | previous_days
    ]
    run_concurrently(
        store.spark,
        lambda: store.replace_partitions(BURSTS, merged_bursts, shards),
        lambda: store.replace_partitions(
            _CUMULATIVE_SEGMENTS,
            cumulative_segments.filter(day_partition_filter(days)),
            [{"day": str(day)} for day in days],
        ),
    )


def _aggregate_partial_bursts(trades: DataFrame, pause: int) -> DataFrame:
    time_bucket = periods_since_epoch("trade_ts", max(pause, 1))
    return trades.groupBy(
        "symbol", to_utc_date("trade_ts").alias("day"), time_bucket.alias("cell")
    ).agg(
        F.min("trade_ts").alias("first_ts"),
        F.max("trade_ts").alias("last_ts"),
        count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    )


def _merge_daily_segments(partial_bursts: DataFrame, pause: int) -> DataFrame:
    """Merge partial bursts that are at most `pause` ms apart, per symbol and day."""
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in _MERGE_AGGS.items())
    bursts = _assign_burst_ids(partial_bursts, SYMBOL_DAY, pause).groupBy(
        *SYMBOL_DAY, "burst"
    )
    return bursts.agg(*agg_exprs).drop("burst")


def _assign_burst_ids(intervals: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Assign a per-key `burst` ID to each interval. Intervals may overlap."""
    key_window = Window.partitionBy(*keys).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_intervals = intervals.withColumn(
        "starts", millis_between(max_previous_end, "first_ts") > pause
    )
    return flagged_intervals.withColumn("burst", count_if("starts").over(key_window))
