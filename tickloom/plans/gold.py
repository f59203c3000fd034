"""Incrementally update the candles and Gold tables, with the same results as a full rebuild.

Each batch of trades is aggregated once into partial candles, which are merged into final candles.
A late trade therefore only recomputes the candles of its day and symbol bucket, without rereading
old trades. Every step is idempotent, overwriting whole partitions with data from other tables.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, when

from tickloom.execution import materialize
from tickloom.operators.averages import (
    FAST_SPAN,
    SLOW_SPAN,
    affected_days,
    with_averages,
)
from tickloom.operators.candles import (
    MEASURES,
    as_candles,
    partial_candles,
    merged_parts,
)
from tickloom.operators.series import SYMBOL_DAY, own_rows
from tickloom.operators.signals import crossovers_from_means
from tickloom.operators.summaries import daily_summary
from tickloom.plans.tables import (
    PARTIAL_CANDLES,
    CANDLES,
    DAILY_SUMMARY,
    MOVING_AVERAGES,
    SIGNALS,
)
from tickloom.session import run_concurrently
from tickloom.sources.ledger import MergeOnReadTable
from tickloom.sources.store import Partition, Store, symbol_bucket, partition_filter

PARTS = MergeOnReadTable(PARTIAL_CANDLES, merged_parts)


def update_candles(store: Store, trades: DataFrame, batch_id: int) -> list[Partition]:
    """Merge a batch of trades into the stored candles and return the changed partitions."""
    return PARTS.revise(store, CANDLES, partial_candles(trades), batch_id, as_candles)


def merge_trades(store: Store, trades: DataFrame, batch_id: int) -> None:
    """Merge a batch of trades, including any late arrivals, into the candles and Gold tables."""
    changed_partitions = update_candles(store, trades, batch_id)
    _refresh_gold(
        store,
        changed_partitions,
        changed=PARTS.read_batch(store, batch_id) if batch_id else None,
    )


def restate(store: Store, trades: DataFrame, partitions: Collection[Partition]) -> None:
    """Rebuild the given candle partitions from `trades` and refresh the downstream Gold rows."""
    if not partitions:
        return
    trades = CANDLES.completed(
        trades.filter(partition_filter(_day_partitions(partitions)))
    )
    PARTS.restate(
        store, partial_candles(trades.filter(partition_filter(partitions))), partitions
    )
    store.replace_partitions(
        CANDLES, as_candles(PARTS.read(store, partitions)), partitions
    )
    # Any symbol may have lost candles in these partitions, which also changes its later averages.
    symbols = _candle_counts(store, partitions).select("symbol").distinct()
    exploded_days = explode(
        lit([day["day"] for day in _day_partitions(partitions)]).cast("array<date>")
    )
    changed = CANDLES.completed(symbols.withColumn("day", exploded_days)).filter(
        partition_filter(partitions)
    )
    _refresh_gold(store, partitions, changed)


def changed_candles(store: Store, batch_id: int) -> DataFrame:
    """Return candles `inserted` or `updated` by the latest batch, with its trade count for each."""
    batch_counts = PARTS.read_batch(store, batch_id).selectExpr(
        *SYMBOL_DAY, "minute", "trade_count AS late_count"
    )
    change_type = when(expr("late_count = trade_count"), "inserted").otherwise(
        "updated"
    )
    return lookup_candles(store, batch_counts).withColumn("change_type", change_type)


def lookup_candles(store: Store, minutes: DataFrame) -> DataFrame:
    """Left join `minutes` to the stored candles on `symbol`, `day` and `minute`."""
    join_keys = [*SYMBOL_DAY, "minute"]
    candles = store.read(CANDLES).filter(
        partition_filter(CANDLES.partitions_of(minutes))
    )
    non_key_cols = (name for name in minutes.columns if name not in join_keys)
    return minutes.join(candles, join_keys, "left").select(
        "symbol", "minute", *MEASURES, *non_key_cols
    )


def _day_partitions(partitions: Collection[Partition]) -> list[Partition]:
    return [{"day": day} for day in {partition["day"] for partition in partitions}]


def _refresh_gold(
    store: Store, changed_partitions: Collection[Partition], changed: DataFrame | None
) -> None:
    """Refresh Gold for the `changed` symbol-days; None means the partitions cover all candles."""
    if not changed_partitions:
        return
    days = _day_partitions(changed_partitions)
    summary = daily_summary(store.read(CANDLES).filter(partition_filter(days)))
    run_concurrently(
        store.spark,
        lambda: store.replace_partitions(DAILY_SUMMARY, summary, days),
        lambda: _refresh_series(store, changed_partitions, changed),
    )


def _refresh_series(
    store: Store, stale_partitions: Collection[Partition], changed: DataFrame | None
) -> None:
    """Recompute moving averages and signals for the changed candles and later dependent candles."""
    candles = store.read(CANDLES)
    if changed is not None:
        # A signal also depends on the previous candle's moving averages.
        counts = _candle_counts(store, stale_partitions)
        affected = materialize(
            affected_days(counts, changed, SLOW_SPAN + 1, symbol_bucket())
        )
        input_partitions, stale_partitions = run_concurrently(
            store.spark,
            lambda: CANDLES.partitions_of(affected),
            lambda: CANDLES.partitions_of(affected.filter("stale")),
        )
        candles = candles.filter(partition_filter(input_partitions)).join(
            affected, SYMBOL_DAY, "left_semi"
        )
    helper_cols = ("borrowed", "position", f"mean_{FAST_SPAN}", f"mean_{SLOW_SPAN}")
    averages = CANDLES.completed(with_averages(candles)).filter(
        partition_filter(stale_partitions)
    )
    averages = materialize(averages.select(*MOVING_AVERAGES.column_names, *helper_cols))
    run_concurrently(
        store.spark,
        lambda: store.replace_partitions(
            MOVING_AVERAGES, own_rows(averages), stale_partitions
        ),
        lambda: store.replace_partitions(
            SIGNALS, crossovers_from_means(averages), stale_partitions
        ),
    )


def _candle_counts(
    store: Store, changed_partitions: Collection[Partition]
) -> DataFrame:
    """Count candles per symbol-day, reusing the daily summary's counts for unchanged days."""
    is_changed_day = partition_filter(_day_partitions(changed_partitions))
    unchanged_counts = (
        store.read(DAILY_SUMMARY)
        .filter(~is_changed_day)
        .select(*SYMBOL_DAY, "candle_count")
    )
    return unchanged_counts.union(
        store.read(CANDLES).filter(is_changed_day).groupBy(*SYMBOL_DAY).count()
    )
