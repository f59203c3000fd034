"""Streaming deduplication that keeps the first delivery of each trade."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.clock import to_utc_date
from tickloom.operators.quality import valid_trades
from tickloom.plans.tables import TRADE_SCHEMA
from tickloom.plans.trade_ids import DELIVERY_COLS, TRADE_KEYS, TradeIdIndex
from tickloom.sources.store import Store, Table
from tickloom.streaming.runner import foreach_batch

DEDUPLICATED_TRADES = Table(
    "silver_trades_unique",
    "silver",
    "The first delivery of each trade, and every trade without an id.",
    f"{TRADE_SCHEMA}, notional double, day date, batch_id bigint",
    partition_by=("day", "batch_id"),
    internal=("day", "batch_id"),
)
DEDUP_INDEX = TradeIdIndex(DEDUPLICATED_TRADES)


def first_deliveries(store: Store, ticks: DataFrame) -> DataStreamWriter:
    """Append each trade once, dropping duplicates regardless of how late they arrive.

    The output table serves as the deduplication state: each batch is checked against the keys
    in the files whose trade ID ranges overlap the batch.
    """
    checkpoint = store.claim(DEDUPLICATED_TRADES, "first_deliveries")
    return foreach_batch(ticks, partial(append_unseen, store), checkpoint)


def append_unseen(store: Store, ticks: DataFrame, batch_id: int) -> None:
    """Write one batch's trades, deduplicated within the batch and against earlier batches."""
    trades = valid_trades(ticks).select(*TRADE_KEYS, *DELIVERY_COLS)
    trades_with_id = trades.filter("trade_id IS NOT NULL")
    existing_keys = DEDUP_INDEX.rows_near(store, trades_with_id, batch_id).select(
        *TRADE_KEYS, "batch_id"
    )
    new_trades = (
        trades_with_id.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*TRADE_KEYS)
        .agg(
            F.min(struct(*DELIVERY_COLS)).alias("earliest"),
            count("batch_id").alias("seen"),
        )
        .filter("seen = 0")
        .selectExpr(*TRADE_KEYS, "earliest.*")
    )
    deduplicated_trades = new_trades.union(
        trades.filter("trade_id IS NULL")
    ).withColumns(
        {"notional": expr("price * quantity"), "day": to_utc_date("trade_ts")}
    )
    store.write_batch(DEDUPLICATED_TRADES, deduplicated_trades, batch_id)
    DEDUP_INDEX.add_batch(store, batch_id)
