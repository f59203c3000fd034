"""Capture trades for subscribed symbols from the feed message stream."""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.operators.feed import subscribed_trades
from tickloom.sources import folders
from tickloom.sources.landing import deliver
from tickloom.sources.store import Store, Table
from tickloom.streaming.runner import foreach_batch

log = logging.getLogger(__name__)

CAPTURED_TRADES = Table(
    "captured_trades",
    "bronze",
    "The trade events taken from the feed, with the message each came in.",
    "message_id bigint, symbol string, trade_id bigint, price double, quantity double, "
    "trade_time bigint, enveloped boolean, payload string, batch_id bigint",
    partition_by=("batch_id",),
    rebalance=False,
)


def capture_trades(
    store: Store, messages: DataFrame, subscriptions: DataFrame, folder: str
) -> DataStreamWriter:
    """Write each subscribed trade's unwrapped payload as one JSON line under `folder`.

    Each batch is written to a unique path and skipped if that path already exists, so `folder`
    can be the landing folder of a running ingestion job.
    """
    checkpoint = store.claim(CAPTURED_TRADES, "capture")
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(
            CAPTURED_TRADES, subscribed_trades(batch, subscriptions), batch_id
        )
        payloads = store.read_batch(CAPTURED_TRADES, batch_id).select("payload")
        delivery_name = f"capture-{stream_id}-{batch_id:012d}"
        if not folders.exists(store.spark, f"{folder}/{delivery_name}"):
            deliver(store.spark, folder, delivery_name, payloads.write.text)
        log.info("batch %d captured %d ticks", batch_id, payloads.count())

    return foreach_batch(
        messages.select("message_id", "raw_message"), process_batch, checkpoint
    )
