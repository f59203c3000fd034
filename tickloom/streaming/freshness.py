"""Candle streams that log row counts and table freshness for each batch."""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.clock import MINUTE, SECOND, millis_between
from tickloom.operators.quality import HAS_TIME, TICK_RULES, combine_rules
from tickloom.plans.gold import PARTS
from tickloom.plans.tables import CANDLES, define_batch_table
from tickloom.sources.store import Store, Table
from tickloom.streaming.final import FINAL_CANDLES, publish_candles
from tickloom.streaming.live import revise_candles
from tickloom.streaming.runner import foreach_batch


def logged_live_candles(store: Store, ticks: DataFrame) -> DataStreamWriter:
    """Build the `live.live_candles` stream with a log row per batch. Late trades are kept."""
    handler = _with_freshness_logging(
        store, revise_candles, CANDLES, partial(PARTS.read_batch, store)
    )
    return foreach_batch(ticks, handler, store.claim(CANDLES, "live_candles"))


def logged_final_candles(store: Store, ticks: DataFrame) -> DataStreamWriter:
    """Build the `final.final_candles` stream with a log row per batch."""
    read_batch_output = partial(store.read_batch, FINAL_CANDLES)
    handler = _with_freshness_logging(
        store, publish_candles, FINAL_CANDLES, read_batch_output
    )
    return foreach_batch(ticks, handler, store.claim(FINAL_CANDLES, "final_candles"))


def read_freshness_log(store: Store) -> DataFrame:
    """Return the combined freshness log of the live and final candle streams.

    `lag_seconds` is the time from the end of the table's latest minute to the batch's latest
    arrival. Minutes after that arrival can only come from misdated trades and are ignored.
    """
    return store.read(_define_freshness_table(CANDLES)).union(
        store.read(_define_freshness_table(FINAL_CANDLES))
    )


def _define_freshness_table(table: Table) -> Table:
    return define_batch_table(
        f"{table.name}_freshness",
        table.quality,
        f"What each batch brought to {table.name}, and how far the table lagged afterwards.",
        "table_name string, rows_in bigint, invalid_rows bigint, late_rows bigint, "
        "arrived_through timestamp, newest_minute timestamp, lag_seconds double, "
        "batch_seconds double",
    )


def _with_freshness_logging(
    store: Store,
    handler: Callable[[Store, DataFrame, int], int | None],
    table: Table,
    read_batch_output: Callable[[int], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Wrap `handler` to log `table` freshness, based on the minutes from `read_batch_output`."""
    log_table = _define_freshness_table(table)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        late_rows = handler(store, batch, batch_id) or 0
        elapsed_seconds = time.monotonic() - start_time
        rows_in, invalid_rows, last_arrival_ms = batch.agg(
            count("*"),
            count_if(combine_rules(TICK_RULES).failed | HAS_TIME.failed),
            F.max(unix_millis("ingest_time")),
        ).first()

        last_arrival_ts = timestamp_millis(lit(last_arrival_ms))
        written_minutes = read_batch_output(batch_id).select("minute")
        previous_newest_minute = store.read_batch(log_table, batch_id - 1).select(
            "newest_minute"
        )
        lag_seconds = (
            millis_between("newest_minute", last_arrival_ts) - MINUTE
        ) / SECOND
        log_entry = (
            previous_newest_minute.union(
                written_minutes.filter(col("minute") <= last_arrival_ts)
            )
            .agg(F.max("newest_minute").alias("newest_minute"))
            .withColumns(
                {
                    "table_name": lit(table.name),
                    "rows_in": lit(rows_in),
                    "invalid_rows": lit(invalid_rows),
                    "late_rows": lit(late_rows),
                    "arrived_through": last_arrival_ts,
                    "lag_seconds": when(lag_seconds < 0, 0.0).otherwise(lag_seconds),
                    "batch_seconds": lit(elapsed_seconds),
                }
            )
        )
        store.write_batch(log_table, log_entry, batch_id)

    return process_batch
