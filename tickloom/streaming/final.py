"""Append-only streaming outputs: final candles and crossover alerts.

A minute is finalized when the arrival watermark, the latest `ingest_time` seen, reaches the
minute's end plus a grace period. Spark's watermark would track trade time instead, so a single
future-dated trade would finalize every minute, and results would depend on batch boundaries.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from tickloom.execution import cached, create_single_row_df
from tickloom.functions.clock import MINUTE, floor_time, to_utc_date
from tickloom.operators.averages import SLOW_SPAN
from tickloom.operators.candles import as_candles, partial_candles, closes, merged_parts
from tickloom.operators.quality import valid_trades
from tickloom.operators.signals import crossovers
from tickloom.plans import tables
from tickloom.session import run_concurrently
from tickloom.sources.store import Store
from tickloom.streaming import state
from tickloom.streaming.runner import foreach_batch

log = logging.getLogger(__name__)

GRACE_MINUTES = 2

FINAL_CANDLES = tables.define_batch_table(
    "final_candles",
    "silver",
    "Candles of on-time trades, each published once.",
    tables.CANDLE_SCHEMA,
)
LATE_TRADES = tables.define_batch_table(
    "late_trades",
    "silver",
    "Trades that arrived after the deadline of their minute.",
    f"{tables.TRADE_SCHEMA}, ingest_time timestamp",
)
ALERTS = tables.define_batch_table(
    "crossover_alerts",
    "gold",
    "Crossovers of final candles, each raised once.",
    tables.SIGNAL_SCHEMA,
)

_PENDING_CANDLES = tables.define_batch_table(
    "final_candles_open",
    "silver",
    "Candles that wait for their deadline.",
    f"symbol string, minute timestamp, {tables.PARTIAL_CANDLE_SCHEMA}, day date",
)
_ARRIVAL_WATERMARK = tables.define_batch_table(
    "final_candles_clock",
    "silver",
    "The latest arrival, in epoch milliseconds.",
    "clock bigint",
)
_RECENT_CLOSES = tables.define_batch_table(
    "crossover_alerts_closes",
    "gold",
    "The latest final closes of each symbol.",
    "symbol string, day date, minute timestamp, close double",
)


def final_candles(
    store: Store, ticks: DataFrame, grace_minutes: int = GRACE_MINUTES
) -> DataStreamWriter:
    """Append each candle after its grace period and route late trades to `LATE_TRADES`."""
    handler = partial(publish_candles, store, grace_minutes=grace_minutes)
    return foreach_batch(ticks, handler, store.claim(FINAL_CANDLES, "final_candles"))


def crossover_alerts(
    store: Store, ticks: DataFrame, grace_minutes: int = GRACE_MINUTES
) -> DataStreamWriter:
    """Publish candles like `final_candles` and emit an alert per moving average crossover."""
    recency_window = Window.partitionBy("symbol").orderBy(desc("minute"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        publish_candles(store, batch, batch_id, grace_minutes)
        published_candles = store.read_batch(FINAL_CANDLES, batch_id).withColumn(
            "day", to_utc_date("minute")
        )
        close_series = closes(published_candles).unionByName(
            state.load(store, _RECENT_CLOSES, batch_id)
        )
        # Minutes are finalized in order, so this batch's candles are all newer than those in state.
        is_new = col("minute") >= published_candles.agg(F.min("minute")).scalar()
        recent_closes = close_series.withColumn(
            "age", row_number().over(recency_window)
        )
        recent_closes = recent_closes.filter(col("age") <= SLOW_SPAN)
        run_concurrently(
            store.spark,
            lambda: store.write_batch(
                ALERTS, crossovers(close_series).filter(is_new), batch_id
            ),
            lambda: state.save(store, _RECENT_CLOSES, recent_closes, batch_id),
        )

    return foreach_batch(
        ticks, process_batch, store.claim(FINAL_CANDLES, "crossover_alerts")
    )


def publish_candles(
    store: Store, ticks: DataFrame, batch_id: int, grace_minutes: int = GRACE_MINUTES
) -> int:
    """Append one batch's final candles and late trades; return the number of late trades."""
    previous_watermark = (
        state.load(store, _ARRIVAL_WATERMARK, batch_id).first()["clock"]
        if batch_id
        else 0
    )
    # Clamp to the previous watermark so an out-of-order tick cannot reopen a published minute.
    arrival_ms = greatest(unix_millis("ingest_time"), lit(previous_watermark))
    deadline_ms = unix_millis("minute") + (1 + grace_minutes) * MINUTE
    is_late = arrival_ms >= deadline_ms
    trades = valid_trades(ticks).withColumn("minute", floor_time("trade_ts", MINUTE))

    observation = Observation()
    observed_trades = trades.observe(
        observation, F.max(arrival_ms).alias("now"), count_if(is_late).alias("late")
    )
    store.write_batch(LATE_TRADES, observed_trades.filter(is_late), batch_id)
    watermark = observation.get["now"] or previous_watermark
    late_count = observation.get["late"]

    pending_candles = state.load(store, _PENDING_CANDLES, batch_id)
    with cached(
        merged_parts(
            partial_candles(trades.filter(~is_late)).unionByName(pending_candles)
        )
    ) as partials:
        store.write_batch(
            FINAL_CANDLES,
            as_candles(partials.filter(deadline_ms <= watermark)),
            batch_id,
        )
        run_concurrently(
            store.spark,
            lambda: state.save(
                store,
                _PENDING_CANDLES,
                partials.filter(deadline_ms > watermark),
                batch_id,
            ),
            lambda: state.save(
                store,
                _ARRIVAL_WATERMARK,
                create_single_row_df(store.spark, clock=watermark),
                batch_id,
            ),
        )
    log.info("batch %d set %d late trades aside", batch_id, late_count)
    return late_count
