"""Tables updated incrementally from the tick stream, with no cutoff for late trades."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.clock import MINUTE, floor_time, add_millis, to_utc_date
from tickloom.operators.candles import partial_candles, merge_aggregates, weighted_price
from tickloom.operators.quality import hourly_failures, valid_trades
from tickloom.plans import gold
from tickloom.plans.tables import (
    DAY_BUCKET_PARTITION_COLS,
    CANDLES,
    PARTIAL_CANDLE_SCHEMA,
)
from tickloom.session import settings
from tickloom.sources.ledger import MergeOnReadTable
from tickloom.sources.store import Store, Table
from tickloom.streaming.runner import foreach_batch

SLIDING_VWAP = Table(
    "sliding_vwap",
    "gold",
    "The volume-weighted price of each symbol in windows that start every minute.",
    "symbol string, window_start timestamp, vwap double, volume double, trade_count bigint, "
    "day date, bucket int",
    partition_by=DAY_BUCKET_PARTITION_COLS,
    internal=DAY_BUCKET_PARTITION_COLS,
)
TICKER = Table(
    "ticker",
    "gold",
    "The last trade of each symbol and the figures of that day.",
    "symbol string, last_ts timestamp, last_price double, day_open double, day_high double, "
    "day_low double, day_volume double, vwap double, bucket int",
    partition_by=("bucket",),
    internal=("bucket",),
)
HOURLY_QUALITY = Table(
    "hourly_quality",
    "silver",
    "How many ticks failed each expectation, per hour of arrival.",
    "ingest_hour timestamp, row_count bigint, failed_price bigint, failed_quantity bigint, "
    "failed_symbol bigint, dropped bigint, drop_rate double, no_time bigint, month date",
    partition_by=("month",),
    internal=("month",),
)

_MINUTE_TOTALS = Table(
    "sliding_vwap_minutes",
    "gold",
    "The totals per minute, under each day whose windows cover that minute.",
    "symbol string, minute timestamp, notional double, volume double, trade_count bigint, "
    "day date, bucket int",
    partition_by=DAY_BUCKET_PARTITION_COLS,
)
_TICKER_DAYS = Table(
    "ticker_days",
    "gold",
    "The trades of each symbol's newest day, as one mergeable part.",
    f"symbol string, {PARTIAL_CANDLE_SCHEMA}, day date, bucket int",
    partition_by=("bucket",),
)


def revise_candles(store: Store, ticks: DataFrame, batch_id: int) -> None:
    """Merge one batch of ticks into the stored candles."""
    gold.update_candles(store, valid_trades(ticks), batch_id)


def live_candles(store: Store, ticks: DataFrame) -> DataStreamWriter:
    """Incrementally update the candle table to match a batch run over all ticks received."""
    return foreach_batch(
        ticks, partial(revise_candles, store), store.claim(CANDLES, "live_candles")
    )


def sliding_vwap(store: Store, ticks: DataFrame, minutes: int = 5) -> DataStreamWriter:
    """Maintain VWAP over sliding windows of length `minutes` with a one-minute slide.

    Trades are pre-aggregated per minute before being exploded into overlapping windows.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("notional", "volume", "trade_count")
    ]
    keys = ["symbol", "day", "minute"]
    totals_table = MergeOnReadTable(
        _MINUTE_TOTALS, lambda df: df.groupBy(*keys).agg(*sum_exprs)
    )
    earliest_start = add_millis("minute", (1 - minutes) * MINUTE)
    window_start_days = sequence(to_utc_date(earliest_start), to_utc_date("minute"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        minute_totals = (
            valid_trades(batch)
            .withColumns({"volume": col("quantity"), "trade_count": lit(1)})
            .groupBy("symbol", floor_time("trade_ts", MINUTE).alias("minute"))
            .agg(*sum_exprs)
            .withColumn("day", explode(window_start_days))
        )
        affected_partitions = totals_table.append(store, minute_totals, batch_id)
        windows = (
            totals_table.read(store, affected_partitions)
            .repartition("symbol", "day")
            .withColumn("back", explode(sequence(lit(0), lit(minutes - 1))))
            .withColumn("window_start", add_millis("minute", col("back") * -MINUTE))
            .filter(to_utc_date("window_start") == col("day"))
            .groupBy("symbol", "day", "window_start")
            .agg(*sum_exprs)
            .withColumn("vwap", expr("notional / volume"))
        )
        store.replace_partitions(SLIDING_VWAP, windows, affected_partitions)

    return foreach_batch(
        ticks, process_batch, store.claim(SLIDING_VWAP, f"sliding_vwap_{minutes}")
    )


def _merge_latest_day_per_symbol(parts: DataFrame) -> DataFrame:
    """Merge partial candles into one row per symbol for its latest trading day."""
    daily_partials = parts.groupBy("symbol", "day").agg(*merge_aggregates())
    latest_row = max_by(struct(*daily_partials.columns), "day").alias("newest")
    return daily_partials.groupBy("symbol").agg(latest_row).select("newest.*")


TICKER_STATE = MergeOnReadTable(_TICKER_DAYS, _merge_latest_day_per_symbol)


def ticker(store: Store, ticks: DataFrame) -> DataStreamWriter:
    """Maintain one row per symbol with its last trade by trade time and that day's statistics."""

    def build_ticker_rows(parts: DataFrame) -> DataFrame:
        return parts.select(
            "symbol",
            col("last.trade_ts").alias("last_ts"),
            col("last.price").alias("last_price"),
            col("first.price").alias("day_open"),
            *(col(name).alias(f"day_{name}") for name in ("high", "low", "volume")),
            weighted_price(),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest_partials = _merge_latest_day_per_symbol(
            partial_candles(valid_trades(batch))
        )
        TICKER_STATE.revise(store, TICKER, latest_partials, batch_id, build_ticker_rows)

    return foreach_batch(ticks, process_batch, store.claim(TICKER, "ticker"))


def quality_monitor(store: Store, ticks: DataFrame) -> DataStreamWriter:
    """Maintain failure counts for each data quality expectation by ingestion hour."""
    hourly_counts = hourly_failures(ticks).withColumn(
        "month", trunc(to_utc_date("ingest_hour"), "month")
    )
    upsert = partial(
        define_update_table(HOURLY_QUALITY, ["ingest_hour"], "row_count").revise, store
    )
    checkpoint = store.claim(HOURLY_QUALITY, "quality_monitor")
    return foreach_update(hourly_counts, partial(upsert, HOURLY_QUALITY), checkpoint)


def define_update_table(
    table: Table, keys: Sequence[str], count_col: str
) -> MergeOnReadTable:
    """Define a merge-on-read changelog that keeps the row with the highest `count_col` per key."""

    def get_latest_rows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(max_by(struct("*"), count_col).alias("row"))
            .select("row.*")
        )

    return MergeOnReadTable(
        replace(table, name=f"{table.name}_updates"), get_latest_rows
    )


def foreach_update(
    aggregates: DataFrame, handler: Callable[[DataFrame, int], object], checkpoint: str
) -> DataStreamWriter:
    """Pass each batch's updated aggregate rows to `handler`, which must read them once."""

    def process_with_aqe(updates: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the tables' file layout needs it.
        with settings(updates.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(updates, batch_id)

    return foreach_batch(aggregates, process_with_aqe, checkpoint).outputMode("update")
