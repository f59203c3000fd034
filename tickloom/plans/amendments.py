"""Data corrections: repair quarantined lines, withdraw files and recover missing trades.

Bronze is immutable. Each amendment is recorded in a dedicated table before it is applied,
so the next operation can complete an interrupted amendment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, min_by, struct, when

from tickloom.execution import broadcast_if_small
from tickloom.functions.clock import MINUTE, floor_time, to_utc_date
from tickloom.operators import quality
from tickloom.operators.feed import payload_line
from tickloom.operators.parsing import TICK_KEYS, with_payload, with_trade_columns
from tickloom.operators.quality import Expectation
from tickloom.operators.series import SYMBOL_DAY
from tickloom.plans import gold, silver
from tickloom.plans.tables import (
    BRONZE_TICKS,
    CANDLES,
    QUARANTINE,
    STAGED_TRADES,
    REPAIRS,
    SILVER_TRADES,
    WITHDRAWN_FILES,
    WITHDRAWN_TRADES,
)
from tickloom.sources import landing
from tickloom.sources.store import Partition, Store, partition_filter

_LINE_KEY = ["_ingest_file", "_ingest_line"]


def unresolved_quarantined_lines(store: Store) -> DataFrame:
    """Return the quarantined lines that are neither repaired nor in a withdrawn file."""
    return _exclude_withdrawn_files(
        store, store.served(QUARANTINE).join(store.read(REPAIRS), _LINE_KEY, "anti")
    )


def amended_lines(store: Store) -> DataFrame:
    """Return the Bronze lines with repairs applied and withdrawn files excluded."""
    repairs = store.read(REPAIRS).select(*_LINE_KEY, "raw_line")
    lines = store.read(BRONZE_TICKS).select(*repairs.columns)
    unrepaired = lines.join(
        broadcast_if_small(repairs.select(*_LINE_KEY)), _LINE_KEY, "anti"
    )
    return _exclude_withdrawn_files(store, unrepaired.union(repairs))


def record_repair(
    store: Store,
    corrections: DataFrame,
    repair_id: int,
    rules: Sequence[Expectation],
    bands: DataFrame | None,
) -> None:
    """Validate the latest correction of each unresolved quarantined line and store valid trades."""
    latest_corrections = corrections.groupBy(
        "file_name", col("line_no").alias("_ingest_line")
    ).agg(
        max_by("corrected_line", "correction_id").alias("raw_line"),
        F.max("correction_id").alias("correction_id"),
    )
    lines = unresolved_quarantined_lines(store).select(
        *_LINE_KEY, landing.file_name("_ingest_file").alias("file_name")
    )
    corrected = lines.join(latest_corrections, ["file_name", "_ingest_line"])
    store.write_batch(
        REPAIRS,
        quality.accepted(*silver.prepare_validation(corrected, rules, bands)),
        repair_id,
    )


def apply_repair(store: Store, repair_id: int, gold_batch_id: int) -> None:
    """Write a recorded repair to Silver under a negative batch id and merge it into Gold."""
    trades = store.read_batch(REPAIRS, repair_id)
    store.write_batch(SILVER_TRADES, trades.hint("rebalance", "day"), -1 - repair_id)
    gold.merge_trades(store, trades, gold_batch_id)


def record_withdrawal(store: Store, files: DataFrame, withdrawal_id: int) -> None:
    """Record the files and trades to withdraw, and stage the rest of their Silver partitions."""
    new_files = _exclude_withdrawn_files(store, files.select("_ingest_file").distinct())
    store.write_batch(WITHDRAWN_FILES, new_files, withdrawal_id)
    files = broadcast_if_small(store.read_batch(WITHDRAWN_FILES, withdrawal_id))
    trades = store.read(SILVER_TRADES).withColumnRenamed("batch_id", "stored_in")
    store.write_batch(
        WITHDRAWN_TRADES, trades.join(files, "_ingest_file", "left_semi"), withdrawal_id
    )
    partition_trades = store.read(SILVER_TRADES).filter(
        partition_filter(_silver_partitions(store, withdrawal_id))
    )
    remaining = partition_trades.join(files, "_ingest_file", "anti")
    remaining = remaining.withColumnRenamed("batch_id", "stored_in")
    store.write_batch(STAGED_TRADES, remaining, 0)


def apply_withdrawal(store: Store, withdrawal_id: int) -> None:
    """Delete a recorded withdrawal's trades from Silver and rebuild affected candles and Gold."""
    remaining = store.read_batch(STAGED_TRADES, 0).withColumnRenamed(
        "stored_in", "batch_id"
    )
    store.replace_partitions(
        SILVER_TRADES, remaining, _silver_partitions(store, withdrawal_id)
    )
    dated_trades = store.read_batch(WITHDRAWN_TRADES, withdrawal_id).filter(
        "day IS NOT NULL"
    )
    gold.restate(store, store.read(SILVER_TRADES), CANDLES.partitions_of(dated_trades))


def withdrawn_candles(store: Store) -> DataFrame:
    """Return the candles `updated` or `deleted` by withdrawals, with removed trade counts."""
    removed_counts = trades_per_minute(store.read(WITHDRAWN_TRADES), "removed_count")
    change_type = when(isnull("trade_count"), "deleted").otherwise("updated")
    candles = gold.lookup_candles(store, removed_counts).withColumn(
        "change_type", change_type
    )
    return candles.fillna(0, "trade_count")


def find_missing_trades(
    store: Store,
    messages: DataFrame,
    rules: Sequence[Expectation],
    bands: DataFrame | None,
) -> DataFrame:
    """Return the first valid feed trade and its `payload` per symbol and id missing from Silver."""
    events = with_payload(
        messages.select("message_id", "raw_message"), "raw_message", TICK_KEYS
    )
    trades = quality.accepted(
        with_trade_columns(events.filter("event = 'trade'")), rules
    )
    trades = trades if bands is None else quality.filter_within_bands(trades, bands)
    keys = ["symbol", "trade_id"]
    first_trade = min_by(struct("trade_ts", "payload"), "message_id")
    existing_keys = store.read(SILVER_TRADES).select(*keys).dropna().distinct()
    return (
        trades.dropna(subset=["trade_id", "trade_ts"])
        .select(*keys, "trade_ts", "message_id", "enveloped", "raw_message")
        .join(existing_keys, keys, "anti")
        .withColumn("payload", payload_line())
        .groupBy(*keys)
        .agg(first_trade.alias("first"))
        .select(*keys, "first.*")
    )


def trades_per_minute(trades: DataFrame, count_col: str) -> DataFrame:
    """Count trades per symbol and minute as `count_col`, ignoring null timestamps."""
    minute = floor_time("trade_ts", MINUTE).alias("minute")
    dated_trades = trades.filter("trade_ts IS NOT NULL").withColumn(
        "day", to_utc_date("trade_ts")
    )
    return dated_trades.groupBy(*SYMBOL_DAY, minute).agg(count("*").alias(count_col))


def _exclude_withdrawn_files(store: Store, lines: DataFrame) -> DataFrame:
    """Filter out lines whose source file belongs to a recorded withdrawal."""
    withdrawal_count = store.counters(BRONZE_TICKS)["withdrawals"]
    withdrawn = (
        store.read(WITHDRAWN_FILES)
        .filter(col("batch_id") < withdrawal_count)
        .drop("batch_id")
    )
    return lines.join(broadcast_if_small(withdrawn), "_ingest_file", "anti").select(
        *lines.columns
    )


def _silver_partitions(store: Store, withdrawal_id: int) -> list[Partition]:
    withdrawn = store.read_batch(WITHDRAWN_TRADES, withdrawal_id)
    return SILVER_TRADES.partitions_of(
        withdrawn.withColumnRenamed("stored_in", "batch_id")
    )
