"""Tests for the table store: idempotent writes and discovery of existing tables."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.faults import crash_after_writing, crash_during_swap
from tickloom.sources import ledger
from tickloom.sources.ledger import MergeOnReadTable
from tickloom.sources.store import Store, Table

EVENTS = Table(
    "events", "silver", "It's a test.", "key int, version int, day date", ("day",)
)
LOG = Table(
    "log", "silver", "A log.", "key int, day date, batch_id bigint", ("day", "batch_id")
)
SUMS_LEDGER = MergeOnReadTable(
    replace(EVENTS, name="event_parts"),
    lambda df: df.groupBy("key", "day").agg(
        F.sum("version").cast("int").alias("version")
    ),
)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def events(spark):
    return lambda *rows: spark.createDataFrame(rows, EVENTS.columns)


def test_unwritten_table_reads_as_empty(store):
    assert store.read(EVENTS).columns == ["key", "version", "day"]
    assert store.read(EVENTS).isEmpty()


def test_failed_overwrite_preserves_existing_data_for_all_readers(spark, store, events):
    store.replace(EVENTS, events((1, 1, MONDAY)))
    store.replace(EVENTS, events((2, 1, TUESDAY)))
    with pytest.raises(RuntimeError, match="expected 5"):
        store.replace(EVENTS, events((3, 1, MONDAY)), expected_rows=5)
    assert_rows(store.read(EVENTS), [(2, 1, TUESDAY)])
    assert_rows(
        Store(spark, f"{store.schema}_again", store.root).read(EVENTS),
        [(2, 1, TUESDAY)],
    )


def test_overwriting_partitions_with_no_rows_drops_them(store, events):
    store.replace(EVENTS, events((1, 1, MONDAY), (2, 1, TUESDAY), (3, 1, None)))
    store.replace_partitions(EVENTS, events(), [{"day": str(MONDAY)}, {"day": None}])
    assert store.partitions(EVENTS) == [{"day": str(TUESDAY)}]
    assert_rows(store.read(EVENTS), [(2, 1, TUESDAY)])


def test_retried_batch_fully_overwrites_first_attempt(store, events):
    store.write_batch(LOG, events((1, 1, MONDAY)), batch_id=0)
    store.write_batch(LOG, events((2, 1, MONDAY), (3, 1, TUESDAY)), batch_id=1)
    store.write_batch(LOG, events((4, 1, MONDAY)), batch_id=1)
    assert_rows(store.read(LOG), [(1, MONDAY, 0), (4, MONDAY, 1)])


def test_merge_on_read_partition_count_stays_bounded(store, events):
    for batch_id in range(50):
        SUMS_LEDGER.append(
            store, events((1, 1, MONDAY if batch_id % 7 else TUESDAY)), batch_id
        )
    assert (
        sum(len(store.partitions(table)) for table in SUMS_LEDGER.tables)
        <= ledger.RECENT_BATCHES + 3
    )
    SUMS_LEDGER.revise(store, EVENTS, events((1, 0, MONDAY), (1, 0, TUESDAY)), 50)
    assert_rows(store.read(EVENTS), [(1, 42, MONDAY), (1, 8, TUESDAY)])
    with pytest.raises(ValueError, match="already merged"):
        SUMS_LEDGER.append(store, events(), 3)


@pytest.mark.parametrize("crash", [crash_after_writing, crash_during_swap])
def test_batch_is_applied_exactly_once_after_crash_at_any_write(
    store, events, monkeypatch, crash
):
    monkeypatch.setattr(ledger, "RECENT_BATCHES", 1)
    SUMS_LEDGER.revise(store, EVENTS, events((1, 1, MONDAY), (2, 5, MONDAY)), 0)
    for batch_id, table in enumerate(
        [EVENTS, SUMS_LEDGER.recent, SUMS_LEDGER.staged, SUMS_LEDGER.merged], start=1
    ):
        with crash(table):
            SUMS_LEDGER.revise(store, EVENTS, events((1, 1, MONDAY)), batch_id)
        SUMS_LEDGER.revise(store, EVENTS, events((1, 1, MONDAY)), batch_id)
        assert_rows(store.read(EVENTS), [(1, batch_id + 1, MONDAY), (2, 5, MONDAY)])


def test_reset_does_not_drop_managed_table_with_same_name(spark, store, events):
    events((1, 1, MONDAY)).write.saveAsTable(store.name(EVENTS))
    with pytest.raises(RuntimeError, match="not created by this library"):
        store.reset(EVENTS)
    assert spark.catalog.tableExists(store.name(EVENTS))


def test_rejects_sql_injection_in_schema_name(spark):
    with pytest.raises(ValueError, match="not a schema name"):
        Store(spark, "a LOCATION 'b'")
