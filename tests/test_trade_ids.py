"""Tests for trade upserts and deduplication: correct in any order, with cost proportional to the batch."""

import pytest

from tests import builders
from tests.builders import tick
from tests.compare import assert_rows
from tests.faults import crash_after_writing, crash_during_swap
from tests.layers import list_data_files
from tickloom.functions.clock import DAY, HOUR
from tickloom.plans import tables, trade_ids
from tickloom.streaming import dedup

HISTORICAL_TICKS = [
    tick(hour * HOUR, symbol=f"S{symbol}", trade_id=100 * hour)
    for hour in range(24 * 30)
    for symbol in range(12)
]


def create_ticks_df(spark, ticks):
    return builders.create_df(spark, "replay_ticks", ticks)


def test_upsert_keeps_latest_version_after_out_of_order_batches_and_crash(spark, store):
    v1, v2, v3 = (tick(n * DAY, 10.0 + n, delay=5 * DAY) for n in range(3))
    other_tick = tick(0, 5.0, "BBB")
    null_id_tick = tick(0, trade_id=None)
    trade_ids.upsert_trades(store, create_ticks_df(spark, [v2, null_id_tick]))
    with crash_after_writing(tables.SUPERSEDED_VERSIONS):
        trade_ids.upsert_trades(store, create_ticks_df(spark, [v3]))
    assert_rows(trade_ids.read_latest_trades(store).select("price"), [(11.0,)])
    for batch in ([v1, other_tick], [v3, v2], [v3, other_tick], []):
        trade_ids.upsert_trades(store, create_ticks_df(spark, batch))
    assert_rows(trade_ids.read_latest_trades(store).select("price"), [(12.0,), (5.0,)])
    assert store.read(tables.TRADE_VERSIONS).count() == 3


def test_removes_duplicates_after_crash_during_index_merge(spark, store, monkeypatch):
    monkeypatch.setattr("tickloom.sources.ledger.RECENT_BATCHES", 1)
    ticks = [tick(n * DAY, trade_id=n) for n in range(3)]
    for batch_id in range(2):
        dedup.append_unseen(store, create_ticks_df(spark, [ticks[batch_id]]), batch_id)
    with crash_during_swap(dedup.DEDUP_INDEX.ranges.merged):
        dedup.append_unseen(store, create_ticks_df(spark, ticks), 2)
    dedup.append_unseen(store, create_ticks_df(spark, ticks), 2)
    assert_rows(
        store.read(dedup.DEDUPLICATED_TRADES).select("trade_id"), [(0,), (1,), (2,)]
    )


@pytest.mark.parametrize("keeps_latest", [True, False], ids=["upsert", "dedup"])
def test_small_batch_prunes_files_and_rewrites_none(spark, store, keeps_latest):
    index = trade_ids.VERSION_INDEX if keeps_latest else dedup.DEDUP_INDEX

    def apply_batch(ticks, batch_id):
        if keeps_latest:
            trade_ids.upsert_trades(store, create_ticks_df(spark, ticks))
        else:
            dedup.append_unseen(store, create_ticks_df(spark, ticks), batch_id)

    apply_batch(HISTORICAL_TICKS, 0)
    existing_files = list_data_files(store, [index.table])
    late_tick = HISTORICAL_TICKS[3]._replace(
        price=7.0, ingest_time=builders.START + 90 * DAY
    )
    batch = [
        late_tick,
        HISTORICAL_TICKS[-1],
        tick(31 * DAY, symbol="S1", trade_id=10**6),
    ]
    scanned_files = index.rows_near(
        store, builders.create_trades_df(spark, batch), 1
    ).inputFiles()
    assert len(scanned_files) == 2 and len(existing_files) >= 30
    apply_batch(batch, 1)
    assert existing_files < list_data_files(store, [index.table])
    result = (
        trade_ids.read_latest_trades(store) if keeps_latest else store.read(index.table)
    )
    assert result.count() == len(HISTORICAL_TICKS) + 1
    assert result.filter("price = 7").count() == keeps_latest
