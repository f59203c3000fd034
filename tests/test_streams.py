"""Tests for streaming jobs with controlled micro-batch boundaries, restarts and crashes."""

import itertools
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force, builders
from tests.builders import START, Tick, tick
from tests.compare import assert_rows, assert_same_rows, records
from tests.faults import crash_after_writing, fail_first_task_attempts
from tickloom.functions.clock import DAY, HOUR, MINUTE, SECOND
from tickloom.operators.signals import crossovers
from tickloom.plans import tables
from tickloom.plans.medallion import Medallion
from tickloom.sources.datasets import REPLAY_TICKS
from tickloom.streaming import bursts, dedup, final, live
from tickloom.streaming.runner import run_available_now, with_delivery_number

INVALID_TICK = tick(0, price=-1.0)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that runs a job on a new micro-batch of ticks.

    If `crash` is set, the first attempt fails after writing that table and the job is restarted.
    """
    stream = spark.readStream.schema(REPLAY_TICKS.columns).parquet(str(tmp_path))
    file_ids = itertools.count()

    def run_batch(job, *ticks, crash=None):
        arrow_table = builders.cast_to_microseconds(
            builders.table("replay_ticks", ticks)
        )
        pq.write_table(arrow_table, tmp_path / f"{next(file_ids)}.parquet")
        if crash:
            with crash_after_writing(crash):
                run_available_now(job(store, stream))
        run_available_now(job(store, stream))

    return run_batch


@pytest.fixture(scope="module")
def deliveries(spark, market_dir):
    """Return the market ticks split into three replay batches."""
    rows = records(with_delivery_number(REPLAY_TICKS.read(spark, market_dir), 3))
    return [
        [Tick(*row[:-1]) for row in rows if row.delivery == batch_id]
        for batch_id in range(3)
    ]


def test_late_trade_updates_live_candle_open(store, deliver):
    ticks = [tick(5, 10.0), tick(30 * DAY, 20.0), tick(1, 9.0, delay=40 * DAY)]
    deliver(live.live_candles, INVALID_TICK)
    deliver(live.live_candles, *ticks[:2])
    deliver(live.live_candles, ticks[2], crash=tables.CANDLES)
    assert_rows(store.served(tables.CANDLES), brute_force.compute_candles(ticks))


def test_final_candle_is_published_once_at_lateness_deadline(store, deliver):
    columns = ["minute", "open", "close", "trade_count", "batch_id"]
    deliver(final.final_candles, tick(5, 10.0), tick(DAY, 99.0, delay=-DAY))
    deliver(final.final_candles, tick(0, 9.0, delay=3 * MINUTE - 1))
    deliver(final.final_candles, INVALID_TICK._replace(ingest_time=START + DAY))
    assert store.read(final.FINAL_CANDLES).isEmpty()
    deliver(
        final.final_candles, tick(0, 8.0, delay=3 * MINUTE), crash=final.FINAL_CANDLES
    )
    deliver(final.final_candles, tick(0, 7.0))
    assert_rows(
        store.read(final.FINAL_CANDLES).select(columns), [(START, 9.0, 10.0, 2, 3)]
    )
    assert_rows(store.read(final.LATE_TRADES).select("price"), [(8.0,), (7.0,)])


def test_task_retries_do_not_duplicate_candles_or_late_trades(spark, store):
    ticks = [tick(n * SECOND, delay=n % 2 * HOUR) for n in range(40)]
    batch_df = fail_first_task_attempts(
        builders.create_df(spark, "replay_ticks", ticks)
    )
    assert final.publish_candles(store, batch_df, batch_id=0) == 20
    assert store.read(final.LATE_TRADES).count() == 20
    assert_rows(
        store.served(final.FINAL_CANDLES), brute_force.compute_candles(ticks[::2])
    )


def test_batch_is_scanned_once_for_late_trades_and_once_for_candles(spark, store):
    ticks = [tick(n * MINUTE) for n in range(10)]
    batch_df = builders.create_df(spark, "replay_ticks", ticks)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    final.publish_candles(
        store, batch_df.mapInArrow(count_rows, batch_df.schema), batch_id=0
    )
    assert rows_read.value == 2 * len(ticks)
    assert_rows(
        store.served(final.FINAL_CANDLES), brute_force.compute_candles(ticks[:7])
    )


def test_alerts_preserve_moving_average_state_across_batches(spark, store, deliver):
    ticks = [tick(n * HOUR, 100.0 + abs(n % 20 - 10)) for n in range(70)]
    deliver(final.crossover_alerts, *ticks[:1])
    deliver(final.crossover_alerts, *ticks[1:37])
    deliver(final.crossover_alerts, *ticks[37:], crash=final.ALERTS)
    expected = crossovers(builders.create_candles_df(spark, ticks[:-1])).drop("day")
    assert expected.count() > 3
    assert_same_rows(store.served(final.ALERTS), expected)


def test_removes_duplicates_after_long_delay_and_restart(store, deliver):
    null_id_tick = tick(0, 5.0, trade_id=None)
    deliver(dedup.first_deliveries, INVALID_TICK)
    deliver(
        dedup.first_deliveries, tick(0, 11.0), tick(0, 10.0), null_id_tick, null_id_tick
    )
    next_batch = [tick(0, 1.0, delay=90 * DAY), tick(0, 2.0, "BBB"), null_id_tick]
    deliver(dedup.first_deliveries, *next_batch, crash=dedup.DEDUPLICATED_TRADES)
    deduplicated_df = store.read(dedup.DEDUPLICATED_TRADES).select("price")
    assert_rows(deduplicated_df, [(2.0,), (5.0,), (5.0,), (5.0,), (10.0,)])


def test_ticker_uses_event_time_and_resets_daily(store, deliver):
    deliver(live.ticker, tick(0, 1.0), tick(0, 7.0, "BBB"))
    deliver(live.ticker, tick(DAY + 9, 30.0))
    deliver(
        live.ticker, tick(DAY, 10.0, quantity=3.0), tick(5, 99.0), crash=live.TICKER
    )
    assert_rows(
        store.served(live.TICKER),
        [
            ("AAA", START + DAY + 9, 30.0, 10.0, 30.0, 10.0, 4.0, 15.0),
            ("BBB", START, 7.0, 7.0, 7.0, 7.0, 1.0, 7.0),
        ],
    )


def test_ticker_state_has_one_row_per_symbol(store, deliver, monkeypatch):
    monkeypatch.setattr("tickloom.sources.ledger.RECENT_BATCHES", 1)
    for week in range(3):
        deliver(live.ticker, *(tick((7 * week + day) * DAY) for day in range(7)))
    assert [store.read(table).count() for table in live.TICKER_STATE.tables] == [
        1,
        1,
        1,
    ]


def test_second_job_on_same_table_is_rejected_before_writing(
    store, deliver, tmp_path_factory
):
    landing = tmp_path_factory.mktemp("landing")
    builders.write_landing_file(landing, "a.json", [tick(0)])
    medallion = Medallion(store, str(landing))
    medallion.refresh()
    deliver(final.final_candles, tick(0))
    for job in (live.live_candles, final.crossover_alerts):
        with pytest.raises(RuntimeError, match="another store"):
            deliver(job, tick(DAY))
    medallion.refresh()
    assert_rows(store.served(tables.CANDLES), brute_force.compute_candles([tick(0)]))


def test_quality_metrics_are_not_double_counted_after_crash(store, deliver):
    deliver(live.quality_monitor, tick(0))
    deliver(
        live.quality_monitor,
        INVALID_TICK._replace(symbol=None),
        crash=live.HOURLY_QUALITY,
    )
    assert_rows(store.served(live.HOURLY_QUALITY), [(START, 2, 1, 0, 1, 1, 0.5, 0)])


def test_trade_after_midnight_updates_previous_day_windows(store, deliver):
    deliver(live.sliding_vwap, tick(DAY - MINUTE, 10.0))
    deliver(live.sliding_vwap, tick(DAY + MINUTE, 20.0), crash=live.SLIDING_VWAP)
    window_starts = range(START + DAY - 5 * MINUTE, START + DAY + 2 * MINUTE, MINUTE)
    assert_rows(
        store.read(live.SLIDING_VWAP).select("window_start", "vwap"),
        zip(window_starts, [10.0, 10.0, 15.0, 15.0, 15.0, 20.0, 20.0], strict=True),
    )


def test_late_trades_merge_stored_bursts_across_midnight(store, deliver):
    def build_ticks(*seconds):
        return [tick(DAY + second * SECOND) for second in seconds]

    def read_bursts():
        rows = records(store.read(bursts.BURSTS))
        return sorted(
            ((row.first_ts - START - DAY) // SECOND, row.trade_count) for row in rows
        )

    deliver(bursts.trading_bursts, *build_ticks(-70, -45, 40, 71))
    assert read_bursts() == [(-70, 2), (40, 1), (71, 1)]
    deliver(bursts.trading_bursts, *build_ticks(-15))
    deliver(bursts.trading_bursts, INVALID_TICK)
    assert read_bursts() == [(-70, 3), (40, 1), (71, 1)]
    deliver(bursts.trading_bursts, *build_ticks(15), crash=bursts.BURSTS)
    assert read_bursts() == [(-70, 5), (71, 1)]


def test_multi_day_burst_update_does_not_rewrite_earlier_partitions(store, deliver):
    job = partial(bursts.trading_bursts, pause_seconds=8 * 3600)
    deliver(job, *(tick(n * 8 * HOUR) for n in range(30) if n != 19))
    assert sorted(row.trade_count for row in records(store.read(bursts.BURSTS))) == [
        10,
        19,
    ]
    root = Path(store.root.removeprefix("file:"))
    early_files = set(root.rglob("day=2024-03-0[6-9]/**/*.parquet"))
    deliver(job, tick(19 * 8 * HOUR), tick(30 * 8 * HOUR), crash=bursts.BURSTS)
    actual = store.read(bursts.BURSTS).select("first_ts", "last_ts", "trade_count")
    assert_rows(actual, [(START, START + 10 * DAY, 31)])
    assert early_files and all(path.exists() for path in early_files)
