"""Tests for the landing-to-Gold pipeline: full and incremental refresh, recovery and backfill."""

import re
from dataclasses import replace
from datetime import date

import pytest

from tests import builders
from tests.builders import START, write_landing_file, tick
from tests.compare import assert_rows, records
from tests.faults import crash_after_writing, crash_during_swap
from tests.layers import SPARSE_WEEK_TICKS, assert_layers_match_ticks, list_data_files
from tickloom import cli
from tickloom.functions.clock import DAY, HOUR, MINUTE
from tickloom.operators.summaries import daily_summary
from tickloom.operators.tick_checks import reconcile_layers
from tickloom.plans import gold, tables
from tickloom.plans.medallion import SERVED_TABLES
from tickloom.sources.store import SYMBOL_BUCKETS, Store

DAY_1, DAY_2 = date(2024, 3, 6), date(2024, 3, 7)

EXAMPLE_TICKS = [
    tick(1000, 100.0, "AAA", 1),
    tick(20_000, 104.0, "AAA", 2, quantity=2.0),
    tick(59_999, 98.0, "AAA", 4),
    tick(59_999, 99.0, "AAA", 3),
    tick(60_000, 101.0, "AAA", 5, quantity=3.0),
    tick(180_000, 110.0, "AAA", 6),
    tick(61_000, 0.0, "AAA", 7),
    tick(62_000, 50.0, "AAA", 8, quantity=0.0),
    tick(63_000, 50.0, None, 9),
    tick(64_000, "abc", "AAA", 10),
    tick(DAY - 1, 10.0, "BBB", 11, quantity=4.0),
    tick(DAY, 12.5, "BBB", 12, quantity=4.0),
]


def test_full_refresh_builds_expected_tables(spark, store, landing, medallion):
    write_landing_file(landing, "a.json", EXAMPLE_TICKS)
    medallion.refresh()
    medallion.refresh(full=True)

    assert_rows(
        store.served(tables.CANDLES),
        [
            ("AAA", START, 100.0, 104.0, 98.0, 98.0, 5.0, 505.0, 4),
            ("AAA", START + MINUTE, 101.0, 101.0, 101.0, 101.0, 3.0, 303.0, 1),
            ("AAA", START + 3 * MINUTE, 110.0, 110.0, 110.0, 110.0, 1.0, 110.0, 1),
            ("BBB", START + DAY - MINUTE, 10.0, 10.0, 10.0, 10.0, 4.0, 40.0, 1),
            ("BBB", START + DAY, 12.5, 12.5, 12.5, 12.5, 4.0, 50.0, 1),
        ],
    )
    assert_rows(
        store.read(tables.DAILY_SUMMARY).drop("exact_volume"),
        [
            ("AAA", DAY_1, 100.0, 110.0, 98.0, 110.0, 9.0, 102.0, 39**0.5, 6, 10.0, 3),
            ("BBB", DAY_1, 10.0, 10.0, 10.0, 10.0, 4.0, 10.0, None, 1, 0.0, 1),
            ("BBB", DAY_2, 12.5, 12.5, 12.5, 12.5, 4.0, 12.5, None, 1, 0.0, 1),
        ],
    )
    assert_rows(
        store.read(tables.MOVING_AVERAGES).select("ma_7", "range"),
        [(98.0, 6.0), (99.5, 0.0), (103.0, 0.0), (10.0, 0.0), (11.25, 0.0)],
    )
    counts_by_rule = {
        row.expectation: row[1:3]
        for row in store.read(tables.EXPECTATION_LOG).collect()
    }
    assert counts_by_rule == {
        "valid_price": (10, 2),
        "valid_quantity": (11, 1),
        "has_symbol": (11, 1),
        "has_time": (12, 0),
        "all_rules": (8, 4),
    }
    assert_rows(
        medallion.rejected_lines().select("failed_rules"),
        [("valid_price",), ("valid_price",), ("valid_quantity",), ("has_symbol",)],
    )
    has_lineage = "_ingest_file LIKE '%/a.json' AND _ingest_ts IS NOT NULL"
    assert store.read(tables.BRONZE_TICKS).filter(has_lineage).count() == len(
        EXAMPLE_TICKS
    )
    for table in SERVED_TABLES:
        properties = dict(
            spark.sql(f"SHOW TBLPROPERTIES {store.name(table)}").collect()
        )
        assert table.name.startswith(properties["quality"])
        assert spark.catalog.getTable(store.name(table)).description == table.comment


def test_previous_tables_are_served_until_full_refresh_completes(
    spark, store, landing, medallion
):
    write_landing_file(landing, "a.json", SPARSE_WEEK_TICKS[:10])
    medallion.refresh()
    write_landing_file(landing, "b.json", SPARSE_WEEK_TICKS[10:20])
    with crash_after_writing(tables.MOVING_AVERAGES):
        medallion.refresh(full=True)
    assert_layers_match_ticks(store, SPARSE_WEEK_TICKS[:10])
    assert spark.sql(f"SHOW TABLES IN {store.schema} LIKE '*draft*'").isEmpty()
    reopened_store = Store(spark, f"{store.schema}_again", store.root)
    assert list_data_files(reopened_store) == list_data_files(store)
    medallion.refresh(full=True)
    write_landing_file(landing, "c.json", SPARSE_WEEK_TICKS[20:30])
    medallion.refresh()
    assert_layers_match_ticks(store, SPARSE_WEEK_TICKS[:30])


def test_late_tick_rewrites_only_affected_partitions(store, landing, medallion):
    ticks = [
        trade._replace(symbol=f"S{n}")
        for trade in SPARSE_WEEK_TICKS[::2]
        for n in range(12)
    ]
    write_landing_file(landing, "a.json", ticks)
    medallion.refresh()
    files_before = list_data_files(store)
    medallion.refresh()
    assert list_data_files(store) == files_before

    late_tick = tick(3 * DAY + 23 * HOUR, 500.0, "S1")
    write_landing_file(landing, "b.json", [late_tick])
    with crash_during_swap(tables.MOVING_AVERAGES):
        medallion.refresh()
    medallion.refresh()
    assert_layers_match_ticks(store, [*ticks, late_tick])
    rewritten_paths = " ".join(sorted(files_before - list_data_files(store)))
    assert re.findall(r"/(?!gold_signals)(\w+)/v1/(day=[\d-]+)", rewritten_paths) == [
        ("gold_daily_summary", "day=2024-03-09"),
        ("gold_moving_avgs", "day=2024-03-09"),
        ("gold_moving_avgs", "day=2024-03-10"),
        ("gold_moving_avgs", "day=2024-03-11"),
        ("gold_moving_avgs", "day=2024-03-12"),
        ("silver_ohlc_1m", "day=2024-03-09"),
    ]
    assert len(store.partitions(tables.CANDLES, day="2024-03-09")) == SYMBOL_BUCKETS


def test_refresh_recovers_from_crashes_between_layers(store, landing, medallion):
    crash_points = [
        None,
        tables.SILVER_TRADES,
        gold.PARTS.recent,
        tables.MOVING_AVERAGES,
        None,
    ]
    for index, table in enumerate(crash_points):
        write_landing_file(
            landing, f"{index}.json", SPARSE_WEEK_TICKS[index * 40 : (index + 1) * 40]
        )
        with crash_after_writing(table):
            medallion.refresh()
    assert_layers_match_ticks(store, SPARSE_WEEK_TICKS)
    all_rules_df = store.read(tables.EXPECTATION_LOG).filter(
        "expectation = 'all_rules'"
    )
    assert all_rules_df.groupBy().sum("passed").first()[0] == len(SPARSE_WEEK_TICKS)


def test_large_backlog_is_processed_in_multiple_batches(
    store, landing, medallion, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.landing.BYTES_PER_BATCH", 1)
    for index in range(3):
        write_landing_file(landing, f"{index}.json", SPARSE_WEEK_TICKS[index::3])
    medallion.refresh()
    assert len(store.partitions(tables.EXPECTATION_LOG)) >= 3
    assert_layers_match_ticks(store, SPARSE_WEEK_TICKS)


def test_refresh_without_usable_trades_builds_empty_tables(
    spark, store, landing, medallion
):
    medallion.refresh()
    assert all(spark.table(store.name(table)).isEmpty() for table in SERVED_TABLES)
    write_landing_file(landing, "blank.json", [])
    medallion.refresh()
    write_landing_file(landing, "timeless.json", [tick(0)._replace(trade_time=None)])
    medallion.refresh()
    assert [store.read(table).count() for table in SERVED_TABLES] == [1, 1, 0, 0, 0, 0]


def test_backfill_applies_new_rules_only_within_date_range(
    spark, store, landing, medallion
):
    write_landing_file(landing, "a.json", SPARSE_WEEK_TICKS[:60])
    medallion.refresh()
    write_landing_file(landing, "b.json", SPARSE_WEEK_TICKS[60:])
    medallion.refresh()
    bronze_files = list_data_files(store, [tables.BRONZE_TICKS])

    bands_df = builders.create_df(
        spark, "price_bands", [("AAA", 1.0, 2.0), ("BBB", 1.0, 2.0)]
    )
    replace(medallion, bands=bands_df).backfill(date(2024, 3, 8), date(2024, 3, 8))
    assert_layers_match_ticks(
        store, [t for t in SPARSE_WEEK_TICKS if (t.trade_time - START) // DAY != 2]
    )
    medallion.backfill(date(2024, 3, 8), date(2024, 3, 9))
    assert_layers_match_ticks(store, SPARSE_WEEK_TICKS)
    assert list_data_files(store, [tables.BRONZE_TICKS]) == bronze_files


def test_update_candles_is_idempotent_for_replayed_batch(spark, store):
    gold.update_candles(
        store, builders.create_trades_df(spark, [tick(5, 10.0)]), batch_id=0
    )
    for _ in range(2):
        late_trades_df = builders.create_trades_df(
            spark, [tick(1, 9.0), tick(MINUTE, 8.0)]
        )
        gold.update_candles(store, late_trades_df, batch_id=1)
    assert_rows(
        gold.changed_candles(store, 1).select(
            "open", "trade_count", "late_count", "change_type"
        ),
        [(9.0, 2, 1, "updated"), (8.0, 1, 1, "inserted")],
    )


def test_reconciliation_flags_missing_or_mismatched_days(spark):
    ticks = [tick(day * DAY) for day in range(4)]
    summary_ticks = [ticks[0], ticks[1], ticks[3]._replace(price=1.0), tick(4 * DAY)]
    report_df = reconcile_layers(
        builders.create_trades_df(spark, ticks),
        builders.create_candles_df(spark, [ticks[0], ticks[2], ticks[3]]),
        daily_summary(builders.create_candles_df(spark, summary_ticks)),
    )
    assert [row.agrees for row in sorted(records(report_df))] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_cli_runs_end_to_end_from_replay_to_dashboard(spark, store, landing, tmp_path):
    def run_cli(*args):
        cli.main([*map(str, args), "--schema", store.schema], spark)

    source = tmp_path / "captured.jsonl"
    source.write_text("\n".join(map(builders.wire_line, EXAMPLE_TICKS)))
    cli.main(
        ["replay", f"--source={source}", f"--landing={landing}", "--batch-size=2"],
        spark,
    )
    run_cli("refresh", "--landing", landing)
    run_cli("compact", "--landing", landing)
    run_cli("withdraw", "unknown.json", "--landing", landing)
    run_cli("history", "--out", tmp_path / "history")
    assert spark.read.parquet(str(tmp_path / "history" / "expectations")).count() == 5
    run_cli("verify")
    run_cli("dashboard", "--symbol", "BBB", "--out", tmp_path / "tiles")
    volumes_df = spark.read.parquet(str(tmp_path / "tiles" / "volume_by_symbol"))
    assert_rows(volumes_df, [("AAA", 9.0), ("BBB", 8.0)])
    store.reset(tables.DAILY_SUMMARY)
    with pytest.raises(SystemExit, match="disagree on 3 symbol-days"):
        run_cli("verify")
