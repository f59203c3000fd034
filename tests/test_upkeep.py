"""Tests for medallion run logs, compaction and amendments. The malformed lines are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from tests import builders
from tests.builders import START, write_landing_file, tick, wire_line
from tests.compare import assert_rows, assert_same_rows, records
from tests.faults import crash_after_writing, crash_during_swap
from tests.layers import SPARSE_WEEK_TICKS, assert_layers_match_ticks, list_data_files
from tickloom.functions.clock import DAY, HOUR
from tickloom.plans import amendments, silver, tables
from tickloom.queries import upkeep
from tickloom.sources import folders
from tickloom.sources.store import Store


def test_each_run_is_logged_once_despite_crashes_and_no_op_refreshes(
    store, landing, medallion
):
    write_landing_file(landing, "a.json", [tick(0), tick(1, price=-1.0)])
    with crash_after_writing(tables.EXPECTATION_LOG):
        medallion.refresh()
    (landing / "b.json").write_text('{"t": 1}')
    medallion.refresh()
    medallion.refresh()
    (landing / "c.json").write_text('{"t": 1.5, "venue": null}')
    with crash_after_writing(tables.SCHEMA_VERSIONS):
        medallion.refresh()
    medallion.refresh()
    history = silver.expectation_history(store).filter("expectation = 'valid_price'")
    assert_rows(history.drop("expectation"), [(1, 1, 2), (2, 0, 0), (3, 0, 1)])
    versions = store.served(tables.SCHEMA_VERSIONS).filter(
        "field_name IN ('t', 'venue')"
    )
    assert_rows(
        versions.drop("value_types"),
        [
            (1, "t", "long", "added", 2),
            (2, "t", "long", "unchanged", 0),
            (3, "t", "double", "retyped", 1),
            (3, "venue", "string", "added", 1),
        ],
    )


def test_interrupted_or_repeated_compaction_preserves_rows(
    store, landing, medallion, monkeypatch
):
    for file_id in range(2):
        write_landing_file(landing, f"{file_id}.json", SPARSE_WEEK_TICKS[file_id:60:3])
        medallion.refresh()
    expected_rows = store.served(tables.BRONZE_TICKS).toArrow()
    original_reveal = folders.reveal

    def crash_before_commit(spark, staging_path, path):
        if staging_path.endswith("_compacted"):
            raise RuntimeError("simulated crash")
        original_reveal(spark, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(folders, "reveal", crash_before_commit)
        medallion.compact_bronze()
    store = Store(store.spark, f"{store.schema}_restarted", store.root)
    medallion = replace(medallion, store=store)
    medallion.compact_bronze(file_bytes=1000)
    assert_same_rows(store.served(tables.BRONZE_TICKS), expected_rows)
    compacted_files = list_data_files(store, [tables.BRONZE_TICKS])
    assert len(compacted_files) == len(store.partitions(tables.BRONZE_TICKS)) == 1

    write_landing_file(landing, "2.json", SPARSE_WEEK_TICKS[2:60:3])
    medallion.refresh()
    medallion.compact_bronze()
    assert compacted_files < list_data_files(store, [tables.BRONZE_TICKS])
    assert store.read(tables.BRONZE_TICKS).count() == 60
    assert_layers_match_ticks(store, SPARSE_WEEK_TICKS[:60])


def test_compaction_changes_only_file_count_in_maintenance_report(spark, tmp_path):
    line = wire_line(tick(0))
    files = {f"{file_id}.json": [line, "", "{bad"] for file_id in range(4)}
    data_dir = builders.write_datasets(
        tmp_path, landing_lines=builders.build_landing_rows(files)
    )
    stages = records(upkeep.bronze_live_maintenance(spark, data_dir))
    report = {row.stage: row[1:] for row in stages}
    size = len(line) + len("{bad")
    assert report["after"] == (*report["before"][:4], 1) == (3, 6, 3 * size, 3, 1)
    assert report["resumed"][:4] == (4, 8, 4 * size, 4) and report["before"][4] > 1


def test_repair_is_idempotent_and_survives_crash_and_backfill(
    spark, store, landing, medallion
):
    write_landing_file(
        landing, "a.json", [*[tick(HOUR, price=0.0)] * 3, *SPARSE_WEEK_TICKS[:80]]
    )
    medallion.refresh()
    bronze_files = list_data_files(store, [tables.BRONZE_TICKS])
    corrected_tick = tick(HOUR, 900.0)
    valid_line = wire_line(corrected_tick)
    correction_rows = [
        (1, "a.json", 1, None),
        (9, "a.json", 1, valid_line),
        (2, "a.json", 2, valid_line),
    ]
    correction_rows += [
        (3, "a.json", 2, None),
        (4, "A.JSON", 3, valid_line),
        (5, "a.json", 4, valid_line),
    ]
    corrections = builders.create_df(spark, "line_corrections", correction_rows)
    with crash_during_swap(tables.CANDLES):
        medallion.repair(corrections)
    write_landing_file(landing, "b.json", SPARSE_WEEK_TICKS[80:90])
    medallion.refresh()
    medallion.repair(corrections)
    assert_layers_match_ticks(store, [corrected_tick, *SPARSE_WEEK_TICKS[:90]])
    medallion.backfill(date(2024, 3, 6), date(2024, 3, 6))
    assert_layers_match_ticks(store, [corrected_tick, *SPARSE_WEEK_TICKS[:90]])
    assert_rows(medallion.rejected_lines().select("_ingest_line"), [(2,), (3,)])
    assert bronze_files < list_data_files(store, [tables.BRONZE_TICKS])


def test_tables_match_remaining_files_after_withdrawal(store, landing, medallion):
    retained_ticks = [
        trade
        for trade in SPARSE_WEEK_TICKS[:130]
        if (trade.trade_time - START) // DAY != 2
    ]
    null_time_tick = tick(0)._replace(trade_time=None)
    invalid_tick = tick(0, price=0.0)
    write_landing_file(landing, "kept.json", retained_ticks)
    write_landing_file(
        landing, "gone.json", [*SPARSE_WEEK_TICKS[47:72], null_time_tick, invalid_tick]
    )
    medallion.refresh()
    withdrawn_files = medallion.source_files().filter("_ingest_file LIKE '%/gone.json'")
    with crash_during_swap(tables.SILVER_TRADES):
        medallion.withdraw(withdrawn_files)
    medallion.refresh()
    assert_layers_match_ticks(store, retained_ticks)
    data_files = list_data_files(store)
    medallion.withdraw(withdrawn_files)
    assert list_data_files(store) == data_files and medallion.rejected_lines().isEmpty()
    changes = (
        amendments.withdrawn_candles(store)
        .groupBy("change_type", "trade_count")
        .count()
    )
    assert_rows(changes, [("updated", 1, 1), ("deleted", 0, 24)])
    write_landing_file(landing, "later.json", SPARSE_WEEK_TICKS[47:49])
    medallion.refresh()
    assert_layers_match_ticks(store, retained_ticks + SPARSE_WEEK_TICKS[47:49])


def test_missing_trade_is_recovered_once_from_first_valid_message(
    spark, store, landing, medallion
):
    landed = tick(0, trade_id=1)
    missing = tick(5, 50.0, trade_id=2)
    write_landing_file(landing, "a.json", [landed])
    feed_ticks = [
        missing._replace(price=0.0),
        missing,
        missing._replace(price=51.0),
        landed._replace(price=1.0),
    ]
    feed_ticks += [tick(9, trade_id=None), tick(9, 1e6, trade_id=3)]
    frames = [
        (message_id, START, wire_line(trade, "enveloped"))
        for message_id, trade in enumerate(feed_ticks)
    ]
    messages = builders.create_df(spark, "feed_messages", frames)
    medallion = replace(
        medallion, bands=builders.create_df(spark, "price_bands", [("AAA", 1.0, 1e3)])
    )
    assert [medallion.recover(messages).count() for _ in range(2)] == [1, 0]
    assert len(list(landing.iterdir())) == 2
    assert_layers_match_ticks(store, [landed, missing])
