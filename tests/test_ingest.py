"""Tests for writing landing files and ingesting them into Bronze. Malformed lines are synthetic."""

import gzip
import json
import os
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests import builders
from tests.builders import START, write_landing_file, tick, wire_line
from tests.compare import assert_rows, records
from tests.faults import crash_after_writing
from tickloom.functions.clock import DAY
from tickloom.plans import bronze, exports, recovery, tables
from tickloom.queries import ingest
from tickloom.session import settings
from tickloom.sources import archive, landing
from tickloom.sources.datasets import FEED_MESSAGES, LANDING_FILES, LANDING_LINES
from tickloom.streaming.capture import CAPTURED_TRADES, capture_trades
from tickloom.streaming.runner import run_available_now

FILES = {
    "a.json": builders.build_edge_case_lines(),
    "_hidden: 100%+é.gz": ["\N{BYTE ORDER MARK}{}", "x" * 50_000],
    "blank.json": ["", " \t"],
    **{f"{n}.json": [wire_line(tick(n))] * n for n in range(1, 7)},
}
EXPECTED_ROWS = [
    row for row in builders.build_landing_rows(FILES) if row[2].strip(" \t")
]


@pytest.fixture
def data_dir(tmp_path):
    listing = [
        ("a.json", 1, START + DAY - 1),
        *((f"{n}.json", 1, START + DAY) for n in range(9)),
    ]
    return builders.write_datasets(
        tmp_path,
        landing_lines=builders.build_landing_rows(FILES),
        landing_files=listing,
    )


def test_ingest_preserves_lines_and_file_names_when_files_are_split(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(archive, "LINES_PER_PIECE", 4)
    assert_rows(
        ingest.bronze_ticks_ingest(spark, data_dir),
        [(name, line) for name, _, line in EXPECTED_ROWS],
    )


def test_restore_files_preserves_content_across_arrow_batches(spark, tmp_path):
    files = {
        f"{size}.json": [f"é{size}" * (n % 3) for n in range(size)]
        for size in range(1, 12)
    }
    lines_df = builders.create_df(
        spark, "landing_lines", builders.build_landing_rows(files)[::-1]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        archive.restore_files(lines_df, str(tmp_path))
    restored = {path.name: path.read_text("utf-8") for path in tmp_path.iterdir()}
    assert restored == {name: "\n".join(lines) + "\n" for name, lines in files.items()}


def test_each_file_is_ingested_exactly_once_regardless_of_age(store, tmp_path):
    landing_dir = tmp_path / "missing"
    bronze.ingest(store, str(landing_dir))
    assert landing_dir.is_dir()
    write_landing_file(landing_dir, "new.json", [tick(0)])
    bronze.ingest(store, str(landing_dir))
    write_landing_file(landing_dir, "old.json", [tick(1), tick(2)])
    os.utime(landing_dir / "old.json", (1e9, 1e9))
    for _ in range(2):
        bronze.ingest(store, str(landing_dir))
        assert store.read(tables.BRONZE_TICKS).count() == 3


def test_lines_are_numbered_per_file_across_splits(spark, store, tmp_path):
    files = {
        f"{size}.json": [f"{n}" * (n % 4) for n in range(1, size)]
        for size in (3, 9, 900)
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(["", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        bronze.ingest(store, str(tmp_path))
    bronze_df = store.read(tables.BRONZE_TICKS)
    assert len(bronze_df.inputFiles()) > len(files)
    assert_rows(
        bronze_df.select(landing.file_name("_ingest_file"), "_ingest_line", "raw_line"),
        [
            (name, line_no + 1, line)
            for name, line_no, line in builders.build_landing_rows(files)
            if line
        ],
    )


def test_small_file_is_read_only_once(store, tmp_path, monkeypatch):
    (tmp_path / "ticks.json").write_text("one\n\nthree\n")
    original_write_batch = store.write_batch

    def blank_source_and_write_batch(*args):
        (tmp_path / "ticks.json").write_text(" " * 11)
        original_write_batch(*args)

    monkeypatch.setattr(store, "write_batch", blank_source_and_write_batch)
    bronze.ingest(store, str(tmp_path))
    bronze_df = store.read(tables.BRONZE_TICKS)
    assert_rows(
        bronze_df.select("_ingest_line", "raw_line"), [(1, "one"), (3, "three")]
    )


@pytest.mark.parametrize(
    "whole_bytes", [0, 1 << 20], ids=["line by line", "in one piece"]
)
def test_ingest_matches_text_reader_for_edge_case_files(
    store, tmp_path, whole_bytes, monkeypatch
):
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", whole_bytes)
    # All contents, corrupt or not, are synthetic. Non-blank lines start with their line number.
    contents = {
        "ends [a]{b,c}*.json": b"1\r\n2\r\r\n4\n \t\n6",
        "day=1/marked 100%+.json": "\ufeff1é\n2\ufeff\u2028\x0b\r".encode(),
        "corrupted.json": b"1\xff\n\n3\xc3",
        "packed.json.gz": gzip.compress(b"\n2\n3\n"),
        "empty.json": b"",
    }
    (tmp_path / "day=1").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with settings(store.spark, {"spark.sql.sources.binaryFile.maxLength": whole_bytes}):
        bronze.ingest(store, str(tmp_path))
    columns = ["_ingest_file", "hex(raw_line)"]
    expected = (
        landing.read_lines(store.spark, str(tmp_path)).selectExpr(*columns).collect()
    )
    bronze_df = store.read(tables.BRONZE_TICKS)
    assert (
        len(expected) == 10 and bronze_df.select("_ingest_ts").distinct().count() == 1
    )
    assert_rows(
        bronze_df.selectExpr(*columns, "_ingest_line"),
        [(file, hex_line, int(hex_line[1])) for file, hex_line in expected],
    )


def test_list_files_includes_empty_and_nested_files_and_skips_hidden(spark, tmp_path):
    sizes = {"failed.json": 0, "a/b/deep.json": 3, "_staging/x.json": 1, ".tmp": 1}
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x" * size)
    listing_df = landing.list_files(spark, str(tmp_path)).select(
        "file_name", "size_bytes"
    )
    assert_rows(listing_df, [("failed.json", 0), ("deep.json", 3)])


def test_uncommitted_batch_is_not_visible_to_readers(store, tmp_path):
    write_landing_file(tmp_path, "first.json", [tick(0)])
    bronze.ingest_standalone(store, str(tmp_path))
    for index in range(8):
        write_landing_file(tmp_path, f"{index}.json", [tick(index)] * (9 - index))
    assert recovery.ingest_until(store, str(tmp_path), "7.json")
    assert store.read(tables.BRONZE_STANDALONE).count() == 1
    bronze.ingest_standalone(store, str(tmp_path))
    assert store.read(tables.BRONZE_STANDALONE).count() == 45


def test_backlog_is_ingested_in_bounded_batches_of_whole_files(spark, data_dir):
    rows = records(ingest.paced_backlog_ingest(spark, data_dir))
    expected_counts = Counter(name for name, _, _ in EXPECTED_ROWS)
    assert sorted((row.file_name, row.tick_count) for row in rows) == sorted(
        expected_counts.items()
    )
    assert max(Counter(row.batch_no for row in rows).values()) == 3


def test_compaction_reports_one_file_per_landing_day(spark, data_dir):
    def get_expected_stats(*file_names):
        lines = [line for name, _, line in EXPECTED_ROWS if name in file_names]
        return len(file_names), len(lines), sum(len(line.encode()) for line in lines), 1

    assert_rows(
        ingest.bronze_compaction(spark, data_dir),
        [
            (None, *get_expected_stats("_hidden: 100%+é.gz")),
            (date(2024, 3, 6), *get_expected_stats("a.json")),
            (
                date(2024, 3, 7),
                *get_expected_stats(*(f"{n}.json" for n in range(1, 7))),
            ),
        ],
    )


def test_compaction_splits_large_partitions_and_is_idempotent(spark, store, data_dir):
    lines_df = LANDING_LINES.read(spark, data_dir)
    listing_df = LANDING_FILES.read(spark, data_dir)
    for _ in range(2):
        bronze.compact(store, lines_df, listing_df, file_bytes=1000)
    compacted_df = store.read(tables.BRONZE_COMPACTED)
    assert_rows(compacted_df.drop("landing_day"), EXPECTED_ROWS)
    assert sum("2024-03-07" in path for path in compacted_df.inputFiles()) > 1


def test_stored_schema_evolves_across_batches(spark, store):
    for batch_id, files in enumerate(
        [{"a": ['{"p": 1}']}, {"b": ['{"p": 1.5, "x": true}']}]
    ):
        lines_df = builders.create_df(
            spark, "landing_lines", builders.build_landing_rows(files)
        )
        bronze.extend_schema(store, lines_df, batch_id)
    assert_rows(
        bronze.load_schema(store),
        [("p", "double", 2, 0, "a"), ("x", "boolean", 1, 0, "b")],
    )


def test_replay_writes_small_files_with_ingest_time_and_reports_counts(spark, tmp_path):
    frames = [wire_line(tick(n, symbol=None), "enveloped") for n in range(23)]
    frames += [wire_line(tick(0, "abc")), '{"result": null}', None]
    messages_df = builders.create_df(
        spark, "feed_messages", [(0, START, text) for text in frames]
    )
    first_run, second_run = (
        exports.land_feed(messages_df, str(tmp_path / "new"), 4) for _ in range(2)
    )
    assert first_run.folder < second_run.folder
    files = [
        path.read_text().splitlines() for path in Path(first_run.folder).glob("*.json")
    ]
    assert (
        first_run.ticks_landed,
        first_run.files_written,
        first_run.payloads_rejected,
    ) == (23, len(files), 1)
    assert sum(map(len, files)) == 23 and max(map(len, files)) == 4
    record = json.loads(files[0][0])
    assert record["symbol"] is None and record["is_buyer_maker"] is False
    assert datetime.fromisoformat(record["ingest_time"]).tzinfo == UTC


def test_existing_delivery_is_not_overwritten(spark, tmp_path):
    write_json = spark.range(1).write.json
    landing.deliver(spark, str(tmp_path), "same", write_json)
    with pytest.raises(FileExistsError):
        landing.deliver(spark, str(tmp_path), "same", write_json)
    assert landing.read_lines(spark, str(tmp_path)).count() == 1


def test_capture_writes_full_payloads_as_json_lines_exactly_once(
    spark, store, tmp_path
):
    payload = json.loads(wire_line(tick(0))) | {
        "route": {"hops": [1, 2.5]},
        "note": "a\nb",
    }
    frames = [
        payload,
        {"data": payload},
        payload | {"s": "OTHER"},
        payload | {"e": "aggTrade"},
    ]
    messages = [
        (n, START, json.dumps(frame, indent=1)) for n, frame in enumerate(frames)
    ]
    stream_df = FEED_MESSAGES.stream(
        spark, builders.write_datasets(tmp_path, feed_messages=messages)
    )
    subscriptions_df = builders.create_df(
        spark, "feed_subscriptions", [("aaa", None), ("AAA", None)]
    )
    for table in (CAPTURED_TRADES, None, None):
        with crash_after_writing(table):
            run_available_now(
                capture_trades(
                    store, stream_df, subscriptions_df, str(tmp_path / "captured")
                )
            )
    rows = landing.read_lines(spark, str(tmp_path / "captured")).collect()
    assert [json.loads(row.raw_line) for row in rows] == [payload, payload]


def test_exported_files_are_sorted_by_trade_time(spark, market, tmp_path):
    exports.write_wire_lines(
        builders.create_trades_df(spark, market), str(tmp_path / "wire")
    )
    for path in (tmp_path / "wire").glob("part-*"):
        payloads = [json.loads(line) for line in path.read_text().splitlines()]
        assert all(list(payload) == list("eEstpqTmM") for payload in payloads)
        assert [payload["T"] for payload in payloads] == sorted(
            payload["T"] for payload in payloads
        )
