"""Tests for WARC archive processing, using synthetic records and simulated corruption."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from tests.compare import assert_rows, records
from tests.faults import fail_first_task_attempts
from tests.llm.samples import generate_text, add_conflicting_columns
from tickloom.llm import warc

EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGE_COLUMNS = "page_id bigint, url string, html string"


def record(number, block):
    headers = f"WARC-Type: resource\r\nwarc-record-id: <{number}>\r\nContent-Length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def paths(spark, *files):
    return spark.createDataFrame(
        [(file and str(file),) for file in files], "path string"
    )


def round_trip(pages, folder, **options):
    archives_df = warc.write_archives(pages, f"{folder}/streams", **options)
    warc.normalise_archives(archives_df, f"{folder}/seekable")
    return warc.read_records(warc.read_index(pages.sparkSession, f"{folder}/seekable"))


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    raw_records = list(
        map(record, range(3), [b"", EMBEDDED_WARC_HEADER.encode(), b"x" * 3_000_000])
    )
    source = tmp_path / "a crawl.warc.gz"
    source.write_bytes(gzip.compress(b"".join(raw_records)))
    sources_df = paths(spark, source, source, None)
    (result,) = records(warc.normalise_archives(sources_df, f"{tmp_path}/n"))
    assert (result.records, result.damage) == (3, None)
    data = to_local_path(result.path).read_bytes()
    index_df = warc.read_index(spark, f"{tmp_path}/n")
    members = [
        data[entry.offset : entry.offset + entry.length] for entry in records(index_df)
    ]
    assert (
        b"".join(members) == data and list(map(gzip.decompress, members)) == raw_records
    )
    fetched_df = warc.read_records(index_df.filter("record_id = '<1>'"))
    assert_rows(
        fetched_df.select("record_type", "payload"),
        [("resource", EMBEDDED_WARC_HEADER.encode())],
    )


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_warc = record(0, b"first") + record(1, generate_text(5000, 0).encode())
    contents = {
        "cut": gzip.compress(valid_warc)[:-500],
        "short": gzip.compress(valid_warc[:-9]),
        "junk": gzip.compress(valid_warc + b"junk"),
        "plain": valid_warc,
        "empty": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    sources_df = paths(spark, *(tmp_path / name for name in contents))
    results = records(warc.normalise_archives(sources_df, str(tmp_path / "out")))
    assert {
        Path(row.source).name: (row.records, bool(row.damage)) for row in results
    } == {
        "cut": (1, True),
        "short": (1, True),
        "junk": (2, True),
        "plain": (0, True),
        "empty": (0, False),
    }
    assert warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).count() == 4
    with pytest.raises(FileExistsError):
        warc.normalise_archives(sources_df, str(tmp_path / "out"))


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)
    long_page = generate_text(300_000, "long")
    rows = [
        (1, "http://a/\r\nPage-ID: 7", EMBEDDED_WARC_HEADER),
        *[(2, "http://b/", EMBEDDED_WARC_HEADER)] * 2,
    ]
    rows += [(3, None, None), (4, "", ""), (None, "http://c/", long_page)]
    pages_df = add_conflicting_columns(spark.createDataFrame(rows, PAGE_COLUMNS))
    pages_df = fail_first_task_attempts(pages_df.drop("a.b"))
    results = records(round_trip(pages_df, tmp_path, min_revisit_bytes=1))
    actual = (
        (row.url, row.page_id, row.record_type, row.payload.decode()) for row in results
    )
    assert sorted(actual) == [
        ("about:blank", 3, "response", ""),
        ("about:blank", 4, "response", ""),
        ("http://a/%20%20Page-ID:%207", 1, "revisit", ""),
        ("http://b/", 2, "response", EMBEDDED_WARC_HEADER),
        ("http://b/", 2, "revisit", ""),
        ("http://c/", None, "response", long_page),
    ]
    payloads = {row.record_id: row.payload for row in results}
    for row in results:
        digest = hashlib.sha1(payloads[row.refers_to or row.record_id]).digest()
        assert row.payload_digest == f"sha1:{base64.b32encode(digest).decode()}"


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark.createDataFrame([], PAGE_COLUMNS), tmp_path).isEmpty()
