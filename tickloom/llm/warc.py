"""WARC utilities: write pages, make whole-file gzip archives seekable, and read records by offset.

An archive stored as a single gzip stream can only be read sequentially. `normalise_archives`
decompresses it once, writes each record as a separate gzip member, and builds a sidecar index.
Spark can then filter and partition the index, and tasks get random access to every record.
"""

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.arrays import get_bytes_and_offsets
from tickloom.llm.exact_dedup import mark_exact_duplicates
from tickloom.llm.files import create_output_dir, publishing, open_random_access
from tickloom.llm.frames import limit_arrow_batch_size, checkpoint_and_cleanup
from tickloom.sources.folders import qualify_path

ARCHIVE_BYTES = 1 << 30
FAST_COMPRESSION = 1
_GZIP_FORMAT = 31
_BATCH_BYTES = 8 << 20
_READ_BYTES = 1 << 20
_INDEX_SUFFIX = ".index.jsonl"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")

_RECORD_COLUMNS = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("page_id", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
# WARC header field for each column above except `payload`, in the same order.
_RECORD_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "page-id",
    "warc-refers-to",
    "warc-payload-digest",
)


def sha1_base32(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32 (four characters per five hex digits)."""
    hex_digest = sha1(payload)
    groups = (
        lpad(conv(hex_digest.substr(start, 5), 16, 32), 4, "0")
        for start in range(1, 41, 5)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = FAST_COMPRESSION,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to new single-stream gzip archives.

    Among pages with identical HTML of at least `min_revisit_bytes`, the one with the largest ID
    becomes a response record and the rest, including duplicate rows, become revisit records that
    refer to it. Null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and
    a null ID is omitted. Returns each archive's `path` and number of `records`.
    """
    folder = create_output_dir(pages.sparkSession, folder)
    limit_arrow_batch_size(pages.sparkSession)
    pages = pages.select("page_id", "url", "html")
    marked_pages = mark_exact_duplicates(
        pages, "largest", id_column="page_id", text_column="html"
    )
    records = _build_records(
        marked_pages, min_revisit_bytes, captured_at or datetime.now(UTC)
    )
    write_partition = partial(
        _write_streams, folder=folder, level=level, limit=ARCHIVE_BYTES
    )
    return checkpoint_and_cleanup(
        records.mapInArrow(write_partition, "path string, records bigint")
    )


def normalise_archives(
    archives: DataFrame, folder: str, level: int = FAST_COMPRESSION
) -> DataFrame:
    """Rewrite the gzipped archives in column `path` into a new folder, one gzip member per record.

    Each archive is streamed by one task and gets a sidecar index; record bytes are unchanged.
    Null and duplicate paths are skipped. Returns each archive's `source`, new `path`, number of
    `records`, and `damage`, the error that stopped the read, if any. Complete records before the
    error are preserved.
    """
    folder = create_output_dir(archives.sparkSession, folder)
    sources = checkpoint_and_cleanup(archives.select("path").dropna().distinct())
    normalise_partition = partial(_normalise_batches, folder=folder, level=level)
    return checkpoint_and_cleanup(
        sources.repartition(max(sources.count(), 1)).mapInArrow(
            normalise_partition,
            "source string, path string, records bigint, damage string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each record's ID, type, URL and gzip member location."""
    columns = "record_id string, record_type string, url string, file string"
    return (
        spark.read.schema(f"{columns}, offset bigint, length bigint")
        .json(folder, pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST")
        .withColumn("file", concat(lit(f"{qualify_path(spark, folder)}/"), "file"))
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by any subset of the rows from `read_index`.

    Returns `record_id`, `record_type`, `url`, `page_id`, `refers_to` (the original record of a
    revisit), the declared `payload_digest`, and the `payload` with HTTP headers stripped.
    """
    locations = index.select("file", "offset", "length").sortWithinPartitions(
        "file", "offset"
    )
    records = locations.mapInArrow(_fetch_records, from_arrow_schema(_RECORD_COLUMNS))
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    """Serialise pages marked by `mark_exact_duplicates` into a binary WARC `record` column."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = regexp_replace(col("url").cast("string"), r"[\x00-\x20\x7F]", "%20")
    pages = pages.withColumn("payload", payload).withColumns(
        {
            "digest": sha1_base32(col("payload")),
            "is_revisit": ~col("kept") & (F.length("payload") >= min_revisit_bytes),
            "http_head": format_string(
                "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                "Content-Length: %s\r\n\r\n",
                F.length("payload"),
            ).cast("binary"),
        }
    )
    is_revisit = col("is_revisit")
    block = when(is_revisit, col("http_head")).otherwise(concat("http_head", "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("kept")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": when(url != "", url).otherwise("about:blank"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("keep_id"), lit(True))),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    separator = lit(b"\r\n\r\n")
    return pages.select(
        concat(header.cast("binary"), separator, block, separator).alias("record")
    )


def _record_id(page_id: Column, is_original: Column) -> Column:
    """Build a name-based UUID so that a revisit can reference its response without a join."""
    hex_digest = md5(concat_ws(" ", page_id, is_original, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_streams(
    batches: Iterable[pa.RecordBatch], folder: str, level: int, limit: int
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    for file_number, first_batch in enumerate(batches):
        path = f"{folder}/pages-{TaskContext.get().partitionId():05}-{file_number:03}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        record_count = 0
        with publishing(path) as archive:
            for batch in chain([first_batch], batches):
                archive.write(
                    compressor.compress(get_bytes_and_offsets(batch["record"])[0])
                )
                record_count += len(batch)
                if archive.tell() >= limit:
                    break
            archive.write(compressor.flush())
        yield pa.record_batch({"path": [path], "records": [record_count]})


def _normalise_batches(
    batches: Iterable[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for source in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        # Prefix a hash of the source path, as archives in different folders may share a name.
        source_hash = hashlib.sha256(source.encode()).hexdigest()[:12]
        path = f"{folder}/{source_hash}-{source.rpartition('/')[2]}"
        record_count, error = _normalise_archive(source, path, level)
        result = {"source": [source], "path": [path], "records": [record_count]}
        yield pa.record_batch(result | {"damage": pa.array([error], pa.string())})


def _normalise_archive(source: str, path: str, level: int) -> tuple[int, str | None]:
    record_count = 0
    with (
        open_random_access(source) as source_file,
        publishing(path + _INDEX_SUFFIX) as index,
        publishing(path) as archive,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=source_file), level
            ):
                entry = {
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "file": path.rpartition("/")[2],
                    "offset": archive.tell(),
                    "length": len(member),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                archive.write(member)
                record_count += 1
        except (EOFError, ValueError, zlib.error, gzip.BadGzipFile) as error:
            return record_count, str(error)
    return record_count, None


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the full record compressed as one gzip member."""
    while (parsed_header := _read_header(stream)) is not None:
        header, fields, remaining_bytes = parsed_header
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        chunks = [compressor.compress(header)]
        while remaining_bytes and (
            data := stream.read(min(remaining_bytes, _READ_BYTES))
        ):
            chunks.append(compressor.compress(data))
            remaining_bytes -= len(data)
        terminator = stream.readline(2) + stream.readline(2)
        if remaining_bytes or not _HEADER_TERMINATOR.fullmatch(terminator):
            raise ValueError("a record does not end where its Content-Length says")
        yield fields, b"".join(
            [*chunks, compressor.compress(terminator), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str], int] | None:
    """Return the next raw header, its fields by lowercase name and content length; None at EOF."""
    while (line := stream.readline(_READ_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    header = bytearray(line)
    while line.strip() and len(header) < _READ_BYTES:
        header += (line := stream.readline(_READ_BYTES))
    pairs = (
        text.partition(":") for text in header.decode(errors="replace").split("\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return bytes(header), fields, int(fields["content-length"])


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    rows, batch_bytes = [], 0
    for path, members in groupby(locations, itemgetter(0)):
        with open_random_access(path) as archive:
            for _, offset, length in members:
                record = zlib.decompress(archive.read_at(length, offset), _GZIP_FORMAT)
                rows.append(_parse_record(record))
                batch_bytes += len(record)
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_COLUMNS)
                    rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_COLUMNS)


def _parse_record(record: bytes) -> tuple:
    stream = io.BytesIO(record)
    _, fields, length = _read_header(stream)
    payload = stream.read(length)
    if fields.get("content-type", "").startswith("application/http"):
        terminator = _HEADER_TERMINATOR.search(payload)
        payload = payload[terminator.end() :] if terminator else b""
    return *map(fields.get, _RECORD_FIELDS), payload
