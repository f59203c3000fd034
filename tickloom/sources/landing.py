"""Read and write the landing folder, where producers add JSON Lines files for ingestion."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    split,
    substring_index,
    timestamp_micros,
    unix_micros,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tickloom.execution import (
    broadcast_if_small,
    materialize,
    create_single_row_df,
    register_module_by_value,
    ensure_parallelism,
)
from tickloom.functions import ColumnOrName
from tickloom.functions.wire import has_content
from tickloom.session import settings
from tickloom.sources import folders
from tickloom.sources.task_files import task_file_system

register_module_by_value(__name__)

# Larger backlogs are split into multiple micro-batches, so a failure loses only one batch's work.
BYTES_PER_BATCH = 1 << 40

# Plain-text files up to this size are read whole rather than line by line.
WHOLE_FILE_BYTES = 4 << 20

_PLAIN_TEXT_FILE_PATTERN = r"\.(json|jsonl|ndjson|txt)\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

# By default a file stream skips files modified over a week before the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def file_name(uri: ColumnOrName) -> Column:
    """Return the URL-decoded last path segment of a file URI, preserving literal `+` signs."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def small_files_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for reading many small files.

    By default Spark launches one listing task per file and packs only 32 files into a read task.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            "spark.sql.files.openCostInBytes": 16 << 10,
        },
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader for files of any age, limiting batches by `files_per_batch` or else bytes."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_lines(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw lines of each landing file once, with source file and ingest timestamp.

    Lines are left unparsed: the wire format has keys that differ only by case, which column
    names cannot, and raw text preserves unexpected keys. Blank lines are dropped.
    """
    reader = build_stream_reader(spark, files_per_batch)
    return _with_provenance(reader.text(landing, recursiveFileLookup=True))


def read_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read the current landing files; the batch equivalent of `stream_lines`."""
    return _with_provenance(spark.read.text(landing, recursiveFileLookup=True))


def stream_files(spark: SparkSession, landing: str) -> DataFrame:
    """Stream one row per landing file as input for `read_numbered_lines`.

    Small plain-text files include their content in `text`, because initializing Spark's line
    reader takes much longer than reading them.
    """
    reader = build_stream_reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(landing, recursiveFileLookup=True).select(
        "*", *_provenance_columns()
    )
    is_small = col("length") <= min(WHOLE_FILE_BYTES, _get_max_split_bytes(spark))
    can_inline = is_small & col("path").rlike(_PLAIN_TEXT_FILE_PATTERN)
    inline_df = files_df.filter(can_inline).withColumn(
        "text", expr("try_validate_utf8(string(content))")
    )
    # Spark opens a file only if it passes the length filter and its content column is selected.
    deferred_df = files_df.filter(~can_inline).withColumn(
        "text", lit(None).cast("string")
    )
    return inline_df.union(deferred_df).select(
        "path", "text", "_ingest_file", "_ingest_ts"
    )


def read_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Convert a `stream_files` batch to `stream_lines` rows with a 1-based `_ingest_line`.

    Files with a null `text` (large, compressed or not UTF-8) fall back to Spark's line reader.
    """
    files_df = materialize(files_df)
    text = expr(r"if(startswith(text, '\uFEFF'), substr(text, 2), text)")
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    lines_df = (
        files_df.select("*", posexplode(split(text, "\n")).alias("place", "raw_line"))
        .filter(has_content("raw_line"))
        .selectExpr(
            "raw_line", "_ingest_file", "_ingest_ts", "place + 1L AS _ingest_line"
        )
    )
    deferred_df = files_df.filter("text IS NULL")
    paths, ingest_micros = deferred_df.agg(
        collect_list("path"), F.max(unix_micros("_ingest_ts"))
    ).first()
    if not paths:
        return lines_df
    paths = [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path) for path in paths]
    split_lines_df = files_df.sparkSession.read.text(
        paths, recursiveFileLookup=True
    ).select(
        col("value").alias("raw_line"),
        col("_metadata.file_path").alias("_ingest_file"),
        timestamp_micros(lit(ingest_micros)).alias("_ingest_ts"),
        col("_metadata.file_block_start").alias("_split_start"),
    )
    return lines_df.unionByName(_number_lines_across_splits(split_lines_df))


def _number_lines_across_splits(lines_df: DataFrame) -> DataFrame:
    """Number the lines of each complete file across its input splits, then drop blank lines.

    Each split is read sequentially by one task, so its row IDs are consecutive. A first pass
    computes each split's offset from row ID to line number, accounting for the preceding splits.
    """
    split_key = xxhash64("_ingest_file", "_split_start").alias("_split")
    indexed_df = lines_df.withColumn("_ingest_line", monotonically_increasing_id())
    file_window = Window.partitionBy("_ingest_file").orderBy("_split_start")
    offsets_df = (
        indexed_df.groupBy("_ingest_file", "_split_start")
        .agg(F.max("_ingest_line").alias("last_id"), count("*").alias("lines"))
        .select(
            split_key,
            (F.sum("lines").over(file_window) - col("last_id")).alias("_shift"),
        )
    )
    return (
        indexed_df.filter(has_content("raw_line"))
        .select("*", split_key)
        .join(broadcast_if_small(materialize(offsets_df)), "_split")
        .withColumn("_ingest_line", expr("_ingest_line + _shift"))
        .drop("_split", "_split_start", "_shift")
    )


def list_files(spark: SparkSession, landing: str) -> DataFrame:
    """List the path, name, size and modification time of every file without reading its content.

    Tasks list one directory level at a time. Empty files are included; hidden files and
    directories are skipped.
    """
    level_dfs = []
    pending_dirs_df = create_single_row_df(
        spark, path=folders.qualify_path(spark, landing)
    )
    while not pending_dirs_df.isEmpty():
        schema = (
            "path string, file_name string, size_bytes bigint, modified_at timestamp"
        )
        level_dfs.append(materialize(pending_dirs_df.mapInArrow(_list_folders, schema)))
        pending_dirs_df = ensure_parallelism(
            level_dfs[-1].filter("size_bytes IS NULL").select("path")
        )
    return reduce(DataFrame.union, level_dfs).filter("size_bytes IS NOT NULL")


def deliver(
    spark: SparkSession, landing: str, name: str, write_files: Callable[[str], None]
) -> str:
    """Publish a set of files as the landing subfolder `name` and return its path.

    `write_files` writes to a hidden staging directory, so the ingest stream never sees partial
    output. Existing files are never overwritten: raises `FileExistsError` if `name` exists.
    """
    staging_path = f"{landing}/_incoming-{uuid.uuid4().hex}"
    target_path = f"{landing}/{name}"
    write_files(staging_path)
    folders.reveal(spark, staging_path, target_path)
    return target_path


def _get_max_split_bytes(spark: SparkSession) -> int:
    """Return the configured size in bytes above which a file is split across tasks."""
    conf_value = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.search(r"(\d+)([kmgtp]?)", conf_value).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def _provenance_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("_ingest_file"),
        current_timestamp().alias("_ingest_ts"),
    ]


def _with_provenance(text: DataFrame) -> DataFrame:
    return text.filter(has_content("value")).select(
        col("value").alias("raw_line"), *_provenance_columns()
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-hidden entries of each directory. Subdirectories have a null size."""
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = task_file_system(folder)
        listing = file_system.get_file_info(FileSelector(fs_path))
        entries = [
            entry for entry in listing if not entry.base_name.startswith(("_", "."))
        ]
        if entries:
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{entry.base_name}" for entry in entries],
                    "file_name": [entry.base_name for entry in entries],
                    "size_bytes": pa.array(
                        [entry.size for entry in entries], pa.int64()
                    ),
                    "modified_at": pa.array(
                        [e.mtime for e in entries], pa.timestamp("us", "UTC")
                    ),
                }
            )
