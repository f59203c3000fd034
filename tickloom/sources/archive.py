"""Restore landing files from an archive of lines (`file_name`, `line_no`, `raw_line`)."""

import codecs
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache, partial
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    replace,
    url_encode,
    xxhash64,
    zeroifnull,
)

from tickloom.execution import register_module_by_value
from tickloom.functions.amounts import integer_divide
from tickloom.operators.ordering import with_running_totals
from tickloom.sources import folders, landing
from tickloom.sources.task_files import task_file_system

register_module_by_value(__name__)

LINES_PER_PIECE = 250_000

# Characters that Spark would interpret as a hidden-file prefix, a compression extension or a URI
# scheme, plus the escape character itself.
_UNSAFE_NAME_PATTERN = re.compile(r"^[_.]|[%:]|\.(?!json$)")


def restore_files(lines: DataFrame, folder: str, split_large: bool = True) -> None:
    """Write archived lines into a landing folder under their original file names.

    Tasks stream the lines to temporary files and rename them once complete. Existing files are
    skipped, so task retries are idempotent. With `split_large`, very large files are split into
    chunks so that no single task has to write a whole file; chunks after the first go to
    subfolders under the same file name. A row with a null line represents an empty file.
    """
    folder = folders.qualify_path(lines.sparkSession, folder)
    folders.create(lines.sparkSession, folder)
    chunk_id = (
        integer_divide(zeroifnull("line_no"), LINES_PER_PIECE)
        if split_large
        else lit(0)
    )
    (
        lines.withColumn("piece", chunk_id)
        .repartition("file_name", "piece")
        # File names often share a prefix, so sorting is much faster with a hash as the first key.
        .sortWithinPartitions(xxhash64("file_name"), "file_name", "piece", "line_no")
        .select("file_name", "piece", expr(r"coalesce(concat(raw_line, '\n'), '')"))
        .mapInArrow(partial(_write_files, folder), "written boolean")
        .write.format("noop")
        .mode("append")
        .save()
    )


def archived_name(uri_col: str) -> Column:
    """Return the original archived name of the restored file whose URI is in `uri_col`."""
    return landing.file_name(landing.file_name(uri_col))


def to_bronze(lines: DataFrame) -> DataFrame:
    """Convert archived lines, batch or streaming, to the bronze schema produced by ingestion."""
    uri = replace(url_encode("file_name"), lit("+"), lit("%20"))
    return lines.select(
        "raw_line",
        uri.alias("_ingest_file"),
        current_timestamp().alias("_ingest_ts"),
        col("line_no").alias("_ingest_line"),
    )


def split_into_batches(
    lines: DataFrame, num_batches: int, larger_first: bool = True
) -> list[DataFrame]:
    """Split an archive into batches of whole files, in name order, with near-equal file counts."""
    ranked_files_df = with_running_totals(
        lines.select("file_name").distinct(), {"place": lit(1)}, ["file_name"]
    )
    num_files = ranked_files_df.count()
    rounding_offset = num_batches - 1 if larger_first else 0
    start_ranks = [
        (num_files * i + rounding_offset) // num_batches + 1
        for i in range(1, num_batches)
    ]
    file_name_by_rank = dict(
        ranked_files_df.filter(col("place").isin(start_ranks))
        .select("place", "file_name")
        .collect()
    )
    boundary_conditions = [
        (
            col("file_name") >= file_name_by_rank[rank]
            if rank in file_name_by_rank
            else lit(False)
        )
        for rank in start_ranks
    ]
    return [
        lines.filter(reached_start & ~reached_end)
        for reached_start, reached_end in itertools.pairwise(
            [lit(True), *boundary_conditions, lit(False)]
        )
    ]


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = task_file_system(folder)
    ensure_dir = cache(file_system.create_dir)
    for (name, chunk_id), group in itertools.groupby(_texts(batches), itemgetter(0)):
        parent_dir = f"{root}/piece-{chunk_id}" if chunk_id else root
        ensure_dir(parent_dir)
        safe_name = _UNSAFE_NAME_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", name
        )
        _write_file(file_system, parent_dir, safe_name, map(itemgetter(1), group))
    yield from ()


def _texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
    """Yield ((file name, chunk ID), concatenated text) for each run of rows with the same key."""
    for names, chunk_ids, texts in (batch.columns for batch in batches if len(batch)):
        key_changed = pc.or_(
            pc.not_equal(names[1:], names[:-1]),
            pc.not_equal(chunk_ids[1:], chunk_ids[:-1]),
        )
        offsets = [0, *pc.add(pc.indices_nonzero(key_changed), 1).to_pylist()]
        grouped_lines = pa.ListArray.from_arrays([*offsets, len(names)], texts)
        for offset, text in zip(
            offsets, pc.binary_join(grouped_lines, pa.scalar("", texts.type))
        ):
            yield (names[offset].as_py(), chunk_ids[offset].as_py()), text.as_buffer()


def _write_file(
    file_system: FileSystem, parent_dir: str, name: str, texts: Iterable[pa.Buffer]
) -> None:
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    target_path = f"{parent_dir}/{name}"
    if file_system.get_file_info(target_path).is_file:
        return
    with file_system.open_output_stream(temp_path) as out:
        for index, text in enumerate(texts):
            if (
                index == 0
                and text[: len(codecs.BOM_UTF8)].to_pybytes() == codecs.BOM_UTF8
            ):
                # Readers strip one leading BOM, so write an extra one to preserve the original.
                out.write(codecs.BOM_UTF8)
            out.write(text)
    file_system.move(temp_path, target_path)
