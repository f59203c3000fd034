"""Bronze layer: exactly-once file ingestion, schema tracking and compaction."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, pmod, xxhash64

from tickloom.execution import broadcast_if_small, materialize
from tickloom.functions.amounts import integer_divide
from tickloom.functions.clock import to_utc_date
from tickloom.functions.wire import has_content
from tickloom.operators import drift
from tickloom.operators.parsing import with_payload
from tickloom.plans.tables import (
    BRONZE_COMPACTED,
    BRONZE_RATE_LIMITED,
    BRONZE_STANDALONE,
    BRONZE_TICKS,
    LANDING_FIELDS,
    SCHEMA_VERSIONS,
)
from tickloom.session import int64_parquet_timestamps
from tickloom.sources import folders, landing
from tickloom.sources.landing import small_files_conf, stream_lines
from tickloom.sources.store import Store
from tickloom.streaming.runner import run_available_now, foreach_batch

log = logging.getLogger(__name__)

COMPACTED_FILE_BYTES = 256 << 20

# Compaction keeps chunks of this many consecutive lines of a source file together.
_LINES_PER_RUN = 1000
_COMPACTED = "_compacted"


def ingest(store: Store, source: str | DataFrame) -> None:
    """Append new data from a landing folder or a stream of numbered lines to `bronze_ticks`.

    Creates the folder if it does not exist.
    """
    finish_compaction(store)
    counters = store.counters(BRONZE_TICKS)
    is_folder = isinstance(source, str)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # Skip replays of stored batches, which may since have been loaded into Silver or compacted.
        if batch_id == counters["ingested"]:
            lines = landing.read_numbered_lines(batch) if is_folder else batch
            lines = lines.withColumn("segment", lit(counters["segment"]))
            store.write_batch(BRONZE_TICKS, lines, batch_id)
            counters["ingested"] = batch_id + 1

    if is_folder:
        folders.create(store.spark, source)
    with small_files_conf(store.spark):
        stream = landing.stream_files(store.spark, source) if is_folder else source
        run_available_now(
            foreach_batch(stream, append_batch, store.claim(BRONZE_TICKS, "ingest"))
        )


def ingest_standalone(store: Store, folder: str) -> None:
    """Ingest new files into the standalone Bronze table, creating the landing folder if needed."""
    folders.create(store.spark, folder)
    with small_files_conf(store.spark):
        run_available_now(
            store.append_stream(
                BRONZE_STANDALONE, stream_lines(store.spark, folder), "ingest"
            )
        )


def track_schema(store: Store, run_no: int, first_batch_id: int) -> None:
    """Evolve the previous run's schema using only this run's batches and store the new version."""
    is_new = col("batch_id") >= first_batch_id
    lines = (
        store.read(BRONZE_TICKS)
        .filter(is_new)
        .select("raw_line", lit("").alias("file_name"))
    )
    previous_schema = store.read_batch(SCHEMA_VERSIONS, run_no - 1)
    schema = drift.evolve_schema(previous_schema, drift.field_statistics(lines))
    store.write_batch(SCHEMA_VERSIONS, schema.withColumn("run_no", lit(run_no)), run_no)


def compact_ingested(store: Store, file_bytes: int = COMPACTED_FILE_BYTES) -> None:
    """Compact the latest `bronze_ticks` segment into one batch, with `file_bytes` of text per file.

    All its batches must already be loaded into Silver. The output is staged and its row count
    verified before it replaces the segment. A segment that fills a file is closed permanently.
    """
    spark = store.spark
    counters = store.counters(BRONZE_TICKS)
    segment = counters["segment"]
    folder = store.location(BRONZE_TICKS)
    lines = store.read(BRONZE_TICKS).filter(col("segment") == segment)
    total_bytes = F.sum(octet_length("raw_line"))
    line_count, byte_count, batch_id = lines.agg(
        count("*"), total_bytes, F.min("batch_id")
    ).first()
    if not line_count:
        return
    staging_path = f"{folder}/_compacting-{uuid.uuid4().hex}"
    compacted = lines.drop(*BRONZE_TICKS.internal).coalesce(
        1 + byte_count // file_bytes
    )
    with int64_parquet_timestamps(spark):
        compacted.write.parquet(f"{staging_path}/batch_id={batch_id}")
    if spark.read.parquet(f"{staging_path}/batch_id={batch_id}").count() != line_count:
        raise RuntimeError(
            "the compacted files do not hold all lines; Bronze was left as it is"
        )
    folders.reveal(spark, staging_path, f"{folder}/{_COMPACTED}")
    finish_compaction(store)
    if byte_count >= file_bytes:
        counters["segment"] = segment + 1


def finish_compaction(store: Store) -> None:
    """Replace the current segment with completed compaction output, if there is any."""
    spark = store.spark
    folder = store.location(BRONZE_TICKS)
    for batch_folder in folders.list_children(spark, f"{folder}/{_COMPACTED}"):
        segment = store.counters(BRONZE_TICKS)["segment"]
        segment_path = f"{folder}/segment={segment}"
        compacted_partition = {
            "segment": str(segment),
            "batch_id": batch_folder.removeprefix("batch_id="),
        }
        partitions = store.partitions(BRONZE_TICKS, segment=segment)
        store.forget_partitions(
            BRONZE_TICKS, [part for part in partitions if part != compacted_partition]
        )
        if folders.exists(spark, segment_path):
            folders.reveal(
                spark, segment_path, f"{folder}/_replaced-{uuid.uuid4().hex}"
            )
        folders.reveal(spark, f"{folder}/{_COMPACTED}", segment_path)
        store.adopt_partition(BRONZE_TICKS, compacted_partition)


def ingest_rate_limited(store: Store, folder: str, files_per_batch: int) -> None:
    """Ingest a backlog in batches of at most `files_per_batch` files, logging progress."""
    total_rows = 0

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        nonlocal total_rows
        metrics = Observation()
        store.write_batch(
            BRONZE_RATE_LIMITED,
            lines.observe(metrics, count("*").alias("rows")),
            batch_id,
        )
        total_rows += metrics.get["rows"]
        log.info(
            "batch %d stored %d lines, %d so far",
            batch_id,
            metrics.get["rows"],
            total_rows,
        )

    with small_files_conf(store.spark):
        lines = stream_lines(store.spark, folder, files_per_batch)
        run_available_now(
            foreach_batch(
                lines, append_batch, store.claim(BRONZE_RATE_LIMITED, "ingest")
            )
        )


def lines_per_symbol(lines: DataFrame) -> DataFrame:
    """Count unvalidated Bronze lines per symbol, grouping lines without a symbol under null."""
    return (
        with_payload(lines.select("raw_line"), "raw_line", {"symbol": ("s", "symbol")})
        .groupBy("symbol")
        .agg(count("*").alias("tick_count"))
        .orderBy("symbol")
    )


def compact(
    store: Store,
    lines: DataFrame,
    file_listing: DataFrame,
    file_bytes: int = COMPACTED_FILE_BYTES,
) -> None:
    """Compact lines by landing day, targeting `file_bytes` of text per file.

    The new table is published only if its row count matches the input.
    """
    landing_days = file_listing.select(
        "file_name", to_utc_date("modified_at").alias("landing_day")
    )
    lines = lines.filter(has_content("raw_line")).join(
        broadcast_if_small(landing_days), "file_name", "left"
    )
    daily_sizes = materialize(
        lines.groupBy(col("landing_day").alias("sized_day")).agg(
            count("*").alias("lines"),
            (1 + integer_divide(F.sum(octet_length("raw_line")), file_bytes)).alias(
                "files"
            ),
        )
    )
    line_count, file_count = daily_sizes.selectExpr(
        "nvl(sum(lines), 0)", "nvl(sum(files), 1)"
    ).first()
    chunk_hash = xxhash64("file_name", integer_divide(col("line_no"), _LINES_PER_RUN))
    sharded = (
        lines.join(broadcast_if_small(daily_sizes), expr("landing_day <=> sized_day"))
        .withColumn("shard", pmod(chunk_hash, "files"))
        .repartition(file_count, "landing_day", "shard")
    )
    store.replace(BRONZE_COMPACTED, sharded, expected_rows=line_count)


def extend_schema(store: Store, lines: DataFrame, batch_id: int) -> None:
    """Add the field names and types in a batch of landed lines to the stored schema."""
    store.write_batch(LANDING_FIELDS, drift.field_statistics(lines), batch_id)


def load_schema(store: Store) -> DataFrame:
    """Return the schema inferred from all batches recorded by `extend_schema`."""
    return drift.infer_schema(store.read(LANDING_FIELDS))
