"""Bronze ingestion jobs and landing folder checks."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length

from tickloom.execution import make_scratch_path
from tickloom.operators import drift, landing_checks
from tickloom.plans import bronze, recovery, tables
from tickloom.queries import inputs
from tickloom.queries.sql import (
    FIELD_TYPES_CTE,
    NARROWEST_TYPE,
    NOT_BLANK,
    parse_json_sql,
)
from tickloom.sources import landing
from tickloom.sources.archive import archived_name, restore_files
from tickloom.sources.datasets import LANDING_FILES, LANDING_LINES
from tickloom.sources.store import Store

_PARSED_LINES = parse_json_sql("landing_lines", "raw_line", long_keys=True)


def bronze_ticks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into Bronze and return each stored line with its source file.

    Every non-blank line is stored verbatim, even if malformed, so that downstream layers can
    always be rebuilt.
    """
    store = Store.scratch(spark)
    bronze.ingest(store, inputs.create_landing_folder(spark, data_dir))
    bronze_ticks = store.read(tables.BRONZE_TICKS)
    return bronze_ticks.select(
        archived_name("_ingest_file").alias("file_name"), "raw_line"
    )


BRONZE_LINES_SQL = f"SELECT file_name, raw_line FROM landing_lines WHERE {NOT_BLANK}"


def bronze_standalone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into a standalone table and count lines per symbol.

    Use it to check a new landing folder without running the downstream layers. No validation is
    applied; lines without a symbol are counted under null.
    """
    store = Store.scratch(spark)
    bronze.ingest_standalone(store, inputs.create_landing_folder(spark, data_dir))
    return bronze.lines_per_symbol(store.read(tables.BRONZE_STANDALONE))


LINES_PER_SYMBOL_SQL = f"""
SELECT symbol, count(*) AS tick_count FROM {_PARSED_LINES} WHERE {NOT_BLANK}
GROUP BY symbol ORDER BY symbol NULLS FIRST"""


def bronze_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in three runs, interrupting and resuming the last, and report rows added per run.

    Exercises exactly-once ingestion: the second run must add no rows, and every line must be
    stored exactly once after the third.
    """
    lines = LANDING_LINES.read(spark, data_dir)
    return recovery.run_drill(
        Store.scratch(spark), make_scratch_path(spark, "landing"), lines
    )


ROWS_PER_RUN_SQL = f"""
WITH files AS (
    SELECT count(*) FILTER ({NOT_BLANK}) AS lines,
           if(row_number() OVER (ORDER BY file_name) <= count(*) OVER () // 2, 1, 3) AS run_no
    FROM landing_lines GROUP BY file_name)
SELECT run_no, count(*) FILTER (lines > 0) AS new_files,
       coalesce(sum(lines), 0)::BIGINT AS new_rows,
       (sum(new_rows) OVER (ORDER BY run_no))::BIGINT AS total_rows
FROM (VALUES (1), (2), (3)) runs(run_no) LEFT JOIN files USING (run_no) GROUP BY run_no"""


def paced_backlog_ingest(
    spark: SparkSession, data_dir: str, target_batches: int = 4
) -> DataFrame:
    """Ingest a backlog in about `target_batches` micro-batches and report each file's batch.

    Rate limiting prevents an oversized batch after a long outage. Returns one row per file with at
    least one non-blank line.
    """
    store = Store.scratch(spark)
    file_count = (
        LANDING_LINES.read(spark, data_dir).select("file_name").distinct().count()
    )
    landing_dir = inputs.create_landing_folder(spark, data_dir, split_large=False)
    bronze.ingest_rate_limited(
        store,
        landing_dir,
        files_per_batch=max(1, math.ceil(file_count / target_batches)),
    )
    return (
        store.read(tables.BRONZE_RATE_LIMITED)
        .groupBy("_ingest_file", col("batch_id").alias("batch_no"))
        .agg(count("*").alias("tick_count"))
        .select(
            archived_name("_ingest_file").alias("file_name"), "batch_no", "tick_count"
        )
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze into a few files per landing day and report output statistics.

    Thousands of small files slow down every downstream scan. Returns one row per landing day;
    files missing from the listing are grouped under a null day.
    """
    store = Store.scratch(spark)
    bronze.compact(
        store, LANDING_LINES.read(spark, data_dir), LANDING_FILES.read(spark, data_dir)
    )
    return (
        store.read(tables.BRONZE_COMPACTED)
        .groupBy(
            "landing_day", "file_name", col("_metadata.file_name").alias("data_file")
        )
        .agg(count("*").alias("lines"), F.sum(octet_length("raw_line")).alias("bytes"))
        .groupBy("landing_day")
        .agg(
            count_distinct("file_name").alias("source_files"),
            F.sum("lines").alias("line_count"),
            F.sum("bytes").alias("byte_count"),
            count_distinct("data_file").alias("output_files"),
        )
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the schema of the landed JSON, with the first file containing each field.

    Returns one row per top-level field, with the narrowest type that fits all its values. Shows
    when a producer added a field or changed a type.
    """
    store = Store.scratch(spark)
    bronze.extend_schema(store, LANDING_LINES.read(spark, data_dir), batch_id=0)
    return bronze.load_schema(store)


INFERRED_SCHEMA_SQL = f"""
WITH {FIELD_TYPES_CTE}
SELECT field_name, {NARROWEST_TYPE} AS inferred_type,
       count(*) AS line_count, count(*) - count(kind) AS null_count, min(file_name) AS first_file
FROM kinds GROUP BY field_name"""


def bronze_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in landed trades that are not in the wire format schema.

    Silver ignores these fields, so this query surfaces schema drift. Returns one row per line and
    unknown field.
    """
    return drift.unknown_fields(LANDING_LINES.read(spark, data_dir))


UNKNOWN_FIELDS_SQL = f"""
WITH keys AS (
    SELECT file_name, line_no, payload, unnest(list_distinct(json_keys(payload))) AS field_name
    FROM {_PARSED_LINES} WHERE coalesce(event, 'trade') = 'trade'
), kinds AS (SELECT *, lower(json_type(payload, '/' || field_name)) AS kind FROM keys)
SELECT file_name, line_no, field_name,
       CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN kind = 'varchar' THEN 'string' ELSE kind END AS json_type,
       if(kind = 'varchar', json_extract_string(payload, '/' || field_name), NULL) AS string_value
FROM kinds
WHERE field_name NOT IN ('e', 'E', 's', 't', 'p', 'q', 'T', 'm', 'M', 'symbol', 'trade_id',
                         'price', 'quantity', 'trade_time', 'is_buyer_maker', 'ingest_time')"""


def landing_folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the landing folder with their sizes, to verify an upload.

    Empty files, which usually indicate a failed upload, are listed with size 0.
    """
    landing_dir = inputs.create_landing_folder(spark, data_dir)
    empty_files = LANDING_FILES.read(spark, data_dir).filter("size_bytes = 0")
    placeholder_lines = empty_files.selectExpr(
        "file_name", "0 AS line_no", "string(NULL) AS raw_line"
    )
    restore_files(placeholder_lines, landing_dir)
    files = landing.list_files(spark, landing_dir)
    return files.groupBy(landing.file_name("file_name").alias("file_name")).agg(
        F.sum("size_bytes").alias("size_bytes")
    )


FILE_SIZES_SQL = """
SELECT file_name, sum(size_bytes)::BIGINT AS size_bytes
FROM (SELECT file_name, strlen(raw_line) + 1 AS size_bytes FROM landing_lines
      UNION ALL SELECT file_name, size_bytes FROM landing_files WHERE size_bytes = 0)
GROUP BY file_name"""


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing folder listing against the lines read, with cumulative tick counts.

    Returns one row per file. `status` flags files that are unlisted, unread, empty or were listed
    while still being written.
    """
    listing = LANDING_FILES.read(spark, data_dir)
    lines = LANDING_LINES.read(spark, data_dir)
    return landing_checks.audit_files(listing, lines)


FILE_AUDIT_SQL = f"""
WITH content AS (
    SELECT file_name, sum(strlen(raw_line) + 1) AS bytes, count(*) FILTER ({NOT_BLANK}) AS ticks
    FROM landing_lines GROUP BY file_name
), files AS (SELECT * FROM landing_files FULL JOIN content USING (file_name))
SELECT file_name, size_bytes, coalesce(bytes, 0)::BIGINT AS bytes_read,
       coalesce(ticks, 0) AS tick_count,
       (sum(coalesce(ticks, 0)) OVER (ORDER BY file_name))::BIGINT AS ticks_so_far,
       CASE WHEN size_bytes IS NULL THEN 'unlisted'
            WHEN bytes IS NULL AND size_bytes != 0 THEN 'unread'
            WHEN bytes IS NULL THEN 'empty'
            WHEN bytes != size_bytes THEN 'size_differs' ELSE 'ok' END AS status
FROM files"""


def relanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a new name and would be double-counted.

    Returns one row per duplicate, with its original file. Line order and blank lines are ignored;
    partial copies do not count as duplicates.
    """
    return landing_checks.find_duplicate_files(LANDING_LINES.read(spark, data_dir))


DUPLICATE_FILES_SQL = f"""
WITH files AS (
    SELECT file_name, list(raw_line ORDER BY raw_line) AS content, count(*) AS tick_count
    FROM landing_lines WHERE {NOT_BLANK} GROUP BY file_name)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_file, tick_count
FROM files QUALIFY file_name != original_file"""
