"""Data quality checks for the files in a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_if,
    octet_length,
    sha2,
    substring,
    when,
)

from tickloom.execution import materialize, ensure_parallelism
from tickloom.functions.wire import has_content
from tickloom.operators.ordering import with_running_totals

_DIGEST_PIECES = 2
_HEX_DIGITS_PER_PIECE = 16


def audit_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile listed file sizes with bytes read and add a running tick count in name order."""
    read_stats = lines.groupBy("file_name").agg(
        F.sum(octet_length("raw_line") + 1).alias("bytes_read"),
        count_if(has_content("raw_line")).alias("tick_count"),
    )
    files = (
        listing.select("file_name", "size_bytes")
        .join(read_stats, "file_name", "full")
        .fillna(0, ["bytes_read", "tick_count"])
    )
    listed_bytes = col("size_bytes")
    bytes_read = col("bytes_read")
    status = (
        when(listed_bytes.isNull(), "unlisted")
        .when((bytes_read == 0) & (listed_bytes != 0), "unread")
        .when(bytes_read == 0, "empty")
        .when(bytes_read != listed_bytes, "size_differs")
        .otherwise("ok")
    )
    file_stats = with_running_totals(
        files, {"ticks_so_far": col("tick_count")}, ["file_name"]
    )
    return file_stats.withColumn("status", status)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same non-blank lines, in any order, as a file whose name sorts earlier.

    A file's fingerprint is its line count and the sums of two 64-bit chunks of each line's
    SHA-256. The sums are order-independent and partially aggregated before the shuffle, so a
    file's lines are never collected in one task.
    """
    width = _HEX_DIGITS_PER_PIECE
    chunks = {
        f"sum_{i}": conv(substring("digest", i * width + 1, width), 16, 10)
        for i in range(_DIGEST_PIECES)
    }
    fingerprint_cols = ["tick_count", *chunks]
    fingerprints = materialize(
        ensure_parallelism(lines)
        .filter(has_content("raw_line"))
        .withColumn("digest", sha2("raw_line", 256))
        .groupBy("file_name")
        .agg(
            count("*").alias("tick_count"),
            *(
                F.sum(chunk.cast("decimal(38, 0)")).alias(name)
                for name, chunk in chunks.items()
            ),
        )
    )
    originals = (
        fingerprints.groupBy(*fingerprint_cols)
        .agg(F.min("file_name").alias("original_file"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        fingerprints.join(originals, fingerprint_cols)
        .filter("file_name != original_file")
        .select("file_name", "original_file", "tick_count")
    )
