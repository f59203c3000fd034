"""Fault injection drill that checks ingestion crash recovery on a given storage system."""

import itertools

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, raise_error, when, zeroifnull

from tickloom.functions.wire import has_content
from tickloom.plans import bronze
from tickloom.plans.tables import BRONZE_STANDALONE
from tickloom.sources import archive
from tickloom.sources.landing import small_files_conf, stream_lines
from tickloom.sources.store import Store
from tickloom.streaming.runner import run_available_now

_INTERRUPTION_MESSAGE = "ingest interrupted by the recovery drill"


def run_drill(store: Store, landing_path: str, lines: DataFrame) -> DataFrame:
    """Ingest an archive in three runs and report the files and rows each added to Bronze.

    Run 1 ingests the first half of the files and run 2 finds no new data. Run 3 ingests the rest,
    failing mid-batch and then restarting.
    """
    first_half, second_half = archive.split_into_batches(lines, 2, larger_first=False)
    totals = [(0, 0)]

    def ingest_and_record_totals() -> None:
        bronze.ingest_standalone(store, landing_path)
        rows_per_file = store.read(BRONZE_STANDALONE).groupBy("_ingest_file").count()
        file_count = count_distinct(archive.archived_name("_ingest_file"))
        totals.append(rows_per_file.agg(file_count, zeroifnull(F.sum("count"))).first())

    archive.restore_files(first_half, landing_path)
    ingest_and_record_totals()
    ingest_and_record_totals()
    archive.restore_files(second_half, landing_path)
    last_file = (
        second_half.filter(has_content("raw_line")).agg(F.max("file_name")).first()[0]
    )
    ingest_until(store, landing_path, last_file)
    ingest_and_record_totals()

    runs = list(itertools.pairwise(totals))
    report = {
        "run_no": pa.array(range(1, len(runs) + 1), pa.int32()),
        "new_files": [after[0] - before[0] for before, after in runs],
        "new_rows": [after[1] - before[1] for before, after in runs],
        "total_rows": [after[1] for _, after in runs],
    }
    return store.spark.createDataFrame(pa.table(report))


def ingest_until(store: Store, landing_path: str, file_name: str | None) -> bool:
    """Run ingestion with a failure injected at `file_name`; return whether it was triggered."""
    is_other_file = ~archive.archived_name("_ingest_file").eqNullSafe(file_name)
    lines = stream_lines(store.spark, landing_path).withColumn(
        "raw_line",
        when(is_other_file, col("raw_line")).otherwise(
            raise_error(_INTERRUPTION_MESSAGE)
        ),
    )
    try:
        with small_files_conf(store.spark):
            run_available_now(store.append_stream(BRONZE_STANDALONE, lines, "ingest"))
    except StreamingQueryException as error:
        if _INTERRUPTION_MESSAGE not in str(error):
            raise
        return True
    return False
