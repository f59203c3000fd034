"""Helpers for running streaming queries to completion and replaying stored ticks."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.execution import make_scratch_path
from tickloom.session import int64_parquet_timestamps
from tickloom.sources import folders

# Limit the Parquet row group size so that even a small delivery can be read by several tasks.
_ROWS_PER_GROUP = 100_000


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Build a checkpointed `foreachBatch` writer. `handler` must be idempotent."""
    return stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(*writers: DataStreamWriter) -> list[StreamingQuery]:
    """Run streaming queries concurrently until each has processed all currently available input.

    Return the stopped queries so callers can inspect their progress reports.
    """
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries


def replay(
    ticks: DataFrame,
    *jobs: Callable[[DataFrame], DataStreamWriter],
    deliveries: int = 3,
) -> None:
    """Replay stored ticks through streaming jobs in `ingest_time` order.

    Ticks are split into deliveries of similar size, keeping equal timestamps together. After
    each delivery, the jobs resume from their checkpoints and process all available input.
    """
    spark = ticks.sparkSession
    scratch_dir = make_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/staged"
    input_dir = f"{scratch_dir}/inbox"
    writer = with_delivery_number(ticks, deliveries).write.partitionBy("delivery")
    with int64_parquet_timestamps(spark):
        writer.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(
            staging_dir
        )
    folders.create(spark, input_dir)
    stream = spark.readStream.schema(ticks.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    writers = [job(stream) for job in jobs]
    for delivery in range(deliveries):
        if folders.exists(spark, f"{staging_dir}/delivery={delivery}"):
            folders.reveal(
                spark, f"{staging_dir}/delivery={delivery}", f"{input_dir}/{delivery}"
            )
            run_available_now(*writers)


def build_delivery_filters(ticks: DataFrame, deliveries: int) -> list[Column]:
    """Return one `ingest_time` range filter per delivery, split at quantiles to balance sizes."""
    probabilities = [i / deliveries for i in range(1, deliveries + 1)]
    quantiles = ticks.agg(
        percentile_approx(unix_micros("ingest_time"), probabilities, 100)
    ).first()[0]
    boundaries = (quantiles or [0] * deliveries)[:-1]
    boundary_filters = [
        col("ingest_time") > timestamp_micros(lit(boundary)) for boundary in boundaries
    ]
    padded_filters = [lit(True), *boundary_filters, lit(False)]
    return [
        after_start & ~after_end
        for after_start, after_end in itertools.pairwise(padded_filters)
    ]


def with_delivery_number(ticks: DataFrame, deliveries: int) -> DataFrame:
    """Add a `delivery` column with the index of the matching `build_delivery_filters` filter."""
    indexed_filters = enumerate(build_delivery_filters(ticks, deliveries))
    return ticks.withColumn(
        "delivery", coalesce(*(when(condition, i) for i, condition in indexed_filters))
    )
