"""Export trades as replay sequences, wire-format files or landing files."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    to_json,
    unix_millis,
)

from tickloom.execution import broadcast_if_small, materialize, ensure_parallelism
from tickloom.functions.amounts import format_fixed_point
from tickloom.functions.wire import SHORT_KEYS
from tickloom.operators.ordering import with_tiebreak
from tickloom.operators.parsing import feed_trades, with_payload
from tickloom.session import int64_parquet_timestamps
from tickloom.sources.landing import deliver

log = logging.getLogger(__name__)

_SEQUENCE_SCHEMA = (
    "trade_ts timestamp, trade_id bigint, symbol string, price double, quantity double"
)
_SEQUENCE_ORDER = ("trade_ts", "trade_id", "symbol", "price", "quantity")


@dataclass(frozen=True)
class LandingReport:
    """Output folder and write metrics for one `land_feed` call."""

    folder: str
    ticks_landed: int
    files_written: int
    payloads_rejected: int


def land_feed(
    messages: DataFrame, landing_path: str, batch_size: int = 50
) -> LandingReport:
    """Write feed trades to the landing folder as normalised records, at most `batch_size` per file.

    Trades with a missing or unparseable id, price, quantity or time are rejected. Files are
    written to a new subfolder named after the landing timestamp.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    spark = messages.sparkSession
    now = datetime.now(UTC)
    input_metrics = Observation()
    output_metrics = Observation()
    # The id's low 33 bits are the row index within a task, and each task fills files sequentially.
    is_first_in_file = monotonically_increasing_id() % 2**33 % batch_size == 0
    records = (
        feed_trades(messages.select("raw_message"))
        .observe(input_metrics, count("*").alias("rows"))
        .dropna(subset=["trade_id", "price", "quantity", "trade_time"])
        .withColumn("opens_file", is_first_in_file)
        .observe(
            output_metrics,
            count("*").alias("rows"),
            count_if("opens_file").alias("files"),
        )
        .select(
            *SHORT_KEYS,
            lit(now.isoformat(timespec="microseconds")).alias("ingest_time"),
        )
    )
    writer = records.write.options(maxRecordsPerFile=batch_size, ignoreNullFields=False)
    folder = deliver(
        spark, landing_path, f"{now:%Y-%m-%d-%H%M%S-%f}-{uuid.uuid4().hex}", writer.json
    )
    tick_count = output_metrics.get["rows"]
    file_count = output_metrics.get["files"]
    report = LandingReport(
        folder, tick_count, file_count, input_metrics.get["rows"] - tick_count
    )
    log.info("%s", report)
    return report


def write_wire_lines(trades: DataFrame, folder: str) -> None:
    """Write trades to a new folder in the exchange's wire format, sorted by time in each file."""
    epoch_millis = unix_millis("trade_ts")
    record = struct(
        lit("trade").alias("e"),
        epoch_millis.alias("E"),
        col("symbol").alias("s"),
        col("trade_id").alias("t"),
        format_fixed_point(col("price"), 2).alias("p"),
        format_fixed_point(col("quantity"), 6).alias("q"),
        epoch_millis.alias("T"),
        col("is_buyer_maker").alias("m"),
        lit(True).alias("M"),
    )
    sorted_trades = ensure_parallelism(trades).sortWithinPartitions(
        "trade_ts", "trade_id"
    )
    sorted_trades.select(to_json(record, {"ignoreNullFields": "false"})).write.text(
        folder
    )


def read_wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a wire export's lines and parsed fields, keeping amounts as their original strings."""
    fields = {
        f"{field}_text" if field in ("price", "quantity") else field: (key,)
        for field, key in SHORT_KEYS.items()
    }
    lines = spark.read.text(folder).toDF("wire_line")
    return with_payload(lines, "wire_line", fields).select(*fields, "wire_line")


def write_sequence(trades: DataFrame, folder: str) -> None:
    """Write trades to a new folder so that file name order matches chronological order."""
    sorted_trades = (
        with_tiebreak(trades.select(*_SEQUENCE_ORDER))
        .repartitionByRange(*_SEQUENCE_ORDER, "tiebreak")
        .drop("tiebreak")
        .sortWithinPartitions(*_SEQUENCE_ORDER)
    )
    with int64_parquet_timestamps(trades.sparkSession):
        sorted_trades.write.option("maxRecordsPerFile", 0).parquet(folder)


def read_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Read trades written by `write_sequence` and add a 1-based sequence number, `seq`.

    `seq` is the row's position in its file plus the row count of all preceding files. This needs
    only a cumulative sum over one row per file and avoids sorting the trades again.
    """
    trades = spark.read.schema(_SEQUENCE_SCHEMA).parquet(folder)
    trades = trades.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index"
    )
    task_order_window = Window.orderBy(split("file", "-")[1].cast("int"))
    rows_before = F.sum("count").over(task_order_window) - col("count")
    offsets = (
        trades.groupBy("file").count().select("file", rows_before.alias("rows_before"))
    )
    return trades.join(broadcast_if_small(materialize(offsets)), "file").selectExpr(
        "rows_before + row_index + 1 AS seq", *_SEQUENCE_ORDER
    )
