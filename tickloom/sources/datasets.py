"""Parquet datasets that the built-in queries read from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or directory named `<name>.parquet`."""

    name: str
    columns: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full dataset as a batch DataFrame."""
        return spark.read.schema(self.columns).parquet(
            f"{data_dir}/{self.name}.parquet"
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a file stream. Braces form a glob, which can match a single file."""
        return spark.readStream.schema(self.columns).parquet(
            f"{data_dir}/{{{self.name}}}.parquet"
        )


REPLAY_TICKS = Dataset(
    "replay_ticks",
    "symbol string, trade_id bigint, price double, quantity double, trade_time bigint, "
    "is_buyer_maker boolean, ingest_time timestamp",
)
LANDING_LINES = Dataset(
    "landing_lines", "file_name string, line_no bigint, raw_line string"
)
LANDING_FILES = Dataset(
    "landing_files", "file_name string, size_bytes bigint, modified_at timestamp"
)
FEED_MESSAGES = Dataset(
    "feed_messages", "message_id bigint, received_at timestamp, raw_message string"
)
PRICE_BANDS = Dataset("price_bands", "symbol string, lo double, hi double")
FEED_SUBSCRIPTIONS = Dataset("feed_subscriptions", "symbol string, added_at timestamp")
LINE_CORRECTIONS = Dataset(
    "line_corrections",
    "correction_id bigint, file_name string, line_no bigint, corrected_line string",
)
