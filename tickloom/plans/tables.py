"""Definitions of the medallion tables and their auxiliary tables."""

from tickloom.sources.store import Table

TRADE_SCHEMA = (
    "symbol string, trade_id bigint, price double, quantity double, trade_ts timestamp, "
    "is_buyer_maker boolean"
)
CANDLE_SCHEMA = (
    "symbol string, minute timestamp, open double, high double, low double, close double, "
    "volume double, notional double, trade_count bigint"
)
PARTIAL_CANDLE_SCHEMA = (
    "first struct<trade_ts:timestamp,trade_id:bigint,price:double>, "
    "last struct<trade_ts:timestamp,trade_id:bigint,price:double>, high double, low double, "
    "volume double, exact_volume decimal(38, 18), notional double, trade_count bigint"
)
SIGNAL_SCHEMA = "symbol string, minute timestamp, signal string, close double, ma_7 double, ma_25 double"
DAY_BUCKET_PARTITION_COLS = ("day", "bucket")

_RAW_LINE_SCHEMA = "raw_line string, _ingest_file string, _ingest_ts timestamp"
_SILVER_TRADE_SCHEMA = f"{TRADE_SCHEMA}, notional double, _ingest_file string, day date"
_DAILY_METRICS_SCHEMA = (
    "day_open double, day_high double, day_low double, day_close double, day_volume double, "
    "vwap double, minute_close_volatility double, day_trade_count bigint"
)


def define_batch_table(name: str, quality: str, comment: str, columns: str) -> Table:
    """Define a table partitioned by `batch_id`, for appends with `Store.write_batch`."""
    partition_cols = ("batch_id",)
    columns = f"{columns}, batch_id bigint"
    return Table(
        name,
        quality,
        comment,
        columns,
        partition_cols,
        rebalance=False,
        internal=partition_cols,
    )


BRONZE_TICKS = Table(
    "bronze_ticks",
    "bronze",
    "Every landed line as it came, with its source file, ingest time and line number.",
    f"{_RAW_LINE_SCHEMA}, _ingest_line bigint, segment bigint, batch_id bigint",
    partition_by=("segment", "batch_id"),
    rebalance=False,
    internal=("segment", "batch_id"),
)
BRONZE_STANDALONE = Table(
    "bronze_ticks_standalone",
    "bronze",
    "Landed lines that feed no other table.",
    _RAW_LINE_SCHEMA,
)
BRONZE_RATE_LIMITED = define_batch_table(
    "bronze_ticks_paced",
    "bronze",
    "Landed lines of a backlog, by the batch that took them.",
    _RAW_LINE_SCHEMA,
)
SCHEMA_VERSIONS = define_batch_table(
    "bronze_schema_versions",
    "bronze",
    "The fields of the landed JSON as known after each run.",
    "run_no int, field_name string, inferred_type string, change_type string, new_lines bigint, "
    "value_types array<string>",
)
BRONZE_COMPACTED = Table(
    "bronze_ticks_compacted",
    "bronze",
    "Landed lines in few large files per landing day.",
    "file_name string, line_no bigint, raw_line string, landing_day date",
    partition_by=("landing_day",),
    sort_by=("file_name", "line_no"),
    rebalance=False,
)
LANDING_FIELDS = Table(
    "landing_fields",
    "bronze",
    "The JSON keys and value types that each inspected batch of landed lines held.",
    "field_name string, value_type string, line_count bigint, first_file string, batch_id bigint",
    partition_by=("batch_id",),
)

SILVER_TRADES = Table(
    "silver_trades",
    "silver",
    "Typed trades that meet the expectations.",
    f"{_SILVER_TRADE_SCHEMA}, batch_id bigint",
    partition_by=("day", "batch_id"),
    rebalance=False,
    internal=("_ingest_file", "day", "batch_id"),
)
EXPECTATION_LOG = define_batch_table(
    "expectation_log",
    "silver",
    "Rows that passed and failed each expectation, per run and batch of Silver trades.",
    "expectation string, passed bigint, failed bigint, run_no int, checked_at timestamp",
)
QUARANTINE = define_batch_table(
    "quarantine_ticks",
    "silver",
    "The lines that each batch of Silver dropped, with their source and the rules they broke.",
    "raw_line string, _ingest_file string, _ingest_line bigint, failed_rules string, "
    "symbol string, day date",
)
REPAIRS = define_batch_table(
    "quarantine_repairs",
    "silver",
    "The quarantined lines that were repaired, with their corrected text and its trade.",
    f"{_SILVER_TRADE_SCHEMA}, _ingest_line bigint, correction_id bigint, raw_line string",
)
WITHDRAWN_FILES = define_batch_table(
    "withdrawn_files",
    "silver",
    "The files whose lines no longer count.",
    "_ingest_file string",
)
WITHDRAWN_TRADES = define_batch_table(
    "withdrawn_trades",
    "silver",
    "The trades that were taken out of Silver with their files.",
    f"{_SILVER_TRADE_SCHEMA}, stored_in bigint",
)
STAGED_TRADES = define_batch_table(
    "silver_trades_staged",
    "silver",
    "What the latest withdrawal leaves of the Silver partitions that it rewrites.",
    f"{_SILVER_TRADE_SCHEMA}, stored_in bigint",
)
REJECTED_LINES = Table(
    "quarantine_lines",
    "silver",
    "Landed lines that Silver drops, with the rules they broke.",
    "file_name string, line_no bigint, raw_line string, failed_rules string",
)
IN_BAND_TRADES = Table(
    "silver_trades_in_band",
    "silver",
    "Trades priced inside the sanity band of their symbol, or without one.",
    f"{TRADE_SCHEMA}, notional double, has_band boolean",
    rebalance=False,
)
OUT_OF_BAND_TRADES = Table(
    "quarantine_trades",
    "silver",
    "Trades priced outside the sanity band of their symbol.",
    f"{TRADE_SCHEMA}, lo double, hi double, failed_rules string",
)
TRADE_VERSIONS = Table(
    "silver_trade_versions",
    "silver",
    "Each version of a trade that was its latest when it was delivered.",
    f"{TRADE_SCHEMA}, ingest_time timestamp, replaces bigint, day date, batch_id bigint",
    partition_by=("day", "batch_id"),
    internal=("replaces", "day", "batch_id"),
)
SUPERSEDED_VERSIONS = define_batch_table(
    "silver_trade_versions_superseded",
    "silver",
    "The trades that a batch updated, with the batch that holds the version it replaces.",
    "symbol string, trade_id bigint, replaces bigint",
)
PARTIAL_CANDLES = Table(
    "silver_ohlc_parts",
    "silver",
    "What the batches of trades add to the candles, so a refresh never rereads old trades.",
    f"symbol string, minute timestamp, {PARTIAL_CANDLE_SCHEMA}, day date, bucket int",
    partition_by=DAY_BUCKET_PARTITION_COLS,
)
CANDLES = Table(
    "silver_ohlc_1m",
    "silver",
    "Open, high, low and close of each symbol and traded minute.",
    f"{CANDLE_SCHEMA}, exact_volume decimal(38, 18), day date, bucket int",
    partition_by=DAY_BUCKET_PARTITION_COLS,
    sort_by=("symbol", "minute"),
    internal=("exact_volume", *DAY_BUCKET_PARTITION_COLS),
)

DAILY_SUMMARY = Table(
    "gold_daily_summary",
    "gold",
    "Prices, volume, volatility and return of each symbol and UTC day.",
    f"symbol string, day date, {_DAILY_METRICS_SCHEMA}, day_return_pct double, candle_count bigint, "
    "exact_volume decimal(38, 18)",
    partition_by=("day",),
    internal=("candle_count", "exact_volume"),
)
SUMMARY_VERSIONS = Table(
    "gold_daily_summary_versions",
    "gold",
    "The daily summary as it stood between the hours in which its trades arrived.",
    f"symbol string, day date, valid_from timestamp, valid_to timestamp, {_DAILY_METRICS_SCHEMA}",
    partition_by=("day",),
    sort_by=("symbol", "valid_from"),
)
MOVING_AVERAGES = Table(
    "gold_moving_avgs",
    "gold",
    "The close of each candle with its 7- and 25-candle averages.",
    "symbol string, minute timestamp, close double, ma_7 double, ma_25 double, volume double, "
    "range double, day date, bucket int",
    partition_by=DAY_BUCKET_PARTITION_COLS,
    sort_by=("symbol", "minute"),
    internal=DAY_BUCKET_PARTITION_COLS,
)
SIGNALS = Table(
    "gold_signals",
    "gold",
    "The candles at which the 7-candle average crosses the 25-candle average.",
    f"{SIGNAL_SCHEMA}, day date, bucket int",
    partition_by=DAY_BUCKET_PARTITION_COLS,
    sort_by=("symbol", "minute"),
    internal=DAY_BUCKET_PARTITION_COLS,
)
