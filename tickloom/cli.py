"""CLI for scheduled jobs: land files, refresh and validate tables, and export dashboard data."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tickloom.operators import dashboard
from tickloom.operators.tick_checks import reconcile_layers
from tickloom.plans import bronze, exports, silver, tables
from tickloom.plans.medallion import Medallion
from tickloom.session import build_session
from tickloom.sources.landing import file_name
from tickloom.sources.store import Store


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _build_parser() -> ArgumentParser:
    store, landing, bands = (ArgumentParser(add_help=False) for _ in range(3))
    store.add_argument(
        "--schema", required=True, help="catalog schema that holds the tables"
    )
    store.add_argument(
        "--root", help="folder for the tables; default: the schema's location"
    )
    landing.add_argument("--landing", required=True, help="folder of JSON tick files")
    bands.add_argument("--bands", help="Parquet price bands to enforce: symbol, lo, hi")

    parser = ArgumentParser("tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    replay = add_command("replay", _replay, landing)
    replay.add_argument(
        "--source", required=True, help="file or folder of captured JSON lines"
    )
    replay.add_argument(
        "--batch-size", type=int, default=50, help="most ticks in one file"
    )
    refresh = add_command("refresh", _refresh, store, landing, bands)
    refresh.add_argument(
        "--full", action="store_true", help="rebuild everything from the files"
    )
    backfill = add_command("backfill", _backfill, store, landing, bands)
    backfill.add_argument("first", type=date.fromisoformat, help="first trade day")
    backfill.add_argument("last", type=date.fromisoformat, help="last trade day")
    add_command("ingest", _ingest, store, landing)
    add_command("compact", _compact, store, landing, bands)
    repair = add_command("repair", _repair, store, landing, bands)
    repair.add_argument(
        "corrections",
        help="Parquet corrections: correction_id, file_name, line_no, corrected_line",
    )
    withdraw = add_command("withdraw", _withdraw, store, landing, bands)
    withdraw.add_argument(
        "names", nargs="+", help="names of landed files, without their folders"
    )
    recover = add_command("recover", _recover, store, landing, bands)
    recover.add_argument(
        "messages", help="Parquet record of the feed: message_id, raw_message"
    )
    history = add_command("history", _export_history, store)
    history.add_argument(
        "--out", required=True, help="new folder for the Parquet results"
    )
    add_command("verify", _verify, store)
    export = add_command("dashboard", _export_dashboard, store)
    export.add_argument(
        "--symbol", required=True, help="symbol of the two price charts"
    )
    export.add_argument(
        "--out", required=True, help="new folder for the Parquet results"
    )
    return parser


def _create_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.schema, args.root)


def _create_medallion(spark: SparkSession, args: Namespace) -> Medallion:
    bands = spark.read.parquet(args.bands) if args.bands else None
    return Medallion(_create_store(spark, args), args.landing, bands=bands)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay captured trades into small landing files of normalised records."""
    messages = spark.read.text(args.source, recursiveFileLookup=True).toDF(
        "raw_message"
    )
    exports.land_feed(messages, args.landing, args.batch_size)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh Bronze, Silver and Gold from the landing files."""
    _create_medallion(spark, args).refresh(args.full)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a range of trade days from Bronze."""
    _create_medallion(spark, args).backfill(args.first, args.last)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files into the standalone Bronze table only."""
    bronze.ingest_standalone(_create_store(spark, args), args.landing)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that refreshes have added to Bronze."""
    _create_medallion(spark, args).compact_bronze()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reprocess corrected quarantined lines through Silver and Gold."""
    _create_medallion(spark, args).repair(spark.read.parquet(args.corrections))


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Remove the given landing files' trades from Silver and Gold."""
    medallion = _create_medallion(spark, args)
    file_filter = file_name("_ingest_file").isin(args.names)
    medallion.withdraw(medallion.source_files().filter(file_filter))


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Land and ingest trades recorded in the feed but missing from Silver."""
    _create_medallion(spark, args).recover(spark.read.parquet(args.messages))


def _export_history(spark: SparkSession, args: Namespace) -> None:
    """Export each run's expectation counts and schema version."""
    store = _create_store(spark, args)
    silver.expectation_history(store).write.parquet(f"{args.out}/expectations")
    store.served(tables.SCHEMA_VERSIONS).write.parquet(f"{args.out}/schema_versions")


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Reconcile trades, candles and the daily summary, and fail on any mismatch."""
    store = _create_store(spark, args)
    layers = map(
        store.read, (tables.SILVER_TRADES, tables.CANDLES, tables.DAILY_SUMMARY)
    )
    mismatch_count = reconcile_layers(*layers).filter("NOT agrees").count()
    if mismatch_count:
        raise SystemExit(f"the layers disagree on {mismatch_count} symbol-days")


def _export_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Export the data for the five dashboard tiles."""
    summary, averages, candles = map(
        _create_store(spark, args).open,
        (tables.DAILY_SUMMARY, tables.MOVING_AVERAGES, tables.CANDLES),
    )
    tiles = {
        "latest_kpis": dashboard.latest_kpis(spark, summary),
        "volume_by_symbol": dashboard.volume_by_symbol(spark, summary),
        "volatility_ranking": dashboard.volatility_ranking(spark, summary),
        "average_line": dashboard.moving_average_history(spark, averages, args.symbol),
        "candlesticks": dashboard.candlesticks(spark, candles, args.symbol),
    }
    for name, df in tiles.items():
        df.write.parquet(f"{args.out}/{name}")
