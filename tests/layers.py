"""Helpers for checking stored medallion tables against a full recomputation."""

from collections.abc import Iterable, Sequence

from tests import builders
from tests.builders import Tick, tick
from tests.compare import assert_same_rows
from tickloom.functions.clock import HOUR
from tickloom.operators.averages import moving_averages
from tickloom.operators.signals import crossovers
from tickloom.operators.summaries import daily_summary
from tickloom.plans import tables
from tickloom.plans.medallion import SERVED_TABLES
from tickloom.sources.store import Store, Table

# Twelve candles per day, so a 25-candle moving average spans three days.
SPARSE_WEEK_TICKS = [
    tick(n * 2 * HOUR, 100.0 + n % 11, symbol, n)
    for n in range(96)
    for symbol in ("AAA", "BBB")
]


def assert_layers_match_ticks(store: Store, ticks: Sequence[Tick]) -> None:
    candles_df = builders.create_candles_df(store.spark, ticks)
    assert store.read(tables.SILVER_TRADES).count() == len(ticks)
    expected_by_table = {
        tables.CANDLES: candles_df,
        tables.DAILY_SUMMARY: daily_summary(candles_df),
        tables.MOVING_AVERAGES: moving_averages(candles_df),
        tables.SIGNALS: crossovers(candles_df),
    }
    for table, expected_df in expected_by_table.items():
        assert_same_rows(store.read(table).drop("bucket"), expected_df)


def list_data_files(
    store: Store, layer_tables: Iterable[Table] = SERVED_TABLES
) -> set[str]:
    return {path for table in layer_tables for path in store.read(table).inputFiles()}
