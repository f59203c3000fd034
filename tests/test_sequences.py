"""Tests for operators that distribute long sequences across partitions."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from tests import builders
from tests.builders import START, tick
from tests.compare import assert_rows
from tickloom.functions.clock import DAY, MINUTE
from tickloom.operators import ordering, series
from tickloom.operators.candles import closes
from tickloom.operators.components import connected_components
from tickloom.queries.exports import trades_time_ordered
from tickloom.queries.flow import notional_bars
from tickloom.session import settings


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so the tiny test partitions are not merged into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_lookback_rows_span_sparse_days(spark):
    offsets = [0, MINUTE, 2 * MINUTE, DAY, 5 * DAY, 400 * DAY, 400 * DAY + MINUTE]
    prices = [2.0**n for n in range(len(offsets))]
    lookback_df = series.with_lookback_rows(
        closes(builders.create_candles_df(spark, map(tick, offsets, prices))), 4
    )
    sums = series.own_rows(series.with_trailing_sums(lookback_df, ["close"], [5]))
    assert_rows(
        sums.select("minute", "close_5"),
        [
            (START + offset, sum(prices[max(0, n - 4) : n + 1]))
            for n, offset in enumerate(offsets)
        ],
    )


def test_running_total_accumulates_across_partitions(spark, many_tasks):
    totals = ordering.with_running_totals(
        spark.range(500), {"total": col("id")}, ["id"]
    )
    assert_rows(totals, enumerate(itertools.accumulate(range(500))))


def test_finds_gaps_within_and_between_blocks_at_every_level(spark):
    rng = random.Random(3)
    values = sorted(
        {rng.randrange(-(2**bits), 2**bits) for bits in range(1, 64) for _ in range(4)}
    )
    ranges = spark.createDataFrame(
        [(value, value) for value in values], "lo long, hi long"
    )
    assert_rows(
        ordering.find_gaps(ranges, [], wider_than=1, block_bits=4),
        [(low, high) for low, high in itertools.pairwise(values) if high - low > 1],
    )


def test_skewed_duplicate_trades_are_distributed_across_tasks(
    spark, tmp_path, many_tasks
):
    ticks = [tick(0, 0.1, quantity=10_000.0)] * 900 + [tick(1, 7.0)]
    data_dir = builders.write_datasets(tmp_path, replay_ticks=ticks)
    assert_rows(
        notional_bars(spark, data_dir).select("bar_no", "trade_count", "close"),
        [(bar, 50, 0.1) for bar in range(18)] + [(18, 1, 7.0)],
    )
    ordered_trades = trades_time_ordered(spark, data_dir)
    assert len(ordered_trades.inputFiles()) > 1
    assert_rows(
        ordered_trades.select("seq", "price"),
        enumerate((t.price for t in ticks), start=1),
    )


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [*itertools.pairwise(chain), (50, 51), (51, 50), (60, 60)]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")).select(
            "node", "root"
        ),
        [(node, 0) for node in chain] + [(50, 50), (51, 50)],
    )
