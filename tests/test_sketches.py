"""Tests for sketch error bounds on groups too large for a sketch to represent exactly."""

import json
import math
import random
from collections import Counter

import pytest

from tests import brute_force, builders
from tests.builders import START, tick
from tests.compare import records
from tickloom.functions.clock import DAY, HOUR
from tickloom.queries import sketches


@pytest.fixture(scope="module")
def ticks(market):
    rng = random.Random(11)

    def sample_price():
        return rng.choices(
            [100.0, 101.0, 102.0, rng.uniform(1, 99)], [5, 1.1, 0.4, 93.5]
        )[0]

    hot_symbol_ticks = [
        tick(n * 3000, sample_price(), "HOT", rng.randrange(90_000))
        for n in range(80_000)
    ]
    return market + hot_symbol_ticks


@pytest.fixture(scope="module")
def data_dir(ticks, tmp_path_factory):
    return builders.write_datasets(
        tmp_path_factory.mktemp("sketches"), replay_ticks=ticks
    )


def assert_within_rank_error(estimate, values, quantile, slack):
    values = sorted(values)
    min_rank = max(math.floor((quantile - slack) * len(values)), 1)
    max_rank = min(math.ceil((quantile + slack) * len(values)) + 1, len(values))
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_trade_size_quantiles(spark, ticks, data_dir):
    groups = brute_force.group_by_symbol(brute_force.get_valid_trades(ticks))
    rows = records(sketches.approx_trade_size_quantiles(spark, data_dir))
    assert {row.symbol: row.trade_count for row in rows} == {
        s: len(g) for s, g in groups.items()
    }
    for row in rows:
        notionals = [trade.price * trade.quantity for trade in groups[row.symbol]]
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_within_rank_error(estimate, notionals, quantile, slack=0.001)


def test_distinct_trades(spark, ticks, data_dir):
    keyed_ticks = [t for t in ticks if t.symbol is not None and t.trade_id is not None]
    ticks_by_day = sorted(
        brute_force.group_by(keyed_ticks, lambda t: t.ingest_time // DAY).items()
    )
    rows = sorted(records(sketches.approx_distinct_trades(spark, data_dir)))
    cumulative_keys = set()
    for row, (_, daily_ticks) in zip(rows, ticks_by_day, strict=True):
        daily_keys = {(t.symbol, t.trade_id) for t in daily_ticks}
        cumulative_keys |= daily_keys
        assert row.deliveries == len(daily_ticks)
        assert row.distinct_trades == pytest.approx(len(daily_keys), rel=0.05, abs=2)
        assert row.distinct_to_date == pytest.approx(
            len(cumulative_keys), rel=0.05, abs=2
        )


def test_most_frequent_prices(spark, ticks, data_dir):
    trades = brute_force.get_valid_trades(ticks)
    symbol_counts = Counter(t.symbol for t in trades)
    price_counts = Counter((t.symbol, t.price) for t in trades)
    rows = records(sketches.approx_busiest_prices(spark, data_dir))
    heavy_hitters = {
        key
        for key, count in price_counts.items()
        if count >= 0.01 * symbol_counts[key[0]]
    }
    assert ("HOT", 101.0) in heavy_hitters
    assert heavy_hitters <= {(row.symbol, row.price) for row in rows}
    for symbol, price, estimate, total in rows:
        assert total == symbol_counts[symbol]
        assert (
            abs(estimate - price_counts[symbol, price])
            <= 0.005 * total
            <= price_counts[symbol, price]
        )


def test_feed_latency(spark, tmp_path):
    rng = random.Random(2)
    arrivals = [
        (START + n * 400, round(rng.lognormvariate(4, 1)) - 20) for n in range(12_000)
    ]
    frames = [
        (received_at, json.dumps({"data": {"E": received_at - latency}}))
        for received_at, latency in arrivals
    ]
    # Synthetic frames with a missing or invalid event timestamp.
    frames += [
        (START, payload)
        for payload in (None, "{", '{"E": -1}', '{"E": 1.5}', '{"e": 5}')
    ]
    messages = [(message_id, *frame) for message_id, frame in enumerate(frames)]
    data_dir = builders.write_datasets(tmp_path, feed_messages=messages)
    arrivals_by_hour = brute_force.group_by(
        arrivals, lambda arrival: arrival[0] - arrival[0] % HOUR
    )
    rows = records(sketches.approx_feed_latency(spark, data_dir))
    assert {row.hour_start for row in rows} == arrivals_by_hour.keys()
    for row in rows:
        latencies = [latency for _, latency in arrivals_by_hour[row.hour_start]]
        assert (row.message_count, row.max_ms) == (len(latencies), max(latencies))
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_within_rank_error(estimate, latencies, quantile, slack=0.002)
