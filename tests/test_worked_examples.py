"""Tests for analytics queries on small inputs with hand-calculated expected results."""

import statistics
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest

from tests import brute_force, builders
from tests.builders import START, tick
from tests.compare import assert_rows, records
from tickloom.functions.clock import DAY, HOUR, MINUTE, SECOND
from tickloom.operators.summaries import summary_as_of
from tickloom.queries import charts, flow, indicators, medallion, quality

DAY_1, DAY_2 = date(2024, 3, 6), date(2024, 3, 7)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a data directory containing only the given ticks."""
    return lambda query, ticks: query(
        spark, builders.write_datasets(tmp_path, replay_ticks=ticks, price_bands=[])
    )


def build_minute_ticks(*closes, start=DAY - 20 * MINUTE):
    """Build one tick per minute, starting at 23:40 by default so the series crosses midnight."""
    return [tick(start + n * MINUTE, close) for n, close in enumerate(closes)]


def test_twap_weights_last_trade_per_millisecond_until_next_trade_or_midnight(run):
    noon = 12 * HOUR
    ticks = [
        tick(noon, 999.0, trade_id=None),
        tick(noon, 10.0, trade_id=2),
        tick(noon, 50.0),
    ]
    ticks += [tick(18 * HOUR, 20.0), tick(2 * DAY - 1, 7.0)]
    assert_rows(
        run(flow.daily_twap, ticks),
        [("AAA", DAY_1, 15.0, 1079 / 4, noon), ("AAA", DAY_2, 7.0, 7.0, 1)],
    )


def test_markout_horizon_is_exactly_one_minute_across_midnight(run):
    ticks = [tick(DAY - SECOND, 100.0), tick(DAY + 59 * SECOND, 101.0, maker=None)]
    ticks += [
        tick(DAY + 59 * SECOND + 1, 200.0, maker=True),
        tick(DAY + MINUTE, 190.0, maker=True),
    ]
    assert_rows(
        run(flow.trade_markouts, ticks),
        [("AAA", DAY_1, "buy", 1, 100.0, 1), ("AAA", DAY_2, "sell", 2, 250.0, 1)],
    )


def test_large_trade_skips_bars_and_preserves_notional_remainder(run):
    ticks = [
        tick(0, 49_999.99),
        tick(1, 1e15, quantity=1e7),
        tick(2, 0.01),
        tick(3, 1e300),
    ]
    bars = run(flow.notional_bars, [*ticks, tick(4), tick(5), tick(0, symbol="BBB")])
    assert_rows(
        bars.select("symbol", "bar_no", "trade_count"),
        [
            ("AAA", 0, 2),
            ("AAA", 2 * 10**17, 1),
            ("AAA", 2 * 10**17 + 1, 1),
            ("AAA", None, 2),
            ("BBB", 0, 1),
        ],
    )


def test_max_drawdown_breaks_ties_by_earliest_time(run):
    ticks = build_minute_ticks(
        10.0, 10.0, 5.0, 9.0, 10.0, 20.0, 10.0, start=DAY - 3 * MINUTE
    )
    peak_ts = START + DAY - 3 * MINUTE
    assert_rows(
        run(indicators.max_drawdown, [*ticks, tick(0, symbol="UP")]),
        [
            ("AAA", 0.5, peak_ts, 10.0, peak_ts + 2 * MINUTE, peak_ts + 4 * MINUTE),
            ("UP", 0.0, None, None, None, None),
        ],
    )


def test_signal_requires_at_least_25_candles(run):
    early_ticks = [
        trade._replace(symbol="EARLY")
        for trade in build_minute_ticks(*[100.0] * 23, 275.0, 275.0)
    ]
    signals = run(
        medallion.gold_signals, build_minute_ticks(*[100.0] * 24, 275.0) + early_ticks
    )
    assert_rows(
        signals, [("AAA", START + DAY + 4 * MINUTE, "BUY", 275.0, 125.0, 107.0)]
    )


def test_backtest_reports_closed_and_open_positions(run):
    positions = run(
        indicators.signal_backtest,
        build_minute_ticks(*[100.0] * 24, 110.0, 55.0, 200.0),
    )
    entry_ts = START + DAY + 4 * MINUTE
    assert_rows(
        positions,
        [
            ("AAA", entry_ts, 110.0, entry_ts + MINUTE, 55.0, -50.0),
            ("AAA", entry_ts + 2 * MINUTE, 200.0, None, None, None),
        ],
    )


def test_parameter_sweep_goes_long_only_with_full_slow_window(run):
    sweep = run(
        indicators.crossover_span_sweep,
        build_minute_ticks(*[100.0] * 24, 110.0, 55.0, 200.0),
    )
    expected = {25: (2, 2, 0.5), 50: (0, 0, 1.0), 100: (0, 0, 1.0)}
    assert_rows(
        sweep,
        [
            ("AAA", fast, slow, *expected[slow])
            for fast in (3, 7, 12)
            for slow in expected
        ],
    )


def test_rolling_24h_window_covers_1440_minutes(run):
    ticks = [
        tick(0, 10.0),
        tick(DAY - 1, 20.0, quantity=2.0),
        tick(DAY, 15.0, quantity=4.0),
    ]
    assert_rows(
        run(charts.rolling_24h_stats, ticks),
        [
            ("AAA", START, 10.0, 10.0, 10.0, 10.0, 1.0, 1, 0.0),
            ("AAA", START + DAY - MINUTE, 10.0, 20.0, 10.0, 20.0, 3.0, 2, 100.0),
            ("AAA", START + DAY, 20.0, 20.0, 15.0, 15.0, 6.0, 2, -25.0),
        ],
    )


def test_forward_fills_only_gaps_up_to_one_hour(run):
    start = DAY - 30 * MINUTE
    ticks = [
        tick(start, 10.0),
        tick(start + HOUR, 20.0),
        tick(start + 2 * HOUR + MINUTE, 30.0),
    ]
    observed_candles = [
        ("AAA", trade.trade_time, *[trade.price] * 4, 1.0, False) for trade in ticks
    ]
    filled_candles = [
        ("AAA", START + start + n * MINUTE, *[10.0] * 4, 0.0, True)
        for n in range(1, 60)
    ]
    assert_rows(
        run(charts.candles_gap_filled, ticks), observed_candles + filled_candles
    )


def test_dst_start_day_has_23_hours(run):
    sunday = 4 * DAY + 5 * HOUR
    offsets = [sunday - 1, sunday, sunday + 23 * HOUR - 1, sunday + 23 * HOUR]
    periods = run(
        charts.local_calendar_summary, map(tick, offsets, [1.0, 2.0, 3.0, 4.0])
    )
    assert_rows(
        periods.select("period_kind", "period_start", "open", "close"),
        [
            ("day", date(2024, 3, 9), 1.0, 1.0),
            ("day", date(2024, 3, 10), 2.0, 3.0),
            ("day", date(2024, 3, 11), 4.0, 4.0),
            ("week", date(2024, 3, 4), 1.0, 3.0),
            ("week", date(2024, 3, 11), 4.0, 4.0),
            ("month", date(2024, 3, 1), 1.0, 4.0),
        ],
    )


def test_spike_requires_25_prior_candles_and_price_move_beyond_2x(run):
    candidate_ticks = [
        tick(9 * DAY, price) for price in (200.0, 200.01, 200.01, 50.0, 49.99)
    ]
    spikes = run(
        quality.price_spike_trades,
        build_minute_ticks(*[100.0] * 24, 900.0) + candidate_ticks,
    )
    assert_rows(
        spikes.select("price", "reference_price"),
        [(200.01, 100.0)] * 2 + [(49.99, 100.0)],
    )


def test_vwap_stays_within_daily_price_range(run):
    ticks = [tick(n % 40 * DAY, 127.83, quantity=n / 997) for n in range(1, 200)]
    assert {row.vwap for row in records(run(medallion.gold_daily_summary, ticks))} == {
        127.83
    }


def test_summary_versions_are_point_in_time_correct(spark, market, market_dir):
    def get_valid_from(trade):
        return trade.ingest_time // HOUR * HOUR + HOUR

    trades_by_symbol_day = defaultdict(list)
    for trade in brute_force.get_valid_trades(market):
        trades_by_symbol_day[
            trade.symbol, date(1970, 1, 1) + timedelta(trade.trade_time // DAY)
        ].append(trade)
    versions = medallion.daily_summary_versions(spark, market_dir)
    unmatched_versions = {row[:3]: row for row in records(versions)}
    for key, trades in trades_by_symbol_day.items():
        starts = sorted(set(map(get_valid_from, trades)))
        for start, end in zip(starts, [*starts[1:], None]):
            row = unmatched_versions.pop((*key, start))
            candles = brute_force.compute_candles(
                [trade for trade in trades if get_valid_from(trade) <= start]
            )
            _, _, opens, highs, lows, closes, volumes, notionals, counts = zip(
                *sorted(candles)
            )
            assert row[3:8] == (end, opens[0], max(highs), min(lows), closes[-1])
            assert row[8:10] == pytest.approx(
                (sum(volumes), sum(notionals) / sum(volumes))
            )
            stddev = statistics.stdev(closes) if len(closes) > 1 else None
            assert row[10:] == (
                pytest.approx(stddev, abs=1e-7 * max(highs)),
                sum(counts),
            )
    assert not unmatched_versions
    midnight_snapshot = summary_as_of(
        versions, datetime(2024, 3, 7, tzinfo=UTC)
    ).filter("symbol = 'AAA'")
    assert_rows(midnight_snapshot.select("day", "valid_from"), [(DAY_1, START + DAY)])
