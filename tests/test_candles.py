"""Tests for candle aggregation and indicators computed over a symbol's full history."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force, builders
from tests.builders import Tick, tick
from tests.compare import assert_rows, records
from tickloom.functions.clock import DAY, MAX_EPOCH_MILLIS, MINUTE
from tickloom.operators import indicators
from tickloom.operators.candles import as_candles, partial_candles, merged_parts
from tickloom.operators.summaries import daily_summary
from tickloom.queries.indicators import ema_macd, rsi_and_true_range

_TIED_TICK_STRATEGY = st.builds(
    Tick,
    symbol=st.sampled_from(["AAA", ""]),
    trade_id=st.sampled_from([None, -(2**63), -1, 0, 1, 2**21 - 1, 2**21, 2**63 - 1]),
    price=st.sampled_from(
        [5e-324, 1.2e-9, 0.3, 0.1 + 0.2, 67.1, 67.11, 671088.64, 1e300]
    ),
    quantity=st.sampled_from([1e-6, 2.5]),
    trade_time=st.sampled_from([0, 1, MINUTE - 1, MINUTE, MAX_EPOCH_MILLIS]),
    is_buyer_maker=st.none(),
    ingest_time=st.just(0),
)


@given(st.lists(_TIED_TICK_STRATEGY, min_size=40), st.lists(_TIED_TICK_STRATEGY))
def test_partial_candles_merged_across_batches_match_reference(
    spark, first_batch, second_batch
):
    partials_df = partial_candles(builders.create_trades_df(spark, first_batch))
    partials_df = partials_df.union(
        partial_candles(builders.create_trades_df(spark, second_batch))
    )
    actual = sorted(
        records(as_candles(merged_parts(partials_df)).drop("exact_volume", "day"))
    )
    for candle, expected in zip(
        actual,
        sorted(brute_force.compute_candles(first_batch + second_batch)),
        strict=True,
    ):
        assert candle[:6] == expected[:6]
        assert candle[6:] == pytest.approx(expected[6:])


def test_market_candles_match_reference(spark, market):
    candles_df = builders.create_candles_df(spark, market).drop("exact_volume", "day")
    assert_rows(candles_df, brute_force.compute_candles(market))


def test_volatility_is_null_for_one_candle_and_zero_for_equal_closes(spark):
    ticks = [tick(0, 5.0), *(tick(DAY + n * MINUTE, 0.1) for n in range(7))]
    summary_df = daily_summary(builders.create_candles_df(spark, ticks)).orderBy("day")
    assert [row.minute_close_volatility for row in records(summary_df)] == [None, 0.0]


def compute_ema(values, span):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + (value - averages[-1]) * 2 / (span + 1))
    return averages


def assert_macd_matches_reference(result_df, ticks, signal_span=9):
    rows_by_symbol = brute_force.group_by_symbol(records(result_df.orderBy("minute")))
    candles_by_symbol = brute_force.group_by_symbol(brute_force.compute_candles(ticks))
    assert rows_by_symbol.keys() == candles_by_symbol.keys()
    for symbol, rows in rows_by_symbol.items():
        closes = [candle.close for candle in candles_by_symbol[symbol]]
        fast_ema, slow_ema = compute_ema(closes, 12), compute_ema(closes, 26)
        macd_line = [a - b for a, b in zip(fast_ema, slow_ema)]
        tolerance = 1e-11 * max(closes)
        assert [row.ema_12 for row in rows] == pytest.approx(fast_ema, rel=1e-11)
        assert [row.ema_26 for row in rows] == pytest.approx(slow_ema, rel=1e-11)
        assert [row.macd for row in rows] == pytest.approx(macd_line, abs=tolerance)
        signal_line = [row.macd_signal for row in rows]
        assert signal_line == pytest.approx(
            compute_ema(macd_line, signal_span), abs=tolerance
        )
        assert rows[0][2:] == (closes[0], closes[0], closes[0], 0, 0)


def test_macd_matches_reference_across_days_and_gaps(spark, market, market_dir):
    assert_macd_matches_reference(ema_macd(spark, market_dir), market)


def test_macd_is_numerically_stable_over_full_days_of_candles(spark):
    ticks = [
        tick(n * MINUTE, 1e9 if n == 1430 else 60_000.0 + n % 97) for n in range(3000)
    ]
    assert_macd_matches_reference(
        indicators.macd(builders.create_candles_df(spark, ticks)), ticks
    )


@pytest.mark.parametrize("span", [1, 2, 4])
def test_macd_supports_short_signal_spans(spark, market, span):
    result_df = indicators.macd(builders.create_candles_df(spark, market), 12, 26, span)
    assert_macd_matches_reference(result_df, market, span)


def test_rsi_and_atr_match_reference(spark, market, market_dir):
    def apply_wilder_smoothing(values):
        averages = [sum(values[:14]) / 14]
        for value in values[14:]:
            averages.append((13 * averages[-1] + value) / 14)
        return averages

    expected = []
    for symbol, candles in brute_force.group_by_symbol(
        brute_force.compute_candles(market)
    ).items():
        pairs = [(prev.close, curr) for prev, curr in zip(candles, candles[1:])]
        gains = apply_wilder_smoothing(
            [max(curr.close - prev_close, 0) for prev_close, curr in pairs]
        )
        losses = apply_wilder_smoothing(
            [max(prev_close - curr.close, 0) for prev_close, curr in pairs]
        )
        atrs = apply_wilder_smoothing(
            [
                max(curr.high, prev_close) - min(curr.low, prev_close)
                for prev_close, curr in pairs
            ]
        )
        for candle, gain, loss, atr in zip(candles[14:], gains, losses, atrs):
            rsi = (
                100 * gain / (gain + loss) if gain + loss > 1e-12 * candle.close else 50
            )
            expected.append((symbol, candle.minute, rsi, atr))
    assert_rows(rsi_and_true_range(spark, market_dir), expected)
