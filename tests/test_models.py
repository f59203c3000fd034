"""Tests for fitted models, using NumPy reference implementations or out-of-sample accuracy."""

import itertools
import math
from datetime import date
from functools import partial

import numpy as np
import pytest

from tests import brute_force, builders
from tests.builders import START, tick
from tests.compare import assert_rows, assert_same_rows, records
from tickloom.functions.clock import DAY, HOUR, MINUTE
from tickloom.models import bands, comovement, factors
from tickloom.queries import inputs, models

CUTOFF = START + 2 * DAY


@pytest.fixture(scope="module")
def returns(market):
    return brute_force.compute_log_returns(market)


def reference_sigma_clip(symbol, prices):
    log_prices = np.log(prices)
    for iteration in itertools.count():
        mean = log_prices.mean()
        threshold = 3 * log_prices.std()
        is_inlier = np.abs(log_prices - mean) <= threshold + 1e-9
        if is_inlier.all():
            bounds = math.exp(mean - threshold), math.exp(mean + threshold)
            return (
                symbol,
                *bounds,
                len(log_prices),
                len(prices) - len(log_prices),
                iteration,
            )
        log_prices = log_prices[is_inlier]


def test_price_bands_match_reference_sigma_clip_regardless_of_bin_count(
    spark, market, tmp_path
):
    heavy_tailed_prices = np.exp(
        4 + 0.01 * np.random.default_rng(1).standard_t(1.5, 2000)
    ).round(2)
    ticks = market + [
        tick(n, float(price), "WILD") for n, price in enumerate(heavy_tailed_prices)
    ]
    data_dir = builders.write_datasets(tmp_path, replay_ticks=ticks)
    expected = [
        reference_sigma_clip(symbol, [trade.price for trade in trades])
        for symbol, trades in brute_force.group_by_symbol(
            brute_force.get_valid_trades(ticks)
        ).items()
    ]
    assert max(row[-1] for row in expected) > 3
    assert_rows(models.price_band_calibration(spark, data_dir), expected)
    assert_rows(
        bands.calibrate_bands(inputs.load_trades(spark, data_dir), bins=256), expected
    )


def test_correlations_are_independent_of_tile_size(spark, market_dir):
    returns_df = inputs.load_returns(spark, market_dir)
    assert_same_rows(
        comovement.correlations(returns_df, tile_size=2),
        comovement.correlations(returns_df),
    )


def test_factors_are_eigenvectors_of_covariance_matrix(spark, market_dir, returns):
    symbols = sorted(symbol for symbol, series in returns.items() if len(series) >= 30)
    minutes = sorted({minute for symbol in symbols for minute in returns[symbol]})
    covariance = np.cov(
        [[returns[symbol].get(m, 0) for m in minutes] for symbol in symbols]
    )
    result_df = models.return_factors(spark, market_dir)
    rows = sorted(records(result_df))
    assert [row[:2] for row in rows] == list(itertools.product(symbols, (1, 2, 3)))
    loadings = np.reshape([row.loading for row in rows], (-1, 3))
    variances = np.array([row.factor_variance for row in rows[:3]])
    trace = covariance.trace()
    assert variances == pytest.approx(
        np.linalg.eigvalsh(covariance)[::-1][:3], rel=1e-9
    )
    assert [row.explained_share for row in rows[:3]] == pytest.approx(variances / trace)
    assert loadings.T @ loadings == pytest.approx(np.eye(3), abs=1e-9)
    assert np.linalg.norm(covariance @ loadings - loadings * variances) <= 1e-6 * trace


def test_eigensolver_converges_on_many_symbols_or_raises(monkeypatch):
    covariance = np.cov(np.random.default_rng(0).normal(size=(1200, 1500)))
    solve = partial(
        factors.leading_eigenvectors, covariance.dot, 1200, 3, tolerance=1e-6
    )
    eigenvalues, eigenvectors = solve()
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:3])
    assert (
        np.linalg.norm(covariance @ eigenvectors - eigenvectors * eigenvalues) <= 1e-6
    )
    monkeypatch.setattr(factors, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        solve()


def test_volatility_forecast_matches_least_squares_fit(spark, market_dir, returns):
    samples = []
    for symbol, series in returns.items():
        abs_returns = np.abs(list(series.values()))
        for n, minute in list(enumerate(series))[25:]:
            features = [1, *(abs_returns[n - span : n].mean() for span in (1, 7, 25))]
            samples.append((symbol, minute, abs_returns[n], features))
    _, _, targets, features = zip(*(sample for sample in samples if sample[1] < CUTOFF))
    weights = np.linalg.lstsq(features, targets)[0]
    assert_rows(
        models.volatility_forecast(spark, market_dir),
        [
            (*sample[:3], weights @ sample[3])
            for sample in samples
            if sample[1] >= CUTOFF
        ],
    )


def test_eigensolver_converges_on_many_symbols_or_raises(monkeypatch):
    covariance = np.cov(np.random.default_rng(0).normal(size=(1200, 1500)))
    solve = partial(
        factors.leading_eigenvectors, covariance.dot, 1200, 3, tolerance=1e-6
    )
    eigenvalues, eigenvectors = solve()
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:3])
    assert (
        np.linalg.norm(covariance @ eigenvectors - eigenvectors * eigenvalues) <= 1e-6
    )
    monkeypatch.setattr(factors, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        solve()


def test_volatility_forecast_is_null_for_degenerate_training_data(spark, tmp_path):
    constant_price_ticks = [tick(DAY + (n - 60) * MINUTE) for n in range(70)]
    data_dir = builders.write_datasets(tmp_path, replay_ticks=constant_price_ticks)
    rows = records(models.volatility_forecast(spark, data_dir, cutoff=date(2024, 3, 7)))
    assert [row.forecast for row in rows] == [None] * 10


def compute_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_direction_forecast_captures_momentum_out_of_sample(spark, market_dir, returns):
    rows = records(models.next_minute_direction(spark, market_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (symbol, minute, log_return > 0)
        for symbol, series in returns.items()
        for minute, log_return in series.items()
        if log_return and minute >= CUTOFF and minute - MINUTE in series
    )
    assert all(0 < row.prob_up < 1 for row in rows)
    labels = [row.went_up for row in rows]
    baseline_auc = compute_auc(
        labels, [returns[row.symbol][row.minute - MINUTE] for row in rows]
    )
    assert compute_auc(labels, [row.prob_up for row in rows]) >= max(
        0.6, baseline_auc - 0.03
    )


def test_regimes_are_compact_clusters_ordered_by_volatility(spark, market_dir, returns):
    result_df = models.market_regime_clusters(spark, market_dir)
    hourly_groups = brute_force.group_by(
        (
            (symbol, *entry)
            for symbol, series in returns.items()
            for entry in series.items()
        ),
        lambda entry: (entry[0], entry[1] - entry[1] % HOUR),
    )
    returns_by_hour = {
        key: np.array([entry[2] for entry in group])
        for key, group in hourly_groups.items()
    }
    assert_rows(
        result_df.drop("regime"),
        [
            (*key, math.exp(values.sum()), math.sqrt((values**2).mean()))
            for key, values in returns_by_hour.items()
            if len(values) >= 5
        ],
    )
    rows = records(result_df)
    regimes, points = np.array([row.regime for row in rows]), np.array(
        [row[2:4] for row in rows]
    )
    assert set(regimes) == {0, 1, 2, 3}
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[regimes == regime].mean(axis=0) for regime in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (squared_distances.argmin(axis=1) == regimes).mean() >= 0.98
    assert squared_distances[range(len(rows)), regimes].sum() <= 0.6 * (points**2).sum()


def test_identical_hours_form_one_regime(spark, tmp_path):
    constant_price_ticks = [tick(n * MINUTE) for n in range(180)]
    data_dir = builders.write_datasets(tmp_path, replay_ticks=constant_price_ticks)
    result_df = models.market_regime_clusters(spark, data_dir)
    assert [row.regime for row in records(result_df)] == [0, 0, 0]


def reference_garch(log_returns, alpha, beta):
    long_run_variance = variance = np.mean(np.square(log_returns))
    loss = 0.0
    for log_return in log_returns:
        loss += math.log(variance / long_run_variance) + log_return**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * log_return**2
            + beta * variance
        )
    return loss / len(log_returns), variance


def test_garch_fit_minimises_loss_over_parameter_grid(spark, market_dir, returns):
    rows = records(models.garch_volatility_fit(spark, market_dir))
    assert {row.symbol for row in rows} == {"AAA", "BBB", "CCC", "DDD"}
    param_grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for row in rows:
        log_returns = list(returns[row.symbol].values())
        assert row.return_count == len(log_returns)
        expected = reference_garch(log_returns, row.alpha, row.beta)
        assert (row.loss, row.next_variance) == pytest.approx(expected, rel=1e-9, abs=0)
        assert (
            row.loss
            <= min(reference_garch(log_returns, *params)[0] for params in param_grid)
            + 1e-9
        )


def test_injected_anomalies_are_flagged_with_expected_reason(spark, market, tmp_path):
    normal_trades = [trade for trade in market if trade.symbol == "AAA"][100:400:100]
    anomalies = {
        "price": normal_trades[0]._replace(
            trade_id=-1, price=normal_trades[0].price * 1.2
        ),
        "size": normal_trades[1]._replace(trade_id=-2, quantity=1e6),
        "delay": normal_trades[2]._replace(trade_id=-3, ingest_time=START + 300 * DAY),
    }
    ticks = market + list(anomalies.values())
    data_dir = builders.write_datasets(tmp_path, replay_ticks=ticks)
    rows = records(models.trade_anomaly_scores(spark, data_dir))
    assert len(rows) == len(brute_force.get_valid_trades(ticks))
    assert all(math.isfinite(row.score) for row in rows)
    reasons = {row.trade_id: row.reason for row in rows if row.symbol == "AAA"}
    assert [reasons[trade.trade_id] for trade in anomalies.values()] == list(anomalies)
    assert sum(reason is not None for reason in reasons.values()) < 0.02 * len(reasons)
