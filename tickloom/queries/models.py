"""Models fitted to the replayed trades and their minute returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.execution import materialize
from tickloom.models import (
    anomalies,
    bands,
    comovement,
    factors,
    forecasts,
    garch,
    regimes,
)
from tickloom.queries import inputs
from tickloom.queries.inputs import LEAD_SYMBOL
from tickloom.queries.sql import CANDLES_CTE, RETURNS_CTE, TRADES_CTE

FIRST_SCORED_DAY = date(2024, 3, 8)

_SYMBOL_PAIRS_CTE = f"""{TRADES_CTE}, {CANDLES_CTE}, {RETURNS_CTE}, pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
           min(a.log_return) < max(a.log_return) AS a_varies,
           if(a_varies AND min(b.log_return) < max(b.log_return),
              corr(a.log_return, b.log_return), NULL) AS correlation,
           if(a_varies, regr_intercept(b.log_return, a.log_return), NULL) AS alpha,
           if(a_varies, regr_slope(b.log_return, a.log_return), NULL) AS beta
    FROM returns a JOIN returns b ON a.minute = b.minute AND a.symbol != b.symbol
    GROUP BY a.symbol, b.symbol)"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute return correlations for symbol pairs with at least 30 overlapping minutes.

    One row per pair, using only the minutes in which both have a return. Shows which positions
    diversify each other.
    """
    return comovement.correlations(inputs.load_returns(spark, data_dir))


CORRELATIONS_SQL = f"""
WITH {_SYMBOL_PAIRS_CTE}
SELECT symbol_a, symbol_b, shared_minutes, correlation
FROM pairs WHERE symbol_a < symbol_b AND shared_minutes >= 30"""


def correlated_symbol_groups(
    spark: SparkSession,
    data_dir: str,
    min_shared_minutes: int = 60,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Group symbols into connected components of the correlation graph.

    One row per symbol. Each group is identified by its lexicographically smallest symbol and
    represents a single risk exposure.
    """
    return comovement.symbol_groups(
        inputs.load_candles(spark, data_dir), min_shared_minutes, min_correlation
    )


SYMBOL_GROUPS_SQL = f"""
WITH RECURSIVE {_SYMBOL_PAIRS_CTE}, links AS (
    SELECT symbol_a, symbol_b FROM pairs WHERE shared_minutes >= 60 AND correlation >= 0.7
), reach(symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM trades
    UNION
    SELECT symbol, symbol_b FROM reach JOIN links ON other = symbol_a)
SELECT symbol, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE symbol_a = symbol) AS link_count
FROM reach GROUP BY symbol"""


def lead_symbol_beta(
    spark: SparkSession, data_dir: str, lead_symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """Fit a linear regression of each symbol's minute returns on the lead symbol's.

    `beta` is the hedge ratio against the lead symbol, and `r_squared` is the fraction of variance
    that the hedge removes.
    """
    return comovement.betas(inputs.load_returns(spark, data_dir), lead_symbol)


BETAS_SQL = f"""
WITH {_SYMBOL_PAIRS_CTE}
SELECT symbol_b AS symbol, shared_minutes, alpha, beta, correlation ** 2 AS r_squared
FROM pairs WHERE symbol_a = '{LEAD_SYMBOL}' AND shared_minutes >= 30"""


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three common factors of minute returns, with each symbol's loading.

    The factors are the principal components of the covariance matrix; the first is usually the
    market factor.
    """
    return factors.common_factors(inputs.load_returns(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Forecast the magnitude of each minute's return from `cutoff` onward.

    A single linear model for all symbols is trained on the days before `cutoff`. Its features are
    the mean magnitudes of the last 1, 7 and 25 returns.
    """
    return forecasts.move_size_forecast(inputs.load_returns(spark, data_dir), cutoff)


def next_minute_direction(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Return each minute's probability of a higher close, and the outcome, from `cutoff` onward.

    The model is trained on the days before `cutoff` and uses only the previous minute's features,
    so its accuracy is out-of-sample and free of look-ahead bias.
    """
    return forecasts.direction_forecast(inputs.load_returns(spark, data_dir), cutoff)


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four regimes by price growth and volatility.

    Regime 0 has the lowest volatility. Hours with fewer than five returns are excluded.
    """
    return regimes.hourly_regimes(inputs.load_returns(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast its one-step-ahead variance.

    `alpha` is the variance's sensitivity to a return shock, and `beta` is its persistence. Each
    symbol needs at least 50 returns.
    """
    return garch.fit_garch(inputs.load_returns(spark, data_dir))


def price_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each symbol's price band from its trades using iterative sigma clipping.

    Log prices beyond three standard deviations are removed until no outliers remain. The result
    can replace manually maintained bands.
    """
    return bands.calibrate_bands(inputs.load_trades(spark, data_dir))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade for price, size and timing anomalies relative to its symbol.

    The score combines robust z-scores. Trades scoring 6 or more are flagged for review, with the
    top contributor in `reason`.
    """
    features = materialize(
        anomalies.trade_features(inputs.load_trades(spark, data_dir))
    )
    return anomalies.score_trades(features, anomalies.fit_profiles(features))
