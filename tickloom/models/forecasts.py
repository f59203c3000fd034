"""Next-minute forecasts, trained on data before a cutoff date and scored from that date onward."""

import itertools
from collections.abc import Iterable, Sequence
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, avg, col, covar_pop, exp, lit, when

from tickloom.execution import materialize
from tickloom.functions.clock import date_literal
from tickloom.operators.series import (
    minutes_since_previous,
    own_rows,
    position,
    preceding_window,
    previous_value,
    with_lookback_minutes,
    with_lookback_rows,
)

# Features count as collinear if their correlation matrix has an eigenvalue at or below this.
_COLLINEARITY_TOLERANCE = 1e-12

# Fallback log odds per unit of momentum, used unless the training data contains both classes.
_PRIOR_MOMENTUM = 0.1


def move_size_forecast(
    returns: DataFrame, cutoff: date, window_sizes: Sequence[int] = (1, 7, 25)
) -> DataFrame:
    """Forecast each absolute return from moving averages of prior ones over `window_sizes` rows.

    A single least-squares model is pooled across all symbols. The forecast is null if the training
    data does not yield a unique solution.
    """
    abs_returns = returns.select(
        "symbol", "day", "minute", F.abs("log_return").alias("actual")
    )
    features = {
        f"mean_{size}": avg("actual").over(preceding_window(size))
        for size in window_sizes
    }
    examples = (
        with_lookback_rows(abs_returns, max(window_sizes))
        .withColumns({"position": position(), **features})
        .transform(own_rows)
        .filter(col("position") > max(window_sizes))
    )
    train_df, test_df = _train_test_split(examples, cutoff)
    forecast = _fit_least_squares(train_df, list(features), "actual")
    return test_df.select("symbol", "minute", "actual", forecast.alias("forecast"))


def direction_forecast(returns: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that a non-zero minute return is positive, by logistic regression.

    The feature is the previous minute's return in basis points, asinh-transformed so that a few
    outliers do not dominate the fit.
    """
    momentum = when(
        minutes_since_previous() == 1, asinh(10_000 * previous_value("log_return"))
    )
    examples = (
        with_lookback_minutes(returns, 1)
        .withColumns({"momentum": momentum, "went_up": col("log_return") > 0})
        .transform(own_rows)
        .filter("momentum IS NOT NULL AND log_return != 0")
    )
    train_df, test_df = _train_test_split(examples, cutoff)
    if train_df.select("went_up").distinct().count() == 2:
        log_odds = _fit_logistic(train_df, ["momentum"], "went_up")
    else:
        log_odds = _PRIOR_MOMENTUM * col("momentum")
    probability = 1 / (1 + exp(-log_odds))
    return test_df.select("symbol", "minute", "went_up", probability.alias("prob_up"))


def _train_test_split(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    is_train = col("day") < date_literal(cutoff)
    return examples.filter(is_train), examples.filter(~is_train)


def _fit_least_squares(examples: DataFrame, features: list[str], target: str) -> Column:
    """Fit OLS from means and covariances computed in one pass; return the prediction column."""
    columns = [*features, target]
    count, means, covariances = examples.agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(*(covar_pop(a, b) for a, b in itertools.product(features, columns))),
    ).first()
    null_prediction = lit(None).cast("double")
    if count <= len(features):
        return null_prediction
    means = np.array(means)
    covariances = np.reshape(covariances, (len(features), len(columns)))
    stddevs = np.sqrt(np.diag(covariances))
    if np.any(stddevs <= _COLLINEARITY_TOLERANCE * np.abs(means[:-1])):
        return null_prediction
    if (
        np.linalg.eigvalsh(covariances[:, :-1] / np.outer(stddevs, stddevs))[0]
        <= _COLLINEARITY_TOLERANCE
    ):
        return null_prediction
    weights = np.linalg.solve(covariances[:, :-1], covariances[:, -1])
    return _linear_predictor(means[-1] - weights @ means[:-1], weights, features)


def _fit_logistic(examples: DataFrame, features: list[str], target: str) -> Column:
    """Fit a logistic regression to a boolean target and return the log-odds column."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    labelled = assembler.transform(
        examples.withColumn("label", col(target).cast("double"))
    )
    model = LogisticRegression(regParam=1e-4).fit(labelled)
    return _linear_predictor(model.intercept, model.coefficients, features)


def _linear_predictor(
    intercept: float, weights: Iterable[float], features: list[str]
) -> Column:
    terms = (float(weight) * col(name) for weight, name in zip(weights, features))
    return sum(terms, lit(float(intercept)))
