"""GARCH(1, 1) with variance targeting, fitted per symbol by grid search.

With v the symbol's mean squared return, the conditional variance is v * (1 + alpha * s), where s
is the sum of prior excesses r * r / v - 1, decayed by beta. Because s depends only on beta, its
start-of-day values are precomputed, so each symbol-day can score the whole grid independently.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    max_by,
    sort_array,
    struct,
)

from tickloom.execution import materialize, register_module_by_value
from tickloom.operators.decay import Decay, opening_states
from tickloom.operators.series import SYMBOL_DAY

register_module_by_value(__name__)


def fit_garch(returns: DataFrame, min_returns: int = 50, steps: int = 20) -> DataFrame:
    """Fit alpha and beta per symbol on a grid spaced `1 / steps` and forecast the next variance."""
    returns = materialize(returns)
    squared_return = expr("log_return * log_return")
    excess = col("excess")
    symbol_stats = (
        returns.groupBy("symbol")
        .agg(count("*").alias("return_count"), avg(squared_return).alias("level"))
        .filter((col("return_count") >= min_returns) & (col("level") > 0))
    )
    series = (
        returns.join(symbol_stats, "symbol")
        .select(
            *SYMBOL_DAY, "minute", (squared_return / col("level") - 1).alias("excess")
        )
        .repartition(*SYMBOL_DAY)
    )
    states = {f"state_{k}": Decay(k / steps, excess) for k in range(steps)}
    symbol_days = (
        series.groupBy(*SYMBOL_DAY)
        .agg(
            sort_array(collect_list(struct("minute", excess)))["excess"].alias(
                "excesses"
            )
        )
        .join(opening_states(series, states), SYMBOL_DAY, "left")
        .select(*SYMBOL_DAY, "excesses", array(*states).alias("opening"))
    )
    parallelism = returns.sparkSession.sparkContext.defaultParallelism
    scores = symbol_days.repartition(parallelism, *SYMBOL_DAY).mapInArrow(
        partial(_score_days, steps),
        "symbol string, day date, alpha double, beta double, loss double, closing double",
    )
    best_params = (
        scores.groupBy("symbol", "alpha", "beta")
        .agg(F.sum("loss").alias("loss"), max_by("closing", "day").alias("closing"))
        .groupBy("symbol")
        .agg(F.min(struct("loss", "alpha", "beta", "closing")).alias("best"))
    )
    return best_params.join(symbol_stats, "symbol").selectExpr(
        "symbol",
        "return_count",
        "best.alpha",
        "best.beta",
        "best.loss / return_count AS loss",
        "level * best.closing AS next_variance",
    )


def _score_days(
    steps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the total loss and final variance divided by v for each symbol-day and grid point."""
    grid = np.arange(steps) / steps
    alpha_idx, beta_idx = np.nonzero(np.add.outer(range(steps), range(steps)) < steps)
    alphas = grid[alpha_idx]
    for batch in batches:
        losses, final_ratios = np.empty((2, batch.num_rows, len(alphas)))
        for row in range(batch.num_rows):
            excesses = batch["excesses"][row].values.to_numpy()
            states = _decayed_sums(
                batch["opening"][row].values.to_numpy(), excesses, grid
            )
            ratios = 1 + alphas * states[:, beta_idx]
            losses[row] = (
                np.log(ratios[:-1]) + (excesses[:, None] + 1) / ratios[:-1]
            ).sum(axis=0)
            final_ratios[row] = ratios[-1]
        row_idx, param_idx = np.indices(losses.shape).reshape(2, -1)
        yield pa.record_batch(
            {
                "symbol": batch["symbol"].take(row_idx),
                "day": batch["day"].take(row_idx),
                "alpha": alphas[param_idx],
                "beta": grid[beta_idx][param_idx],
                "loss": losses.ravel(),
                "closing": final_ratios.ravel(),
            }
        )


def _decayed_sums(
    initial_state: np.ndarray, values: np.ndarray, decay_factors: np.ndarray
) -> np.ndarray:
    """Compute each decay factor's state before every value and after the last, by prefix scan."""
    states = np.vstack(
        [initial_state, np.repeat(values[:, None], len(decay_factors), axis=1)]
    )
    stride = 1
    while stride < len(states):
        states[stride:] += decay_factors**stride * states[:-stride]
        stride *= 2
    return states
