"""Market regimes: k-means clusters of symbol-hours by price growth and volatility."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    exp,
    expr,
    lit,
    sqrt,
)

from tickloom.execution import materialize
from tickloom.functions.amounts import sample_stddev
from tickloom.functions.clock import HOUR, floor_time

_FEATURES = ("growth", "volatility")

# Retry the fit with a new seed while the unexplained variance ratio exceeds this threshold.
_MAX_UNEXPLAINED_VARIANCE = 0.5
_MAX_ATTEMPTS = 5


def hourly_regimes(
    returns: DataFrame, num_regimes: int = 4, min_returns: int = 5
) -> DataFrame:
    """Assign a regime to each symbol-hour with at least `min_returns` returns.

    Regimes are numbered in ascending order of mean volatility.
    """
    hourly_features = materialize(
        returns.groupBy("symbol", "day", floor_time("minute", HOUR).alias("hour_start"))
        .agg(
            exp(F.sum("log_return")).alias("growth"),
            sqrt(avg(expr("log_return * log_return"))).alias("volatility"),
            count("*").alias("return_count"),
        )
        .filter(col("return_count") >= min_returns)
        .select("symbol", "hour_start", *_FEATURES)
    )
    points, num_distinct_points, total_sum_of_squares = _standardise_features(
        hourly_features
    )
    num_regimes = min(num_regimes, num_distinct_points)
    if num_regimes < 2:
        return hourly_features.withColumn("regime", lit(0))
    clustered = _fit_best_kmeans(points, num_regimes, total_sum_of_squares).transform(
        points
    )
    cluster_volatilities = (
        clustered.groupBy("prediction").agg(avg("volatility")).collect()
    )
    cluster_volatilities.sort(key=lambda row: (row[1], row[0]))
    sorted_cluster_ids = array(*(lit(row[0]) for row in cluster_volatilities))
    regime = (array_position(sorted_cluster_ids, col("prediction")) - 1).cast("int")
    return clustered.select(*hourly_features.columns, regime.alias("regime"))


def _standardise_features(df: DataFrame) -> tuple[DataFrame, int, float]:
    """Add a `features` vector of z-scores.

    Return the DataFrame, the number of distinct points and the total sum of squares.
    """
    row_count, num_distinct_points, *moments = df.agg(
        count("*"),
        count_distinct(*_FEATURES),
        *(array(avg(name), sample_stddev(name)) for name in _FEATURES),
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments)
        if stddev
    ]
    features = array_to_vector(array(*z_scores).cast("array<double>"))
    return (
        df.withColumn("features", features),
        num_distinct_points,
        len(z_scores) * (row_count - 1),
    )


def _fit_best_kmeans(
    points: DataFrame, k: int, total_sum_of_squares: float
) -> KMeansModel:
    candidates = []
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=k, seed=seed, initSteps=2 + seed, maxIter=300, tol=2e-3).fit(
            points
        )
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        candidates.append((num_empty, model.summary.trainingCost, seed, model))
        if (
            not num_empty
            and model.summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE * total_sum_of_squares
        ):
            break
    num_empty, *_, model = min(candidates)
    if num_empty:
        raise RuntimeError(
            f"no fit of {_MAX_ATTEMPTS} gave {k} regimes that all have an hour"
        )
    return model
