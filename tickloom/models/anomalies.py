"""Anomaly scores for trades that pass the static quality checks but are outliers for their symbol.

Baselines are estimated per symbol from quantiles, which are robust to the anomalies themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    ln,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickloom.execution import broadcast_if_small, materialize
from tickloom.functions.clock import MINUTE, floor_time, millis_between
from tickloom.operators.candles import minute_candles
from tickloom.operators.series import own_rows, trailing_window, with_lookback_rows

# Lower bound on the spread of each trade feature, applied to every symbol.
_MIN_SPREAD = {"price": 1e-4, "size": 0.1, "pace": 0.5, "delay": 1.5}

# The number of standard deviations between a normal distribution's 10th and 90th percentile.
_DECILE_SPAN = 2.563
_DECILE_ACCURACY = 1000

_RECENT_CANDLES = 5
_TRADE_COLUMNS = ("symbol", "trade_id", "trade_ts", "price", "quantity")


def trade_features(trades: DataFrame) -> DataFrame:
    """Compute price deviation, size, trading rate and ingestion delay features for each trade.

    The price is compared with the rolling median of recent closes, adjusted for their age.
    """
    candles = minute_candles(trades).select(
        "symbol", "day", "minute", "close", "trade_count"
    )
    recent_window = trailing_window(_RECENT_CANDLES)
    minute_stats = (
        with_lookback_rows(candles, _RECENT_CANDLES - 1)
        .withColumn("closes", sort_array(collect_list("close").over(recent_window)))
        .withColumn("oldest", F.min("minute").over(recent_window))
        .transform(own_rows)
        .select(
            "symbol",
            "minute",
            expr("closes[size(closes) DIV 2]").alias("usual_price"),
            (1 + millis_between("oldest", "minute") / MINUTE).alias("price_age"),
            col("trade_count").alias("minute_trades"),
        )
    )
    return (
        trades.withColumn("minute", floor_time("trade_ts", MINUTE))
        .join(broadcast_if_small(materialize(minute_stats)), ["symbol", "minute"])
        .select(
            *_TRADE_COLUMNS,
            ((ln("price") - ln("usual_price")) / sqrt("price_age")).alias(
                "price_feature"
            ),
            ln("quantity").alias("size_feature"),
            ln("minute_trades").alias("pace_feature"),
            asinh(millis_between("trade_ts", "ingest_time") / MINUTE).alias(
                "delay_feature"
            ),
        )
    )


def fit_profiles(features: DataFrame) -> DataFrame:
    """Fit a robust `<feature>_centre` and `<feature>_spread` per symbol from `trade_features`."""
    aggregations = []
    for feature, min_spread in _MIN_SPREAD.items():
        deciles = percentile_approx(
            f"{feature}_feature", [0.1, 0.5, 0.9], _DECILE_ACCURACY
        )
        spread = greatest((deciles[2] - deciles[0]) / _DECILE_SPAN, lit(min_spread))
        aggregations += [
            deciles[1].alias(f"{feature}_centre"),
            spread.alias(f"{feature}_spread"),
        ]
    return features.groupBy("symbol").agg(*aggregations)


def score_trades(
    features: DataFrame, profiles: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Compute a robust z-score per feature and combine them into a Euclidean norm, `score`.

    For anomalies, `reason` names the feature with the largest absolute z-score. Profiles may be
    fitted on other days; trades whose symbol has no profile get a null score.
    """

    def z_score(feature: str) -> Column:
        deviation = col(f"{feature}_feature") - col(f"{feature}_centre")
        return (deviation / col(f"{feature}_spread")).alias(f"{feature}_z")

    abs_z_scores = {feature: F.abs(f"{feature}_z") for feature in _MIN_SPREAD}
    top_feature = greatest(
        *(
            struct(z.alias("size"), lit(name).alias("aspect"))
            for name, z in abs_z_scores.items()
        )
    )
    is_anomaly = col("score") >= threshold
    return (
        features.join(broadcast_if_small(materialize(profiles)), "symbol", "left")
        .select(*_TRADE_COLUMNS, *map(z_score, _MIN_SPREAD))
        .withColumn("score", sqrt(sum(z * z for z in abs_z_scores.values())))
        .withColumns(
            {
                "is_anomaly": is_anomaly,
                "reason": when(is_anomaly, top_feature["aspect"]),
            }
        )
    )
