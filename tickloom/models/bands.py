"""Price sanity bands calibrated by sigma clipping each symbol's log prices.

Clipping always retains a contiguous price interval. Each pass over the price histogram therefore
aggregates a symbol's interval into a bounded number of bins, and one task clips whole bins while
the result stays exact. When a bound falls inside a bin, the next pass continues with finer bins.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, ln
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.execution import materialize, register_module_by_value

register_module_by_value(__name__)

BINS = 1 << 18

# Prevents floating-point error from clipping trades whose prices are all identical.
_TOLERANCE = 1e-9

_STATE_SCHEMA = pa.schema(
    [
        ("symbol", pa.string()),
        ("trades", pa.int64()),
        ("rounds", pa.int32()),
        ("floor", pa.float64()),
        ("ceiling", pa.float64()),
        ("settled", pa.bool_()),
        ("kept", pa.int64()),
        ("lo", pa.float64()),
        ("hi", pa.float64()),
    ]
)


def calibrate_bands(
    trades: DataFrame, num_stddevs: float = 3.0, bins: int = BINS
) -> DataFrame:
    """Compute each symbol's price band by iteratively clipping outliers until convergence."""
    histogram = trades.groupBy("symbol", "price").agg(count("*").alias("weight"))
    prices = materialize(histogram.withColumn("level", ln("price")))
    pending = prices.groupBy("symbol").agg(
        F.sum("weight").alias("trades"),
        lit(0).alias("rounds"),
        F.min("level").alias("floor"),
        F.max("level").alias("ceiling"),
    )
    converged = []
    while True:
        state = materialize(
            _bin_moments(prices, pending, bins)
            .groupBy("symbol")
            .applyInArrow(
                lambda table: _clip_bins(table, num_stddevs),
                from_arrow_schema(_STATE_SCHEMA),
            )
        )
        converged.append(state.where("settled"))
        pending = state.where("NOT settled").select(*pending.columns)
        if pending.isEmpty():
            return reduce(DataFrame.union, converged).selectExpr(
                "symbol", "lo", "hi", "kept", "trades - kept AS removed", "rounds"
            )


def _bin_moments(prices: DataFrame, intervals: DataFrame, bins: int) -> DataFrame:
    """Bin each symbol's interval and compute log-price moments about each bin's lower edge."""
    log_price = col("level")
    lower = col("floor")
    upper = col("ceiling")
    bin_width = greatest((upper - lower) / bins, lit(1e-15))
    weight = col("weight")
    offset = log_price - col("edge")
    return (
        prices.join(intervals, "symbol")
        .where(log_price.between(lower, upper))
        .withColumn("edge", lower + bin_width * floor((log_price - lower) / bin_width))
        .groupBy(*intervals.columns, "edge")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * offset).alias("offsets"),
            F.sum(weight * offset * offset).alias("squares"),
            F.min(log_price).alias("lowest"),
            F.max(log_price).alias("highest"),
            F.min("price").alias("price"),
        )
    )


def _clip_bins(bins: pa.Table, num_stddevs: float) -> pa.Table:
    weight, edge, sum_offsets, sum_squares, bin_min, bin_max, price = (
        bins[name].to_numpy()
        for name in (
            "weight",
            "edge",
            "offsets",
            "squares",
            "lowest",
            "highest",
            "price",
        )
    )
    state = {name: bins[name][0].as_py() for name in ("symbol", "trades", "rounds")}
    is_inlier = np.ones(bins.num_rows, dtype=bool)
    while True:
        inlier_count = weight[is_inlier].sum()
        mean = (weight * edge + sum_offsets)[is_inlier].sum() / inlier_count
        shift = edge - mean
        sum_sq_deviations = (sum_squares + shift * (2 * sum_offsets + weight * shift))[
            is_inlier
        ].sum()
        half_width = num_stddevs * np.sqrt(max(sum_sq_deviations, 0) / inlier_count)
        inlier_range = bin_min[is_inlier].min(), bin_max[is_inlier].max()
        lower, upper = np.clip(
            [mean - half_width - _TOLERANCE, mean + half_width + _TOLERANCE],
            *inlier_range
        )
        state.update(
            floor=lower, ceiling=upper, settled=bool((lower, upper) == inlier_range)
        )
        if state["settled"]:
            single_price_band = price[is_inlier][[0, 0]]
            lo, hi = (
                single_price_band
                if lower == upper
                else np.exp([mean - half_width, mean + half_width])
            )
            state.update(kept=inlier_count, lo=lo, hi=hi)
            break
        state["rounds"] += 1
        is_inlier &= (bin_max >= lower) & (bin_min <= upper)
        if np.any(is_inlier & ((bin_min < lower) | (bin_max > upper))):
            break
    return pa.Table.from_pylist([state], _STATE_SCHEMA)
