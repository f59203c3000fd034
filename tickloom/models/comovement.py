"""Symbol co-movement: pairwise correlations, correlation clusters and betas to a benchmark."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    unix_millis,
    var_pop,
    when,
    xxhash64,
)

from tickloom.execution import materialize, register_module_by_value
from tickloom.functions.amounts import has_multiple_values
from tickloom.operators.candles import closes
from tickloom.operators.components import connected_components
from tickloom.operators.risk import minute_returns

register_module_by_value(__name__)

SYMBOLS_PER_TILE = 256

# A variance this small relative to its sum of squares is treated as floating-point error.
_VARIANCE_EPSILON = 1e-13

_PAIR_SUMS = ("shared", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def pair_sums(
    returns: DataFrame, symbol_count: int, tile_size: int = SYMBOLS_PER_TILE
) -> DataFrame:
    """Compute sums over the overlapping minutes of each symbol pair with `symbol_a <= symbol_b`.

    To avoid a self-join, symbols are hashed into tiles. Each task multiplies the return matrices
    of two tiles for one day, so its memory use is bounded by the tile size.
    """
    tile_count = max(1, math.ceil(symbol_count / tile_size))
    replicated = returns.select(
        "symbol",
        "day",
        unix_millis("minute").alias("minute"),
        "log_return",
        pmod(xxhash64("symbol"), tile_count).cast("int").alias("tile"),
        explode(sequence(lit(0), lit(tile_count - 1))).alias("partner"),
    )
    tile_pair = {
        "low_tile": least("tile", "partner"),
        "high_tile": greatest("tile", "partner"),
    }
    schema = ", ".join(
        ["symbol_a string", "symbol_b string", *(f"{s} double" for s in _PAIR_SUMS)]
    )
    return (
        replicated.withColumns(tile_pair)
        .groupBy("day", *tile_pair)
        .applyInArrow(_multiply_tiles, schema)
        .groupBy("symbol_a", "symbol_b")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_SUMS))
    )


def correlations(
    returns: DataFrame, min_overlap: int = 30, tile_size: int = SYMBOLS_PER_TILE
) -> DataFrame:
    """Compute Pearson correlations for symbol pairs with at least `min_overlap` minutes in common.

    The correlation is null if either symbol's returns are constant over those minutes.
    """
    returns = materialize(returns)
    symbol_means = (
        returns.groupBy("symbol")
        .agg(avg("log_return").alias("centre"), count("*").alias("return_count"))
        .filter(col("return_count") >= min_overlap)
    )
    # Centring leaves correlations unchanged but avoids catastrophic cancellation below.
    centred = returns.join(symbol_means, "symbol")
    centred = centred.withColumn("log_return", expr("log_return - centre"))
    sum_sq_dev_a = expr("squares_a - sum_a * sum_a / shared")
    sum_sq_dev_b = expr("squares_b - sum_b * sum_b / shared")
    a_varies = sum_sq_dev_a > _VARIANCE_EPSILON * col("squares_a")
    b_varies = sum_sq_dev_b > _VARIANCE_EPSILON * col("squares_b")
    pearson = expr("products - sum_a * sum_b / shared") / sqrt(
        sum_sq_dev_a * sum_sq_dev_b
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson))
    return (
        pair_sums(centred, symbol_means.count(), tile_size)
        .filter(expr("symbol_a != symbol_b") & (col("shared") >= min_overlap))
        .select(
            "symbol_a",
            "symbol_b",
            col("shared").cast("long").alias("shared_minutes"),
            when(a_varies & b_varies, clamped).alias("correlation"),
        )
    )


def symbol_groups(
    candles: DataFrame, min_overlap: int = 60, min_correlation: float = 0.7
) -> DataFrame:
    """Group symbols into connected components, using strongly correlated pairs as edges."""
    close_prices = materialize(closes(candles))
    edges = materialize(
        correlations(minute_returns(close_prices), min_overlap)
        .filter(col("correlation") >= min_correlation)
        .selectExpr("symbol_a AS a", "symbol_b AS b")
    )
    components = connected_components(edges).withColumnRenamed("node", "symbol")
    members = materialize(
        close_prices.selectExpr("symbol", "0 AS links")
        .union(edges.selectExpr("explode(array(a, b))", "1"))
        .groupBy("symbol")
        .agg(F.sum("links").alias("link_count"))
        .join(components, "symbol", "left")
        .selectExpr("symbol", "coalesce(root, symbol) AS group_id", "link_count")
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return members.join(sizes, "group_id").select(
        "symbol", "group_id", "group_size", "link_count"
    )


def betas(returns: DataFrame, benchmark: str, min_overlap: int = 30) -> DataFrame:
    """Regress each symbol's returns on those of `benchmark` using ordinary least squares."""
    returns = materialize(returns)
    is_benchmark = col("symbol") == benchmark
    regression_stats = (
        returns.filter(~is_benchmark)
        .join(
            returns.filter(is_benchmark).selectExpr(
                "minute", "log_return AS lead_return"
            ),
            "minute",
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("shared_minutes"),
            has_multiple_values("lead_return").alias("lead_varies"),
            has_multiple_values("log_return").alias("own_varies"),
            avg("lead_return").alias("lead_mean"),
            avg("log_return").alias("own_mean"),
            var_pop("lead_return").alias("lead_variance"),
            var_pop("log_return").alias("own_variance"),
            covar_pop("lead_return", "log_return").alias("covariance"),
        )
        .filter(col("shared_minutes") >= min_overlap)
    )
    beta = when(col("lead_varies"), try_divide("covariance", "lead_variance"))
    r_squared = try_divide(beta * col("covariance"), "own_variance")
    return regression_stats.select(
        "symbol",
        "shared_minutes",
        (col("own_mean") - beta * col("lead_mean")).alias("alpha"),
        beta.alias("beta"),
        when(col("own_varies"), r_squared).alias("r_squared"),
    )


def _multiply_tiles(returns: pa.Table) -> pa.Table:
    symbols = pc.unique(returns["symbol"]).sort()
    col_idx = pc.index_in(returns["symbol"], symbols).to_numpy()
    minutes, row_idx = np.unique(returns["minute"].to_numpy(), return_inverse=True)
    values, present = np.zeros((2, len(minutes), len(symbols)))
    values[row_idx, col_idx] = returns["log_return"].to_numpy()
    present[row_idx, col_idx] = 1
    counts = present.T @ present
    sums = values.T @ present
    sum_squares = (values**2).T @ present

    # To avoid double counting, emit same-tile pairs only when a tile is multiplied by itself.
    tile_ids = np.zeros(len(symbols), dtype=int)
    tile_ids[col_idx] = returns["tile"].to_numpy()
    is_diagonal_block = returns["low_tile"][0] == returns["high_tile"][0]
    a, b = np.nonzero(
        np.triu(counts > 0) & ((tile_ids[:, None] == tile_ids) == is_diagonal_block)
    )
    pair_stats = (counts, sums, sums.T, sum_squares, sum_squares.T, values.T @ values)
    return pa.table(
        [symbols.take(a), symbols.take(b), *(matrix[a, b] for matrix in pair_stats)],
        names=["symbol_a", "symbol_b", *_PAIR_SUMS],
    )
