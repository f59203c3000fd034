"""Principal component analysis of the symbols' minute returns, treating missing returns as zero.

The covariance matrix is never materialized. Each Spark pass over the minutes multiplies it by a
small block of vectors, and a block Krylov iteration on the products finds the leading eigenvectors.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, try_divide

from tickloom.execution import broadcast_if_small, materialize, register_module_by_value

register_module_by_value(__name__)

MAX_PASSES = 200
_VECTORS_PER_PASS = 32
_PASSES_PER_RESTART = 6
# Convergence threshold for the residual norm, relative to the matrix trace.
_RESIDUAL_TOLERANCE = 1e-8
_CELLS_PER_PRODUCT = 1 << 22


def common_factors(
    returns: DataFrame, factor_count: int = 3, min_returns: int = 30
) -> DataFrame:
    """Compute symbol loadings, variance and explained variance ratio for each leading factor."""
    spark = returns.sparkSession
    returns = materialize(returns)
    symbol_stats = (
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.sum("log_return").alias("total"),
            F.sum(F.pow("log_return", 2)).alias("squares"),
        )
        .filter(col("return_count") >= max(min_returns, 2))
        .toArrow()
        .sort_by("symbol")
    )
    symbol_count = len(symbol_stats)
    totals = symbol_stats["total"].to_numpy()
    symbol_lookup = spark.createDataFrame(
        pa.table([symbol_stats[0], np.arange(symbol_count)], ["symbol", "place"])
    )
    returns_by_minute = materialize(
        returns.join(broadcast_if_small(symbol_lookup), "symbol")
        .groupBy("minute")
        .agg(collect_list(struct("place", "log_return")).alias("returns"))
        .drop("minute")
    )
    minute_count = returns_by_minute.count()
    trace = float(
        np.sum(
            (symbol_stats["squares"].to_numpy() - totals**2 / minute_count)
            / (minute_count - 1)
        )
    )

    def multiply_covariance(vectors: np.ndarray) -> np.ndarray:
        mean_correction = np.outer(totals, totals @ vectors) / minute_count
        return (_multiply_gram_matrix(returns_by_minute, vectors) - mean_correction) / (
            minute_count - 1
        )

    variances, vectors = leading_eigenvectors(
        multiply_covariance, symbol_count, factor_count, _RESIDUAL_TOLERANCE * trace
    )
    symbol_idx, factor_idx = np.indices(vectors.shape).reshape(2, vectors.size)
    loadings = {
        "symbol": symbol_stats["symbol"].take(symbol_idx),
        "factor": (factor_idx + 1).astype(np.int32),
        "loading": vectors.ravel(),
        "factor_variance": variances[factor_idx],
    }
    variance_ratio = try_divide("factor_variance", lit(trace))
    return spark.createDataFrame(pa.table(loadings)).withColumn(
        "explained_share", variance_ratio
    )


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray],
    size: int,
    count: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a covariance matrix's top eigenvalues and eigenvectors with non-negative sums."""
    block_size = max(_VECTORS_PER_PASS, 2 * count)
    basis = products = np.zeros((size, 0))
    if not size:
        return np.zeros(0), basis
    residuals = np.random.default_rng(0).normal(size=(size, block_size))
    for _ in range(MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, multiply(block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigenvalues)[: block_size * _PASSES_PER_RESTART]
        eigenvalues = eigenvalues[top_idx]
        basis = basis @ rotation[:, top_idx]
        products = products @ rotation[:, top_idx]
        residuals = (products - basis * eigenvalues)[:, :block_size]
        if basis.shape[1] == size or np.linalg.norm(residuals[:, :count]) <= tolerance:
            signs = np.where(basis[:, :count].sum(axis=0) < 0, -1, 1)
            return np.maximum(eigenvalues[:count], 0), basis[:, :count] * signs
    raise RuntimeError(f"the factors did not settle in {MAX_PASSES} passes")


def _multiply_gram_matrix(
    returns_by_minute: DataFrame, vectors: np.ndarray
) -> np.ndarray:
    """Compute `X.T @ X @ vectors`, where X is the minute-by-symbol matrix of returns."""
    partial_sums = returns_by_minute.mapInArrow(
        partial(_sum_partition_products, vectors), "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").sum("value").toArrow().sort_by("cell")
    return sums[1].to_numpy().reshape(vectors.shape)


def _sum_partition_products(
    vectors: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(vectors.shape)
    chunk_size = max(_CELLS_PER_PRODUCT // len(vectors), 1)
    for batch in batches:
        for chunk in (
            batch[0][start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            symbol_idx, values = (
                field.to_numpy() for field in chunk.flatten().flatten()
            )
            matrix = np.zeros((len(chunk), len(vectors)))
            matrix[np.arange(len(chunk)).repeat(chunk.value_lengths()), symbol_idx] = (
                values
            )
            sums += matrix.T @ (matrix @ vectors)
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})
