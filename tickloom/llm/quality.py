"""Document quality classifier trained on pairwise preferences with a Bradley-Terry model.

Each document has a raw score that is linear in its features. The probability that one document is
preferred to another is sigmoid(difference of their raw scores). Raw scores only rank documents, so
the rejection threshold is set at a quantile of the raw scores over the whole corpus.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, floor, xxhash64

from tickloom.llm.arrays import to_list_array
from tickloom.llm.frames import (
    limit_arrow_batch_size,
    materialize_lookup,
    packed,
    sanitize_text,
    unpack_row,
)
from tickloom.llm.quality_features import FEATURES, text_features

MAX_EXAMPLES = 40_000
PAIRS_PER_EXAMPLE = 4
_MIN_PAIRS = 20_000
_RIDGE = 1e-4
_NEWTON_STEPS = 50
# Bounded features give bounded raw scores, so the histogram size is bounded at this resolution.
_BINS_PER_UNIT = 256


class QualityModel(NamedTuple):
    """Feature `weights`, raw score threshold (`cut`) and corpus fraction below it (`rejected_share`)."""

    weights: np.ndarray
    cut: float
    rejected_share: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit weights on `labels` (`doc_id`, `quality`) and calibrate the threshold on all of `docs`.

    Documents of quality 1 are preferred to those of quality 0. Training samples at most
    `max_examples` labelled documents by id hash and extracts features only for that sample. Null
    labels and labels with no matching document are ignored. If a document has several labels, the
    lowest is used. Unless both classes are present, the returned model rejects no documents.

    The threshold is the raw score quantile that rejects at most `reject_share` of the corpus, with
    tied documents accepted or rejected together. By default, it minimises the training error.
    """
    if reject_share is not None and not 0 <= reject_share < 1:
        raise ValueError("reject_share must be at least 0 and below 1")
    limit_arrow_batch_size(docs.sparkSession)
    features, is_good = _collect_examples(docs, labels, max_examples)
    if is_good.all() or not is_good.any():
        return QualityModel(np.zeros(len(FEATURES)), -1.0, 0.0)
    rng = np.random.default_rng(0)
    num_pairs = max(PAIRS_PER_EXAMPLE * len(features), _MIN_PAIRS)
    feature_diffs = rng.choice(features[is_good], num_pairs)
    feature_diffs -= rng.choice(features[~is_good], num_pairs)
    weights = fit_preferences(feature_diffs)
    reject_rates, thresholds, gaps = _quantiles(docs, weights)
    if reject_share is None:
        raw_scores = features @ weights
        false_negatives = np.searchsorted(np.sort(raw_scores[is_good]), thresholds)
        true_negatives = np.searchsorted(np.sort(raw_scores[~is_good]), thresholds)
        best_index = np.lexsort((-gaps, false_negatives - true_negatives))[0]
    else:
        best_index = np.searchsorted(reject_rates, reject_share, "right") - 1
    return QualityModel(
        weights, float(thresholds[best_index]), float(reject_rates[best_index])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, pass_mark: float = 0.5
) -> DataFrame:
    """Add or replace the columns `score` (between 0 and 1) and `accepted` (`score >= pass_mark`).

    Scores are calibrated so that a document at the model's threshold scores `pass_mark`. A score
    depends only on the document's full text. Null text is scored as an empty string.
    """
    limit_arrow_batch_size(docs.sparkSession)
    log_odds = (
        _raw_score(model.weights)
        - model.cut
        + float(np.log(pass_mark / (1 - pass_mark)))
    )
    scored = packed(docs, (1 / (1 + exp(-log_odds))).alias("score"))
    return unpack_row(scored, score=col("score"), accepted=col("score") >= pass_mark)


def fit_preferences(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic weights to winner-minus-loser features using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ weights).mean()
            + _RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = _RIDGE * weights - error_probs @ feature_diffs / len(feature_diffs)
        hessian = (
            feature_diffs.T
            * (error_probs * (1 - error_probs))
            @ feature_diffs
            / len(feature_diffs)
        )
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _collect_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and boolean labels for at most `limit` labelled documents."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            text_features(texts).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
        )

    sample = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    examples = (
        docs.select("doc_id", sanitize_text())
        .join(materialize_lookup(sample), "doc_id")
        .select("doc_id", "is_good", extract_features("text").alias("features"))
        .groupBy("doc_id", "is_good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, len(FEATURES)), examples["is_good"].to_numpy()


def _raw_score(weights: np.ndarray) -> Column:
    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array((text_features(texts) * weights).sum(axis=1))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the score.
    return score_texts.asNondeterministic()(sanitize_text())


def _quantiles(
    docs: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rejection rate, raw score and gap width in bins of each candidate threshold."""
    bins = docs.select(floor(_raw_score(weights) * _BINS_PER_UNIT).alias("bin"))
    histogram = bins.groupBy("bin").count().toArrow().sort_by("bin")
    starts = histogram["bin"].to_numpy()
    counts = histogram["count"].to_numpy()
    gaps = np.diff(starts, prepend=starts[0] - 2) - 1
    return (
        (np.cumsum(counts) - counts) / counts.sum(),
        (starts - gaps / 2) / _BINS_PER_UNIT,
        gaps,
    )
