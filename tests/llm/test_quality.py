"""Tests for the preference-based quality model. Low-quality texts are intentionally corrupted."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import records
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tickloom.llm import quality
from tickloom.llm.quality_features import FEATURES, text_features

_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(12)),
]
TEXTS = [generate_text(40 + i, i) for i in range(400)]
TEXTS[::4] = [_CORRUPTIONS[i % 3](text) for i, text in enumerate(TEXTS[::4])]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400) if doc_id % 5 < 2]


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, enumerate(TEXTS))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def get_rejected_ids(docs, model):
    return [
        row.doc_id
        for row in records(quality.score_quality(docs, model))
        if not row.accepted
    ]


def test_text_features_match_known_values():
    ratios = dict(
        zip(FEATURES, text_features(pa.array(["go", "Go go go!\n#1 go"]))[1] ** 2)
    )
    expected = {
        "upper_case": 1 / 15,
        "symbols": 1 / 15,
        "repeated_words": 0.4,
        "stutters": 0.2,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    prefers_first = rng.random(40_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = quality.fit_preferences(
        np.where(prefers_first[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_model_fitted_on_bounded_sample_rejects_unlabelled_low_quality_documents(
    spark, docs
):
    edge_case_labels = [(None, 0), (1, None), (9999, 0), (0, 1), *LABELS[:5]]
    model = quality.fit_quality_model(
        add_conflicting_columns(docs),
        create_labels_df(spark, LABELS + edge_case_labels),
        None,
        80,
    )
    assert sorted(get_rejected_ids(docs, model)) == list(range(0, 400, 4))
    assert model.rejected_share == 0.25


def test_reject_share_sets_quantile_threshold(spark, docs):
    model = quality.fit_quality_model(
        docs, create_labels_df(spark, LABELS), reject_share=0.1
    )
    rejected_ids = get_rejected_ids(docs, model)
    assert 30 <= len(rejected_ids) <= 40 and len(rejected_ids) == round(
        400 * model.rejected_share
    )
    assert all(doc_id % 4 == 0 for doc_id in rejected_ids)


def test_scores_depend_only_on_full_text(spark, docs):
    model = quality.fit_quality_model(docs, create_labels_df(spark, LABELS))
    long_text = generate_text(150_000, "long")
    corrupted_text = long_text + _CORRUPTIONS[0](long_text)
    rows = [
        (1, None),
        (None, ""),
        (3, TEXTS[1]),
        (3, TEXTS[1]),
        (4, long_text),
        (5, corrupted_text),
    ]
    scored_df = quality.score_quality(
        add_conflicting_columns(create_documents_df(spark, rows)), model, pass_mark=0.3
    )
    scores, accepted = zip(*records(scored_df.select("score", "accepted")))
    assert scores[0] == scores[1] and scores[2] == scores[3] and scores[4] > scores[5]
    assert all(
        0 <= score <= 1 and (score >= 0.3) == is_accepted
        for score, is_accepted in zip(scores, accepted)
    )


def test_rejects_nothing_without_preference_pairs(spark, docs):
    assert not get_rejected_ids(
        docs, quality.fit_quality_model(docs, create_labels_df(spark, [(1, 1), (2, 1)]))
    )
    empty_df = create_documents_df(spark, [])
    assert not get_rejected_ids(
        empty_df, quality.fit_quality_model(empty_df, create_labels_df(spark, LABELS))
    )
