"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    create_documents_df,
    reference_tokenize,
    generate_text,
    reference_connected_components,
    replace_words,
    add_conflicting_columns,
)
from tickloom.llm import frames, near_dedup
from tickloom.llm.arrays import GOLDEN_GAMMA, mix64
from tickloom.llm.near_dedup import MinHashSettings


def weights_of(text):
    words = reference_tokenize(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    )
    return sum(
        n_shingles
        / sum(count * max(c / a, d / b) for (c, d), count in weight_pair_counts.items())
        for (a, b), n_shingles in weight_pair_counts.items()
        if a and b
    )


def compute_shingles(*texts):
    return near_dedup.weighted_shingles(pa.array(texts), 5)


def test_signatures_estimate_exact_probability_jaccard():
    repeated_text = generate_text(20, "chorus") + " "
    left = repeated_text * 9 + generate_text(40, 1)
    right = repeated_text + generate_text(40, 1) + " " + generate_text(20, 2)
    expected = similarity(weights_of(left), weights_of(right))
    exact = near_dedup.probability_jaccard(compute_shingles(left, right), 0, 1)
    assert exact == pytest.approx(expected)
    signatures = near_dedup.prob_min_hashes(compute_shingles(left, right), 8192)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize("size", [3, 12, 300])
def test_early_stopping_does_not_change_signature(size):
    text = f"{generate_text(size, 0)} {generate_text(size // 2, 0)}"
    n_slots = 32
    hashes, weights, _ = compute_shingles(text)
    draws = mix64(hashes + np.arange(1, 1000, dtype=np.uint64)[:, None] * GOLDEN_GAMMA)
    arrival_times = np.cumsum(-np.log(((draws >> 32) + 0.5) / 2**32), axis=0) / weights
    target_slots = (draws & 2**32 - 1) * n_slots >> 32
    times_by_slot = (
        np.where(target_slots == slot, arrival_times, np.inf) for slot in range(n_slots)
    )
    earliest_indices = [slot_times.min(axis=0).argmin() for slot_times in times_by_slot]
    signatures = near_dedup.prob_min_hashes(
        compute_shingles("", generate_text(90, 1), text), n_slots
    )
    assert signatures[2].tolist() == hashes[earliest_indices].tolist()


@pytest.mark.parametrize(
    "block_items", [1024, 6], ids=["whole buckets", "tiled buckets"]
)
def test_duplicate_classes_match_brute_force_connected_components(
    spark, block_items, monkeypatch
):
    monkeypatch.setattr(
        frames, "LOOKUP_BYTES", frames.LOOKUP_BYTES if block_items > 6 else -1
    )
    rng = random.Random(1)
    base_text = generate_text(200, "base")
    texts = [
        replace_words(base_text, rng.sample(range(190), rng.randint(1, 7)), n)
        for n in range(70)
    ]
    texts += [
        replace_words(generate_text(200, "chain"), range(5, 30 * step, 10))
        for step in range(7)
    ]
    texts += [
        f"{generate_text(120, 'shared')} {generate_text(20 + n, n)}" for n in range(25)
    ]
    texts += [generate_text(60, n) for n in range(100, 120)] + [
        texts[0],
        texts[80].upper(),
    ] * 20
    rng.shuffle(texts)
    weights = list(map(weights_of, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert 55 < len(set(expected.values())) < 110
    docs = create_documents_df(spark, enumerate(texts))
    settings = MinHashSettings(block_items=block_items)
    assert_rows(
        near_dedup.near_duplicate_classes(docs, settings),
        [(doc_id, root, doc_id == root) for doc_id, root in expected.items()],
    )


def test_drop_near_duplicates_handles_edge_cases_and_threshold_boundary(spark):
    long_text = generate_text(300_000, "long")
    distinct_word_text = " ".join(f"w{n}" for n in range(104))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two, WORDS!"),
    ]
    rows += [
        (7, "two"),
        (7, "two"),
        (None, "two"),
        (8, long_text),
        (9, long_text + " more"),
    ]
    rows += [
        (10, long_text[:500_000] + generate_text(200_000, "other")),
        (11, distinct_word_text),
    ]
    rows += [
        (12, " ".join(distinct_word_text.split()[:84])),
        (13, " ".join(distinct_word_text.split()[21:])),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, 1, 3, 4, 5, 7, 8, 10, 11, 13]
    assert_rows(
        deduplicated_df.select("doc_id", "node"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_empty_input_returns_empty_result(spark):
    assert near_dedup.near_duplicate_classes(create_documents_df(spark, [])).isEmpty()
