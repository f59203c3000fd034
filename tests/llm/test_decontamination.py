"""Tests for benchmark overlap detection against a brute-force scan of every alignment."""

import itertools
import random

import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    create_documents_df,
    reference_tokenize,
    generate_text,
    replace_words,
    add_conflicting_columns,
    words,
)
from tickloom.llm import decontamination, frames
from tickloom.llm.decontamination import SeedSettings, find_overlaps, mark_contaminated

BENCHMARK_ITEMS = [
    " ".join(words(size, ("item", size))) for size in (7, 12, 14, 30, 50)
]


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows, "item_id")


def reference_has_overlap(text, item):
    doc, item = reference_tokenize(text), reference_tokenize(item)
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + i < len(doc) and doc[offset + i] == word
            for i, word in enumerate(item)
        ]
        if any(
            sum(matches[i : i + 16]) >= min(12, len(item)) for i in range(len(item))
        ):
            return True
    return False


def test_seed_masks_cover_all_allowed_substitution_patterns():
    masks, window_size, min_matches = SeedSettings()
    shifted_masks = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(window_size - len(mask) + 1)
    ]
    for positions in itertools.combinations(
        range(window_size), window_size - min_matches
    ):
        mismatch_bits = sum(1 << position for position in positions)
        assert any(not mask & mismatch_bits for mask in shifted_masks)


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["small benchmark", "as if large"]
)
def test_overlapping_pairs_match_reference(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(frames, "LOOKUP_BYTES", -1)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    rng, texts = random.Random(5), []
    for doc_id in range(150):
        item_words = rng.choice(BENCHMARK_ITEMS).split()[rng.choice([0, 0, 3]) :]
        positions = [
            position
            for position in range(len(item_words))
            if rng.random() < doc_id % 5 / 8
        ]
        prefix, suffix = (
            generate_text(rng.choice([0, 30]), (doc_id, side)) for side in range(2)
        )
        texts.append(
            f"{prefix} {replace_words(' '.join(item_words), positions)} {suffix}"
        )
    pairs = itertools.product(enumerate(texts), enumerate(BENCHMARK_ITEMS))
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in pairs
        if reference_has_overlap(text, item)
    ]
    assert 40 < len(expected) < 110
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
    )
    assert_rows(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_overlap_span_extends_across_substitutions(spark):
    passage = replace_words(
        " ".join(BENCHMARK_ITEMS[4].split()[10:45]), range(3, 35, 4)
    )
    docs = create_documents_df(
        spark, [(8, f"First three words: {passage.upper()}. The end")] * 2
    )
    overlaps_df = find_overlaps(
        docs, create_benchmark_df(spark, [(4, BENCHMARK_ITEMS[4])] * 2)
    )
    assert_rows(overlaps_df, [(8, 4, 3, 37, 10, 27, passage)])


def test_edge_case_rows_are_marked_independently(spark):
    unusable_items = [(2, None), (3, ""), (4, "too short")]
    benchmark_df = create_benchmark_df(
        spark, [(None, BENCHMARK_ITEMS[3]), (1, BENCHMARK_ITEMS[2]), *unusable_items]
    )
    first_half = " ".join(BENCHMARK_ITEMS[2].split()[:7])
    second_half = " ".join(BENCHMARK_ITEMS[2].split()[7:])
    cases = [
        *[(1, f"{BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[2]}", 2)] * 2,
        (1, "too short", 0),
        (None, BENCHMARK_ITEMS[2], 1),
        (None, None, 0),
        (2, "", 0),
        (3, first_half, 0),
        (4, second_half, 0),
        (5, f"{generate_text(300_000, 'long')} {BENCHMARK_ITEMS[3]}", 1),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    marked_df = mark_contaminated(docs, add_conflicting_columns(benchmark_df))
    assert_rows(
        marked_df.select("doc_id", "contaminated", "items_found", "items"),
        [(doc_id, count > 0, count, "mine") for doc_id, _, count in cases],
    )


def test_empty_inputs_produce_no_overlaps(spark):
    assert mark_contaminated(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, BENCHMARK_ITEMS[3])]),
    ).isEmpty()
    assert find_overlaps(
        create_documents_df(spark, [(1, BENCHMARK_ITEMS[3])]),
        create_benchmark_df(spark, []),
    ).isEmpty()
