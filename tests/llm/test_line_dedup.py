"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.samples import (
    VOCABULARY,
    create_documents_df,
    reference_tokenize,
    generate_text,
    reference_connected_components,
    replace_words,
    add_conflicting_columns,
)
from tickloom.llm import frames, line_dedup
from tickloom.llm.edit_distance import edit_distance, is_similar, may_be_similar
from tickloom.llm.line_dedup import CHANCE_BITS, LineSettings
from tickloom.llm.words import split_normalised_words


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def find_roots_brute_force(lines):
    normalised = [" ".join(reference_tokenize(line)) for line in lines]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if 5 * edit_distance(normalised[a], normalised[b])
        <= max(len(normalised[a]), len(normalised[b]))
    ]
    return reference_connected_components(range(len(lines)), edges)


def compute_simhashes(lines):
    return line_dedup.sim_hashes(split_normalised_words(pa.array(lines)))


def compute_gapped_hashes(lines):
    return line_dedup.gapped_hashes(split_normalised_words(pa.array(lines)))


@settings(max_examples=500)
@given(st.text("aé  ", max_size=25), st.text("aé  ", max_size=25), st.integers(0, 10))
def test_edit_distance_matches_reference(left, right, tenths):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    meets_threshold = 10 * distance <= (10 - tenths) * max(len(left), len(right))
    assert is_similar(left, right, tenths / 10) == meets_threshold
    assert may_be_similar([left, right], tenths / 10).all() or not meets_threshold


@pytest.mark.parametrize("size", [1, 4, 9, 14, 255, 256, 1001])
def test_simhash_block_is_majority_vote_of_distinct_words(size):
    distinct_words = [f"w{i}" for i in range(size)]
    lines = [*distinct_words, "", " ".join(distinct_words + distinct_words[:1] * 9)]
    *word_bits, empty_bits, line_bits = np.unpackbits(
        compute_simhashes(lines)[:, :, None].view(np.uint8), axis=2
    )
    features, _ = line_dedup.word_features(
        split_normalised_words(pa.array(distinct_words))
    )
    block_masks = line_dedup.select_blocks(features)[:, None].view(bool)
    assert (block_masks.sum(axis=1) == 3).all() and not empty_bits.any()
    for block, selected in enumerate(block_masks.T):
        vote_mask = next(
            (mask for mask in (selected, ~selected) if mask.sum() >= 6),
            selected | ~selected,
        )
        votes = np.array(word_bits)[vote_mask, block]
        assert (line_bits[block] == (2 * votes.sum(axis=0) > len(votes))).all()


def test_lines_without_words_have_zero_simhashes():
    assert compute_simhashes(["", "---"]).tolist() == [[0] * line_dedup.NUM_BLOCKS] * 2


@pytest.mark.parametrize(
    ("size", "places", "recall"),
    [(20, [7], 0.9), (40, [7], 0.98), (60, [7], 0.99), (60, [7, 30], 0.85)],
)
def test_lines_with_few_changed_words_become_candidates(size, places, recall):
    lines = [generate_text(size, seed, per_line=size) for seed in range(600)]
    original_hashes = compute_simhashes(lines)
    edited_hashes = compute_simhashes(
        [replace_words(line, places, n) for n, line in enumerate(lines)]
    )
    hamming_distances = np.bitwise_count(
        (original_hashes ^ edited_hashes).view(np.uint32)
    ).sum(axis=1)
    is_candidate = (original_hashes == edited_hashes).any(axis=1) & (
        hamming_distances <= CHANCE_BITS
    )
    assert is_candidate.mean() > recall
    assert not (original_hashes == np.roll(edited_hashes, 1, axis=0)).any()


@pytest.mark.parametrize(
    "block_items", [1024, 5], ids=["whole buckets", "tiled buckets"]
)
def test_keeps_first_line_of_each_connected_component(spark, block_items, monkeypatch):
    monkeypatch.setattr(
        frames, "LOOKUP_BYTES", frames.LOOKUP_BYTES if block_items > 5 else -1
    )
    rng = random.Random(2)
    base_lines = [generate_text(50, seed, per_line=50) for seed in range(30)]
    lines = [
        replace_words(base_lines[n % 2], rng.sample(range(50), 1 + n % 3), n)
        for n in range(70)
    ]
    lines += base_lines + [base_lines[3].upper(), base_lines[4].replace(".", " ;")] * 8
    lines += [" ".join(reversed(base_lines[5].split()))]
    rng.shuffle(lines)
    roots = find_roots_brute_force(lines)
    assert 31 <= len(set(roots.values())) < 75
    docs = create_documents_df(
        spark, enumerate(map("\n".join, itertools.batched(lines, 4)))
    )
    assert_rows(
        line_dedup.find_duplicate_lines(docs, LineSettings(block_items=block_items)),
        [
            (*divmod(line_idx, 4), *divmod(root, 4))
            for line_idx, root in roots.items()
            if line_idx != root
        ],
    )


def test_long_lines_near_threshold_match_brute_force(spark):
    rng, lines = random.Random(5), []
    for size in range(33, 153, 5):
        line = generate_text(size, size, per_line=200)
        lines += [line, replace_words(line, rng.sample(range(size), size // 8))]
    roots = find_roots_brute_force(lines)
    assert len(set(roots.values())) < 0.6 * len(lines)
    assert_rows(
        line_dedup.find_duplicate_lines(create_documents_df(spark, enumerate(lines))),
        [
            (line_idx, 0, root, 0)
            for line_idx, root in roots.items()
            if line_idx != root
        ],
    )


@pytest.mark.parametrize("size", range(2, line_dedup.SHORT_LINE_WORDS + 1))
def test_short_lines_differing_by_one_short_word_share_a_gapped_hash(size):
    words = [f"lengthy{i}" for i in range(size)]
    left_hashes, right_hashes = (
        compute_gapped_hashes(
            [" ".join([*words[:pos], word, *words[pos + 1 :]]) for pos in range(size)]
        )
        for word in ("a", "bc")
    )
    assert ((left_hashes == right_hashes) & (left_hashes != 0)).any(axis=1).all()


def test_gapped_hashes_skip_long_lines_and_group_templated_lines_with_long_values():
    assert not compute_gapped_hashes(["", "word", generate_text(40, 0)]).any()
    hashes = compute_gapped_hashes([f"your order is {'x' * 9}{i}" for i in range(50)])
    assert (hashes == hashes[0]).all(axis=0)[hashes[0] != 0].sum() == 1


def test_short_lines_differing_in_numbers_or_long_words_are_grouped_by_edit_similarity(
    spark,
):
    # Synthetic boilerplate; the misspelling is intentional.
    lines = [
        "Last updated 2024-03-15",
        "Last updated 2024-03-26",
        "Last updated 2023-04-17",
    ]
    lines += ["Subscribe to our newsletter", "Subscribe to our newsleter"]
    lines += [
        "Your order is 1234567890",
        "Your order is 9081726354",
        "Your order is dispatched",
    ]
    roots = find_roots_brute_force(lines)
    assert list(roots.values()) == [0, 0, 0, 3, 3, 5, 6, 7]
    assert_rows(
        line_dedup.find_duplicate_lines(create_documents_df(spark, enumerate(lines))),
        [
            (line_idx, 0, root, 0)
            for line_idx, root in roots.items()
            if line_idx != root
        ],
    )


def test_short_lines_differing_by_one_word_match_brute_force(spark):
    rng, lines = random.Random(4), []
    for size in [*range(2, 16)] * 2:
        words, pos = rng.sample(VOCABULARY[300:], size), rng.randrange(size)
        lines += [" ".join([*words[:pos], word, *words[pos + 1 :]]) for word in "abc"]
    rng.shuffle(lines)
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if 5 * edit_distance(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))
    ]
    roots = reference_connected_components(range(len(lines)), edges)
    assert len(set(roots.values())) == len(lines) // 3
    assert_rows(
        line_dedup.find_duplicate_lines(create_documents_df(spark, enumerate(lines))),
        [
            (line_idx, 0, root, 0)
            for line_idx, root in roots.items()
            if line_idx != root
        ],
    )


def test_drop_duplicate_lines_rewrites_text_and_preserves_edge_case_rows(spark):
    many_lines = [f"line{i}" for i in range(30_000)]
    dated_line = "Last changed on 5 May 2019"
    cases = [
        (None, "Sign up!\nno id", "Sign up!\nno id", 0),
        (1, "One\n\n---\nsign  up\r\n\n---\nONE\ntwo\n", "One\n\n---\n\n---\ntwo\n", 2),
        (2, "two\nSIGN UP", "", 2),
        (2, f"{dated_line}\n{dated_line.replace('2019', '2020')}", dated_line, 1),
        (2, "1 2 3\n1 2 4\n1 5 6", "1 2 3\n1 5 6", 1),
        (3, None, None, 0),
        (4, "", "", 0),
        *[(5, "twice\ntwo", "twice", 1)] * 2,
        (5, "two\nsame id", "same id", 1),
        (6, "\n".join(many_lines * 2), "\n".join(many_lines), len(many_lines)),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    assert_rows(
        line_dedup.drop_duplicate_lines(docs).select(
            "doc_id", "text", "lines_removed", "gone"
        ),
        [
            (doc_id, text, lines_removed, "mine")
            for doc_id, _, text, lines_removed in cases
        ],
    )


def test_empty_input_returns_empty_result(spark):
    assert line_dedup.drop_duplicate_lines(create_documents_df(spark, [])).isEmpty()
