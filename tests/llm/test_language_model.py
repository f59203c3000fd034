"""Tests for the compressed trigram model against a dictionary-based Kneser-Ney reference."""

import bisect
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, records
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tickloom.llm import language_model
from tickloom.llm.elias_fano import EliasFano
from tickloom.llm.trigram_trie import Trie, sort_trigrams

_INTEGERS = st.lists(st.integers(0, 300) | st.integers(0, 2**50), max_size=300)


def extract_trigrams(text):
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def build_smoothed_model(counts, lower_order_prob):
    count_of_counts = Counter(counts.values())
    discount = min(
        max(count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2]), 0.1),
        0.95,
    )
    context_totals = Counter(ngram[:-1] for ngram in counts.elements())
    distinct_successors = Counter(ngram[:-1] for ngram in counts)

    def probability(ngram):
        if ngram[:-1] not in context_totals:
            return lower_order_prob(ngram[1:])
        backoff_mass = (
            discount * distinct_successors[ngram[:-1]] * lower_order_prob(ngram[1:])
        )
        return (max(counts[ngram] - discount, 0) + backoff_mass) / context_totals[
            ngram[:-1]
        ]

    return probability


@settings(max_examples=300)
@given(_INTEGERS.map(sorted), _INTEGERS)
def test_elias_fano_lookups_match_sorted_list(values, queries):
    encoded = EliasFano.encode(np.array(values, np.int64))
    assert encoded.at(np.arange(len(values))).tolist() == values
    indexes, found = encoded.successor(np.array(queries + values, np.int64))
    assert indexes.tolist() == [
        bisect.bisect_left(values, value) for value in queries + values
    ]
    assert found.tolist() == [value in values for value in queries + values]


def test_elias_fano_uses_about_two_bits_per_value_above_log2_mean_gap():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    assert 8 * EliasFano.encode(values).words.nbytes / len(values) < 12.1


def test_memory_mapped_trie_probabilities_sum_to_one_for_each_context(tmp_path):
    def uniform_prob(ids):
        return np.full(len(ids), 1 / 60)

    trigrams, inverse_indexes = sort_trigrams(
        *np.random.default_rng(2).zipf(1.5, (3, 5000)) % 50
    )
    Trie.estimate(trigrams, np.bincount(inverse_indexes), uniform_prob).save(
        str(tmp_path / "trie")
    )
    trie = Trie.load(str(tmp_path / "trie"))
    assert (
        not trie.trigrams.keys.words.flags.owndata and trie.trigrams.codes.itemsize == 1
    )
    for first_id, second_id in [(1, 1), (2, 7), (55, 1), (1, 55), (49, 48)]:
        query_trigrams, _ = sort_trigrams(
            np.full(60, first_id), np.full(60, second_id), np.arange(60)
        )
        assert np.sum(
            10 ** trie.log_probabilities(query_trigrams, uniform_prob)
        ) == pytest.approx(1, abs=0.02)


def test_scores_match_reference_kneser_ney(spark, tmp_path):
    texts = [f"{generate_text(30, i % 9)} {generate_text(i, i)}" for i in range(80)]
    texts += [
        None,
        "",
        " \t\n",
        "Ä\xa0ä A\x0ba",
        generate_text(60_000, "long"),
        "never seen before",
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    model, scores_df = language_model.train_and_score(
        docs, col("doc_id") % 5 > 0, str(tmp_path)
    )
    trigram_counts = Counter(
        ngram for doc_id, text in rows if doc_id % 5 for ngram in extract_trigrams(text)
    )
    unigram_counts = Counter(ngram[2:] for ngram in trigram_counts.elements())
    num_tokens = unigram_counts.total()

    def unigram_prob(ngram):
        return (unigram_counts[ngram] + 1) / (num_tokens + len(unigram_counts) + 1)

    trigram_prob = build_smoothed_model(
        trigram_counts,
        build_smoothed_model(
            Counter(ngram[1:] for ngram in trigram_counts), unigram_prob
        ),
    )
    actual_rows = records(scores_df)
    assert sorted(row.doc_id for row in actual_rows) == sorted(
        doc_id for doc_id, _ in rows
    )
    assert model.sharding.counts.tokens == num_tokens
    for row in actual_rows:
        trigrams = extract_trigrams(texts[row.doc_id])
        num_known = sum(ngram[2:] in unigram_counts for ngram in trigrams)
        assert (row.trains, row.n_tokens, row.n_known) == (
            row.doc_id % 5 > 0,
            len(trigrams),
            num_known,
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10(unigram_prob(ngram[2:])) for ngram in trigrams)
        )
        expected_score = sum(math.log10(trigram_prob(ngram)) for ngram in trigrams)
        assert row.score == pytest.approx(expected_score, abs=0.012 * len(trigrams))


def test_sharded_model_reloads_and_probabilities_sum_to_one(spark, tmp_path):
    rng = np.random.default_rng(3)
    vocabulary = ["hot", *(f"w{n}" for n in range(20))]
    texts = [" ".join(rng.choice(vocabulary + ["hot"] * 10, 40)) for _ in range(60)]
    model = language_model.train_model(
        create_documents_df(spark, enumerate(texts)), str(tmp_path), 300
    )
    assert len(list(tmp_path.glob("trie-*"))) == model.sharding.shards > 5
    hot_word_ids = np.full(20, 2)
    assert len(set(model.sharding.shard_of(np.arange(2, 22), hot_word_ids))) > 5

    docs = create_documents_df(spark, [(None, text) for text in texts[:5]])
    reloaded_model = language_model.load_model(spark, str(tmp_path))
    scores = language_model.score_texts(docs, reloaded_model).toArrow()
    assert_same_rows(scores, language_model.score_texts(docs.repartition(2), model))
    assert (scores["score"].to_numpy() > scores["unigram_score"].to_numpy()).all()
    word_ids = np.arange(1, model.sharding.counts.words + 2)
    tries = [Trie.load(str(path)) for path in sorted(tmp_path.glob("trie-*"))]
    shard_of = model.sharding.shard_of
    unigram_prob = model.sharding.counts.probability
    for first_id, second_id in [(2, 2), (5, 2), (2, 9), (0, 0), (1, 1)]:
        context = np.full((len(word_ids), 2), [first_id, second_id]).T
        query_trigrams, inverse_indexes = sort_trigrams(*context, word_ids)
        log_factors = np.array(
            [trie.log_factors(query_trigrams, unigram_prob) for trie in tries]
        )
        bigram_log_factors = log_factors[
            shard_of(word_ids, context[1]), 0, inverse_indexes
        ]
        total_prob = np.sum(
            10
            ** (
                bigram_log_factors + log_factors[shard_of(*context), 1, inverse_indexes]
            )
        )
        assert total_prob == pytest.approx(1, abs=0.02)


def test_scores_are_independent_of_shard_size(spark, tmp_path):
    texts = [f"{generate_text(20, i % 9)} {generate_text(40, i)}" for i in range(100)]
    docs = create_documents_df(spark, enumerate([*texts, None]))
    is_training = col("doc_id") % 5 > 0
    (single_shard_model, expected_df), (multi_shard_model, actual_df) = (
        language_model.train_and_score(
            docs, is_training, str(tmp_path / str(shard_size)), shard_size
        )
        for shard_size in (language_model.SHARD_TOKENS, 200)
    )
    assert (
        single_shard_model.sharding.shards == 1
        and multi_shard_model.sharding.parts_of(np.arange(2, 8)).min() > 1
    )
    assert sorted(records(actual_df)) == sorted(records(expected_df))


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words")]], ids=["no rows", "no training rows"]
)
def test_untrained_model_treats_all_tokens_as_unknown(spark, tmp_path, rows):
    _, scores_df = language_model.train_and_score(
        create_documents_df(spark, rows), lit(False), str(tmp_path)
    )
    assert records(scores_df) == [(1, False, 3, 0, 0.0, 0.0)] * len(rows)
