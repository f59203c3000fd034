"""Tests for tokenization, array helpers, salted joins and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tests.compare import assert_rows
from tests.llm.samples import reference_connected_components
from tickloom.llm import arrays, frames
from tickloom.llm.batches import groups, slice_batches
from tickloom.llm.components import find_connected_components
from tickloom.llm.words import split_normalised_words, split_on_whitespace


@settings(max_examples=200)
@given(st.lists(st.text("aB\0é \n\t\x0b\x1c\xa0.", max_size=40), max_size=6))
def test_whitespace_token_hashes_match_iff_tokens_are_equal(texts):
    expected = [text.encode().lower().split() for text in texts]
    actual = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(all_tokens, actual.hashes)))
        == len(set(all_tokens))
        == len(set(actual.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(split_on_whitespace(pa.array(variants)).hashes)) == 41


def test_normalised_words_ignore_case_and_punctuation():
    actual = split_normalised_words(
        pa.array(["“ÉTÉ”—it’s\N{NO-BREAK SPACE}2.5_x、好。"])
    )
    assert actual.passage(0, len(actual.hashes) - 1) == "été it s 2 5 x 好"


@settings(max_examples=100)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)))
def test_factorization_and_compression_round_trip(values):
    values = np.array(values, np.int64)
    distinct, ranks = arrays.factorize_keys(values)
    assert (
        distinct.tolist() == sorted(set(values)) and (distinct[ranks] == values).all()
    )
    columns = [values, values % 3, values * 0]
    assert np.array_equal(
        arrays.decompress_columns(arrays.compress_columns(*columns)), columns
    )


def test_groups_and_slices_span_batch_boundaries():
    table = pa.table({"key": [1, 1, 1, 2, 3, 3], "text": ["x" * 300] * 6})
    group_sizes = [
        (key, sum(map(len, batches)))
        for key, batches in groups(table.to_batches(2), "key")
    ]
    assert group_sizes == [(1, 3), (2, 1), (3, 2)]
    assert [len(batch) for batch in slice_batches(table.to_batches(), 900)] == [3, 3]


def test_salted_join_spreads_hot_key_across_buckets(spark):
    salted_df = spark.range(3000).select(
        expr("if(id < 2000, 0, id) AS key"), frames.compute_salt("id")
    )
    joined_df = frames.add_group_aggregates(salted_df, "key", size=count("*"))
    assert_rows(joined_df.groupBy("size").count(), [(2000, 2000), (1, 1000)])
    assert joined_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 60


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(-100, 100), 100)
    edges = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in range(2000, 2500)),
        (7777, 7777),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(130)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, "node bigint, root bigint")
    )
    assert_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )
