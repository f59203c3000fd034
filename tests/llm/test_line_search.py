"""Tests for the batched steps of line similarity search against reference implementations."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    reference_connected_components,
    replace_words,
)
from tests.llm.test_line_dedup import reference_edit_distance
from tickloom.llm import bundles, edit_distance, frames, line_dedup, pair_links
from tickloom.llm.arrays import mix64, lengths_to_offsets
from tickloom.llm.words import split_normalised_words


@pytest.mark.parametrize("similarity", [0, 0.5, 0.8, 0.95, 1])
@pytest.mark.parametrize("letters", ["ab ", "abcdefghijé漢😀 "])
def test_vectorised_similarity_matches_exact_edit_distance(
    similarity, letters, monkeypatch
):
    rng, lines = random.Random(1), []
    for size in [*range(1, 400), *[63, 64, 65, 128] * 40]:
        chars = rng.choices(letters, k=size)
        lines.append("".join(chars))
        edit_length = rng.choice([1, 1, 1 + size // 12])
        for _ in range(
            int(size * (1.01 - similarity) * rng.uniform(0.5, 3) / edit_length)
        ):
            pos, (n_deleted, n_inserted) = rng.randint(0, len(chars)), rng.choices(
                [0, edit_length], k=2
            )
            chars[pos : pos + n_deleted] = rng.choices(letters, k=n_inserted)
        lines.append("".join(chars))
    expected = [
        edit_distance.edit_distance(a, b)
        <= (1 - similarity) * max(len(a), len(b)) + 1e-9
        for a, b in itertools.batched(lines, 2)
    ]
    left_indices = np.arange(0, len(lines), 2)
    encoded_lines = edit_distance.EncodedLines(lines)
    assert (
        encoded_lines.are_similar(left_indices + 1, left_indices, similarity).tolist()
        == expected
    )
    monkeypatch.setattr(edit_distance, "_FEWEST_IN_STEP", 1)
    monkeypatch.delattr(edit_distance, "is_similar")
    assert (
        encoded_lines.are_similar(left_indices, left_indices + 1, similarity).tolist()
        == expected
    )


@pytest.mark.parametrize("columns", [1, 5, 128])
def test_banded_edit_distance_is_exact_up_to_limit(columns, monkeypatch):
    monkeypatch.setattr(edit_distance, "_BAND_COLUMNS", columns)
    rng = random.Random(6)
    for size in [*range(60), 127, 128, 129, 300]:
        left = "".join(rng.choices("ab漢😀 ", k=size))
        edited = "".join(
            rng.choices([char, "", "c", char * 2], [9, 1, 1, 1])[0] for char in left
        )
        for right in (
            left,
            edited,
            left[size // 4 :] + "c" * (size // 4),
            left[::-1],
            "",
        ):
            distance = reference_edit_distance(left, right)
            assert edit_distance.edit_distance(left, right) == distance
            for limit in {
                0,
                distance // 2,
                max(distance - 1, 0),
                distance,
                distance + 1,
                size * 3,
            }:
                for pair in ((left, right), (right, left)):
                    actual = edit_distance.edit_distance(*pair, limit)
                    assert min(actual, limit + 1) == min(distance, limit + 1)


def test_is_similar_exits_early_for_unrelated_long_lines():
    accessed_chars = []

    class AccessTrackingStr(str):
        def __getitem__(self, key):
            accessed_chars.extend(chars := super().__getitem__(key))
            return chars

    rng = random.Random(7)
    left, right = (
        AccessTrackingStr("".join(rng.choices("abcdefghij ", k=10_000)))
        for _ in range(2)
    )
    assert not edit_distance.is_similar(left, right, 0.8)
    assert 0 < len(accessed_chars) < 5000


def test_find_frequent_keys_avoids_sorting_singleton_keys(monkeypatch):
    keys = (mix64(np.arange(100_000)) >> 16).view(np.int64)
    keys[:16], keys[16:31] = keys[0], keys[16]
    sort_sizes, original_argsort = [], np.argsort
    monkeypatch.setattr(
        np,
        "argsort",
        lambda values: sort_sizes.append(len(values)) or original_argsort(values),
    )
    indices, counts = bundles._find_frequent_keys(keys, 16)
    assert sorted(indices) == list(range(16)) and counts.tolist() == [16]
    assert sum(sort_sizes) < 1000


def test_normalised_words_are_joined_with_single_spaces():
    lines = pa.array(["  One,\ttwo! ", "", "---", "ÉTÉ\u00a0—\u3000好", "x"])
    normalised = line_dedup._join_words(split_normalised_words(lines))
    assert normalised.to_pylist() == ["one two", "", "", "été 好", "x"]


@pytest.mark.parametrize("name", ["join_unsorted", "join_lookup"])
def test_join_bounds_partition_size_without_sorting(spark, name, monkeypatch):
    monkeypatch.setattr(frames, "LOOKUP_BYTES", 1000)
    monkeypatch.setattr(frames, "_TASK_BYTES", 1000)
    left_df = spark.range(1000).selectExpr("id % 600 AS key", "id")
    right_df = spark.range(500).selectExpr("id AS key", "-id AS n")
    joined_df = getattr(frames, name)(left_df, right_df, "key")
    assert_rows(
        joined_df, [(n % 600, n, -(n % 600)) for n in range(1000) if n % 600 < 500]
    )
    assert joined_df.rdd.getNumPartitions() > 500 * 24 // 1000
    assert "Sort" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_lines_are_dropped_from_repeated_rows(spark):
    line = generate_text(50, 1, per_line=50)
    docs = create_documents_df(
        spark, [(1, line), (2, f"own\n{replace_words(line, [7])}")] * 20
    )
    assert_rows(
        line_dedup.drop_duplicate_lines(docs).select("doc_id", "text", "lines_removed"),
        [(1, line, 0), (2, "own", 1)] * 20,
    )


@pytest.mark.parametrize("counts", [[5, 6, 8], [255, 256], [257, 300], [40_000]])
def test_feature_sampling_matches_sort_based_reference(counts):
    offsets = lengths_to_offsets(np.array(counts))
    features = mix64(np.arange(sum(counts)) + 1)
    penalties = (255 // (features % 8 + 1) ** 2).astype(np.uint8)
    sums = line_dedup._sum_sampled_features(
        features, penalties, offsets[:-1], np.array(counts)
    )
    for actual, multiplier in zip(
        sums, mix64(np.arange(1, line_dedup.NUM_SAMPLES + 1)) | 1
    ):
        ranks = (features * multiplier >> 48) * penalties
        assert list(actual) == [
            features[start + np.argsort(ranks[start:stop], kind="stable")[:4]].sum()
            for start, stop in itertools.pairwise(offsets)
        ]


def test_find_bucket_collisions_returns_all_members_of_shared_buckets(spark):
    rng = random.Random(2)
    nodes_by_bucket = defaultdict(set)
    nodes = [*range(200), *(rng.getrandbits(rng.randint(20, 62)) for _ in range(100))]
    buckets = [
        [*rng.sample(range(1, 3000), 5), -(n % 4 // 3)] for n in range(len(nodes))
    ]
    buckets[0] += [-8, -9]
    buckets[-1] += [-8, -9, -7]
    for node_buckets in buckets[:30]:
        node_buckets.append(-7)
    for node, node_buckets in zip(nodes, buckets):
        for bucket in node_buckets:
            nodes_by_bucket[bucket].add(node)
    packed = bundles.pack_buckets(
        np.concatenate(buckets), lengths_to_offsets(list(map(len, buckets)))
    )
    table = pa.table({"node": nodes, "size": [3000] * len(nodes), "buckets": packed})
    nodes_df = (
        spark.createDataFrame(table[:99])
        .coalesce(1)
        .union(spark.createDataFrame(table[99:]))
    )
    actual = defaultdict(list)
    for bucket, node, size in bundles.find_bucket_collisions(
        nodes_df, 1 << 22
    ).collect():
        assert 3000 <= size <= 4096
        actual[bucket].append(node)
    expected = {
        tuple(sorted(group)) for group in nodes_by_bucket.values() if len(group) > 1
    }
    assert sorted(tuple(sorted(group)) for group in actual.values()) == sorted(expected)


def run_tile_linking(tiles, adjacency):
    """Link (host, members) tiles and return each node's root and the number of pairs compared."""
    tiles_by_host_node = defaultdict(list)
    comparisons = []
    for tile_id, (host, members) in enumerate(tiles):
        for node in members:
            tiles_by_host_node[host, node].append(tile_id)

    def build_comparators(batch):
        nodes = batch["node"].to_numpy()

        def verify_pairs(left_indices, right_indices):
            comparisons.extend(left_indices)
            return adjacency[nodes[left_indices], nodes[right_indices]]

        return lambda rows: np.ones((len(rows), len(rows)), bool), verify_pairs

    rows = [
        {"host": host, "node": node, "root": node, "tiles": tile_ids}
        for (host, node), tile_ids in sorted(tiles_by_host_node.items())
    ]
    batches = pair_links._link_hosts(
        pa.Table.from_pylist(rows).to_batches(7), build_comparators
    )
    edges = [
        (row["node"], row["root"]) for batch in batches for row in batch.to_pylist()
    ]
    return reference_connected_components(range(len(adjacency)), edges), len(
        comparisons
    )


def test_near_duplicates_are_compared_once_across_shared_tiles():
    rng = random.Random(3)
    tiles = [(1, [0, *rng.sample(range(1, 50), 30)]) for _ in range(40)]
    roots, n_comparisons = run_tile_linking(tiles, np.ones((50, 50), bool))
    assert set(roots.values()) == {0} and n_comparisons == 49


@pytest.mark.parametrize("limit", [50, 1 << 20])
def test_tile_linking_matches_components_of_within_tile_edges(limit, monkeypatch):
    for name in ("_BATCH_BYTES", "_PAIRS_LISTED", "_PAIRS_TESTED"):
        monkeypatch.setattr(pair_links, name, limit)
    rng, adjacency = (
        random.Random(4),
        np.random.default_rng(4).random((300, 300)) < 0.006,
    )
    adjacency |= adjacency.T
    tiles = [
        (rng.randrange(9), rng.sample(range(300), size))
        for size in [1, 2, 3, 20, 60] * 6
    ]
    pairs = (
        pair for _, members in tiles for pair in itertools.combinations(members, 2)
    )
    expected = reference_connected_components(
        range(300), [pair for pair in pairs if adjacency[pair]]
    )
    assert (
        run_tile_linking(tiles, adjacency)[0] == expected
        and 50 < len(set(expected.values())) < 250
    )
