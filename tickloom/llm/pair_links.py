"""Linking matching items across many small, overlapping tiles using vectorised pair comparisons.

Near duplicates share most of their buckets, so they co-occur in many tiles. Tiles are partitioned by
`host`, so a task receives each item once per host and skips pairs already connected by another tile.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tickloom.llm.arrays import (
    mix64,
    offsets_to_run_ids,
    ranges,
    factorize_keys,
    find_run_offsets,
)
from tickloom.llm.batches import rebatch_by_key
from tickloom.llm.frames import checkpoint_and_cleanup

_BATCH_BYTES = 12 << 20
_PAIRS_LISTED = 1 << 19
_PAIRS_TESTED = 1 << 13
# Prefilter a whole tile when it has more than this many unconnected pairs per member.
_PREFILTER_MIN_SIZE = 16

# Takes row indices and returns a square boolean matrix marking the candidate pairs.
Prefilter = Callable[[np.ndarray], np.ndarray]
# Exact verification of the pairs given as two parallel arrays of row indices.
Test = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairComparison = Callable[[pa.RecordBatch], tuple[Prefilter, Test]]


def links_by_pairs(
    tiles: DataFrame, contents: DataFrame, compare: PairComparison
) -> DataFrame:
    """Return edges (`node`, `root`) that connect all verified pairs in each tile.

    `contents` may contain duplicate rows for a node.
    """
    assignments_df = checkpoint_and_cleanup(
        tiles.groupBy("node", "root", "host").agg(collect_set("tile").alias("tiles"))
    )
    # Each row of `contents` has at least one assignment, so neither side is small enough to broadcast.
    joined_df = contents.dropDuplicates(["node"]).join(
        assignments_df.hint("merge"), "node"
    )
    partitioned_df = joined_df.repartition("host").sortWithinPartitions("host")
    return partitioned_df.mapInArrow(
        partial(_link_hosts, compare=compare), "node bigint, root bigint"
    )


def _link_hosts(
    batches: Iterable[pa.RecordBatch], compare: PairComparison
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "host", _BATCH_BYTES):
        _, unique_rows, node_indices = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        roots, labels = np.unique(
            batch["root"].to_numpy()[unique_rows], return_inverse=True
        )
        initial_labels = labels.copy()
        prefilter, verify = compare(batch.take(unique_rows))
        tile_ids = batch["tiles"].flatten().to_numpy()
        members = node_indices.repeat(batch["tiles"].value_lengths())
        order = np.lexsort((members, tile_ids))
        members = members[order]
        offsets = find_run_offsets(tile_ids[order])
        # Comparing the first member with all the others fully connects most tiles.
        _union_matching_pairs(
            labels,
            members[offsets[:-1]].repeat(np.diff(offsets)) << 32 | members,
            verify,
        )
        for pairs in _batch_arrays(
            _candidate_pairs(labels, members, offsets, prefilter)
        ):
            _union_matching_pairs(labels, pairs, verify, _PAIRS_TESTED)
        old_labels, new_labels = _unpack_pairs(
            np.unique((initial_labels << 32 | labels)[initial_labels != labels])
        )
        yield pa.record_batch({"node": roots[old_labels], "root": roots[new_labels]})


def _candidate_pairs(
    labels: np.ndarray, members: np.ndarray, offsets: np.ndarray, screen: Prefilter
) -> Iterator[np.ndarray]:
    """Yield the unconnected candidate pairs in each tile, excluding the tile's first member."""
    tile_ids = np.delete(offsets_to_run_ids(offsets), offsets[:-1])
    members = np.delete(members, offsets[:-1])
    offsets = offsets - np.arange(len(offsets))
    _, group_ids = factorize_keys(tile_ids * len(labels) + labels[members])
    tile_sizes = np.diff(offsets)
    unconnected_counts = (
        tile_sizes**2
        - np.bincount(tile_ids, np.bincount(group_ids)[group_ids], len(tile_sizes))
    ) / 2
    needs_prefilter = unconnected_counts > _PREFILTER_MIN_SIZE * tile_sizes
    positions = np.flatnonzero(((unconnected_counts > 0) & ~needs_prefilter)[tile_ids])
    pair_counts = offsets[tile_ids[positions] + 1] - positions - 1
    split_points = find_run_offsets(np.cumsum(pair_counts) // _PAIRS_LISTED)[1:-1]
    for chunk, counts in zip(
        np.split(positions, split_points), np.split(pair_counts, split_points)
    ):
        yield _unconnected_pairs(
            labels,
            members[chunk].repeat(counts) << 32 | members[ranges(chunk + 1, counts)],
        )
    for tile_id in np.flatnonzero(needs_prefilter):
        row_indices = members[offsets[tile_id] : offsets[tile_id + 1]]
        is_unconnected = np.triu(labels[row_indices, None] != labels[row_indices])
        if is_unconnected.any():
            first, second = np.nonzero(is_unconnected & screen(row_indices))
            yield row_indices[first] << 32 | row_indices[second]


def _batch_arrays(pair_arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_pairs = [], 0
    for pairs in pair_arrays:
        buffer.append(pairs)
        num_pairs += len(pairs)
        if num_pairs >= _PAIRS_LISTED:
            yield np.concatenate(buffer)
            buffer, num_pairs = [], 0
    if num_pairs:
        yield np.concatenate(buffer)


def _union_matching_pairs(
    labels: np.ndarray, pairs: np.ndarray, verify: Test, batch_size: int = _PAIRS_LISTED
) -> None:
    """Union the `labels` of matching pairs, verifying unconnected ones in batches growing from `batch_size`."""
    pairs = _unconnected_pairs(labels, pairs)
    # In pseudorandom order, the first few pairs of a large cluster connect most of its members.
    pairs = pairs[np.argsort(mix64(pairs))]
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    while len(pairs):
        (first, second), pairs = _unpack_pairs(pairs[:batch_size]), pairs[batch_size:]
        is_match = verify(first, second)
        if is_match.any():
            _union_labels(labels, first[is_match], second[is_match])
            pairs = _unconnected_pairs(labels, pairs)
        # The remaining pairs are mostly non-matches, which are cheaper to verify in larger batches.
        batch_size = min(4 * batch_size, _PAIRS_LISTED)


def _union_labels(labels: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Merge the components connected by the pairs in place, keeping the smallest label of each."""
    while ((left := labels[first]) != (right := labels[second])).any():
        parents = np.arange(len(labels))
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        labels[:] = parents[labels]


def _unconnected_pairs(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    first, second = _unpack_pairs(pairs)
    return pairs[labels[first] != labels[second]]


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
