"""Bucket collision detection for items with many buckets each, nearly all of them singletons.

Memberships (item-bucket pairs) are shuffled by bucket in packed binary form, at about seven bytes
each instead of a full row. Buckets are identified by 48-bit hashes. A hash collision merges two
buckets, which can add candidates but never drops any.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    find_run_offsets,
    sum_runs,
)
from tickloom.llm.batches import groups

_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
_MEMBERS_PER_PARTITION = 1 << 19
_HOT_BUCKET_THRESHOLD = 16
# Member metadata (`notes`) packs the item size in these units, rounded up, with a hot-bucket bit.
_SIZE_UNIT_BYTES = 2048
_MAX_SIZE_UNITS = (1 << 15) - 1


def pack_buckets(buckets: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Hash and pack each run of `buckets` into one binary value for `find_bucket_collisions`."""
    return _encode_keys(mix64(buckets), offsets)


def find_bucket_collisions(items: DataFrame, num_memberships: int) -> DataFrame:
    """Return the `bucket`, `node` and rounded `size` of every member of a non-singleton bucket.

    `items` has a non-negative `node`, its `size` and its packed `buckets`, with about
    `num_memberships` memberships in total. Small buckets with identical members are deduplicated.
    """
    partition_members = partial(
        _partition_members, parts=num_memberships // _MEMBERS_PER_PARTITION + 1
    )
    packed = items.mapInArrow(
        partition_members, "part bigint, buckets binary, nodes binary, notes binary"
    )
    partitioned = packed.repartition("part").sortWithinPartitions("part")
    collisions = partitioned.mapInArrow(
        _drop_singleton_buckets, "bucket bigint, node array<bigint>, size array<int>"
    )
    return collisions.distinct().selectExpr("bucket", "inline(arrays_zip(node, size))")


def _partition_members(
    batches: Iterable[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch = batch.sort_by("node")
        buckets, offsets = _decode_keys(batch["buckets"])
        row_indices = offsets_to_run_ids(offsets)
        size_units = np.minimum(
            -(-batch["size"].to_numpy() // _SIZE_UNIT_BYTES), _MAX_SIZE_UNITS
        )
        nodes = batch["node"].to_numpy()[row_indices]
        metadata = (2 * size_units).astype(np.uint16)[row_indices]
        partition_ids = (buckets % parts).astype(np.min_scalar_type(parts))
        # One member in a hot bucket's own partition is enough to detect collisions there,
        # so the rest can be spread across partitions to avoid skew.
        hot_indices, counts = _find_frequent_keys(buckets, _HOT_BUCKET_THRESHOLD)
        spread_indices = hot_indices[ranges(0, counts) > 0]
        partition_ids[spread_indices] = mix64(nodes[spread_indices]) % parts
        metadata[hot_indices] |= 1
        order = np.argsort(partition_ids, kind="stable")
        partition_offsets = find_run_offsets(partition_ids[order])
        yield pa.record_batch(
            {
                "part": partition_ids[order[partition_offsets[:-1]]].astype(np.int64),
                "buckets": _encode_keys(buckets[order], partition_offsets),
                "nodes": _encode_nodes(nodes[order], partition_offsets),
                "notes": to_binary_array(metadata[order], partition_offsets),
            }
        )


def _drop_singleton_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, parts in groups(batches, "part"):
        packed = pa.concat_batches(list(parts))
        buckets, offsets = _decode_keys(packed["buckets"])
        metadata = get_bytes_and_offsets(packed["notes"])[0].view(np.uint16)
        is_shared = (metadata & 1).astype(bool)
        is_shared[_find_frequent_keys(buckets, 2)[0]] = True
        indices = np.flatnonzero(is_shared)
        nodes = _decode_nodes(packed["nodes"], offsets)
        indices = indices[np.lexsort((nodes[indices], buckets[indices]))]
        buckets = buckets[indices]
        nodes = nodes[indices]
        metadata = metadata[indices]
        bucket_offsets = find_run_offsets(buckets)
        # A non-hot bucket has all its members in this partition, so their hash serves as its ID.
        fingerprints = sum_runs(mix64(nodes + 1), bucket_offsets).view(np.int64)
        yield pa.record_batch(
            {
                "bucket": np.where(
                    sum_runs(metadata & 1, bucket_offsets, int),
                    buckets[bucket_offsets[:-1]],
                    fingerprints,
                ),
                "node": to_list_array(nodes, bucket_offsets),
                "size": to_list_array(
                    (metadata >> 1).astype(np.int32) * _SIZE_UNIT_BYTES, bucket_offsets
                ),
            }
        )


def _find_frequent_keys(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices (grouped by key) and counts of keys that occur at least `min_count` times."""
    # Prefilter by counting on the leading bits, which leaves few keys to sort.
    prefixes = keys >> 48 - (4 * len(keys) // min_count).bit_length()
    indices = np.flatnonzero((np.bincount(prefixes) >= min_count)[prefixes])
    indices = indices[np.argsort(keys[indices])]
    counts = np.diff(find_run_offsets(keys[indices]))
    return indices[(counts >= min_count).repeat(counts)], counts[counts >= min_count]


def _encode_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    packed = np.empty(len(keys), _KEY_DTYPE)
    packed["low"], packed["high"] = keys, keys >> 32
    return to_binary_array(packed.view(np.uint8), offsets * _KEY_DTYPE.itemsize)


def _decode_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(column)
    packed = data.view(_KEY_DTYPE)
    return (
        packed["high"].astype(np.int64) << 32 | packed["low"],
        offsets // _KEY_DTYPE.itemsize,
    )


def _encode_nodes(nodes: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode each ascending run as base-128 varints.

    The high bit marks a continuation byte: it is set on every byte of a value except the first.
    """
    deltas = np.diff(nodes, prepend=0)
    deltas[offsets[:-1]] = nodes[offsets[:-1]]
    multibyte_indices = np.flatnonzero(deltas > 127)
    continuation_counts = np.searchsorted(
        1 << np.arange(7, 63, 7), deltas[multibyte_indices], "right"
    )
    multibyte_indices = multibyte_indices.repeat(continuation_counts)
    continuation_bytes = (
        deltas[multibyte_indices] >> 7 * ranges(1, continuation_counts)
    ).astype(np.uint8) | 128
    data = np.insert(
        deltas.astype(np.uint8) & 127, multibyte_indices + 1, continuation_bytes
    )
    return to_binary_array(data, offsets + np.searchsorted(multibyte_indices, offsets))


def _decode_nodes(column: pa.Array, offsets: np.ndarray) -> np.ndarray:
    data, _ = get_bytes_and_offsets(column)
    deltas = data[data < 128].astype(np.int64)
    continuation_indices = np.flatnonzero(data >= 128)
    multibyte_indices = continuation_indices - np.arange(
        1, len(continuation_indices) + 1
    )
    shifts = 7 * ranges(1, np.diff(find_run_offsets(multibyte_indices)))
    np.add.at(
        deltas,
        multibyte_indices,
        (data[continuation_indices] & 127).astype(np.int64) << shifts,
    )
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(np.diff(offsets))
