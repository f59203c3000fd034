"""Clustering of verified near duplicates from hash buckets, without enumerating candidate pairs.

Two items are joined by an edge if they share a bucket and pass verification. Buckets are split
into blocks of bounded size. A task compares the items in a tile (one or two blocks), skips pairs
that are already connected, and emits at most one edge per item.

A single-block bucket needs only one tile. Hot buckets take two passes: single-block tiles first
find the large clusters, then members outside the largest cluster are compared with all members,
block by block. No connectivity is lost, and the cost of a hot bucket of near duplicates is
proportional to its size times the number of blocks outside its largest cluster.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.batches import groups
from tickloom.llm.components import find_connected_components
from tickloom.llm.frames import (
    join_lookup,
    materialize_lookup,
    explode_salts,
    compute_salt,
    salt_bitmask,
    prepare_stored_lookup,
    checkpoint_and_cleanup,
)

BLOCK_BYTES = 2 << 20
BLOCK_ITEMS = 1024
_FIRST_PASS_HOT_BUCKETS = 2
_EDGES_PER_BATCH = 1 << 16
# Buckets up to this size get the same `host` (co-location key) if their smallest node is the same.
_MAX_HOSTED_BYTES = BLOCK_BYTES // 8

# Takes a tile's rows. Returns a square boolean matrix of candidate pairs,
# and a function that runs the exact check on a pair of row indices.
Comparison = Callable[[pa.RecordBatch], tuple[np.ndarray, Callable[[int, int], bool]]]


def cluster_items(
    items: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    compare: Comparison,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its cluster.

    `items` has a bigint `node`, its content `size` in bytes and an array of `buckets`; it is
    read twice. `fetch_contents` adds the columns that `compare` needs to a DataFrame of nodes.
    """
    find_edges = partial(_find_edges, compare=compare)
    return cluster_bucket_members(
        _get_candidate_members(items), fetch_contents, find_edges, block_items
    )


def cluster_bucket_members(
    members: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    find_edges: Callable[[DataFrame, DataFrame], DataFrame],
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster the members (`bucket`, `node`, `size`) of non-singleton buckets; see `cluster_items`.

    `find_edges` builds edges from tiles (`node`, `root`, `tile`, `host`) and the fetched rows.
    Tiles with the same `host` are few and tend to overlap, so comparing them in one task can be
    cheaper.
    """
    members = checkpoint_and_cleanup(_deduplicate_buckets(members, block_items))
    contents = checkpoint_and_cleanup(fetch_contents(members.select("node").distinct()))
    roots = find_connected_components(
        find_edges(_build_single_block_tiles(members), contents)
    )
    hot_members = members.filter("blocks > 1")
    if hot_members.isEmpty():
        return roots
    return find_connected_components(
        roots.union(find_edges(_build_residual_tiles(hot_members, roots), contents))
    )


def _get_candidate_members(items: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets."""
    members = items.select("node", compute_salt("node"), "size", "buckets").select(
        "node", "salt", "size", explode("buckets").alias("bucket")
    )
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("members"), salt_bitmask())
        .filter("members > 1")
        .drop("members")
    )
    return members.join(
        materialize_lookup(explode_salts(candidate_buckets)),
        ["bucket", "salt"],
        "left_semi",
    )


def _deduplicate_buckets(members: DataFrame, block_items: int) -> DataFrame:
    """Deduplicate single-block buckets by membership and add `blocks` and `host` to each member."""
    weight = least(
        greatest("size", lit(BLOCK_BYTES // block_items)), lit(BLOCK_BYTES // 2)
    )
    members = checkpoint_and_cleanup(
        members.select("bucket", "node", compute_salt("node"), weight.alias("weight"))
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("weight"),
        F.min("node").alias("first_node"),
        bit_xor(xxhash64("node")).alias("roster"),
        salt_bitmask(),
    )
    num_blocks = _count_blocks(col("weight"))
    dedup_key = (
        when(num_blocks == 1, col("roster")).otherwise(col("bucket")).alias("roster")
    )
    distinct_buckets = bucket_stats.groupBy(
        "first_node", dedup_key, "weight", "salts"
    ).agg(F.min("bucket").alias("bucket"))
    colocation_key = xxhash64(
        "first_node", pmod("bucket", ceil(col("weight") / _MAX_HOSTED_BYTES))
    )
    bucket_lookup = distinct_buckets.select(
        "bucket", num_blocks.alias("blocks"), colocation_key.alias("host"), "salts"
    )
    return join_lookup(members, explode_salts(bucket_lookup), "bucket", "salt")


def _count_blocks(weight: Column) -> Column:
    return ceil(weight / BLOCK_BYTES)


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("bucket", "node"), col(num_blocks_col))


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for all single-block buckets and for a sample of each item's hot buckets."""
    sample_window = Window.partitionBy("node").orderBy(
        col("blocks") == 1, F.hash("bucket", "node")
    )
    tile_id = xxhash64("bucket", _assign_block("blocks"))
    return (
        members.withColumn("choice", row_number().over(sample_window))
        .filter(f"blocks = 1 OR choice <= {_FIRST_PASS_HOT_BUCKETS}")
        .select(
            "node",
            col("node").alias("root"),
            tile_id.alias("tile"),
            when(col("blocks") == 1, col("host")).otherwise(tile_id).alias("host"),
        )
    )


def _build_residual_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles pairing members outside a bucket's largest cluster with all its other members."""
    members = members.join(prepare_stored_lookup(roots), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    bucket_stats = (
        checkpoint_and_cleanup(
            members.groupBy("bucket", "root").agg(
                F.sum("weight").alias("weight"), salt_bitmask()
            )
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "root"))["root"].alias("largest"),
            _count_blocks(F.max("weight")).alias("inside"),
            _count_blocks(F.sum("weight") - F.max("weight")).alias("outside"),
            bit_or("salts").alias("salts"),
        )
        .filter("outside > 0")
    )
    # Blocks of residual members are numbered first, followed by those of the largest cluster.
    is_residual = col("root") != col("largest")
    block_id = when(is_residual, _assign_block("outside")).otherwise(
        col("outside") + _assign_block("inside")
    )
    num_paired_blocks = col("outside") + when(is_residual, col("inside")).otherwise(0)
    tile_id = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    return (
        members.join(
            materialize_lookup(explode_salts(bucket_stats)), ["bucket", "salt"]
        )
        .withColumn("block", block_id)
        .withColumn(
            "partner", explode(sequence(lit(0).cast("bigint"), num_paired_blocks - 1))
        )
        .filter("partner != block")
        .select("node", "root", tile_id.alias("tile"), tile_id.alias("host"))
    )


def _find_edges(
    tiles: DataFrame, contents: DataFrame, compare: Comparison
) -> DataFrame:
    tile_contents = (
        contents.join(materialize_lookup(tiles), "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tile_contents.mapInArrow(
        partial(_link_tiles, compare=compare), "node bigint, root bigint"
    )


def _link_tiles(
    batches: Iterable[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    edges = set()
    for _, tile_batches in groups(batches, "tile"):
        edges |= _link_tile(pa.concat_batches(list(tile_batches)), compare)
        if len(edges) >= _EDGES_PER_BATCH:
            yield _edges_to_batch(edges)
            edges = set()
    if edges:
        yield _edges_to_batch(edges)


def _edges_to_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(list(map(pa.array, zip(*edges))), names=["node", "root"])


def _link_tile(tile: pa.RecordBatch, compare: Comparison) -> set[tuple[int, int]]:
    """Merge a tile's connected clusters, returning edges from old roots to the smallest root."""
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    candidate_mask, is_match = compare(tile)
    for row in range(1, len(roots)):
        candidates = np.flatnonzero(candidate_mask[row, :row])
        while len(candidates := candidates[roots[candidates] != roots[row]]):
            if is_match(row, candidates[0]):
                smaller, larger = sorted((roots[row], roots[candidates[0]]))
                roots[roots == larger] = smaller
            candidates = candidates[1:]
    return {
        (old, new)
        for old, new in zip(initial_roots.tolist(), roots.tolist())
        if old != new
    }
