"""Near-duplicate document detection using ProbMinHash, LSH banding and exact verification.

Each document is represented as a set of word shingles weighted by 1 + ln(count). Two documents are
near duplicates if the probability Jaccard similarity of these sets reaches a threshold; without
repeated shingles this equals the ordinary Jaccard similarity. See Ertl, "ProbMinHash: a class of
locality-sensitive hash algorithms for the (probability) Jaccard similarity".
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, md5, unhex

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    get_bytes_and_offsets,
    distinct_per_run,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    find_run_offsets,
    sum_runs,
)
from tickloom.llm.batches import slice_batches
from tickloom.llm.buckets import BLOCK_ITEMS, cluster_items
from tickloom.llm.frames import (
    limit_arrow_batch_size,
    materialize_lookup,
    packed,
    explode_salts,
    row_key,
    compute_salt,
    salt_bitmask,
    prepare_stored_lookup,
    checkpoint_and_cleanup,
    sanitize_text,
    unpack_row,
)
from tickloom.llm.words import hash_spans, split_normalised_words, window_hashes

_TICKS = 1 << 32
_COLUMNS_PER_PRODUCT = 4096
_PRODUCT_ERROR = 1e-3
_SUM_ERROR = 1e-9


class MinHashSettings(NamedTuple):
    """MinHash LSH parameters. The defaults give a false negative rate of 3e-6 at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    block_items: int = BLOCK_ITEMS


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts. Each text's are sorted by hash, with weights summing to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `kept` (true for class representatives) for each row of `docs`.

    A class is a connected component of near duplicates, identified by its smallest `doc_id`. Case
    and punctuation are ignored. A text shorter than a shingle forms one shingle, and a text without
    words (null is treated as empty) matches only identical texts. Rows with the same id count as one
    document. Rows with a null id are never compared: they have a null `class_id` and are kept.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    signatures_df = checkpoint_and_cleanup(
        texts_df.withColumn("content", unhex(md5("text")))
        .mapInArrow(
            partial(_compute_signatures, settings=settings),
            "doc_id bigint, content binary, size bigint, buckets array<bigint>",
        )
        .select("*", compute_salt("doc_id"))
    )
    # Collapse exact duplicates so that each text is searched only once, under its smallest id.
    distinct_df = checkpoint_and_cleanup(
        signatures_df.filter("doc_id IS NOT NULL")
        .groupBy("content", "size", "buckets")
        .agg(F.min("doc_id").alias("node"), salt_bitmask())
    )
    roots_df = cluster_items(
        distinct_df,
        lambda nodes: texts_df.toDF("node", "text")
        .join(materialize_lookup(nodes), "node")
        .distinct(),
        partial(_build_comparator, settings=settings),
        settings.block_items,
    )
    classes_df = distinct_df.join(
        prepare_stored_lookup(roots_df), "node", "left"
    ).select("content", "salts", coalesce("root", "node").alias("class_id"))
    return signatures_df.join(
        explode_salts(classes_df), ["content", "salt"], "left"
    ).selectExpr(
        "doc_id",
        "if(doc_id IS NULL, NULL, class_id) AS class_id",
        "doc_id IS NULL OR doc_id = class_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_classes` with all columns, deduplicated by id and text."""
    duplicate_ids_df = checkpoint_and_cleanup(
        near_duplicate_classes(docs, settings)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    packed_df = packed(docs, col("doc_id"), row_key().alias("doc"))
    unique_df = packed_df.join(
        prepare_stored_lookup(duplicate_ids_df.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_df = packed_df.join(
        prepare_stored_lookup(duplicate_ids_df.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unpack_row(unique_df.unionByName(repeated_df.dropDuplicates(["doc"])))


def weighted_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Compute the weighted shingles of each text. Every text has at least one."""
    words = split_normalised_words(texts)
    word_counts = np.diff(words.offsets)
    text_bytes, byte_offsets = get_bytes_and_offsets(texts)
    # Pad short texts with a shared sentinel hash. Texts without words use the hash of their raw bytes.
    pad_hashes = hash_spans(
        text_bytes.tobytes(),
        byte_offsets[:-1],
        np.where(word_counts, 0, np.diff(byte_offsets)),
    )
    pad_counts = np.maximum(shingle_words - word_counts, 0)
    padded_words = np.insert(
        words.hashes,
        words.offsets[1:].repeat(pad_counts),
        pad_hashes.repeat(pad_counts),
    )
    window_counts = word_counts + pad_counts - shingle_words + 1
    window_starts = ranges(
        lengths_to_offsets(word_counts + pad_counts)[:-1], window_counts
    )
    shingles = window_hashes(padded_words, range(shingle_words))[window_starts]
    hashes, frequencies, offsets = distinct_per_run(
        shingles, lengths_to_offsets(window_counts)
    )
    weights = 1 + np.log(frequencies)
    return Shingles(
        hashes, weights / sum_runs(weights, offsets).repeat(np.diff(offsets)), offsets
    )


def prob_min_hashes(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the hash of the earliest-arriving shingle per slot.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random slots. A process stops once it passes the latest first arrival
    across its text's slots, so most shingles of a long text need only one draw.
    """
    shingle_counts = np.diff(shingles.offsets)
    min_times = np.full((len(shingle_counts), num_slots), np.inf)
    signatures = np.zeros((len(shingle_counts), num_slots), np.uint64)
    text_ids = offsets_to_run_ids(shingles.offsets)
    # Short texts need many arrivals per shingle, so draw them in batches.
    batch_sizes = 1 << np.ceil(
        np.log2(np.maximum(num_slots / shingle_counts, 1))
    ).astype(np.int64)
    for batch_size in np.unique(batch_sizes).tolist():
        active = ranges(
            shingles.offsets[:-1][batch_sizes == batch_size],
            shingle_counts[batch_sizes == batch_size],
        )
        elapsed_ticks = np.zeros(len(active), np.int64)
        counters = np.arange(1, batch_size + 1, dtype=np.uint64)[:, None]
        while len(active):
            hashes = shingles.hashes[active]
            active_text_ids = text_ids[active]
            draws = mix64(hashes + counters * GOLDEN_GAMMA)
            wait_ticks = np.log(((draws >> 32).view(np.int64) + 0.5) / _TICKS) * -_TICKS
            # Integer ticks keep the cumulative sum independent of how arrivals are batched.
            ticks = elapsed_ticks + np.cumsum(wait_ticks.astype(np.int64), axis=0)
            arrival_times = ticks / shingles.weights[active]
            flat_slots = (
                active_text_ids * num_slots
                + ((draws.view(np.int64) & _TICKS - 1) * num_slots >> 32)
            ).ravel()
            np.minimum.at(min_times.ravel(), flat_slots, arrival_times.ravel())
            min_indices = np.flatnonzero(
                min_times.ravel()[flat_slots] == arrival_times.ravel()
            )
            signatures.ravel()[flat_slots[min_indices]] = hashes[
                min_indices % len(active)
            ]
            still_active = np.flatnonzero(
                arrival_times[-1] < min_times.max(axis=1)[active_text_ids]
            )
            active = active[still_active]
            elapsed_ticks = ticks[-1][still_active]
            counters = counters + batch_size
    return signatures


def probability_jaccard(shingles: Shingles, first: int, second: int) -> float:
    """Return the sum over shared i of 1 / sum_j max(x_j/x_i, y_j/y_i) for two texts' weights x and y."""
    left, right = (
        slice(*shingles.offsets[text_id : text_id + 2]) for text_id in (first, second)
    )
    _, left_indices, right_indices = np.intersect1d(
        shingles.hashes[left],
        shingles.hashes[right],
        assume_unique=True,
        return_indices=True,
    )
    x = shingles.weights[left][left_indices]
    y = shingles.weights[right][right_indices]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    # Sorted by y/x, the maximum comes from x up to i and y after it; unshared shingles use their own text.
    x_mass = 1 - x.sum() + np.cumsum(x)
    y_mass = 1 - np.cumsum(y)
    return float(np.sum(1 / (x_mass / x + y_mass / y)))


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    num_slots = settings.bands * settings.band_size
    slot_keys = mix64(np.arange(1, num_slots + 1))
    for batch in slice_batches(batches):
        shingles = weighted_shingles(batch["text"], settings.shingle_words)
        slot_hashes = mix64(prob_min_hashes(shingles, num_slots) ^ slot_keys)
        buckets = slot_hashes.reshape(-1, settings.band_size).sum(axis=1).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "size": np.diff(get_bytes_and_offsets(batch["text"])[1]),
                "buckets": to_list_array(
                    buckets, settings.bands * np.arange(len(batch) + 1)
                ),
            }
        )


def _build_comparator(
    tile: pa.RecordBatch, settings: MinHashSettings
) -> tuple[np.ndarray, Callable[[int, int], bool]]:
    """Return a candidate pair mask and an exact similarity check for the texts in `tile`.

    The mask uses the upper bound XY / (X + Y - XY), where X and Y are the shared weight fractions.
    """
    shingles = weighted_shingles(tile["text"], settings.shingle_words)
    overlap = _shared_weights(shingles)
    overlap_product = overlap * overlap.T
    is_candidate = overlap_product > (settings.threshold - _PRODUCT_ERROR) * (
        overlap + overlap.T - overlap_product
    )

    def is_match(first: int, second: int) -> bool:
        return (
            probability_jaccard(shingles, first, second)
            >= settings.threshold - _SUM_ERROR
        )

    return is_candidate, is_match


def _shared_weights(shingles: Shingles) -> np.ndarray:
    """Return a matrix whose (i, j) entry is the weight in text i of the shingles shared with text j."""
    order = np.argsort(shingles.hashes, kind="stable")
    run_offsets = find_run_offsets(shingles.hashes[order])
    doc_freqs = np.diff(run_offsets)
    shared_indices = order[
        ranges(run_offsets[:-1][doc_freqs > 1], doc_freqs[doc_freqs > 1])
    ]
    column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    rows = offsets_to_run_ids(shingles.offsets)[shared_indices]
    columns = offsets_to_run_ids(column_offsets)
    num_texts = len(shingles.offsets) - 1
    overlap = np.zeros((num_texts, num_texts), np.float32)
    for start in range(0, len(column_offsets) - 1, _COLUMNS_PER_PRODUCT):
        stop = min(start + _COLUMNS_PER_PRODUCT, len(column_offsets) - 1)
        chunk = slice(column_offsets[start], column_offsets[stop])
        weights = np.zeros((num_texts, stop - start), np.float32)
        weights[rows[chunk], columns[chunk] - start] = shingles.weights[
            shared_indices[chunk]
        ]
        overlap += weights @ (weights > 0).astype(np.float32).T
    return overlap
