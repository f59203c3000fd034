"""Detect benchmark contamination in training text, tolerating word substitutions.

A spaced seed hashes only the words at the 1 positions of a mask, so a substitution at a 0 position
does not change it. Document seeds are joined with benchmark item seeds. Each hit gives a candidate
alignment between an item and a document, which is then verified word by word.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
)

from tickloom.llm.arrays import lengths_to_offsets, offsets_to_run_ids
from tickloom.llm.batches import slice_batches
from tickloom.llm.frames import (
    ROW_KEY_TYPE,
    salted_join,
    limit_arrow_batch_size,
    materialize_lookup,
    packed,
    row_key,
    compute_salt,
    prepare_stored_lookup,
    checkpoint_and_cleanup,
    sanitize_text,
    unpack_row,
)
from tickloom.llm.words import split_normalised_words, window_hashes

# The Bloom filter uses 64 bits per benchmark seed, capped at 16 MB.
_BLOOM_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (37, 19, 1)

_OVERLAP_SCHEMA = pa.schema(
    [
        ("item_id", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("item_first_word", pa.int64()),
        ("matched_words", pa.int64()),
        ("passage", pa.string()),
    ]
)


class SeedSettings(NamedTuple):
    """Spaced seed settings. An overlap needs at least `matches` of `window` aligned words to match.

    With up to four substitutions in 16 words, at least one default mask avoids them all, so there
    are no false negatives. Other thresholds need masks that give the same guarantee.
    """

    masks: tuple[str, ...] = (
        "111111",
        "11101011",
        "1100100111",
        "101010010101",
        "110001010011",
        "1011000010011",
    )
    window: int = 16
    matches: int = 12


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return one row per span shared by a document and a benchmark item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, the span's `first_word` and `last_word` in the document
    and its `item_first_word` (all zero-based), its `matched_words`, and the normalised `passage`.

    Case and punctuation are ignored. An item with fewer than `matches` words must match in full.
    Items that are null, empty or shorter than every mask never match. Null ids are preserved, and
    duplicate rows in either table count once.
    """
    overlaps = _compute_overlaps(docs, benchmark, settings)
    return overlaps.select(col("doc.id").alias("doc_id"), *_OVERLAP_SCHEMA.names)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Add a `contaminated` flag, an `items_found` count and the maximum overlap `matched_words`.

    Existing columns with those names are replaced. See `find_overlaps` for the matching rules.
    """
    overlap_stats = (
        _compute_overlaps(docs, benchmark, settings)
        .groupBy("doc")
        .agg(
            size(collect_set(struct("item_id"))).alias("items"),
            F.max("matched_words").alias("words"),
        )
    )
    return unpack_row(
        packed(docs, row_key().alias("doc")).join(
            materialize_lookup(overlap_stats), "doc", "left"
        ),
        contaminated=isnotnull("items"),
        items_found=coalesce("items", lit(0)),
        matched_words=coalesce("words", lit(0)),
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(row_key().alias("doc"), sanitize_text())
    items = checkpoint_and_cleanup(
        benchmark.select(row_key("item_id").alias("item"), sanitize_text()).distinct()
    )
    seeds = checkpoint_and_cleanup(
        items.mapInArrow(
            partial(_extract_seeds, masks=settings.masks, screen=None),
            f"item {ROW_KEY_TYPE}, seed bigint, word bigint",
        )
    ).withColumnRenamed("word", "item_word")
    hits = checkpoint_and_cleanup(
        texts.mapInArrow(
            partial(
                _extract_seeds, masks=settings.masks, screen=_build_bloom_filter(seeds)
            ),
            f"doc {ROW_KEY_TYPE}, seed bigint, word bigint",
        ).select("*", compute_salt("doc"))
    )
    alignments = checkpoint_and_cleanup(
        salted_join(hits, seeds, "seed")
        .groupBy("doc", "salt", "item")
        .agg(collect_set(col("word") - col("item_word")).alias("shifts"))
    )
    candidate_items = (
        salted_join(alignments, items, "item")
        .groupBy("doc")
        .agg(collect_list(struct("item.id", "text", "shifts")).alias("items"))
    )
    candidate_docs = texts.join(
        prepare_stored_lookup(alignments.select("doc")), "doc", "left_semi"
    ).distinct()
    return candidate_docs.join(candidate_items, "doc").mapInArrow(
        partial(_verify_candidates, settings=settings),
        f"""item_id bigint, first_word bigint, last_word bigint, item_first_word bigint,
            matched_words bigint, passage string, doc {ROW_KEY_TYPE}""",
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a size-capped Bloom filter that prunes nearly all corpus seeds before the join.

    It has no false negatives. A benchmark that saturates it only makes the join larger.
    """
    num_bits = min(
        1 << (_BLOOM_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = (
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(seeds: np.ndarray, screen: np.ndarray) -> np.ndarray:
    """Return the indexes of the seeds that pass the Bloom filter `screen`."""

    def is_set(values: np.ndarray, shift: int) -> np.ndarray:
        bit = values >> shift & 64 * len(screen) - 1
        return screen[bit >> 6] >> (bit & 63) & 1 == 1

    indexes = np.flatnonzero(is_set(seeds, _PROBE_SHIFTS[0]))
    for shift in _PROBE_SHIFTS[1:]:
        indexes = indexes[is_set(seeds[indexes], shift)]
    return indexes


def _extract_seeds(
    batches: Iterable[pa.RecordBatch], masks: tuple[str, ...], screen: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds with its key (the first column) and their starting word positions."""
    for batch in slice_batches(batches, 256 << 10):
        words = split_normalised_words(batch["text"])
        mask_results = []
        for mask_index, mask in enumerate(masks):
            positions = [position for position, bit in enumerate(mask) if bit == "1"]
            seeds = window_hashes(words.hashes, positions).view(np.int64) + mask_index
            starts = (
                _probe_bloom_filter(seeds, screen.value)
                if screen
                else np.arange(len(seeds))
            )
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + positions[-1] < words.offsets[rows + 1]
            mask_results.append(
                np.stack([rows, seeds[starts], starts - words.offsets[rows]])[
                    :, in_bounds
                ]
            )
        rows, seeds, starts = np.concatenate(mask_results, axis=1)
        if len(rows):
            names = [batch.schema.names[0], "seed", "word"]
            yield pa.record_batch([batch[0].take(rows), seeds, starts], names=names)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], settings: SeedSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        items = batch["items"].flatten()
        words = split_normalised_words(batch["text"])
        item_words = split_normalised_words(items.field("text"))
        rows, overlaps = [], []
        for index, row in enumerate(
            offsets_to_run_ids(
                lengths_to_offsets(batch["items"].value_lengths().to_numpy())
            )
        ):
            start = words.offsets[row]
            item_id = items.field("id")[index].as_py()
            doc = words.hashes[start : words.offsets[row + 1]]
            item = item_words.hashes[
                item_words.offsets[index] : item_words.offsets[index + 1]
            ]
            for shift in items.field("shifts")[index].as_py():
                for first, last, match_count in _find_overlap_spans(
                    doc, item, shift, settings
                ):
                    passage = words.passage(start + first, start + last)
                    overlaps.append(
                        (item_id, first, last, first - shift, match_count, passage)
                    )
                    rows.append(row)
        if overlaps:
            verified = pa.record_batch(list(zip(*overlaps)), schema=_OVERLAP_SCHEMA)
            yield verified.append_column("doc", batch["doc"].take(rows))


def _find_overlap_spans(
    doc: np.ndarray, item: np.ndarray, shift: int, settings: SeedSettings
) -> Iterator[tuple[int, int, int]]:
    """Yield (first word, last word, match count) per overlap, with the item aligned at `shift`."""
    start = max(shift, 0)
    stop = min(shift + len(item), len(doc))
    is_match = doc[start:stop] == item[start - shift : stop - shift]
    window = np.ones(settings.window, np.int64)
    meets_threshold = np.convolve(is_match, window) >= min(settings.matches, len(item))
    covered = np.convolve(meets_threshold, window, "valid") > 0
    for begin, end in np.flatnonzero(
        np.diff(covered, prepend=False, append=False)
    ).reshape(-1, 2):
        match_positions = start + begin + np.flatnonzero(is_match[begin:end])
        yield int(match_positions[0]), int(match_positions[-1]), len(match_positions)
