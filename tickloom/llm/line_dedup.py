"""Corpus-wide deduplication of exact and near-duplicate lines.

Lines are normalised to lower-case words, and each gets a 256-bit SimHash of its distinct words.
The fingerprint is split into eight blocks, so by the pigeonhole principle two lines with a Hamming
distance below eight always share a block. The projection is sparse: each word contributes to only
three blocks, so replacing it affects at most six and leaves the others unchanged.

Short lines have too few words for this, so they also get leave-one-out blocks, each excluding one
segment of the line. Any single-word substitution leaves one of these unchanged. Dates and times
span several words, so lines with numbers also get a template block with all numbers masked.

Changing several words can affect every block, so each line also gets 32 min-wise samples of four
words. The probability that two lines share a sample depends on the fraction of their text in
changed words, not on the number of changed words.

Lines that share a block or sample are candidate pairs, verified by edit similarity. Lines that are
identical after normalisation are always found. Small edits to most words (e.g. typos) may be missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tickloom.execution import scratch_table
from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    distinct_per_run,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    find_run_offsets,
    sum_runs,
)
from tickloom.llm.batches import iter_slice_bounds, slice_batches
from tickloom.llm.buckets import BLOCK_ITEMS, cluster_bucket_members
from tickloom.llm.bundles import pack_buckets, find_bucket_collisions
from tickloom.llm.edit_distance import EncodedLines, may_be_similar
from tickloom.llm.frames import (
    ROW_KEY_TYPE,
    join_lookup,
    join_unsorted,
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
from tickloom.llm.pair_links import Prefilter, Test, links_by_pairs
from tickloom.llm.words import Words, split_normalised_words

NUM_BLOCKS = 8
_BLOCK_BITS = 32
# Pairs above this Hamming distance may be chance collisions, so they are worth prefiltering.
CHANCE_BITS = 64
SHORT_LINE_WORDS = 32
NUM_SAMPLES = 32
_WORDS_PER_SAMPLE = 4
# Cap on the word length used for sampling weights. It is stored in a feature's four lowest bits.
_MAX_WEIGHT_WIDTH = 8
_QUARTERS = 4
# Up to this fraction of a line can change entirely while the line still counts as similar.
_SMALL_SHARE = 0.2
_VOTES_PER_BYTE = 255
_RANKS_PER_BATCH = 1 << 18
_PERMUTATIONS_PER_BATCH = 4
# Odd multipliers that define the random permutations for min-wise sampling.
_PERMUTATION_MULTIPLIERS = mix64(np.arange(1, NUM_SAMPLES + 1)) | 1
# With fewer features per block, unrelated lines would collide on their most common words.
_MIN_SIMHASH_FEATURES = 6
# Every combination of three blocks, as a mask with one byte (0 or 1) per block.
_BLOCK_COMBINATION_MASKS = np.array(
    [
        np.isin(range(NUM_BLOCKS), block_ids)
        for block_ids in combinations(range(NUM_BLOCKS), 3)
    ]
).view(np.uint64)[:, 0]
_LEAVE_ONE_OUT_MASKS = (~np.eye(NUM_BLOCKS, dtype=bool)).view(np.uint64)[:, 0]


class LineSettings(NamedTuple):
    """The edit similarity threshold and the number of lines per bucket to compare at once."""

    similarity: float = 0.8
    block_items: int = BLOCK_ITEMS


def find_duplicate_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Return one row per duplicate line: `doc_id`, `line_no` (zero-based), and the
    `kept_doc_id` and `kept_line_no` of the first occurrence in its cluster.
    """
    return _find_duplicates(docs, settings).selectExpr(
        "doc.id AS doc_id",
        "line_no",
        "kept.doc.id AS kept_doc_id",
        "kept.line_no AS kept_line_no",
    )


def drop_duplicate_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Remove duplicate lines from `text` and add a `lines_removed` count, keeping all rows and columns.

    Each cluster keeps the line with the smallest `doc_id` (nulls first) and line number. Text is
    split on line feeds. Lines without words are always kept, as are null and empty texts; a text
    with all its lines removed becomes empty. Rows with the same id and text are treated as one
    document, so they get the same result.
    """
    removals_df = (
        _find_duplicates(docs, settings)
        .groupBy("doc")
        .agg(collect_set("line_no").alias("gone"))
    )
    joined_df = packed(docs, row_key().alias("doc"), sanitize_text()).join(
        materialize_lookup(removals_df), "doc", "left"
    )
    # The outer `transform` binds the split text to avoid splitting it again for every line.
    remaining_lines = expr(r"""transform(array(split(text, '\n')), lines ->
            transform(array_except(sequence(0, size(lines) - 1), gone), number -> lines[number]))[0]
        """)
    return unpack_row(
        joined_df,
        text=when(isnull("gone"), col("row.text")).otherwise(
            array_join(remaining_lines, "\n")
        ),
        lines_removed=coalesce(array_size("gone"), lit(0)),
    )


def sim_hashes(words: Words) -> np.ndarray:
    """Compute each text's 32-bit SimHash blocks by majority vote over each block's distinct words.

    A block with fewer than six assigned words falls back to the text's other words, or to all words
    if those are also too few. When numbers make up a small part of a text they map to one feature,
    so lines that differ only in a date or a counter get the same fingerprint.
    """
    features, offsets = word_features(words)
    feature_counts = np.diff(offsets)
    block_masks = select_blocks(features)
    assigned_counts = _sum_votes([block_masks], offsets)[:, 0]
    unassigned_counts = feature_counts[:, None] - assigned_counts
    use_unassigned = assigned_counts < _MIN_SIMHASH_FEATURES
    use_assigned = ~use_unassigned | (unassigned_counts < _MIN_SIMHASH_FEATURES)
    vote_masks = block_masks & use_assigned.view(np.uint64).repeat(feature_counts)
    vote_masks |= ~block_masks & use_unassigned.view(np.uint64).repeat(feature_counts)
    return _majority_vote(
        features,
        offsets,
        vote_masks,
        assigned_counts * use_assigned + unassigned_counts * use_unassigned,
    )


def gapped_hashes(words: Words) -> np.ndarray:
    """Compute position-sensitive, leave-one-out SimHash blocks, one per segment of each short text.

    Segments are quarters, or single words in texts of fewer than eight words, so two texts that
    differ in any one word always share a block. Unused blocks, including those of longer texts, are 0.
    """
    word_counts = np.diff(words.offsets)
    short_texts = np.flatnonzero((word_counts > 1) & (word_counts <= SHORT_LINE_WORDS))
    word_counts = word_counts[short_texts]
    word_indices = ranges(words.offsets[short_texts], word_counts)
    offsets = lengths_to_offsets(word_counts)
    text_ids = offsets_to_run_ids(offsets)
    positions = ranges(0, word_counts)
    segments = (
        positions
        * np.where(word_counts < NUM_BLOCKS, word_counts, _QUARTERS)[text_ids]
        // word_counts[text_ids]
    )
    flat_indices = text_ids * NUM_BLOCKS + segments
    excluded_counts = np.bincount(
        flat_indices, minlength=len(short_texts) * NUM_BLOCKS
    ).reshape(-1, NUM_BLOCKS)
    features = words.hashes[word_indices] ^ mix64(
        word_counts[text_ids] * SHORT_LINE_WORDS + positions
    )
    hashes = _majority_vote(
        features,
        offsets,
        _LEAVE_ONE_OUT_MASKS[segments],
        word_counts[:, None] - excluded_counts,
    )
    blocks = np.zeros((len(words.offsets) - 1, NUM_BLOCKS), np.int32)
    blocks[short_texts] = np.where(excluded_counts, hashes | 1, 0)
    return blocks


def template_hashes(words: Words) -> np.ndarray:
    """Return a position-sensitive hash of each text with numbers masked, or 0 if it has no numbers."""
    is_number = _is_numeric(words)
    positions = ranges(1, np.diff(words.offsets)).view(np.uint64)
    blocks = sum_runs(
        mix64(words.hashes * ~is_number ^ positions * GOLDEN_GAMMA), words.offsets
    )
    return np.where(
        sum_runs(is_number, words.offsets, np.int64), blocks.astype(np.int32) | 1, 0
    )


def sampled_hashes(words: Words) -> np.ndarray:
    """Hash each text's four lowest-ranked words per permutation; texts of four words or fewer get 0.

    Each occurrence of a word is a separate feature. Sampling favours longer words, because changing
    them takes more edits and unrelated texts mostly share short words.
    """
    capped_lengths = np.minimum(words.lengths, _MAX_WEIGHT_WIDTH).view(np.uint64)
    word_keys, frequencies, _ = distinct_per_run(
        words.hashes >> 20 << 20 | capped_lengths << 16, words.offsets
    )
    word_keys = word_keys.repeat(frequencies)
    word_counts = np.diff(words.offsets)
    features = mix64(word_keys + ranges(0, frequencies).view(np.uint64) * GOLDEN_GAMMA)
    inverse_weights = 255 // (word_keys & 15).astype(np.uint8) ** 2
    text_ids = np.argsort(word_counts)[
        np.count_nonzero(word_counts <= _WORDS_PER_SAMPLE) :
    ]
    # Batch texts of similar length together to minimise padding.
    batch_ids = (
        np.cumsum(word_counts[text_ids]) * NUM_SAMPLES // _RANKS_PER_BATCH
        + np.frexp(word_counts[text_ids] - 1)[1]
    )
    samples = np.zeros((len(word_counts), NUM_SAMPLES), np.int64)
    for start, stop in pairwise(find_run_offsets(batch_ids)):
        batch_rows = text_ids[start:stop]
        samples[batch_rows] = (
            _sum_sampled_features(
                features,
                inverse_weights,
                words.offsets[batch_rows],
                word_counts[batch_rows],
            ).T
            >> 1
        )
    return samples


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct word hashes per text and their offsets, masking numbers in mostly non-numeric texts."""
    is_number = _is_numeric(words)
    numeric_bytes = sum_runs(words.lengths * is_number, words.offsets)
    should_mask = numeric_bytes <= _SMALL_SHARE * sum_runs(
        words.lengths + 1, words.offsets
    )
    hashes = words.hashes * ~(is_number & should_mask.repeat(np.diff(words.offsets)))
    features, _, offsets = distinct_per_run(hashes, words.offsets)
    return features, offsets


def select_blocks(features: np.ndarray) -> np.ndarray:
    """Assign each feature to three blocks, returned as a mask with one byte (0 or 1) per block."""
    return _BLOCK_COMBINATION_MASKS[
        (mix64(features) >> 32).view(np.int64) * len(_BLOCK_COMBINATION_MASKS) >> 32
    ]


def _sum_sampled_features(
    features: np.ndarray,
    inverse_weights: np.ndarray,
    starts: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Sum the lowest-ranked features for each permutation and text."""
    # Each tag packs a 24-bit rank and the word's position. Padding gets the maximum tag.
    position_bits = int(word_counts.max() - 1).bit_length()
    dtype = np.uint32 if position_bits <= 8 else np.uint64
    positions = np.arange(word_counts.max())[:, None]
    word_indices = starts + np.minimum(positions, word_counts - 1)
    hashes = features.take(word_indices)
    scales = inverse_weights.take(word_indices).astype(dtype) << position_bits
    positions = np.where(positions < word_counts, positions, -1).astype(dtype)
    sums = np.zeros((NUM_SAMPLES, len(starts)), np.uint64)
    batch_size = max(2 * _RANKS_PER_BATCH // word_indices.size, 1)
    for batch_start in range(0, NUM_SAMPLES, batch_size):
        tags = _compute_tags(
            hashes,
            scales,
            positions,
            _PERMUTATION_MULTIPLIERS[batch_start : batch_start + batch_size],
        )
        total_delta = dtype(0)
        for num_sampled in range(1, _WORDS_PER_SAMPLE + 1):
            delta = tags.min(axis=0) + 1
            total_delta = total_delta + delta
            min_positions = (total_delta - 1 & (1 << position_bits) - 1).astype(
                np.int64
            )
            sums[batch_start : batch_start + batch_size] += features.take(
                starts + min_positions
            )
            if num_sampled < _WORDS_PER_SAMPLE:
                # Unsigned wraparound turns the smallest tag into the largest, so it is not resampled.
                tags -= delta
    return sums


def _compute_tags(
    hashes: np.ndarray,
    scales: np.ndarray,
    positions: np.ndarray,
    multipliers: np.ndarray,
) -> np.ndarray:
    """Compute packed (rank, position) tags, indexed by position, permutation and text."""
    tags = np.empty(
        (len(positions), len(multipliers), positions.shape[1]), positions.dtype
    )
    # Small batches of permutations fit in the CPU cache, and flattening gives long vectorised loops.
    for start in range(0, len(multipliers), _PERMUTATIONS_PER_BATCH):
        batch_slice = slice(start, start + _PERMUTATIONS_PER_BATCH)
        ranks = (
            (hashes.ravel() * multipliers[batch_slice, None])
            .view("<u2")[:, 3::4]
            .astype(positions.dtype)
        )
        ranks *= scales.ravel()
        ranks |= positions.ravel()
        tags[:, batch_slice] = ranks.reshape(-1, *positions.shape).swapaxes(0, 1)
    return tags


def _is_numeric(words: Words) -> np.ndarray:
    """Return a mask of the words that start with a digit."""
    return np.frombuffer(words.folded, np.uint8)[words.starts] - np.uint8(ord("0")) < 10


def _majority_vote(
    features: np.ndarray,
    offsets: np.ndarray,
    vote_masks: np.ndarray,
    features_per_block: np.ndarray,
) -> np.ndarray:
    """Compute each text's blocks by bitwise majority vote of the features selected by `vote_masks`."""
    is_set = (
        _sum_votes(_iter_bit_votes(features, vote_masks), offsets)
        > (features_per_block // 2).astype(np.int32)[:, None]
    )
    return np.packbits(is_set.transpose(0, 2, 1)).view(np.int32).reshape(-1, NUM_BLOCKS)


def _iter_bit_votes(
    features: np.ndarray, vote_masks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield every feature's votes for each bit position, packed as one byte per block."""
    for _ in range(_BLOCK_BITS // 8):
        features = mix64(features + GOLDEN_GAMMA)
        for shift in range(8):
            yield features >> shift & vote_masks


def _sum_votes(vote_arrays: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
    """Sum byte-packed votes into totals indexed by text, vote array and block."""
    # Each addition sums eight one-byte counters, so long lines are chunked to avoid overflow.
    num_chunks = -(-np.diff(offsets) // _VOTES_PER_BYTE)
    text_ids = offsets_to_run_ids(lengths_to_offsets(num_chunks))
    chunk_indices = ranges(0, num_chunks)
    starts = offsets[text_ids] + _VOTES_PER_BYTE * chunk_indices
    packed_sums = np.stack(
        [np.add.reduceat(votes, starts) for votes in vote_arrays], axis=1
    )
    counts = packed_sums[:, :, None].view(np.uint8)
    totals = np.zeros((len(num_chunks), *counts.shape[1:]), np.int32)
    totals[num_chunks > 0] = counts[chunk_indices == 0]
    np.add.at(totals, text_ids[chunk_indices > 0], counts[chunk_indices > 0])
    return totals


def _find_duplicates(docs: DataFrame, settings: LineSettings) -> DataFrame:
    """Return duplicate lines (`doc`, `line_no`), with their cluster's first occurrence as `kept`."""
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(row_key().alias("doc"), sanitize_text())
    schema = (
        f"doc {ROW_KEY_TYPE}, line_no int, size int, content bigint, buckets binary"
    )
    fingerprints_df = texts_df.mapInArrow(_fingerprint_lines, schema).withColumns(
        {"node": monotonically_increasing_id(), "words": xxhash64("buckets")}
    )
    # Use columnar storage, since `buckets` dominates the row size and only one step reads it.
    with scratch_table(fingerprints_df) as lines_df:
        members_df = _cluster_lines(lines_df, texts_df, settings).select(
            "*", compute_salt("node")
        )
    line_key = struct("doc", "line_no")
    first_lines_df = members_df.groupBy("root").agg(
        salt_bitmask(), F.min(line_key).alias("kept")
    )
    return join_lookup(
        members_df, explode_salts(first_lines_df), "root", "salt"
    ).filter(line_key != col("kept"))


def _cluster_lines(
    lines: DataFrame, texts: DataFrame, settings: LineSettings
) -> DataFrame:
    """Checkpoint and return the lines in non-singleton clusters: `node`, `doc`, `line_no` and `root`."""
    exact_duplicates_df = checkpoint_and_cleanup(_find_exact_duplicates(lines))
    distinct_df = lines.join(
        prepare_stored_lookup(
            exact_duplicates_df.filter("node != original").select("node")
        ),
        "node",
        "anti",
    )
    roots_df = cluster_bucket_members(
        find_bucket_collisions(
            distinct_df["node", "size", "buckets"],
            (NUM_BLOCKS + NUM_SAMPLES) * lines.count(),
        ),
        partial(_fetch_lines, lines=lines, texts=texts),
        partial(links_by_pairs, compare=partial(_build_comparator, settings=settings)),
        settings.block_items,
    )
    return checkpoint_and_cleanup(
        join_unsorted(
            lines["node", "doc", "line_no"],
            _cluster_members(exact_duplicates_df, roots_df),
            "node",
        )
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Find lines that are identical after normalisation, with their smallest node as `original`."""
    keyed_df = lines.select("node", compute_salt("node"), "content", "words")
    groups_df = keyed_df.groupBy("content", "words").agg(
        F.min("node").alias("original"), count("*").alias("lines"), salt_bitmask()
    )
    # Duplicates are common, so this side grows with the corpus and is shuffled rather than broadcast.
    duplicate_groups_df = explode_salts(groups_df.filter("lines > 1").drop("lines"))
    return join_unsorted(keyed_df, duplicate_groups_df, "content", "words", "salt")[
        "node", "salt", "original"
    ]


def _cluster_members(exact_duplicates: DataFrame, roots: DataFrame) -> DataFrame:
    """Map every line (`node`) in a non-singleton cluster to the cluster's `root`."""
    groups_df = exact_duplicates.groupBy("original").agg(salt_bitmask())
    groups_df = groups_df.join(roots.toDF("original", "root"), "original", "left")
    exact_members_df = exact_duplicates.join(
        materialize_lookup(explode_salts(groups_df)), ["original", "salt"]
    ).select("node", coalesce("root", "original").alias("root"))
    fuzzy_members_df = roots.select(
        explode(array("node", "root")).alias("node"), "root"
    )
    return exact_members_df.union(fuzzy_members_df).distinct()


def _fetch_lines(nodes: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the normalised lines for `nodes` from every matching row, splitting each row only once."""
    requested_df = checkpoint_and_cleanup(
        lines.join(materialize_lookup(nodes), "node")
        .groupBy("doc")
        .agg(collect_list(struct("node", "line_no")).alias("wanted"))
    )
    schema = "node bigint, line string"
    return texts.join(prepare_stored_lookup(requested_df), "doc").mapInArrow(
        _normalise_lines, schema
    )


def _fingerprint_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = doc_lines.flatten()
        row_indices = doc_lines.value_parent_indices().to_numpy()
        line_numbers = ranges(0, doc_lines.value_lengths().to_numpy()).astype(np.int32)
        for start, stop in iter_slice_bounds(lines, 4 << 20):
            words = split_normalised_words(lines[start:stop])
            word_counts = np.diff(words.offsets)
            positional_hashes = mix64(
                words.hashes ^ ranges(0, word_counts).view(np.uint64) * GOLDEN_GAMMA
            )
            columns = {
                "doc": batch["doc"].take(row_indices[start:stop]),
                "line_no": line_numbers[start:stop],
                "size": sum_runs(words.lengths + 1, words.offsets, np.int32),
                "content": sum_runs(positional_hashes, words.offsets).view(np.int64),
                "buckets": _lsh_buckets(words),
            }
            yield pa.record_batch(columns).filter(word_counts > 0)


def _normalise_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        requested = batch["wanted"].flatten()
        doc_offsets = doc_lines.offsets.to_numpy()[:-1].repeat(
            batch["wanted"].value_lengths()
        )
        lines = doc_lines.flatten().take(
            doc_offsets + requested.field("line_no").to_numpy()
        )
        for start, stop in iter_slice_bounds(lines):
            normalised = _join_words(split_normalised_words(lines[start:stop]))
            yield pa.record_batch(
                {"node": requested.field("node")[start:stop], "line": normalised}
            )


def _join_words(words: Words) -> pa.StringArray:
    """Join each text's words with single spaces."""
    text_bytes = np.frombuffer(words.folded, np.uint8)
    keep_mask = text_bytes != ord(" ")
    keep_mask[words.starts + words.lengths] = True
    joined = to_binary_array(
        text_bytes[keep_mask], lengths_to_offsets(words.lengths + 1)[words.offsets]
    )
    return pc.ascii_rtrim(joined.cast(pa.string()), " ")


def _lsh_buckets(words: Words) -> pa.BinaryArray:
    """Pack each line's LSH keys: SimHash blocks, non-zero gapped and template blocks, and distinct samples."""
    blocks = np.column_stack(
        [sim_hashes(words), gapped_hashes(words), template_hashes(words)]
    )
    block_ids = np.arange(1, blocks.shape[1] + 1)
    samples = np.sort(sampled_hashes(words))
    buckets = np.hstack([blocks + (block_ids << _BLOCK_BITS), samples])
    is_used = np.hstack(
        [(block_ids <= NUM_BLOCKS) | (blocks != 0), np.diff(samples, prepend=0) != 0]
    )
    return pack_buckets(buckets[is_used], lengths_to_offsets(is_used.sum(axis=1)))


def _build_comparator(
    batch: pa.RecordBatch, settings: LineSettings
) -> tuple[Prefilter, Test]:
    lines = batch["line"].to_pylist()

    def prefilter(row_indices: np.ndarray) -> np.ndarray:
        fingerprints = (
            sim_hashes(split_normalised_words(batch["line"].take(row_indices)))
            .view(np.uint64)
            .T
        )
        differing_bits = np.bitwise_count(
            fingerprints[:, None] ^ fingerprints[:, :, None]
        )
        is_candidate = differing_bits.sum(axis=0, dtype=np.int16) <= CHANCE_BITS
        if is_candidate.all():
            return is_candidate
        return may_be_similar([lines[row] for row in row_indices], settings.similarity)

    return prefilter, partial(
        EncodedLines(lines).are_similar, similarity=settings.similarity
    )
