"""Language-agnostic surface features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    get_bytes_and_offsets,
    distinct_per_run,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    sum_runs,
)
from tickloom.llm.batches import iter_slice_bounds
from tickloom.llm.words import split_on_whitespace, window_hashes

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\r",
    "line_ends": "\n",
    "full_stops": ".",
    "exclamations": "!?",
    "commas": ",;:",
    "quotes_and_dashes": "\"'()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "controls": "".join(map(chr, range(9))),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
# Inclusive upper bounds of the word length buckets, in bytes. A final bucket holds longer words.
_WORD_LENGTHS = (1, 3, 6, 10, 20)

FEATURES = (
    *_CHARACTER_CLASSES,
    *(f"words_up_to_{length}" for length in _WORD_LENGTHS),
    "longer_words",
    "repeated_words",
    "commonest_word",
    "stutters",
    "repeated_pairs",
    "repeated_runs_of_five",
    "brevity",
    "size",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` from each full text, with values roughly in [0, 1]."""
    feature_batches = [
        _compute_features(texts[start:stop]) for start, stop in iter_slice_bounds(texts)
    ]
    return np.concatenate([np.zeros((0, len(FEATURES))), *feature_batches])


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.offsets)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    length_to_bucket = np.searchsorted(_WORD_LENGTHS, np.arange(_WORD_LENGTHS[-1] + 2))
    length_buckets = length_to_bucket.take(words.lengths, mode="clip")
    repeats_previous = np.append(np.roll(words.hashes, 1) == words.hashes, False)
    repeats_previous[words.offsets] = False
    _, frequencies, distinct_offsets = distinct_per_run(words.hashes, words.offsets)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, offsets_to_run_ids(distinct_offsets), frequencies - 1)
    fractions = [
        _class_fractions(byte_classes, offsets, len(_CHARACTER_CLASSES) + 1)[:, 1:],
        _class_fractions(length_buckets, words.offsets, len(_WORD_LENGTHS) + 1),
        (word_counts - np.diff(distinct_offsets)) / np.maximum(word_counts, 1),
        max_repeats / np.maximum(word_counts, 1),
        sum_runs(repeats_previous[:-1], words.offsets, np.int64)
        / np.maximum(word_counts, 1),
        _duplicate_ngram_fraction(words.hashes, words.offsets, 2),
        _duplicate_ngram_fraction(words.hashes, words.offsets, 5),
        1 / (word_counts + 1),
    ]
    # The square root transform spreads out small fractions, which carry most of the signal.
    return np.column_stack([*map(np.sqrt, fractions), np.log1p(word_counts) / 10])


def _class_fractions(
    class_ids: np.ndarray, offsets: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the fraction of elements in each class for each run delimited by `offsets`."""
    sizes = np.diff(offsets)
    flat_indices = np.repeat(num_classes * np.arange(len(sizes)), sizes) + class_ids
    counts = np.bincount(flat_indices, minlength=num_classes * len(sizes)).reshape(
        -1, num_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _duplicate_ngram_fraction(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, per text, the fraction of word n-grams that already occurred earlier in that text."""
    num_ngrams = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    ngram_hashes = window_hashes(hashes, range(ngram_size))[
        ranges(offsets[:-1], num_ngrams)
    ]
    _, frequencies, distinct_offsets = distinct_per_run(
        ngram_hashes, lengths_to_offsets(num_ngrams)
    )
    return sum_runs(frequencies - 1, distinct_offsets) / np.maximum(num_ngrams, 1)
