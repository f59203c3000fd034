"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    ranges,
    sum_runs,
)

_SPACE = ord(" ")
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


_WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode())
_PUNCTUATION_TABLE = _build_translation_table(_ASCII_SEPARATORS)


class Words(NamedTuple):
    """A batch of tokenised texts; text `i` spans word indices `offsets[i]:offsets[i + 1]`."""

    folded: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def passage(self, first: int, last: int) -> str:
        """Return the normalised words from `first` to `last` inclusive, joined by single spaces."""
        span = self.folded[self.starts[first] : self.starts[last] + self.lengths[last]]
        return b" ".join(span.split()).decode()


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, lowercasing A-Z and preserving punctuation."""
    data, offsets = _space_terminated_bytes(texts)
    return _split_words(data.tobytes().translate(_WHITESPACE_TABLE), offsets)


def split_normalised_words(texts: pa.Array) -> Words:
    """Split into lowercase words without punctuation, so tokens are robust to reformatting.

    ASCII, Latin-1, typographic and ideographic spaces and punctuation separate words.
    """
    data, offsets = _space_terminated_bytes(pc.utf8_lower(texts))
    normalised = np.frombuffer(bytearray(data).translate(_PUNCTUATION_TABLE), np.uint8)
    lead_offsets = np.flatnonzero(normalised >= 0xC2)
    prefixes = (
        normalised[lead_offsets].astype(np.uint16) << 8 | normalised[lead_offsets + 1]
    )
    # Match the UTF-8 prefixes of U+0080 to U+00BF, then U+2000 to U+207F and U+3000 to U+303F.
    two_byte_starts = lead_offsets[prefixes >> 8 == 0xC2]
    three_byte_starts = lead_offsets[
        (prefixes == 0xE280) | (prefixes == 0xE281) | (prefixes == 0xE380)
    ]
    normalised[two_byte_starts[:, None] + np.arange(2)] = _SPACE
    normalised[three_byte_starts[:, None] + np.arange(3)] = _SPACE
    return _split_words(normalised.tobytes(), offsets)


def window_hashes(hashes: np.ndarray, word_offsets: Sequence[int]) -> np.ndarray:
    """Hash each sliding window, using the words at the ascending `word_offsets` from its start."""
    window_count = max(len(hashes) - word_offsets[-1], 0)
    combined = np.zeros(window_count, np.uint64)
    for offset in word_offsets:
        combined += hashes[offset : offset + window_count]
        combined *= GOLDEN_GAMMA
    return combined


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of `data`, reading it in eight-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

    hashes = (
        mix64(read_chunks(starts, lengths)) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * ranges(1, extra_chunk_counts)
    chunk_hashes = mix64(
        read_chunks(starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets)
        ^ mix64(chunk_offsets)
    )
    hashes[long_spans] += sum_runs(chunk_hashes, lengths_to_offsets(extra_chunk_counts))
    return hashes


def _space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets, appending a space to each text so no word spans two texts."""
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )


def _split_words(normalised: bytes, text_offsets: np.ndarray) -> Words:
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalised, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = hash_spans(normalised, starts, lengths)
    return Words(
        normalised, starts, lengths, hashes, np.searchsorted(starts, text_offsets)
    )
