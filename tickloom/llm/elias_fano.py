"""Elias-Fano encoding of non-decreasing integers, with vectorized search on the encoded data.

Each value's low bits are stored verbatim and its high bits in unary, which takes about
2 + log2(max_value / count) bits per value. See Vigna, "Quasi-succinct indices".
"""

from typing import Self

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets

# Entry 8 * byte + n is the position of the byte's nth set bit (zero-based).
_SELECT_IN_BYTE_TABLE = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
).ravel()
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)


class EliasFano:
    """A view of encoded values. `words` holds the count, low-bit width, low bits and high bits."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._count = int(words[0])
        self._width = int(words[1])
        num_low_words = self._count * self._width // 64 + 2
        self._low = words[2 : 2 + num_low_words]
        self._high = words[2 + num_low_words :]
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._high).astype(np.int64)
        )
        self._zeros_before = 64 * np.arange(len(self._high) + 1) - self._ones_before

    def __len__(self) -> int:
        return self._count

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode non-negative, non-decreasing 64-bit `values`."""
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low = np.zeros(count * width // 64 + 2, np.uint64)
        high = np.zeros((count + (max_value >> width)) // 64 + 2, np.uint64)
        indexes = np.arange(count)
        word, shift = _word_and_shift(indexes * width)
        low_bits = (values & (1 << width) - 1).view(np.uint64)
        np.add.at(low, word, low_bits << shift)
        np.add.at(low, word + 1, low_bits >> 64 - shift)
        word, shift = _word_and_shift((values >> width) + indexes)
        np.add.at(high, word, np.uint64(1) << shift)
        return cls(np.concatenate([np.array([count, width], np.uint64), low, high]))

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        high = _select(self._high, self._ones_before, indexes, of_zeros=False) - indexes
        return high << self._width | self._low_bits(indexes)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry >= each value, and whether it is an exact match."""
        high = np.minimum(values >> self._width, self._zeros_before[-1] - 1)
        low = values & (1 << self._width) - 1
        # Sorted queries with equal high bits are adjacent, so each run needs only one lookup.
        run_starts = np.flatnonzero(np.diff(high, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(high))
        high = high[run_starts]
        first = np.where(high, self._count_up_to(np.maximum(high - 1, 0)), 0).repeat(
            run_lengths
        )
        end = self._count_up_to(high).repeat(run_lengths)
        active = np.flatnonzero(first < end)
        start = first[active]
        size = (end - first)[active]
        targets = low[active]
        while len(active):
            half = size >> 1
            is_less = self._low_bits(start + half) < targets
            start += (half + 1) * is_less
            size = size - is_less >> 1
            first[active] = start
            remaining = np.flatnonzero(size)
            active = active[remaining]
            start = start[remaining]
            size = size[remaining]
            targets = targets[remaining]
        return first, (first < end) & (self._low_bits(first) == low)

    def _count_up_to(self, high: np.ndarray) -> np.ndarray:
        """Count the values whose high bits are at most `high`."""
        return _select(self._high, self._zeros_before, high, of_zeros=True) - high

    def _low_bits(self, indexes: np.ndarray) -> np.ndarray:
        word, shift = _word_and_shift(indexes * self._width)
        bits = self._low[word] >> shift | self._low[1:][word] << 64 - shift
        return bits.view(np.int64) & (1 << self._width) - 1


def _word_and_shift(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).view(np.uint64)


def _select(
    words: np.ndarray, prefix_counts: np.ndarray, ranks: np.ndarray, of_zeros: bool
) -> np.ndarray:
    """Return the positions of the ones (or zeros) at `ranks`, using per-word `prefix_counts`."""
    word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
    word = ~words[word_index] if of_zeros else words[word_index]
    rank = (ranks - prefix_counts[word_index]).view(np.uint64)
    byte_prefix_sums = (
        np.bitwise_count(word.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    shift = 8 * np.bitwise_count(
        (rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - byte_prefix_sums & _BYTE_MSB_MASK
    )
    rank -= byte_prefix_sums << 8 >> shift & 0xFF
    return (
        64 * word_index
        + shift
        + _SELECT_IN_BYTE_TABLE[((word >> shift & 0xFF) * 8 + rank).view(np.int64)]
    )
