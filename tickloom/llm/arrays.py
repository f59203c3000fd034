"""NumPy helpers for ragged arrays stored as consecutive runs, such as the words of many texts.

`offsets` has one entry more than there are runs: run `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each run, returning zero for empty runs."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    if len(values):
        sums[is_nonempty] = np.add.reduceat(
            values, offsets[:-1][is_nonempty], dtype=sums.dtype
        )
    return sums


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative `keys` and the inverse indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        # Sorting keys with their index packed into the low bits is three times as fast as argsort.
        packed = np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        order = packed & (1 << index_bits) - 1
        keys = packed >> index_bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return keys[is_first], inverse


def distinct_per_run(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's sorted distinct hashes (truncated to 48 bits), counts and new offsets."""
    if len(offsets) > 1 << 16:
        raise ValueError("at most 65,535 runs fit beside a 48-bit hash")
    packed = np.sort(offsets_to_run_ids(offsets).view(np.uint64) << 48 | hashes >> 16)
    hash_offsets = find_run_offsets(packed)
    packed = packed[hash_offsets[:-1]]
    new_offsets = np.searchsorted(
        packed, np.arange(len(offsets), dtype=np.uint64) << 48
    )
    return packed & (1 << 48) - 1, np.diff(hash_offsets), new_offsets


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each run."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers, one byte plane at a time."""
    widths = [-(-int(column.max(initial=0)).bit_length() // 8) for column in columns]
    planes = [
        pa.compress((column >> 8 * byte).astype(np.uint8), "zstd", asbytes=True)
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    return b"".join(
        [len(columns[0]).to_bytes(4), bytes([len(widths), *widths]), *planes]
    )


def decompress_columns(compressed: bytes) -> np.ndarray:
    """Decompress `compress_columns` output into a 2D array with one row per original column."""
    length = int.from_bytes(compressed[:4])
    widths = compressed[5 : 5 + compressed[4]]
    columns = np.zeros((len(widths), length), "<i8")
    if any(widths):
        data = pa.decompress(
            compressed[5 + len(widths) :], length * sum(widths), "zstd"
        )
        planes = iter(np.frombuffer(data, np.uint8).reshape(-1, length))
        for column, width in zip(columns, widths):
            for byte in range(width):
                column.view(np.uint8)[byte::8] = next(planes)
    return columns
