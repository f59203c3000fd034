"""Helpers for slicing, grouping and rebatching a Spark task's Arrow record batches."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import lengths_to_offsets, find_run_offsets

SLICE_BYTES = 1 << 20
_MIN_ROW_BYTES = 256


def iter_slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for consecutive slices of about `target_bytes`. Texts are never split."""
    offsets = lengths_to_offsets(
        np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES)
    )
    num_slices = round(offsets[-1] / target_bytes)
    return pairwise(find_run_offsets(offsets[:-1] * num_slices // offsets[-1]).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `target_bytes` of `text` each, to bound a task's working memory."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch["text"], target_bytes):
            yield batch[start:stop]


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows already sorted by an integer `key`, yielding each value and its batches."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(find_run_offsets(keys).tolist()):
                yield int(keys[start]), batch[start:stop]

    for value, runs in groupby(iter_runs(), itemgetter(0)):
        yield value, map(itemgetter(1), runs)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` to about `target_bytes`, keeping each key in a single batch."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            split_index = find_run_offsets(batch[key].to_numpy())[-2]
            if split_index or (buffer and buffer[-1][key][-1] != batch[key][0]):
                yield pa.concat_batches([*buffer, batch[:split_index]])
                batch = batch[split_index:]
                buffer, buffered_bytes = [], batch.nbytes
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
