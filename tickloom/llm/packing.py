"""Packing tokenised documents into fixed-capacity sequences using sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing". The heuristic keeps a range of gap sizes available so that later pieces can fit exactly.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tickloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
)
from tickloom.llm.batches import groups, slice_batches
from tickloom.llm.frames import limit_arrow_batch_size, sanitize_text
from tickloom.llm.tokens import Encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
POOL_BYTES = 48 << 20
_ROW_BYTES = 64
_SEQUENCE_BITS = 36


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its position in a sequence.

    Each document's tokens are followed by `end_id`, so a null or empty text yields only that id.
    Only documents longer than `capacity` are split: the first piece holds the remainder and the rest
    are full. Every row is packed, including duplicates and rows with a null id.

    The output columns are `doc_id`, `piece` (zero-based), `start` within the document, `length`,
    `ids` as little-endian unsigned 32-bit integers, `sequence_id`, and `offset` within the sequence.

    Documents are hash-partitioned into pools of about `pool_bytes` of text, each packed by one task;
    the result does not depend on the input partitioning. `tokenizer_file` defaults to the
    byte-level vocabulary in the directory given by the `TOKENIZER_DIR` environment variable.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text("utf-8")
    )
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    total_bytes = texts_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_pools = total_bytes // pool_bytes + 1
    pack_partition = partial(
        _pack_pools,
        definition=tokenizer_broadcast,
        end_id=end_id,
        capacity=capacity,
        limit=2 * pool_bytes,
    )
    return (
        texts_df.withColumn("order", xxhash64("doc_id", "text"))
        .withColumn("pool", pmod("order", lit(num_pools)).cast("int"))
        .repartitionById(num_pools, "pool")
        .sortWithinPartitions("pool", "order")
        .mapInArrow(
            pack_partition,
            """doc_id bigint, piece int, start bigint, length bigint, ids binary,
               sequence_id bigint, offset bigint""",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows: `sequence_id`, `doc_ids`, `offsets` and `ids`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            expr(
                "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"
            ).alias("ids"),
        )
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a zero-based bin id and an offset within that bin.

    Pieces are placed longest first, each in the open bin that minimises the sum, over all gap
    sizes, of the squared number of bins with that gap. Ties are broken by best fit. Since all
    pieces are known up front, a new bin is opened only when a piece fits in no existing bin.
    """
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from adding or removing a bin with each gap. Full bins do not count.
    add_cost = np.ones(capacity)
    remove_cost = np.full(capacity, np.inf)
    add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else np.inf
        )

    num_bins = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        costs = remove_cost[length:] + add_cost[: capacity - length]
        if length < capacity and costs[new_gap := int(costs.argmin())] < np.inf:
            bin_id = bins_by_gap[new_gap + length].pop()
            update_costs(new_gap + length)
        else:
            bin_id = num_bins
            num_bins = num_bins + 1
            new_gap = capacity - length
        if new_gap:
            bins_by_gap[new_gap].append(bin_id)
            update_costs(new_gap)
        bin_ids[piece], offsets[piece] = bin_id, capacity - new_gap - length
    return bin_ids, offsets


def _pack_pools(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    capacity: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for pool_id, pool_batches in groups(batches, "pool"):
        encoder = encoder or Encoder(definition.value)
        pieces = (
            _split_into_pieces(batch, encoder, end_id, capacity)
            for batch in slice_batches(pool_batches)
        )
        next_sequence_id = pool_id << _SEQUENCE_BITS
        for table in _buffer_pieces(pieces, capacity, limit):
            bin_ids, offsets = place_by_sum_of_squares(
                table["length"].to_numpy(), capacity
            )
            table = table.append_column("sequence_id", [next_sequence_id + bin_ids])
            yield from table.append_column("offset", [offsets]).to_batches()
            next_sequence_id += bin_ids.max(initial=-1) + 1
            pa.default_memory_pool().release_unused()


def _buffer_pieces(
    pieces: Iterable[pa.RecordBatch], capacity: int, limit: int
) -> Iterator[pa.Table]:
    """Yield full pieces immediately; buffer the rest and flush past `limit` bytes or at end of input."""
    buffer, buffered_bytes = [], 0
    for batch in pieces:
        is_full = batch["length"].to_numpy() == capacity
        yield pa.table(batch.filter(is_full))
        buffer.append(batch.filter(~is_full))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes > limit:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_into_pieces(
    docs: pa.RecordBatch, encoder: Encoder, end_id: int, capacity: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(docs["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    num_splits, remainder = np.divmod(np.diff(offsets), capacity)
    row_indices = offsets_to_run_ids(lengths_to_offsets(num_splits + 1))
    piece_indices = ranges(0, num_splits + 1)
    lengths = np.where(piece_indices, capacity, remainder[row_indices] + 1)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": remainder[row_indices] + 1 + piece_indices * capacity - lengths,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )
