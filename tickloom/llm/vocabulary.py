"""Encode a corpus as chunks of word ids, with no limit on vocabulary size.

Each chunk of text is dictionary-encoded within its task. Only its distinct words are aggregated and
joined with the vocabulary, so even the most frequent word takes one row per chunk. Ids are
frequency ranks, so frequent words get small ids and a word's count can be derived from its id.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from tickloom.llm.arrays import (
    to_list_array,
    compress_columns,
    decompress_columns,
    lengths_to_offsets,
)
from tickloom.llm.batches import slice_batches
from tickloom.llm.frames import checkpoint_and_cleanup
from tickloom.llm.words import split_on_whitespace
from tickloom.operators.ordering import with_running_totals

CHUNK_TOKENS = 2 << 20
# Reserved ids for the start-of-text token and out-of-vocabulary words. Frequency ranks follow.
START, UNKNOWN, _FIRST_RANK = 0, 1, 2
_END_HASH = 0

_DOC_COLUMNS = "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>"


class WordCounts(NamedTuple):
    """Run-length encoded training counts for all word ids.

    N tokens yield at most sqrt(2 N) distinct counts, so this is small enough to broadcast.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating all unknown words as one extra word."""
        return (self.of(ids) + 1) / (self.tokens + self.words + 1)


def split_into_chunks(texts: DataFrame, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Group (`doc_id`, `text`, `trains`) rows into chunks encoded with chunk-local word ids.

    An end token is appended to each text. Materialize the result to keep the `chunk` ids stable.
    """
    return texts.mapInArrow(
        partial(_iter_chunks, limit=chunk_tokens),
        f"{_DOC_COLUMNS}, tokens binary, words array<bigint>, counts array<int>",
    ).withColumn("chunk", monotonically_increasing_id())


def build_vocabulary(chunks: DataFrame) -> DataFrame:
    """Return the 64-bit hash (`word`), `count` and `id` of each distinct training token."""
    counts = (
        chunks.select(inline(arrays_zip("words", "counts")).alias("word", "count"))
        .filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("rarity", -col("count"))
    )
    ranks = with_running_totals(counts, {"rank": lit(1)}, order=["rarity", "word"])
    return ranks.select("word", "count", (col("rank") + _FIRST_RANK - 1).alias("id"))


def word_counts(vocabulary: DataFrame) -> WordCounts:
    """Collect run-length encoded word counts from the output of `build_vocabulary`."""
    runs = vocabulary.groupBy("count").agg(count("*").alias("words")).toArrow()
    counts, run_lengths = (
        column.to_numpy() for column in runs.sort_by([("count", "descending")]).columns
    )
    first_ids = lengths_to_offsets(np.append(_FIRST_RANK, run_lengths))[:-1]
    return WordCounts(
        first_ids,
        np.append(0, counts),
        int(counts @ run_lengths),
        int(run_lengths.sum()),
    )


def with_word_ids(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the chunk-local ids in `tokens` with global vocabulary ids."""
    words = chunks.select("chunk", posexplode("words").alias("slot", "word"))
    id_mapping = words.join(vocabulary.hint("shuffle_hash"), "word").select(
        "chunk", "slot", "id"
    )
    return checkpoint_and_cleanup(
        chunks.drop("words", "counts")
        .groupBy("chunk")
        .cogroup(id_mapping.withColumnRenamed("chunk", "owner").groupBy("owner"))
        .applyInArrow(_remap_token_ids, f"{_DOC_COLUMNS}, tokens binary, chunk bigint")
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    docs, hashes = [], []
    for batch in slice_batches(batches):
        words = split_on_whitespace(batch["text"])
        hashes.append(
            np.insert(words.hashes, words.offsets[1:], _END_HASH).view(np.int64)
        )
        docs.append(
            batch.drop_columns("text").append_column(
                "length", np.diff(words.offsets) + 1
            )
        )
        if sum(map(len, hashes)) >= limit:
            yield _build_chunk(pa.concat_batches(docs), np.concatenate(hashes))
            docs, hashes = [], []
    if docs:
        yield _build_chunk(pa.concat_batches(docs), np.concatenate(hashes))


def _build_chunk(docs: pa.RecordBatch, hashes: np.ndarray) -> pa.RecordBatch:
    encoded = pa.array(hashes).dictionary_encode()
    local_ids = encoded.indices.to_numpy()
    train_mask = docs["trains"].to_numpy(zero_copy_only=False).repeat(docs["length"])
    counts = np.bincount(
        local_ids[train_mask], minlength=len(encoded.dictionary)
    ).astype(np.int32)

    def to_single_row(values: np.ndarray | pa.Array) -> pa.ListArray:
        return to_list_array(values, np.array([0, len(values)]))

    return pa.record_batch(
        {
            "doc_ids": to_single_row(docs["doc_id"]),
            "trains": to_single_row(docs["trains"]),
            "lengths": to_single_row(docs["length"]),
            "tokens": [compress_columns(local_ids)],
            "words": to_single_row(encoded.dictionary),
            "counts": to_single_row(counts),
        }
    )


def _remap_token_ids(chunk: pa.Table, id_mapping: pa.Table) -> pa.Table:
    (local_ids,) = decompress_columns(chunk["tokens"][0].as_py())
    global_ids = np.full(local_ids.max() + 1, UNKNOWN)
    global_ids[id_mapping["slot"].to_numpy()] = id_mapping["id"].to_numpy()
    return chunk.drop_columns("tokens").append_column(
        "tokens", [[compress_columns(global_ids[local_ids])]]
    )
