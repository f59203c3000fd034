"""Tests for document tokenisation, chunking and sequence packing."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, records
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tickloom.llm import packing
from tickloom.llm.tokens import Encoder

_FRAGMENTS = st.sampled_from(
    [*"aZé好1.,'\n\t\r \0\x1c\x85\xa0 😀", "  ", "'s", "'re", "word", "<|endoftext|>"]
)


def read_tokenizer_definition(filename=packing.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


def build_reference_encoder(filename=packing.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), build_reference_encoder(
        request.param
    )


@settings(max_examples=400)
@given(st.lists(st.lists(_FRAGMENTS).map("".join) | st.text(), max_size=5))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == list(map(reference_encode, texts))


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    bins, offsets = packing.place_by_sum_of_squares(np.array(lengths, np.int64), 20)
    free_space = []

    def placement_cost(bin_idx, length):
        gap_counts = Counter(
            gap - length * (i == bin_idx) for i, gap in enumerate(free_space)
        )
        return (
            sum(count**2 for gap, count in gap_counts.items() if gap),
            free_space[bin_idx],
        )

    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[chunk_idx]
        if costs := [
            placement_cost(bin_idx, length)
            for bin_idx, gap in enumerate(free_space)
            if gap >= length
        ]:
            assert placement_cost(bins[chunk_idx], length) == min(costs)
        else:
            assert bins[chunk_idx] == len(free_space)
            free_space.append(20)
        assert offsets[chunk_idx] == 20 - free_space[bins[chunk_idx]]
        free_space[bins[chunk_idx]] -= length


def test_packing_wastes_under_one_percent():
    lengths = np.random.default_rng(0).lognormal(6, 1, 5000).astype(np.int64) % 1024 + 1
    bins, _ = packing.place_by_sum_of_squares(lengths, 1024)
    assert bins.max() + 1 < 1.01 * lengths.sum() / 1024


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(4)
    encode = build_reference_encoder()
    rows = [(i, generate_text(rng.randrange(60), i)) for i in range(200)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, generate_text(100_000, "long")),
    ]
    rows += [(-size, " a" * size) for size in (62, 63, 64, 127)] + [
        (-4, "again " * 30)
    ] * 400
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    packed_df = packing.pack_documents(
        docs, end_id=2, capacity=64, pool_bytes=20_000
    ).cache()
    sequences = {
        row.sequence_id: row.ids
        for row in records(packing.assemble_sequences(packed_df))
    }
    assert max(map(len, sequences.values())) == 4 * 64
    actual = Counter()
    expected = Counter()
    next_offsets = defaultdict(int)
    for row in sorted(records(packed_df), key=lambda row: row.offset):
        assert row.offset == next_offsets[row.sequence_id]
        next_offsets[row.sequence_id] += row.length
        token_ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        actual[row.doc_id, row.piece, row.start, *token_ids.tolist()] += 1
    packed_df.unpersist()
    for doc_id, text in rows:
        token_ids = [*encode(text), 2]
        for chunk_idx, stop in enumerate(reversed(range(len(token_ids), 0, -64))):
            expected[
                doc_id,
                chunk_idx,
                max(stop - 64, 0),
                *token_ids[max(stop - 64, 0) : stop],
            ] += 1
    assert actual == expected


def test_packing_is_independent_of_partitioning(spark):
    docs = create_documents_df(spark, [(i, generate_text(i, i)) for i in range(150)])
    results = (
        packing.pack_documents(docs.repartition(n_partitions), 2, 256)
        for n_partitions in (1, 5)
    )
    assert_same_rows(*results)


def test_empty_input_returns_empty_result(spark):
    assert packing.pack_documents(create_documents_df(spark, []), end_id=2).isEmpty()
