"""Tests for exact deduplication of byte-identical texts."""

import pytest
from pyspark.sql.functions import length

from tests.compare import assert_rows
from tests.llm.samples import create_documents_df, add_conflicting_columns
from tickloom.llm import frames
from tickloom.llm.exact_dedup import hash_128, mark_exact_duplicates

LONG_TEXT = "x" * 3_000_000
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.mark.parametrize(
    "content_hash", [hash_128, length], ids=["hashed", "colliding"]
)
def test_only_byte_identical_texts_are_duplicates(spark, content_hash):
    texts = [
        "ab",
        "AB",
        "ab",
        "ba",
        "",
        None,
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT + "a",
        "é",
        "é",
    ]
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, enumerate(texts)), content_hash=content_hash
    )
    dedup_keys = [text or "" for text in texts]
    expected = [
        (i, dedup_keys.index(key), dedup_keys.count(key), dedup_keys.index(key) == i)
        for i, key in enumerate(dedup_keys)
    ]
    assert_rows(marked_df.select(RESULT_COLUMNS), expected)


@pytest.mark.parametrize("keep, winner", [("smallest", -4), ("largest", 9)])
def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark, keep, winner):
    rows = [(None, "a"), *[(-4, "a"), (9, "a")] * 2, (None, "b"), (None, "b")]
    marked_df = mark_exact_duplicates(
        add_conflicting_columns(create_documents_df(spark, rows)), keep
    )
    assert marked_df.count() == len(rows) and "KEPT" not in marked_df.columns
    assert_rows(
        marked_df.filter("kept").select(*RESULT_COLUMNS, "hash", "row"),
        [
            (winner, winner, 5, True, "mine", "mine"),
            (None, None, 2, True, "mine", "mine"),
        ],
    )


def test_handles_hot_key_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "LOOKUP_BYTES", -1)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    counts_df = mark_exact_duplicates(docs).groupBy("group_size", "kept").count()
    assert_rows(counts_df, [(1, True, 2000), (1000, True, 1), (1000, False, 999)])


def test_empty_input_produces_empty_output(spark):
    assert (
        mark_exact_duplicates(create_documents_df(spark, []))
        .select(RESULT_COLUMNS)
        .isEmpty()
    )
