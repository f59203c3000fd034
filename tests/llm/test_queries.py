"""Tests for the built-in corpus queries, run against the sample data."""

import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, records, run_sql
from tests.llm.samples import reference_tokenize
from tests.llm.test_packing import build_reference_encoder
from tickloom.llm import queries


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def read_column_by_id(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


def normal_form(text):
    return f" {' '.join(reference_tokenize(text))} "


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.license_findings, queries.LICENSE_FINDINGS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_copies", "license_findings", "archived_pages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, data_dir, texts
):
    benchmark_items = list(
        map(normal_form, read_column_by_id(data_dir, "benchmark", "text").values())
    )
    normalised = {doc_id: normal_form(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: any(item in text for item in benchmark_items)
        for doc_id, text in normalised.items()
    }
    rows = records(queries.benchmark_contamination(spark, data_dir))
    assert {row.doc_id: row.contaminated for row in rows} == expected and any(
        expected.values()
    )


def test_packing_preserves_tokens_and_wastes_under_one_percent(spark, data_dir, texts):
    encode = build_reference_encoder()
    chunks = records(queries.packed_pieces(spark, data_dir))
    token_ids = {
        doc_id: np.array([*encode(text), 2], "<u4") for doc_id, text in texts.items()
    }
    for row in chunks:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in chunks) == n_tokens
    assert len({row.sequence_id for row in chunks}) < 1.01 * n_tokens / 1024


def test_exact_duplicates_share_class_id(spark, data_dir, texts):
    rows = records(queries.near_duplicate_classes(spark, data_dir))
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert len({(texts[row.doc_id], row.class_id) for row in rows}) == len(
        set(texts.values())
    )
    assert 0.8 * len(texts) < sum(row.kept for row in rows) < len(set(texts.values()))


def test_quality_model_predicts_held_out_labels(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality")
    rows = records(queries.quality_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95


def test_trigram_model_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    held_out = records(
        queries.language_model_scores(spark, data_dir).filter("held_out")
    )
    assert (
        0 > sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    )


def test_deduplicated_lines_are_unique(spark, data_dir, texts):
    rows = records(queries.deduplicated_lines(spark, data_dir))
    input_lines, output_lines = (
        [
            normal_form(line)
            for text in corpus
            for line in text.split("\n")
            if reference_tokenize(line)
        ]
        for corpus in (texts.values(), [row.text for row in rows])
    )
    assert (
        0.9 * len(set(input_lines))
        < len(output_lines)
        == len(set(output_lines))
        < len(set(input_lines))
    )
    assert sum(row.lines_removed for row in rows) == len(input_lines) - len(
        output_lines
    )


def test_main_text_matches_article_content(spark, data_dir):
    def extract_article_text(page):
        parts = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_id(data_dir, "pages", "html").items()
    }
    rows = records(queries.main_texts(spark, data_dir))
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
