"""End-to-end tests for the corpus pipeline. Low-quality texts are intentionally corrupted."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import records
from tests.llm.samples import generate_text, replace_words, add_conflicting_columns
from tickloom.llm.datasets import DOCUMENTS

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_TEXTS = {doc_id: generate_text(120, doc_id) for doc_id in range(40)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(120, doc_id).upper().replace(" ", "!! ")
    for doc_id in range(40, 50)
}
COPY, WITH_FOOTER, REFLOWED, LEAKING = range(50, 54)
TEXTS = {
    **CLEAN_TEXTS,
    **LOW_QUALITY_TEXTS,
    COPY: CLEAN_TEXTS[0],
    WITH_FOOTER: generate_text(80, "own") + "\n" + CLEAN_TEXTS[1].split("\n")[0],
    REFLOWED: replace_words(generate_text(120, 2, per_line=60), [30]),
    LEAKING: generate_text(90, "leak") + " " + replace_words(BENCHMARK_ITEM, [9, 18]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labelled_ids = [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS][::2]
    tables = {
        "documents": {
            "doc_id": list(TEXTS),
            "text": list(TEXTS.values()),
            "n_chars": list(map(len, TEXTS.values())),
        },
        "labels": {
            "doc_id": labelled_ids,
            "quality": pa.array(
                [int(doc_id in CLEAN_TEXTS) for doc_id in labelled_ids], pa.int32()
            ),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def run_pipeline_stages(spark, docs, data_dir, folder):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        yield docs


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, data_dir, tmp_path
):
    edge_case_rows = [
        (60, None),
        (61, ""),
        (None, generate_text(120, "no id")),
        *[(62, generate_text(120, "twice"))] * 2,
    ]
    docs = DOCUMENTS.read(spark, data_dir)
    docs = add_conflicting_columns(
        docs.unionByName(
            spark.createDataFrame(edge_case_rows, ["doc_id", "text"]), True
        )
    )
    *filtered_dfs, packed_df = run_pipeline_stages(spark, docs, data_dir, tmp_path)
    expected_ids = {*TEXTS, None, 62}
    for stage_df, dropped_ids in zip(
        filtered_dfs, [LOW_QUALITY_TEXTS, [COPY], [REFLOWED], [LEAKING]], strict=True
    ):
        expected_ids -= set(dropped_ids)
        assert stage_df.dtypes == docs.dtypes
        assert {row.doc_id for row in records(stage_df)} - {60, 61} == expected_ids
    final_rows = records(filtered_dfs[-1])
    assert (
        {row.score for row in final_rows}
        == {row.lines_removed for row in final_rows}
        == {"mine"}
    )
    assert all(
        row.text == CLEAN_TEXTS[row.doc_id]
        for row in final_rows
        if row.doc_id in CLEAN_TEXTS
    )
    (trimmed_row,) = (row for row in final_rows if row.doc_id == WITH_FOOTER)
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        generate_text(80, "own"),
        len(generate_text(80, "own")),
    )
    assert (
        packed_df.filter("piece = 0").count()
        == len(final_rows)
        == len({row.doc_id for row in final_rows})
    )


def test_run_packs_documents_that_pass_all_stages(spark, data_dir):
    chunks = records(corpus_pipeline.run(spark, data_dir))
    assert {row.doc_id for row in chunks} == {*CLEAN_TEXTS, WITH_FOOTER}


def test_every_stage_handles_empty_input(spark, data_dir, tmp_path):
    empty_df = DOCUMENTS.read(spark, data_dir).limit(0)
    assert all(
        stage_df.isEmpty()
        for stage_df in run_pipeline_stages(spark, empty_df, data_dir, tmp_path)
    )
