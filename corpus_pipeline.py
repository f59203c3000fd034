"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns. See each stage's operator for how it handles
null and empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tickloom.execution import shuffle_cleanup, make_scratch_path
from tickloom.llm import decontamination, line_dedup, near_dedup, packing, quality
from tickloom.llm.datasets import BENCHMARK, DOCUMENTS
from tickloom.llm.frames import packed, unpack_row
from tickloom.llm.queries import END_OF_DOCUMENT, QUALITY_PASS_MARK, training_labels


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and keep the documents it accepts; null is scored as empty."""
    model = quality.fit_quality_model(docs, training_labels(spark, sf_dir))
    scored_df = quality.score_quality(_pack_docs(docs), model, QUALITY_PASS_MARK)
    return unpack_row(scored_df.filter("accepted"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop any documents that become blank as a result."""
    deduped_df = line_dedup.drop_duplicate_lines(_pack_docs(docs))
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        has_removed_lines = col("lines_removed") > 0
        updated_columns["n_chars"] = when(has_removed_lines, text_length).otherwise(
            col("row.n_chars")
        )
    return unpack_row(
        deduped_df.filter(r"lines_removed = 0 OR text RLIKE '\\S'"), **updated_columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster; null is treated as empty."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item; null and empty texts are always kept."""
    marked_df = decontamination.mark_contaminated(
        _pack_docs(docs), BENCHMARK.read(spark, sf_dir)
    )
    return unpack_row(marked_df.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's segments with token ids and positions; null is packed as empty."""
    return packing.pack_documents(docs, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to Parquet."""
    output_dir = make_scratch_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        with shuffle_cleanup(spark):
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _pack_docs(docs: DataFrame) -> DataFrame:
    """Select the id, text and packed row so operator outputs cannot overwrite input columns."""
    return packed(docs, col("doc_id"), col("text"))
