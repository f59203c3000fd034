"""Queries that run the corpus operators on a data directory, with DuckDB equivalents where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, length, lit, sha2

from tickloom.execution import make_scratch_path
from tickloom.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    language_model,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality,
    warc,
)
from tickloom.llm.datasets import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tickloom.llm.frames import salted_join, compute_salt, checkpoint_and_cleanup

END_OF_DOCUMENT = 2
QUALITY_PASS_MARK = 0.3


def assign_fold(num_folds: int) -> Column:
    """Deterministically assign each document to one of `num_folds` folds by the CRC-32 of its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the held-out fold (one of five)."""
    return LABELS.read(spark, data_dir).filter(assign_fold(5) != 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark text that would contaminate an evaluation."""
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    marked = decontamination.mark_contaminated(docs, benchmark)
    return marked.select("doc_id", "contaminated", "items_found", "matched_words")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each segment's position."""
    segments = packing.pack_documents(DOCUMENTS.read(spark, data_dir), END_OF_DOCUMENT)
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return near_dedup.near_duplicate_classes(DOCUMENTS.read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model with one of five folds held out, then score and classify all documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    return quality.score_quality(docs, model, QUALITY_PASS_MARK).select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six of seven folds."""
    model, scores = language_model.train_and_score(
        DOCUMENTS.read(spark, data_dir),
        assign_fold(7) != 2,
        make_scratch_path(spark, "language-model"),
    )
    return scores.select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.sharding.counts.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group byte-identical documents and flag the latest (largest `doc_id`) as the one to keep."""
    marked = exact_dedup.mark_exact_duplicates(
        DOCUMENTS.read(spark, data_dir)["doc_id", "text"], "largest"
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


LICENSE_FINDINGS_SQL = rf"""
WITH phrases(phrase, label) AS (VALUES {", ".join(map(repr, licenses.PHRASES.items()))}),
notices(label, text) AS (VALUES {", ".join(map(repr, licenses.TEMPLATES))}),
templates AS (
    SELECT label, list_distinct(regexp_extract_all(lower(text), '[a-z0-9]+')) AS words FROM notices
),
texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
starts AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)),
               lambda n: words[n + 1 : n + len(split(phrase, ' '))] = split(phrase, ' '))) AS word
    FROM texts JOIN phrases ON list_has_all(words, split(phrase, ' '))
),
named AS (
    SELECT doc_id, count(*) AS n_base, min(word) AS first_word, max(word) AS last_word,
           list(DISTINCT label) AS labels
    FROM starts GROUP BY doc_id
),
blocks AS (
    SELECT doc_id, regexp_extract_all(unnest(regexp_split_to_array(lowered,
               '[.!?]\r?\n|\n[ \t\r]*\n')), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
matched AS (
    SELECT doc_id, list(DISTINCT label) AS labels,
           max(len(list_intersect(b.words, t.words)) / len(t.words)) AS score
    FROM blocks b JOIN templates t ON 10 * len(list_intersect(b.words, t.words)) >= 9 * len(t.words)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(array_to_string(list_sort(named.labels), ','), '') AS base_labels,
       coalesce(array_to_string(list_sort(list_distinct(list_concat(named.labels, matched.labels))),
                                ','), '') AS labels,
       coalesce(score, 0) AS score
FROM texts LEFT JOIN named USING (doc_id) LEFT JOIN matched USING (doc_id)
"""


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names and license notices in each document."""
    return licenses.scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (('0x' || substr(digits, 1 + 5 * (n // 4), 5))::BIGINT >> (15 - 5 * (n % 4))) % 32
       ]), '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through seekable WARC archives and return the record metadata.

    Sizes and digests are computed from the payloads read back. Revisit records inherit them from
    the response they refer to.
    """
    archive_dir = make_scratch_path(spark, "archives")
    streams = warc.write_archives(PAGES.read(spark, data_dir), f"{archive_dir}/streams")
    warc.normalise_archives(streams, f"{archive_dir}/seekable")
    records = checkpoint_and_cleanup(
        warc.read_records(warc.read_index(spark, f"{archive_dir}/seekable")).select(
            "page_id",
            "record_type",
            compute_salt("page_id"),
            coalesce("refers_to", "record_id").alias("response"),
            length("payload").cast("bigint").alias("payload_bytes"),
            warc.sha1_base32(col("payload")).alias("payload_digest"),
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = salted_join(
        records.filter("record_type = 'revisit'").drop(
            "payload_bytes", "payload_digest"
        ),
        responses.drop("record_type", "salt").withColumnRenamed("page_id", "refers_to"),
        "response",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return line_dedup.drop_duplicate_lines(
        DOCUMENTS.read(spark, data_dir)["doc_id", "text"]
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = html_extraction.extract_main_text(PAGES.read(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
