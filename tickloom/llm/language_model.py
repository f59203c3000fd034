"""Distributed training and scoring of a trigram language model on corpora of any size.

The model is a directory with a vocabulary table and trie shards of bounded size. For both counting
and scoring, trigrams are partitioned by their last context word and shuffled in compressed bundles,
so a task only needs one shard at a time. No n-grams are pruned.

To avoid skew, very frequent words are salted across several shards: trigrams by the preceding word
and bigrams by the following word. A salted word's bigram counts are aggregated across those shards,
and a token that follows it is scored as the sum of two partial scores. Discounts and rounding are
global, so scores do not depend on the sharding.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tickloom.execution import shuffle_cleanup, scratch_table
from tickloom.llm.arrays import (
    compress_columns,
    decompress_columns,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    find_run_offsets,
    sum_runs,
)
from tickloom.llm.batches import groups
from tickloom.llm.files import create_output_dir, publishing, open_random_access
from tickloom.llm.frames import limit_arrow_batch_size, sanitize_text
from tickloom.llm.trigram_trie import (
    NgramCounts,
    Smoothing,
    Trie,
    Trigrams,
    sort_trigrams,
)
from tickloom.llm.vocabulary import (
    CHUNK_TOKENS,
    START,
    UNKNOWN,
    WordCounts,
    build_vocabulary,
    split_into_chunks,
    with_word_ids,
    word_counts,
)
from tickloom.sources.folders import qualify_path, temporary

SHARD_TOKENS = 1 << 20
_WORDS_PER_FULL_SHARD = 8
# Partial scores are fixed-point integers at this scale, so their sum is order-independent.
_SCORE_SCALE = 1 << 20
_BUNDLE_SCHEMA = "shard bigint, chunk bigint, bundle binary"
_PARTIAL_COUNT_COLUMNS = ("shard", "owner", "last", "next", "count")


class Sharding(NamedTuple):
    """Partitioning scheme that assigns n-grams to shards."""

    counts: WordCounts
    shard_tokens: int

    @property
    def shards(self) -> int:
        return self.counts.tokens // self.shard_tokens + 1

    def parts_of(self, last_ids: np.ndarray) -> np.ndarray:
        """Return the number of salt buckets for each word's trigrams."""
        bucket_size = max(self.shard_tokens // _WORDS_PER_FULL_SHARD, 1)
        # IDs are frequency ranks, so only the first few words can exceed one bucket.
        n_buckets = (
            self.counts.of(np.arange(self.counts.tokens // bucket_size + 3))
            // bucket_size
            + 1
        )
        return n_buckets.take(last_ids, mode="clip")

    def shard_of(self, salt_ids: np.ndarray, last_ids: np.ndarray) -> np.ndarray:
        """Return the shard of a context (salted by its first word) or bigram (by its next word)."""
        word_hash = (mix64(last_ids) >> 2).view(np.int64)
        return (word_hash + salt_ids % self.parts_of(last_ids)) % self.shards


class LanguageModel(NamedTuple):
    """A trained model: its `folder`, its `vocabulary` table and its `sharding`."""

    folder: str
    vocabulary: DataFrame
    sharding: Sharding


class _GlobalStats(NamedTuple):
    """Global bigram and trigram `smoothing`, and bigram aggregates for the salted `words`."""

    smoothing: tuple[Smoothing, Smoothing]
    words: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray


def train_model(
    docs: DataFrame, folder: str, shard_tokens: int = SHARD_TOKENS
) -> LanguageModel:
    """Train a model on the `text` of every row and save it to a new directory."""
    return _train(_texts(docs, lit(True)), folder, shard_tokens)[0]


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a previously trained model."""
    folder = qualify_path(spark, folder)
    with open_random_access(f"{folder}/model.json") as metadata_file:
        metadata = json.loads(metadata_file.read())
    if "discounts" not in metadata:
        raise ValueError(
            f"the shards in {folder} were smoothed one by one; train the model again"
        )
    return _open_model(spark, folder, metadata["shard_tokens"])


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score` and `score` for each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
    empty text has only the end token. `n_known` counts the tokens seen in training. `score` is the
    text's log10 probability under the model, and `unigram_score` under its add-one unigram model.
    Duplicate rows and rows with a null ID are treated like any other in scoring and training.
    """
    with scratch_table(split_into_chunks(_texts(docs, lit(False)))) as chunks:
        return _score(with_word_ids(chunks, model.vocabulary), model).drop("trains")


def train_and_score(
    docs: DataFrame, is_training: Column, folder: str, shard_tokens: int = SHARD_TOKENS
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where `is_training` is true and score all rows, reading the input once.

    Scores have the same schema as in `score_texts`, plus a `trains` column.
    """
    model, chunks = _train(_texts(docs, is_training), folder, shard_tokens)
    return model, _score(chunks, model)


def _texts(docs: DataFrame, is_training: Column) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    is_training = coalesce(is_training, lit(False)).alias("trains")
    return docs.select(col("doc_id").cast("bigint"), sanitize_text(), is_training)


def _open_model(spark: SparkSession, folder: str, shard_tokens: int) -> LanguageModel:
    reader = spark.read.schema("word bigint, count bigint, id bigint")
    vocabulary = reader.parquet(f"{folder}/vocabulary")
    sharding = Sharding(word_counts(vocabulary), shard_tokens)
    return LanguageModel(folder, vocabulary, sharding)


def _train(
    texts: DataFrame, folder: str, shard_tokens: int
) -> tuple[LanguageModel, DataFrame]:
    spark = texts.sparkSession
    folder = create_output_dir(spark, folder)
    with shuffle_cleanup(spark):
        with scratch_table(
            split_into_chunks(texts, min(CHUNK_TOKENS, 2 * shard_tokens))
        ) as raw_chunks:
            build_vocabulary(raw_chunks).write.parquet(f"{folder}/vocabulary")
            model = _open_model(spark, folder, shard_tokens)
            chunks = with_word_ids(raw_chunks, model.vocabulary)
        stats = _write_tries(chunks, folder, model.sharding)
    with publishing(f"{folder}/model.json") as metadata_file:
        metadata_file.write(
            json.dumps({"shard_tokens": shard_tokens, **stats}).encode()
        )
    return model, chunks


def _write_tries(chunks: DataFrame, folder: str, sharding: Sharding) -> dict:
    """Count trigrams per shard, aggregate cross-shard statistics, and write each shard's trie."""
    spark = chunks.sparkSession
    # Add an empty bundle per shard so that shards without data still get a file.
    empty_bundles = spark.range(sharding.shards).select(
        "id", "id", lit(compress_columns(*np.zeros((4, 0), np.int64)))
    )
    bundles = chunks.mapInArrow(partial(_count, sharding=sharding), _BUNDLE_SCHEMA)
    by_shard = (
        bundles.union(empty_bundles).repartition("shard").sortWithinPartitions("shard")
    )
    schema = (
        "".join(f"{name} bigint, " for name in _PARTIAL_COUNT_COLUMNS)
        + "smoothing array<double>"
    )
    with temporary(spark, folder) as counts_dir:
        count_ngrams = partial(
            _count_shard_ngrams, counted=counts_dir, sharding=sharding
        )
        with (
            scratch_table(by_shard.mapInArrow(count_ngrams, schema)) as partial_counts,
            scratch_table(_aggregate_partial_counts(partial_counts)) as shared_bigrams,
        ):
            global_stats = _compute_global_stats(partial_counts, shared_bigrams)
            build_shards = partial(
                _build_shards,
                counted=counts_dir,
                folder=folder,
                sharding=sharding,
                sums=global_stats,
            )
            shard_sizes = (
                shared_bigrams.mapInArrow(_partition_bigrams, _BUNDLE_SCHEMA)
                .union(empty_bundles)
                .repartition(sharding.shards, "shard")
                .sortWithinPartitions("shard")
                .mapInArrow(build_shards, "trigrams bigint")
            )
            n_trigrams = shard_sizes.agg(F.sum("trigrams")).first()[0]
    return {
        "trigrams": n_trigrams,
        "discounts": [order.discount for order in global_stats.smoothing],
    }


def _aggregate_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Return salted words' bigrams with their total continuation `count` and target `shards`."""
    shards = array_union(collect_list("shard"), F.array("owner"))
    bigrams = partial_counts.filter("last IS NOT NULL").groupBy("last", "next", "owner")
    return bigrams.agg(F.sum("count").alias("count"), shards.alias("shards")).drop(
        "owner"
    )


def _compute_global_stats(
    partial_counts: DataFrame, shared_bigrams: DataFrame
) -> _GlobalStats:
    """Compute model-wide statistics by collecting one row per shard and one per salted word."""
    shard_stats = partial_counts.filter("last IS NULL").select("smoothing").collect()
    bigram_stats, trigram_stats = np.hsplit(
        np.array([row.smoothing for row in shard_stats]), 2
    )
    agg_exprs = "sum(count)", "count(*)", "count_if(count = 1)", "count_if(count = 2)"
    word_stats = shared_bigrams.groupBy("last").agg(*map(expr, agg_exprs)).toArrow()
    words, totals, n_distinct, n1, n2 = (
        column.to_numpy() for column in word_stats.columns
    )
    bigram_stats = np.vstack(
        [bigram_stats, np.column_stack([n1, n2, totals, totals / n_distinct])]
    )
    return _GlobalStats(
        (Smoothing.combined(bigram_stats), Smoothing.combined(trigram_stats)),
        words,
        totals,
        n_distinct,
    )


def _score(chunks: DataFrame, model: LanguageModel) -> DataFrame:
    score_bundles = partial(
        _score_bundles, folder=model.folder, sharding=model.sharding
    )
    # Any task can load any shard, so salt the key to keep parallelism high when shards are few.
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("chunk"), lit(max(n_partitions // model.sharding.shards, 1)))
    partial_scores = (
        chunks.mapInArrow(
            partial(_build_lookup_requests, sharding=model.sharding), _BUNDLE_SCHEMA
        )
        .withColumn("lane", salt)
        .hint("rebalance", "shard", "lane")
        .sortWithinPartitions("shard")
        .mapInArrow(score_bundles, "owner bigint, bundle binary")
    )
    return (
        chunks.mapInArrow(
            partial(_compute_text_stats, sharding=model.sharding),
            """chunk bigint, place bigint, doc_id bigint, trains boolean, n_tokens bigint,
               n_known bigint, unigram_score double""",
        )
        .groupBy("chunk")
        .cogroup(partial_scores.groupBy("owner"))
        .applyInArrow(
            _sum_partial_scores,
            """doc_id bigint, trains boolean, n_tokens bigint, n_known bigint,
               unigram_score double, score double""",
        )
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/trie-{shard:08}.arrow"


def _counts_path(folder: str, shard: int) -> str:
    return f"{folder}/counts-{shard:08}"


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray]]:
    """Yield each chunk's row, its word IDs, and the offsets of its texts within those IDs."""
    for batch in batches:
        for row in batch.to_struct_array():
            lengths = row["lengths"].values.to_numpy()
            yield row, decompress_columns(row["tokens"].as_py())[0], lengths_to_offsets(
                lengths
            )


def _get_contexts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word IDs of each token's two-word context."""
    last_ids = np.roll(ids, 1)
    last_ids[offsets[:-1]] = START
    first_ids = np.roll(last_ids, 1)
    first_ids[offsets[:-1]] = START
    return first_ids, last_ids


def _bundle_by_shard(
    chunk: int, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Partition the columns by `shards` into one compressed bundle per shard, preserving order."""
    order = np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    shard_indices = [
        order[start:stop] for start, stop in pairwise(find_run_offsets(shards[order]))
    ]
    return pa.record_batch(
        {
            "shard": [shards[indices[0]] for indices in shard_indices],
            "chunk": [chunk] * len(shard_indices),
            "bundle": [
                compress_columns(*(column[indices] for column in columns))
                for indices in shard_indices
            ],
        }
    )


def _count(
    batches: Iterable[pa.RecordBatch], sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    """Yield bundles of pre-aggregated trigram counts for the training texts."""
    step = sharding.shard_tokens
    for row, ids, offsets in _iter_chunks(batches):
        first_ids, last_ids = _get_contexts(ids, offsets)
        is_training = row["trains"].values.to_numpy(zero_copy_only=False)
        positions = np.flatnonzero(is_training.repeat(np.diff(offsets)))
        for indices in (
            positions[start : start + step] for start in range(0, len(positions), step)
        ):
            ngrams, inverse_indices = sort_trigrams(
                first_ids[indices], last_ids[indices], ids[indices]
            )
            columns = *ngrams.words(), np.bincount(inverse_indices)
            yield _bundle_by_shard(
                row["chunk"].as_py(), sharding.shard_of(*columns[:2]), *columns
            )


def _partition_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bundle aggregated bigram counts by shard, encoded as trigrams that start with `UNKNOWN`."""
    for batch in filter(len, batches):
        row_indices = batch["shards"].value_parent_indices().to_numpy()
        columns = (
            batch[name].to_numpy()[row_indices] for name in ("last", "next", "count")
        )
        first_ids = np.full(len(row_indices), UNKNOWN)
        yield _bundle_by_shard(
            0, batch["shards"].flatten().to_numpy(), first_ids, *columns
        )


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    """Bundle all trigrams by shard, each with the index of its text within the chunk.

    If a bigram and its context are on different shards, the bigram's shard gets an additional
    lookup with `UNKNOWN` as the first word.
    """
    for row, ids, offsets in _iter_chunks(batches):
        first_ids, last_ids = _get_contexts(ids, offsets)
        context_shards = sharding.shard_of(first_ids, last_ids)
        bigram_shards = sharding.shard_of(ids, last_ids)
        cross_shard = np.flatnonzero(context_shards != bigram_shards)
        yield _bundle_by_shard(
            row["chunk"].as_py(),
            np.append(context_shards, bigram_shards[cross_shard]),
            np.append(first_ids, np.full(len(cross_shard), UNKNOWN)),
            *(
                np.append(column, column[cross_shard])
                for column in (last_ids, ids, offsets_to_run_ids(offsets))
            ),
        )


def _iter_trigram_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield (chunk IDs, bundle offsets, columns) for about `limit` trigrams at a time."""
    chunks, arrays, size = [], [], 0

    def flush() -> tuple[list[int], np.ndarray, np.ndarray]:
        result = (
            chunks[:],
            lengths_to_offsets([array.shape[1] for array in arrays]),
            np.hstack(arrays),
        )
        chunks.clear()
        arrays.clear()
        return result

    for batch in batches:
        for chunk, bundle in zip(batch["chunk"].to_pylist(), batch["bundle"]):
            chunks.append(chunk)
            arrays.append(decompress_columns(bundle.as_py()))
            if (size := size + arrays[-1].shape[1]) >= limit:
                yield flush()
                size = 0
    if chunks:
        yield flush()


def _merge_trigram_counts(
    batches: Iterable[pa.RecordBatch], limit: int
) -> tuple[Trigrams, np.ndarray]:
    """Sum counts per distinct trigram incrementally, so duplicates do not accumulate in memory."""
    ngrams = counts = None
    for *_, columns in _iter_trigram_batches(batches, limit):
        if ngrams is not None:
            columns = np.hstack([columns, [*ngrams.words(), counts]])
        ngrams, inverse_indices = sort_trigrams(*columns[:3])
        counts = np.bincount(inverse_indices, columns[3]).astype(np.int64)
    return ngrams, counts


def _count_shard_ngrams(
    batches: Iterable[pa.RecordBatch], counted: str, sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    """Write each shard's counts to the `counted` directory and yield its partial aggregates.

    Each shard emits a partial count for every bigram of a salted word, with the bigram's shard as
    `owner`, plus one row with only the `smoothing` statistics of its other bigrams and its trigrams.
    """
    fields = dict.fromkeys(_PARTIAL_COUNT_COLUMNS, pa.int64()) | {
        "smoothing": pa.list_(pa.float64())
    }
    schema = pa.schema(fields)
    for shard, bundles in groups(batches, "shard"):
        ngrams, counts = _merge_trigram_counts(bundles, 2 * sharding.shard_tokens)
        with publishing(_counts_path(counted, shard)) as stream:
            stream.write(compress_columns(*ngrams.words(), counts))
        (parents, next_ids), continuations = ngrams.bigrams, ngrams.continuations()
        is_salted = (sharding.parts_of(ngrams.lasts) > 1)[parents]
        bigram_stats = Smoothing.of(
            NgramCounts.of(parents[~is_salted], continuations[~is_salted])
        )
        trigram_stats = Smoothing.of(NgramCounts.of(ngrams.trigrams[0], counts))
        stats = np.array([*bigram_stats, *trigram_stats], float)
        yield pa.RecordBatch.from_pylist([{"smoothing": stats}], schema)
        last_ids = ngrams.lasts[parents[is_salted]]
        next_ids = next_ids[is_salted]
        shards = np.full(len(last_ids), shard), sharding.shard_of(next_ids, last_ids)
        null_smoothing = pa.nulls(len(last_ids), fields["smoothing"])
        yield pa.record_batch(
            [*shards, last_ids, next_ids, continuations[is_salted], null_smoothing],
            schema,
        )


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    counted: str,
    folder: str,
    sharding: Sharding,
    sums: _GlobalStats,
) -> Iterator[pa.RecordBatch]:
    for shard, bundles in groups(batches, "shard"):
        with open_random_access(_counts_path(counted, shard)) as stream:
            *words, counts = decompress_columns(stream.read())
        shared_bigrams = [
            columns
            for *_, columns in _iter_trigram_batches(bundles, sharding.shard_tokens)
        ]
        _, last_ids, next_ids, continuations = np.hstack(shared_bigrams)
        ngrams, shared_indices = sort_trigrams(*words)[0].with_bigrams(
            last_ids, next_ids
        )
        bigrams = NgramCounts.of(ngrams.bigrams[0], ngrams.continuations())
        bigrams.counts[shared_indices] = continuations
        _, local_indices, global_indices = np.intersect1d(
            ngrams.lasts, sums.words, return_indices=True
        )
        bigrams.totals[local_indices], bigrams.kinds[local_indices] = (
            sums.totals[global_indices],
            sums.kinds[global_indices],
        )
        ngram_counts = bigrams, NgramCounts.of(ngrams.trigrams[0], counts)
        trie = Trie.of_shard(
            ngrams, ngram_counts, sums.smoothing, sharding.counts.probability
        )
        trie.save(_shard_path(folder, shard))
        yield pa.record_batch({"trigrams": [len(counts)]})


def _score_bundles(
    batches: Iterable[pa.RecordBatch], folder: str, sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    """Score each bundle of trigrams, producing a bundle of text indices and partial scores."""
    for shard, bundles in groups(batches, "shard"):
        trie = Trie.load(_shard_path(folder, shard))
        for chunks, offsets, (*words, text_indices) in _iter_trigram_batches(
            bundles, sharding.shard_tokens // 2
        ):
            ngrams, inverse_indices = sort_trigrams(*words)
            factors = trie.log_factors(ngrams, sharding.counts.probability)
            bigram_costs, context_costs = np.rint(
                np.multiply(factors, -_SCORE_SCALE)
            ).astype(np.int64)
            parents, next_ids = ngrams.bigrams
            is_owned = sharding.shard_of(next_ids, ngrams.lasts[parents]) == shard
            costs = (context_costs + bigram_costs * is_owned[ngrams.trigrams[1]])[
                inverse_indices
            ]
            partial_scores = []
            for start, stop in pairwise(offsets):
                run_offsets = find_run_offsets(text_indices[start:stop])
                # A context cost on its own may be negative, so encode the sign separately.
                text_costs = sum_runs(costs[start:stop], run_offsets)
                partial_scores.append(
                    compress_columns(
                        text_indices[start + run_offsets[:-1]],
                        np.abs(text_costs),
                        text_costs < 0,
                    )
                )
            yield pa.record_batch({"owner": chunks, "bundle": partial_scores})


def _compute_text_stats(
    batches: Iterable[pa.RecordBatch], sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    for row, ids, offsets in _iter_chunks(batches):
        unigram_scores = np.log10(sharding.counts.probability(ids))
        yield pa.record_batch(
            {
                "chunk": pa.repeat(row["chunk"], len(offsets) - 1),
                "place": np.arange(len(offsets) - 1),
                "doc_id": row["doc_ids"].values,
                "trains": row["trains"].values,
                "n_tokens": np.diff(offsets),
                "n_known": sum_runs(ids != UNKNOWN, offsets, np.int64),
                "unigram_score": sum_runs(unigram_scores, offsets),
            }
        )


def _sum_partial_scores(texts: pa.Table, partial_scores: pa.Table) -> pa.Table:
    costs = np.zeros(len(texts), np.int64)
    for bundle in partial_scores["bundle"]:
        text_indices, abs_costs, is_negative = decompress_columns(bundle.as_py())
        np.add.at(costs, text_indices, np.where(is_negative, -abs_costs, abs_costs))
    scores = -costs[texts["place"].to_numpy()] / _SCORE_SCALE
    return texts.drop_columns(["chunk", "place"]).append_column("score", [scores])
