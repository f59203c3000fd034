"""Builders for small test corpora. All words and texts are synthetic."""

import itertools
import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke li mo nu pa re si tö vu xa ze dri ghé lan tor".split()
VOCABULARY = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 5) for rank in range(len(VOCABULARY)))
)

# Names that collide with the operators' internal or output columns, including case variants.
CONFLICTING_COLUMNS = (
    *"row doc id hash salt node root size content words places gone items pool order".split(),
    *"chunk trains bytes claim count score KEPT labels contaminated lines_removed a.b".split(),
)


def words(num_words: int, seed: Hashable) -> list[str]:
    return random.Random(repr(seed)).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )


def generate_text(num_words: int, seed: Hashable, per_line: int = 40) -> str:
    """Generate `num_words` words of text, with ten per sentence and `per_line` per line."""
    word_batches = itertools.batched(words(num_words, seed), 10)
    sentences = [" ".join(batch).capitalize() + "." for batch in word_batches]
    return "\n".join(map(" ".join, itertools.batched(sentences, per_line // 10)))


def replace_words(text: str, positions: Iterable[int], tag: Hashable = "") -> str:
    """Replace the words at `positions` with unique out-of-vocabulary tokens."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"new{tag}x{position}"
    return " ".join(tokens)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(list(rows), f"{id_column} bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component by relaxing edges until convergence."""
    roots, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
