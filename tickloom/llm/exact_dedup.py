"""Exact deduplication: group by 128-bit content hash, then verify byte by byte."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tickloom.llm.frames import (
    materialize_lookup,
    packed,
    explode_salts,
    compute_salt,
    salt_bitmask,
    checkpoint_and_cleanup,
    unpack_row,
    add_group_aggregates,
)


def hash_128(text: Column) -> Column:
    """Return two differently seeded 64-bit hashes.

    A cryptographic hash is unnecessary because matches are verified byte by byte.
    """
    return struct(xxhash64(text).alias("low"), xxhash64(lit(1), text).alias("high"))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, replacing columns with those names.

    Of the rows with byte-identical text, exactly one is marked `kept`: the one with the smallest
    (or largest) id. Null text is treated as empty. A row with a null id is kept only if all ids in
    its group are null, and fully identical rows count as ordinary duplicates.

    Hashes are counted first, so only texts with a duplicate hash are shuffled and compared.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = coalesce(col(text_column).cast("string"), lit("")).cast("binary")
    hashed_docs = packed(
        docs,
        col(id_column).alias("id"),
        content_hash(text).alias("hash"),
        compute_salt(id_column),
    )
    hash_counts = hashed_docs.groupBy("hash").agg(
        count("*").alias("rows"), salt_bitmask()
    )
    duplicate_hashes = materialize_lookup(
        explode_salts(hash_counts.filter("rows > 1").drop("rows"))
    )
    unique_docs = unpack_row(
        hashed_docs.join(duplicate_hashes, ["hash", "salt"], "left_anti"),
        keep_id=col("id"),
        group_size=lit(1).cast("bigint"),
        kept=lit(True),
    )
    candidates = hashed_docs.join(duplicate_hashes, ["hash", "salt"], "left_semi")
    return unique_docs.union(
        _verify_duplicates(candidates, text_column, keep == "largest")
    )


def _verify_duplicates(
    candidates: DataFrame, text_column: str, keep_largest: bool
) -> DataFrame:
    has_id = col("id").isNotNull()
    # Generated ids break ties between identical rows; the checkpoint keeps those ids stable.
    sort_key = struct(
        has_id if keep_largest else ~has_id, "id", monotonically_increasing_id()
    )
    text = coalesce(col("row")[text_column].cast("string"), lit("")).cast("binary")
    with_group_stats = add_group_aggregates(
        checkpoint_and_cleanup(candidates.withColumn("claim", sort_key)).withColumn(
            "bytes", text
        ),
        "hash",
        "bytes",
        winner=F.max("claim") if keep_largest else F.min("claim"),
        group_size=count("*"),
    )
    return unpack_row(
        with_group_stats,
        keep_id=col("winner.id"),
        group_size=col("group_size"),
        kept=col("claim") == col("winner"),
    )
