"""Detect license notices in documents using only built-in Spark functions.

Two methods are combined. Phrase matching finds license names as consecutive words. Template
matching finds standard notices: an exact set-similarity join returns every text block that contains
a given fraction of a template's distinct words, regardless of order or other words. It uses the
prefix, length and positional filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", with words ordered by corpus frequency.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode_outer,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickloom.llm.frames import (
    materialize_lookup,
    packed,
    row_key,
    prepare_stored_lookup,
    sanitize_text,
    unpack_row,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Pairs of a license label and a sentence commonly used to grant or cite that license.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 Public Domain Dedication"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("gpl-2.0", "under the GNU General Public License, version 2"),
    ("gpl-3.0", "under the GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Every non-alphanumeric ASCII character is a separator. List them individually: Java regexes use a
# lookup table for single characters but chained calls for ranges, which can be many times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Split blocks at blank lines or after lines that end a sentence, so wrapped notices stay intact.
_BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"


def match_templates(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """Return one row per (block, template) pair that meets the `containment` threshold.

    The columns are `doc_id`, `block_no` (zero-based), `block`, `template` (index into `templates`),
    `label`, and `containment` (the fraction of the template's distinct words found in the block).
    """
    matches = _find_template_matches(docs, templates, containment)
    return matches.select(col("doc.id").alias("doc_id"), "*").drop("doc")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """Add license match columns to each document, replacing existing columns of the same names.

    `n_words` is the word count and `n_phrases` the number of phrase matches, ignoring ASCII case.
    `first_word` and `last_word` are the zero-based start positions of the first and last match (or
    null), and `phrase_labels` lists the matched labels. `labels` also includes template matches,
    and `score` is their highest containment, or 0. Labels are deduplicated and sorted.

    Null or empty text has no words and no matches. Every row is scanned in full and independently,
    including duplicate rows and rows with a null ID.
    """
    template_matches = (
        _find_template_matches(docs, templates, containment)
        .groupBy("doc")
        .agg(
            collect_set("label").alias("template_labels"),
            F.max("containment").alias("score"),
        )
    )
    annotated_docs = (
        packed(docs, row_key().alias("doc"), sanitize_text())
        .join(materialize_lookup(template_matches), "doc", "left")
        .withColumn("words", _tokenize_column(col("text")))
        .withColumn("places", _find_phrase_positions(col("words"), phrases))
    )
    phrase_labels = array_distinct("places.label")
    template_labels = coalesce("template_labels", array())
    return unpack_row(
        annotated_docs,
        n_words=size("words").cast("bigint"),
        n_phrases=size("places").cast("bigint"),
        first_word=array_min("places.word"),
        last_word=array_max("places.word"),
        phrase_labels=sort_array(phrase_labels),
        labels=sort_array(array_union(phrase_labels, template_labels)),
        score=coalesce("score", lit(0.0)),
    )


def _tokenize_column(text: Column) -> Column:
    """Tokenize a text column into lowercase words.

    Only ASCII words are matched. `lower` would map the Kelvin sign to an ASCII "k", so it is first
    replaced with another non-ASCII letter.
    """
    text = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{GREEK SMALL LETTER KAPPA}"))
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _tokenize_phrase(text: str) -> list[str]:
    """Tokenize a phrase or template into lowercase words."""
    words = re.findall(_WORD, text.lower())
    if not words or not text.isascii():
        raise ValueError(
            f"phrases and templates must be ASCII text with a word in it: {text!r}"
        )
    return words


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return an array of all phrase matches, each with its start position (`word`) and `label`."""
    empty_matches = array().cast("array<struct<word: bigint, label: string>>")

    def find_matches(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            sequence(lit(1), size(words)),
            lambda start: F.slice(words, start, len(phrase)) == lit(phrase),
        )
        matches = transform(
            starts,
            lambda start: struct(
                (start - 1).cast("bigint").alias("word"), lit(label).alias("label")
            ),
        )
        return when(array_contains(words, phrase[0]), matches).otherwise(empty_matches)

    return concat(
        empty_matches,
        *(
            find_matches(_tokenize_phrase(text), label)
            for text, label in phrases.items()
        ),
    )


def _find_template_matches(
    docs: DataFrame, templates: Sequence[tuple[str, str]], containment: float
) -> DataFrame:
    if not templates or not 0 < containment <= 1:
        raise ValueError(
            "there must be a template, and containment must be above 0 and at most 1"
        )
    texts = docs.select(row_key().alias("doc"), sanitize_text())
    vocabulary = _sort_words_by_frequency(
        texts, {word for _, text in templates for word in _tokenize_phrase(text)}
    )
    index, prefix_words = _build_prefix_index(texts, templates, containment, vocabulary)
    # Keep only template words in each block, since other words cannot contribute to the overlap.
    ranks = transform(
        array_intersect(lit(vocabulary), _tokenize_column(col("block"))),
        lambda word: array_position(lit(vocabulary), word).cast("int") - 1,
    )
    blocks = (
        texts.filter(
            exists(_tokenize_column(col("text")), lambda word: word.isin(prefix_words))
        )
        .select("doc", posexplode(split("text", _BLOCK_END)).alias("block_no", "block"))
        .withColumn("ranks", ranks)
        .select("*", posexplode_outer("ranks").alias("position", "rank"))
    )
    return (
        blocks.join(prepare_stored_lookup(index), "rank")
        .filter("size(ranks) >= needed")
        .filter(
            "least(size(ranks) - position, size(template_ranks) - template_position) >= needed"
        )
        .withColumn("common", array_intersect("ranks", "template_ranks"))
        # A pair can join on several words. Deduplicate by verifying it only on the rarest one.
        .filter("array_min(common) = rank AND size(common) >= needed")
        .withColumn("containment", size("common") / size("template_ranks"))
        .select("doc", "block_no", "block", "template", "label", "containment")
    )


def _sort_words_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency."""
    words = texts.select(explode_outer(_tokenize_column(col("text"))).alias("word"))
    counts = dict(
        words.filter(col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    texts: DataFrame,
    templates: Sequence[tuple[str, str]],
    containment: float,
    vocabulary: list[str],
) -> tuple[DataFrame, set[str]]:
    """Index each template by its rarest words, at least one of which must be in a matching block."""
    rank_by_word = {word: rank for rank, word in enumerate(vocabulary)}
    entries, prefix_words = [], set()
    for template_id, (label, text) in enumerate(templates):
        ranks = sorted({rank_by_word[word] for word in _tokenize_phrase(text)})
        min_overlap = max(math.ceil(containment * len(ranks) - 1e-9), 1)
        prefix = ranks[: len(ranks) - min_overlap + 1]
        prefix_words.update(vocabulary[rank] for rank in prefix)
        entries.append(
            struct(*map(lit, (template_id, label, ranks, min_overlap, prefix)))
        )
    column_names = "template", "label", "template_ranks", "needed"
    index = (
        texts.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*entries)).alias(*column_names, "prefix"))
        .select(*column_names, posexplode("prefix").alias("template_position", "rank"))
    )
    return index, prefix_words
