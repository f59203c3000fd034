"""Tests for license phrase detection and the template containment join."""

import itertools
import random
import re

import pytest

from tests.compare import assert_rows, records
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.test_plans import get_executed_plan
from tickloom.llm.licenses import match_templates, scan_licenses

RESULT_COLUMNS = [
    "n_words",
    "n_phrases",
    "first_word",
    "last_word",
    "phrase_labels",
    "labels",
    "score",
]


@pytest.mark.parametrize("tenths", [5, 7, 10])
def test_match_templates_finds_all_blocks_meeting_threshold(spark, tenths):
    rng = random.Random(tenths)
    vocabulary = [f"w{i}" for i in range(25)]
    templates = [rng.sample(vocabulary[:20], size) for size in (1, 3, 4, 7, 10, 10)]
    blocks = [
        rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, 30))
        for _ in range(200)
    ]
    texts = map("\n\n".join, itertools.batched(map(" ".join, blocks), 4))
    expected = [
        (*divmod(block_idx, 4), template_idx, overlap / len(template))
        for block_idx, block in enumerate(blocks)
        for template_idx, template in enumerate(templates)
        if 10 * (overlap := len(set(block) & set(template))) >= tenths * len(template)
    ]
    assert 20 < len(expected) < 800
    labelled_templates = [("label", " ".join(template)) for template in templates]
    matches_df = match_templates(
        create_documents_df(spark, enumerate(texts)), labelled_templates, tenths / 10
    )
    assert_rows(
        matches_df.select("doc_id", "block_no", "template", "containment"), expected
    )


def test_scan_licenses_handles_known_examples_and_edge_cases(spark):
    no_findings = 0, None, None, [], [], 0.0
    wrapped_bsd_prefix = "Redistribution and use in source and binary forms, with or\nwithout change, are\n"
    cases = {
        None: (0, *no_findings),
        "": (0, *no_findings),
        "See the MIT\nlicense; cc_by, CC-BY.": (
            8,
            3,
            2,
            6,
            *[["cc-by", "mit"]] * 2,
            0.0,
        ),
        "submit license, émit license, MİT license, cc bye": (8, *no_findings),
        "Licensed under CC BY-NC 4.0.": (
            7,
            1,
            2,
            2,
            ["cc-by"],
            ["cc-by", "cc-by-nc"],
            1.0,
        ),
        "All rights.\nReserved": (3, *no_findings),
        wrapped_bsd_prefix
        + "permitted provided that the following conditions are met": (
            *(21, 0, None, None),
            *([], ["bsd"], 18 / 19),
        ),
        generate_text(200_000, 1)
        + " Apache License": (
            *(200_002, 1, 200_000, 200_000),
            *(["apache"], ["apache"], 0.0),
        ),
    }
    rows = [(doc_id, text) for text in cases for doc_id in (None, 1, 1)]
    actual = records(
        scan_licenses(add_conflicting_columns(create_documents_df(spark, rows))).select(
            "text", *RESULT_COLUMNS
        )
    )
    assert len(actual) == len(rows)
    for text, *findings in actual:
        assert tuple(findings) == cases[text]


def test_only_ascii_letters_are_lowercased(spark):
    docs = create_documents_df(spark, [(1, "WORK"), (2, "wor\N{KELVIN SIGN}")])
    assert_rows(
        scan_licenses(docs, {"work": "w"}).select("doc_id", "n_phrases"),
        [(1, 1), (2, 0)],
    )


def test_only_non_alphanumeric_ascii_characters_separate_words(spark):
    code_points = [*range(0x180), 0x2028, 0x3000, 0x1F600]
    docs = create_documents_df(
        spark, [(code, f"a{chr(code)}b") for code in code_points]
    )
    assert_rows(
        scan_licenses(docs).select("doc_id", "n_words"),
        [(code, 1 if code > 127 or chr(code).isalnum() else 2) for code in code_points],
    )


def test_scan_avoids_python_udfs_and_cross_joins_and_handles_empty_input(spark):
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "concat(id, ' All rights reserved') AS text"
    )
    plan = get_executed_plan(scan_licenses(docs))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
