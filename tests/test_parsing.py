"""Tests for parsing ticks from JSON lines. Malformed lines are synthetic."""

import json
import math
import re

from hypothesis import given
from hypothesis import strategies as st

from tests import builders
from tests.builders import START, tick, wire_line
from tests.compare import assert_rows
from tickloom.functions.wire import SHORT_KEYS
from tickloom.operators import drift, quality
from tickloom.operators.parsing import parse_ticks
from tickloom.operators.quality import Expectation


def create_landing_df(spark, lines):
    return builders.create_df(
        spark, "landing_lines", builders.build_landing_rows({"f.json": lines})
    )


def read_plainly(line):
    """Parse a line into tick fields with Python's JSON parser, or return None if it is skipped."""
    try:
        payload = json.loads(line)
    except ValueError:
        payload = None
    payload = payload if isinstance(payload, dict) else {}
    payload = payload["data"] if isinstance(payload.get("data"), dict) else payload
    if not line.strip(" \t") or payload.get("e") not in (None, "trade"):
        return None

    def get_text(field):
        value = payload.get(SHORT_KEYS[field])
        value = payload.get(field) if value is None else value
        if value is None or isinstance(value, dict | list):
            return None
        return value if isinstance(value, str) else json.dumps(value)

    def parse_long(field):
        match = re.fullmatch(r"[+-]?\d+", get_text(field) or "")
        return (
            int(get_text(field))
            if match and -(2**63) <= int(get_text(field)) < 2**63
            else None
        )

    def parse_double(field):
        match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", get_text(field) or ""
        )
        return (
            float(get_text(field))
            if match and math.isfinite(float(get_text(field)))
            else None
        )

    is_buyer_maker = {"true": True, "false": False}.get(get_text("is_buyer_maker"))
    amounts = parse_double("price"), parse_double("quantity")
    return (
        get_text("symbol"),
        parse_long("trade_id"),
        *amounts,
        parse_long("trade_time"),
        is_buyer_maker,
    )


def assert_parse_matches_reference(spark, lines):
    expected_ticks = enumerate(map(read_plainly, lines), start=1)
    assert_rows(
        parse_ticks(create_landing_df(spark, lines)).select("line_no", *SHORT_KEYS),
        [(line_no, *fields) for line_no, fields in expected_ticks if fields],
    )


def test_all_wire_formats_parse_to_same_trade(spark):
    trade = tick(5, 41000.5, "AAA", 71, 0.02, maker=True)
    lines = [
        wire_line(trade, wire_format)
        for wire_format in ("raw", "normalised", "enveloped")
    ]
    assert_rows(
        parse_ticks(create_landing_df(spark, lines)).select(
            *SHORT_KEYS, "trade_ts", "notional"
        ),
        [(*trade[:6], START + 5, 820.01)] * 3,
    )


def test_parser_matches_reference_on_edge_cases(spark):
    duplicate_keys = [
        '{"p": 1, "p": "2"}',
        '{"p": 1, "p": null}',
        '{"data": {"p": 1}, "data": {}}',
    ]
    duplicate_keys += [
        '{"data": {"s": "A"}, "data": 5, "p": 2}',
        '{"data": 5, "data": {"s": "A"}}',
    ]
    duplicate_keys += [
        '{"data": {"s": "A"}, "data": null}',
        '{"data": {"s": "A"}, "data": [{}]}',
    ]
    nested_symbols = [
        '{"s": {"base": "A"}, "symbol": "B"}',
        '{"symbol" : ["A"]}',
        '{"s": "{}"}',
    ]
    assert_parse_matches_reference(
        spark, builders.build_edge_case_lines() + duplicate_keys + nested_symbols
    )


_VALUES = st.sampled_from(
    [
        None,
        True,
        False,
        "true",
        "",
        "trade",
        "{x",
        "é\n",
        7,
        "-7",
        2**63,
        2.5,
        "1e3",
        "1e999",
    ]
    + ["NaN", " 1", "1d", "0x1p3", [], [1], {}, {"p": 1}]
)
_RECORDS = st.dictionaries(
    st.sampled_from(["e", "E", "M", "data", *SHORT_KEYS, *SHORT_KEYS.values()]), _VALUES
)
_LINES = st.builds(
    lambda record, end, suffix: json.dumps(record)[:end] + suffix,
    _RECORDS
    | st.builds(
        lambda envelope, payload: envelope | {"data": payload}, _RECORDS, _RECORDS
    ),
    st.none() | st.none() | st.integers(0, 60),
    st.sampled_from(
        ["", "", "", " ", "}", ",", "{}", '"', "]", ",null]", "]}", '"\\{}']
    ),
)


@given(st.lists(_LINES, min_size=40, max_size=40))
def test_parser_matches_reference_on_random_lines(spark, lines):
    assert_parse_matches_reference(spark, lines)


def test_expectations_count_every_violation_and_treat_null_as_failure(spark):
    valid_tick = tick(0)
    ticks = [
        valid_tick,
        valid_tick._replace(price=0),
        valid_tick._replace(trade_time=None),
        tick(0, 900.0),
    ]
    parsed_df = parse_ticks(create_landing_df(spark, [*map(wire_line, ticks), "{bad"]))
    rules = (*quality.TICK_RULES, Expectation("small", "notional < 500", drops=False))
    assert_rows(
        quality.expectation_counts(parsed_df, rules),
        [
            ("valid_price", 3, 2),
            ("valid_quantity", 4, 1),
            ("has_symbol", 4, 1),
            ("has_time", 3, 2),
            ("small", 3, 2),
            ("all_rules", 3, 2),
        ],
    )
    assert_rows(
        quality.accepted(parsed_df, rules).select("line_no"), [(1,), (3,), (4,)]
    )
    assert_rows(
        quality.rejected_rows(parsed_df, rules).select("line_no", "failed_rules"),
        [(2, "valid_price"), (5, "valid_price,valid_quantity,has_symbol")],
    )


def test_malformed_lines_with_valid_trade_prefix_fail_every_rule(spark):
    trade = '{"s":"A","t":1,"p":"1","q":"1","T":5}'
    lines = [trade + ",null] junk", f"{trade},{trade}]", trade[:-1] + ',"m":"\\{}']
    invalid_envelope = f'{{"data":{trade},"data":5}}'
    rejected_df = quality.rejected_rows(
        parse_ticks(create_landing_df(spark, [*lines, invalid_envelope]))
    )
    assert_rows(
        rejected_df.select("failed_rules"),
        [("valid_price,valid_quantity,has_symbol",)] * 4,
    )
    assert drift.field_statistics(create_landing_df(spark, lines)).isEmpty()


def test_schema_inference_widens_types_and_uses_last_duplicate_key(spark):
    lines = [
        '{"t": 1, "T": 1, "big": 1, "quoted": "1", "none": null, "twice": "x", "twice": []}',
        '{"t": 2, "T": 1.0, "big": 9223372036854775808, "mixed": true, "nested": {"a": 1, "a": 2}}',
        '{"t": null, "mixed": 1}',
        '{"cut": 1',
    ]
    schema_df = drift.infer_schema(
        drift.field_statistics(create_landing_df(spark, lines))
    )
    assert_rows(
        schema_df.drop("first_file"),
        [
            ("t", "long", 3, 1),
            ("T", "double", 2, 0),
            ("big", "double", 2, 0),
            ("quoted", "string", 1, 0),
            ("none", "string", 1, 1),
            ("twice", "array", 1, 0),
            ("mixed", "string", 2, 0),
            ("nested", "struct", 1, 0),
        ],
    )


def test_unknown_fields_are_extracted_from_payload_without_truncation(spark):
    long_text = 'say "$1" \\ ' * 5000
    lines = [
        json.dumps({"s": "AAA", "note": long_text, "S": "{}"}),
        '{"stream": "x", "data": {"e": "trade", "x": 1, "x": null, "deep": {"y": 1}}}',
        '{"e": "depthUpdate", "bids": []}',
    ]
    assert_rows(
        drift.unknown_fields(create_landing_df(spark, lines)).drop("file_name"),
        [
            (1, "note", "string", long_text),
            (1, "S", "string", "{}"),
            (2, "x", "null", None),
            (2, "deep", "object", None),
        ],
    )
