"""Detection of known trade record layouts without parsing JSON.

Nearly all lines are machine-generated, with the same keys in the same order. These add no
information to schema drift reports, which can limit their expensive checks to the remaining lines.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# One example per layout. A line matches a layout if it differs only in simple scalar values.
_RAW_EXAMPLE = {
    "e": "trade",
    "E": 1709000000002,
    "s": "ABCUSD",
    "t": 71,
    "p": "41000.50",
    "q": "0.020000",
    "T": 1709000000000,
    "m": True,
    "M": True,
}
_NORMALISED_EXAMPLE = {
    "symbol": "ABCUSD",
    "trade_id": 71,
    "price": 41000.5,
    "quantity": 0.02,
    "trade_time": 1709000000000,
    "is_buyer_maker": True,
    "ingest_time": "2024-02-27T02:13:20.002000+00:00",
}
_LAYOUTS = (
    _RAW_EXAMPLE,
    _NORMALISED_EXAMPLE,
    {"stream": "abcusd@trade", "data": _RAW_EXAMPLE},
)

_INTEGER = r"(?:0|[1-9]\d{0,17}+)"
_VALUE_PATTERNS = {
    str: r'"[\w@:.+-]*+"',
    bool: "(?:true|false)",
    int: _INTEGER,
    float: rf"{_INTEGER}\.\d++",
}


def matches_known_layout(line_col: str) -> Column:
    """Check whether the line in `line_col` matches a known layout."""
    return col(line_col).rlike(rf"\A(?:{'|'.join(map(_build_pattern, _LAYOUTS))})\z")


def canonicalize_layout(line_col: str) -> Column:
    """Replace lines that match a known layout with its example, leaving other lines unchanged."""
    canonical = when(~matches_known_layout(line_col), col(line_col))
    for example in map(json.dumps, _LAYOUTS):
        first_key = example.split(":")[0]
        canonical = canonical.when(col(line_col).startswith(first_key), example)
    return canonical


def _build_pattern(example: object) -> str:
    """Build a regex that matches JSON values with the same keys and types as `example`."""
    if not isinstance(example, dict):
        return _VALUE_PATTERNS[type(example)]
    field_patterns = (
        f'"{key}": ?{_build_pattern(value)}' for key, value in example.items()
    )
    return r"\{" + ", ?".join(field_patterns) + r"\}"
