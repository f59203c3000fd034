"""Column expressions for parsing the exchange's JSON lines."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    substr,
    substring,
    transform,
    when,
)

from tickloom.functions import ColumnOrName

# Tick field -> short key in the wire format. Normalised records use the field names as keys.
SHORT_KEYS = {
    "symbol": "s",
    "trade_id": "t",
    "price": "p",
    "quantity": "q",
    "trade_time": "T",
    "is_buyer_maker": "m",
}

# Keys allowed in a trade record. Any other key indicates schema drift.
KNOWN_KEYS = ("e", "E", "M", "ingest_time", *SHORT_KEYS.values(), *SHORT_KEYS)

SENTINEL_KEY = "_end_of_padding"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
}
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def has_content(col_name: str) -> Column:
    """Check whether a line contains any character other than spaces and tabs."""
    return col(col_name).rlike(r"[^ \t]")


def parse_padded(text: ColumnOrName, schema: str) -> Column:
    """Parse strict JSON wrapped in an array with a trailing sentinel, for `unwrap_padded`.

    Spark's parser stops after the first value, so it would otherwise accept a record with
    trailing content. The sentinel confirms that the entire input was consumed.
    `schema` must be a map of strings, or a struct with the string field `SENTINEL_KEY`.
    """
    padded = concat(lit('{"_padding":['), text, lit(f',{{"{SENTINEL_KEY}":""}}]}}'))
    return from_json(
        padded, f"_padding array<{schema}>, _flaw string", _STRICT_JSON_OPTIONS
    )


def unwrap_padded(padded: Column) -> Column:
    """Extract the value from a `parse_padded` result; null unless it spanned the entire input."""
    values = padded["_padding"]
    return when(
        (size(values) == 2) & isnotnull(get(values, 1)[SENTINEL_KEY]), get(values, 0)
    )


def has_parse_error(padded: Column) -> Column:
    """Check whether `parse_padded` skipped input because of a syntax error or type mismatch."""
    return isnotnull(padded["_flaw"])


def parse_marked_fields(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map with `mark_strings` prefixes; return null for other input.

    The map accepts values of any type, so a parse error always means invalid syntax.
    """
    return _bind_once(
        parse_padded(mark_strings(text), "map<string, string>"),
        lambda padded: deduplicate_map_keys(
            when(~has_parse_error(padded), unwrap_padded(padded))
        ),
    )


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def read_amount(text: Column) -> Column:
    """Parse a finite decimal number, or return null.

    A plain cast would also accept 'NaN', '1d' and '0x1p3'.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def read_flag(text: Column) -> Column:
    """Parse 'true' or 'false', or return null. A plain cast would also accept 'yes' and '1'."""
    return when(text.isin("true", "false"), text == "true")


def read_text(*variants: Column) -> Column:
    """Return the first non-null JSON value as a string, or null if it is an object or array."""
    value = coalesce(
        *(when(~is_variant_null(variant), variant) for variant in variants)
    )
    text = value.cast("string")
    has_scalar_prefix = ~substring(text, 1, 1).isin("{", "[")
    return when(has_scalar_prefix | (schema_of_variant(value) == "STRING"), text)


def mark_strings(text: ColumnOrName) -> Column:
    """Prefix the content of every JSON string, including keys, with `$`.

    This keeps quoted and unquoted values distinguishable after parsing into a map of strings.
    """
    return regexp_replace(text, _STRING, r'"\$$1"')


def unmark(marked: Column) -> Column:
    """Strip the `$` prefix from a marked string; return null for any other JSON type."""
    return when(marked.startswith("$"), substr(marked, lit(2)))


def get_json_type(marked: Column) -> Column:
    """Return the JSON type of a value parsed from `mark_strings` output."""
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith("$"), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def deduplicate_map_keys(parsed_map: Column) -> Column:
    """Deduplicate a parsed map, keeping the last entry for each key."""

    def keep_last_entries(fields: Column) -> Column:
        keys, count = map_keys(fields), size(fields)
        entries = F.filter(
            map_entries(fields),
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, count), entry["key"]
            ),
        )
        has_unique_keys = size(array_distinct(keys)) == count
        return when(has_unique_keys, fields).otherwise(map_from_entries(entries))

    return _bind_once(parsed_map, keep_last_entries)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]
