"""Parse JSON lines into typed ticks, supporting raw, normalised and enveloped records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    nvl2,
    when,
)

from tickloom.execution import ensure_parallelism
from tickloom.functions import ColumnOrName, wire
from tickloom.functions.clock import millis_to_timestamp

# Maps the event type and each tick field to its possible JSON keys across wire formats.
TICK_KEYS = {"event": ("e",)} | {
    field: (key, field) for field, key in wire.SHORT_KEYS.items()
}

# Parser for each typed field; all other fields are strings.
_READERS = {
    "trade_id": wire.read_integer,
    "price": wire.read_amount,
    "quantity": wire.read_amount,
    "trade_time": wire.read_integer,
    "is_buyer_maker": wire.read_flag,
    "sent_time": wire.read_integer,
}


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` into typed tick columns, skipping blank lines and non-trade events.

    No validation happens here: malformed lines are kept with nulls so expectations can count them.
    """
    ticks = with_payload(
        ensure_parallelism(lines).filter(wire.has_content("raw_line")),
        "raw_line",
        TICK_KEYS,
    )
    return with_trade_columns(
        ticks.filter("event IS NULL OR event = 'trade'").drop("event")
    )


def feed_trades(messages: DataFrame) -> DataFrame:
    """Parse the feed's trade events from `raw_message`, using short keys only."""
    keys_by_field = {
        field: (short_key,) for field, short_key in wire.SHORT_KEYS.items()
    }
    events = with_payload(
        ensure_parallelism(messages), "raw_message", {"event": ("e",), **keys_by_field}
    )
    return events.filter("event = 'trade'").drop("event")


def with_trade_columns(ticks: DataFrame) -> DataFrame:
    """Add the trade timestamp `trade_ts` and the trade value `notional`."""
    return ticks.withColumns(
        {
            "trade_ts": millis_to_timestamp(col("trade_time")),
            "notional": expr("price * quantity"),
        }
    )


def with_payload(
    df: DataFrame, json_col: str, fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Parse the JSON in `json_col` once, and add `enveloped` and a column for each of `fields`.

    Each field takes the first non-null value among its case-sensitive keys, from the nested
    `data` object if present and otherwise from the top-level object. Unparseable values become
    null, and all fields are null if the input is not a JSON object.
    """
    keys = [key for field_keys in fields.values() for key in field_keys]
    # Only the variant type preserves whether a symbol starting with a bracket was a JSON string.
    variant_keys = fields.get("symbol", ())
    fields_ddl = ", ".join(
        f"{key}: {'variant' if key in variant_keys else 'string'}" for key in keys
    )
    schema = (
        f"struct<{fields_ddl}, data: struct<{fields_ddl}>, {wire.SENTINEL_KEY}: string>"
    )
    # Spark resolves names case-insensitively (`t` vs `T`), so fields are unpacked by position.
    outer_aliases = {key: f"_outer_{index}" for index, key in enumerate(keys)}
    inner_aliases = {key: f"_inner_{index}" for index, key in enumerate(keys)}

    def parse_field(field: str) -> Column:
        candidates = [
            nvl2("_envelope", inner_aliases[key], outer_aliases[key])
            for key in fields[field]
        ]
        if field == "symbol":
            return wire.read_text(*candidates)
        raw_value = coalesce(*candidates)
        return _READERS[field](raw_value) if field in _READERS else raw_value

    parsed_cols = [parse_field(field).alias(field) for field in fields]
    # A parse error means invalid syntax or a non-object `data`. Only those lines are reparsed.
    record = wire.unwrap_padded(col("_padded"))
    needs_reparse = wire.has_parse_error(col("_padded")) & isnotnull(record)
    is_object = ~needs_reparse | isnotnull("_fields")
    is_envelope = isnull("_fields") | col("_fields")["$data"].startswith("{")
    return (
        df.withColumn("_padded", wire.parse_padded(json_col, schema))
        .withColumn("_fields", when(needs_reparse, wire.parse_marked_fields(json_col)))
        .select(
            "*",
            _expand_struct(when(is_object, record)).alias(
                *outer_aliases.values(), "_data", "_end"
            ),
        )
        .withColumn("_envelope", when(is_envelope, col("_data")))
        .select("*", _expand_struct("_envelope").alias(*inner_aliases.values()))
        .select(
            "*",
            _expand_struct(
                F.struct(isnotnull("_envelope").alias("enveloped"), *parsed_cols)
            ),
        )
        .drop(
            "_padded",
            "_fields",
            "_data",
            "_end",
            "_envelope",
            *outer_aliases.values(),
            *inner_aliases.values(),
        )
    )


def _expand_struct(struct: ColumnOrName) -> Column:
    """Expand a struct's fields into columns.

    The generator blocks predicate pushdown, so downstream filters cannot cause repeated parsing.
    """
    return inline(array(struct))
