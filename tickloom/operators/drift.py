"""Schema drift detection: the keys and types in raw JSON versus those the parser expects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    from_json,
    isnull,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tickloom.execution import ensure_parallelism
from tickloom.functions import layouts, wire

_FIELDS_TYPE = "map<string, string>"


def field_statistics(lines: DataFrame) -> DataFrame:
    """Return the line count and first file for each top-level key and value type.

    Lines that match a known layout are only counted; the layout is parsed once per file.
    """
    canonical_line = layouts.canonicalize_layout("raw_line").alias("raw_line")
    json_type, value = col("kind"), col("value")
    value_type = (
        when(json_type == "object", "struct")
        .when(json_type != "number", json_type)
        .when(wire.read_integer(value).isNull(), "double")
        .otherwise("long")
    )
    return (
        _with_fields(
            ensure_parallelism(lines).groupBy("file_name", canonical_line).count()
        )
        .select("file_name", "count", explode_outer("fields"))
        .filter("key IS NOT NULL")
        .withColumn("kind", wire.get_json_type(value))
        .groupBy(
            wire.unmark(col("key")).alias("field_name"), value_type.alias("value_type")
        )
        .agg(F.sum("count").alias("line_count"), F.min("file_name").alias("first_file"))
    )


def infer_schema(statistics: DataFrame) -> DataFrame:
    """Infer the narrowest type per key from the `field_statistics` of any number of runs."""
    is_null = col("value_type") == "null"
    observed_types = sort_array(collect_set(when(~is_null, col("value_type"))))
    return statistics.groupBy("field_name").agg(
        _narrowest_common_type(observed_types).alias("inferred_type"),
        F.sum("line_count").alias("line_count"),
        F.sum(when(is_null, col("line_count")).otherwise(0)).alias("null_count"),
        F.min("first_file").alias("first_file"),
    )


def evolve_schema(schema: DataFrame, statistics: DataFrame) -> DataFrame:
    """Merge new `field_statistics` into the previous schema to produce the next version.

    Each field has the `value_types` seen so far, its `inferred_type`, a `change_type` (`added`,
    `retyped` or `unchanged`), and the number of `new_lines` that contain it.
    """
    existing_fields = schema.select(
        "field_name",
        explode_outer("value_types").alias("value_type"),
        col("inferred_type").alias("former_type"),
    )
    change_type = (
        when(isnull("former_type"), "added")
        .when(expr("former_type != inferred_type"), "retyped")
        .otherwise("unchanged")
    )
    return (
        existing_fields.unionByName(statistics, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            sort_array(collect_set(expr("nullif(value_type, 'null')"))).alias(
                "value_types"
            ),
            F.max("former_type").alias("former_type"),
            zeroifnull(F.sum("line_count")).alias("new_lines"),
        )
        .withColumn("inferred_type", _narrowest_common_type(col("value_types")))
        .withColumn("change_type", change_type)
        .drop("former_type")
    )


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Return one row for each key in a trade payload that the wire format does not define."""
    fields, value = col("fields"), col("value")
    payload = from_json(
        when(fields["$data"].startswith("{"), fields["$data"]), _FIELDS_TYPE
    )
    is_trade = coalesce(fields["$e"] == "$trade", lit(True))
    return (
        _with_fields(
            ensure_parallelism(lines).filter(~layouts.matches_known_layout("raw_line"))
        )
        .withColumn("fields", coalesce(wire.deduplicate_map_keys(payload), fields))
        .select("file_name", "line_no", explode(when(is_trade, fields)))
        .select(
            "file_name",
            "line_no",
            wire.unmark(col("key")).alias("field_name"),
            wire.get_json_type(value).alias("json_type"),
            wire.unmark(value).alias("string_value"),
        )
        .filter(~col("field_name").isin(*wire.KNOWN_KEYS))
    )


def _narrowest_common_type(types: Column) -> Column:
    """Return the narrowest type that can represent every type in a sorted array."""
    return (
        when(size(types) == 1, types[0])
        .when(types == lit(["double", "long"]), "double")
        .otherwise("string")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into a top-level `fields` map, keeping the `wire.mark_strings` markers."""
    return lines.withColumn("fields", wire.parse_marked_fields("raw_line"))
