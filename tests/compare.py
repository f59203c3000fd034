"""Helpers for comparing Spark results with each other and with DuckDB."""

from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet dataset in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as named tuples, with timestamps in epoch milliseconds."""
    record_type = namedtuple("Record", df.columns, rename=True)
    return [
        record_type(*row.values())
        for row in _cast_to_milliseconds(df.toArrow()).to_pylist()
    ]


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Run `assert_same_rows` against expected tuples in the format returned by `records`."""
    actual_table = _cast_to_milliseconds(actual.toArrow())
    expected_rows = [
        dict(zip(actual_table.column_names, row, strict=True)) for row in expected
    ]
    assert_same_rows(
        actual_table, pa.Table.from_pylist(expected_rows, actual_table.schema), ordered
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, comparing doubles to nine significant digits."""
    actual, expected = (
        _normalize_for_comparison(result, ordered) for result in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.type == pa.float64():
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-12, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = left.equals(right) or [a == b for a, b in zip(left, right)]
        if not np.all(matches):
            mismatch_index = int(np.argmin(matches))
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def _cast_to_milliseconds(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("ms")).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _normalize_for_comparison(result: DataFrame | pa.Table, ordered: bool) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(list(zip(table.column_names, types))))
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return (
        table
        if ordered
        else table.sort_by([(field.name, "ascending") for field in sort_fields])
    )
