"""Helpers for comparing results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = _as_arrow(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `result` has exactly the expected rows, comparing floats to nine digits."""
    actual = sorted(collect_tuples(result), key=_order)
    expected = sorted(expected, key=_order)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, zip(row, expected_row, strict=True))
        ), (row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_tables_equal(result: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that `result` and `expected` have the same column names, types and rows."""
    result = _as_arrow(result)
    expected = _as_arrow(expected)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, collect_tuples(expected))


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table, casting timestamps to timezone-naive UTC to match DuckDB."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _order(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _is_close(pair: tuple) -> bool:
    if all(isinstance(value, float) for value in pair):
        return math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-12)
    return pair[0] == pair[1]
