"""Small helpers for column arguments and large constants."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, get, lit
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def json_literal(text: str, data_type: DataType | str, **options: str) -> Column:
    """Build a literal of any size and type from JSON in one call. The optimizer constant-folds it."""
    return from_json(lit(text), data_type, options)


def lookup_int(values: Sequence[int | None], index: ColumnOrName) -> Column:
    """Return ``values[index]``, or null if the index is out of range."""
    return get(json_literal(json.dumps(list(values)), "array<int>"), as_column(index))
