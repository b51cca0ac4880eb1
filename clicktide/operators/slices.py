"""Detect hot keys that are too large for one task and split them into slices of consecutive rows.

Slice boundaries come from a bounded sample and are then fixed, so a retried task assigns every row
to the same slice. They affect only how work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    shiftright,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from clicktide.functions.columns import lookup_int, json_literal

SLICE_COLUMN = "_slice"
# Session config for the minimum number of rows per slice when splitting a key.
MIN_SLICE_ROWS_KEY = "spark.clicktide.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
# Caps the sample, the boundary list and any table with one row per slice, regardless of input size.
MAX_SLICES = 32_768

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
# A string prefix is as good a boundary as the full value, and keeps the sample and query plan small.
_MAX_BOUNDARY_CHARS = 100
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class _HotKey(NamedTuple):
    """A hot key's column values and the lower bounds of its slices, as JSON objects."""

    values: str
    cuts: list[str]


class Slices:
    """A range partitioning of each hot key's rows into slices, by `order`.

    Slice 0 holds all keys that are not split. Hot key slices have sequential IDs starting at 1,
    and `hot_keys` holds the range of slice IDs for each hot key.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self._key_hash = xxhash64(lit(0), *keys)
        self._position = [self._key_hash.alias("_key_hash"), *order]
        self._key_type = rows.select(*keys).schema
        self._position_type = rows.select(*self._position).schema.toNullable()
        self._by_hash = self._cut_hot_keys(rows.select(*keys, *order))

        self.hot_keys: list[range] = []
        self._owners: list[int | None] = [None]
        for key_index, key in enumerate(self._by_hash.values()):
            self.hot_keys.append(
                range(len(self._owners), len(self._owners) + len(key.cuts))
            )
            self._owners += [key_index] * len(key.cuts)

    def may_be_hot(self) -> Column:
        """Return a cheap hash filter that matches all hot key rows, with rare false positives."""
        return self._key_hash.isin(list(self._by_hash))

    def owner(self) -> Column:
        """Return the index in `hot_keys` of the key that owns a row's slice; null for slice 0."""
        return lookup_int(self._owners, SLICE_COLUMN)

    def number(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID, found by binary search over the sorted boundaries.

        Each search step is a separate projection, which keeps the search in generated code.
        """
        rows = rows.withColumn(SLICE_COLUMN, lit(0))
        boundaries_passed = col(SLICE_COLUMN)
        if not self.hot_keys:
            return rows
        boundaries = [
            boundary for key in self._by_hash.values() for boundary in key.cuts
        ]
        position = struct(*self._position).cast(self._position_type)
        rows = rows.withColumn("_position", when(self.may_be_hot(), position))
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints = _json_array_literal(
                boundaries[2**bit - 1 :: 2 ** (bit + 1)], self._position_type
            )
            in_upper_half = col("_position") >= get(
                midpoints, shiftright(boundaries_passed, bit + 1)
            )
            rows = rows.withColumn(
                SLICE_COLUMN,
                when(in_upper_half, boundaries_passed + 2**bit).otherwise(
                    boundaries_passed
                ),
            )

        hot_key_values = _json_array_literal(
            [key.values for key in self._by_hash.values()], self._key_type
        )
        matches_hot_key = boundaries_passed > 0
        for name in self.keys:
            matches_hot_key &= get(hot_key_values, self.owner())[name].eqNullSafe(
                col(name)
            )
        slice_id = when(matches_hot_key, boundaries_passed).otherwise(0)
        # The explode acts as an optimizer barrier. Without it, any filter or join on the slice ID
        # would inline the search steps into one expression of exponential size.
        return rows.withColumn(SLICE_COLUMN, explode(array(slice_id))).drop("_position")

    def _cut_hot_keys(self, rows: DataFrame) -> dict[int, _HotKey]:
        """Return the hot keys and their sampled slice boundaries, ordered by key hash."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_slices = min(MAX_SLICES, _SLICES_PER_PARTITION * num_partitions)
        rows_per_slice = self._rows_per_slice(rows, target_slices)
        if rows_per_slice is None:
            return {}
        fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
        json_columns = [
            to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)
            for columns in (self.keys, self._position)
        ]
        string_columns = [
            name
            for name, dtype in rows.dtypes
            if dtype == "string" and name not in self.keys
        ]
        sample = (
            rows.sample(fraction, seed=2)
            .withColumns(
                {
                    name: substring(name, 1, _MAX_BOUNDARY_CHARS)
                    for name in string_columns
                }
            )
            .orderBy(self._key_hash, *self.keys, *self.order)
            .limit(4 * target_slices * _SAMPLES_PER_SLICE)
            .select(self._key_hash, *json_columns)
            .collect()
        )
        stride = max(1, int(rows_per_slice * fraction))
        hot_keys = {}
        for (key_hash, values), key_sample in groupby(sample, key=lambda row: row[:2]):
            if boundaries := [position for *_, position in key_sample][stride::stride]:
                # Its order columns are null, so this boundary sorts before all of the key's rows.
                first_boundary = f'{{"_key_hash":{key_hash}}}'
                hot_keys[key_hash] = _HotKey(
                    values, list(dict.fromkeys([first_boundary, *boundaries]))
                )
        return hot_keys

    def _rows_per_slice(self, rows: DataFrame, target_slices: int) -> float | None:
        """Return a slice size giving at most `target_slices` slices, or None if no key needs splitting."""
        min_rows = int(
            rows.sparkSession.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS))
        )
        if not self.keys:
            # An unkeyed table would run in one task and leave the rest idle, so use a much lower minimum.
            return max(1, min_rows / 100, rows.count() / target_slices)
        fraction = min(1.0, _SAMPLES_PER_SLICE / min_rows)
        key_counts_df = rows.sample(fraction, seed=1).groupBy(*self.keys).count()
        sample_size, max_key_sample_size = (
            key_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        rows_per_slice = max(min_rows, sample_size / fraction / target_slices)
        return (
            rows_per_slice
            if max_key_sample_size / fraction > 2 * rows_per_slice
            else None
        )


def _json_array_literal(
    json_objects: Sequence[str], element_type: StructType
) -> Column:
    return json_literal(
        f"[{','.join(json_objects)}]", ArrayType(element_type), **_LOSSLESS_JSON_OPTIONS
    )
