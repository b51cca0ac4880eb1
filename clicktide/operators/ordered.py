"""Skew-aware ordered scans per key: lag/lead, running totals and as-of values.

A window function sends all rows of a key to one task. If there are no hot keys, a scan is a plain
window function. Otherwise it runs per slice of each hot key and merges in the contribution of the
key's other slices from a summary table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from clicktide.functions.columns import ColumnOrName, as_column
from clicktide.operators.slices import SLICE_COLUMN, Slices


@dataclass(frozen=True)
class Fold:
    """An aggregate over the rows of a key that strictly precede, or follow, each row.

    `over` folds `value` over an ordered window. `slice_total` reduces a slice's values, given their
    sort positions, to a partial aggregate. `with_other_slices` merges the result within a slice
    with the fold over the other slices' partial aggregates.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    slice_total: Callable[[Column, Column], Column]
    with_other_slices: Callable[[Column, Column], Column]
    backwards: bool = False

    def along(self, value: Column, window: WindowSpec, order: Sequence[str]) -> Column:
        """Build the window expression that folds `value` over `window`, sorted by `order`."""
        sort_columns = [desc(name) if self.backwards else asc(name) for name in order]
        return self.over(value, window.orderBy(*sort_columns))


def row_before(*columns: ColumnOrName) -> Fold:
    """Get a struct of `columns` from the previous row; null for a key's first row."""
    return Fold(struct(*columns), lambda row, w: lag(row).over(w), max_by, coalesce)


def row_after(*columns: ColumnOrName) -> Fold:
    """Get a struct of `columns` from the next row; null for a key's last row."""
    return Fold(struct(*columns), lambda row, w: lead(row).over(w), min_by, coalesce)


def latest_before(value: ColumnOrName) -> Fold:
    """Get the last non-null value in the preceding rows."""
    return Fold(
        as_column(value),
        _over_preceding_rows(lambda value: last(value, ignorenulls=True)),
        lambda value, position: max_by(value, when(value.isNotNull(), position)),
        coalesce,
    )


def max_before(value: ColumnOrName) -> Fold:
    """Get the maximum over the preceding rows; null if they have no non-null value."""
    return Fold(
        as_column(value), _over_preceding_rows(F.max), lambda v, _: F.max(v), greatest
    )


def min_before(value: ColumnOrName) -> Fold:
    """Get the minimum over the preceding rows; null if they have no non-null value."""
    return Fold(
        as_column(value), _over_preceding_rows(F.min), lambda v, _: F.min(v), least
    )


def min_after(value: ColumnOrName) -> Fold:
    """Get the minimum over the following rows; null if they have no non-null value."""
    return replace(min_before(value), backwards=True)


def sum_before(value: ColumnOrName) -> Fold:
    """Sum `value` over the preceding rows; 0 for a key's first row."""
    return Fold(
        as_column(value),
        lambda value, window: zeroifnull(_over_preceding_rows(F.sum)(value, window)),
        lambda value, _: F.sum(value),
        lambda slice_sum, other_slices_sum: slice_sum + zeroifnull(other_slices_sum),
    )


def sum_after(value: ColumnOrName) -> Fold:
    """Sum `value` over the following rows; 0 for a key's last row."""
    return replace(sum_before(value), backwards=True)


def count_before() -> Fold:
    """Count the preceding rows."""
    return sum_before(lit(1))


def _over_preceding_rows(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **folds: Fold
) -> DataFrame:
    """Add one column per fold, with each key's rows sorted by `order` ascending, nulls first.

    `order` should be unique within a key. Without keys, the whole table is one sequence.
    """
    return scan_slices(rows, Slices(rows, keys, order), **folds)


def scan_slices(rows: DataFrame, slices: Slices, **folds: Fold) -> DataFrame:
    """Run `scan` with precomputed slices, for example when one scan builds on another."""

    def build_window_columns(*partition_columns: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_columns)
        return {
            name: fold.along(fold.value, window, slices.order)
            for name, fold in folds.items()
        }

    if not slices.hot_keys:
        return rows.withColumns(build_window_columns(*slices.keys))
    merged_columns = [
        fold.with_other_slices(col(name), col(f"_other_{name}")).alias(name)
        for name, fold in folds.items()
    ]
    return (
        slices.number(rows)
        .withColumns(build_window_columns(*slices.keys, SLICE_COLUMN))
        .join(broadcast(_fold_other_slices(rows, slices, folds)), SLICE_COLUMN, "left")
        .select(*rows.columns, *merged_columns)
    )


def _fold_other_slices(
    rows: DataFrame, slices: Slices, folds: dict[str, Fold]
) -> DataFrame:
    """Compute each fold over the key's other slices. The result is bounded: one row per slice."""
    position = struct(*slices.order)
    slice_totals = [
        fold.slice_total(fold.value, position).alias(name)
        for name, fold in folds.items()
    ]
    other_slice_columns = [
        fold.along(col(name), Window.partitionBy(slices.owner()), [SLICE_COLUMN]).alias(
            f"_other_{name}"
        )
        for name, fold in folds.items()
    ]
    hot_key_df = slices.number(rows.filter(slices.may_be_hot()))
    return (
        hot_key_df.groupBy(SLICE_COLUMN)
        .agg(*slice_totals)
        .select(SLICE_COLUMN, *other_slice_columns)
    )
