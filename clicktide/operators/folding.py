"""Reduce each window's values in order with a user-defined binary function."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from clicktide.operators.arrow_rows import (
    flush_to_arrow,
    repartition_and_sort,
    iter_tuples,
)
from clicktide.operators.slices import SLICE_COLUMN, Slices
from clicktide.operators.windows import BOUND_COLUMNS, Windows

Reducer = Callable[[Any, Any], Any]
# A partially reduced value and its input row count.
_PartialResult = tuple[Any, int]
_OUTPUT_BATCH_ROWS = 10_000


def window_reduce(
    df: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    value_col: str,
    reducer: Reducer,
    associative: bool = False,
    order_by: Sequence[str] = ("ts_ms", "seq"),
    time_col: str = "ts_ms",
) -> DataFrame:
    """Left-fold `value_col` with `reducer` per window and key, and add the row `count`.

    The reducer is any Python function of two values that returns one of the same type. Values are
    streamed in `order_by` order, so no group is held in memory. If the reducer is `associative`, a
    hot group is reduced in parallel slices; it need not be commutative. Otherwise one task must
    process the whole group. Sums, minima and similar aggregates are faster in `window_aggregate`.
    """
    return reduce_in_windows(
        windows.assign(df, time_col), keys, value_col, reducer, associative, order_by
    )


def reduce_in_windows(
    windowed_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    reducer: Reducer,
    associative: bool = False,
    order_by: Sequence[str] = ("ts_ms", "seq"),
) -> DataFrame:
    """Reduce already windowed rows like `window_reduce`. Also works on a stream's closed windows."""
    group_cols = [*BOUND_COLUMNS, *keys]
    required_cols = dict.fromkeys([*group_cols, *order_by, value_col])
    values = windowed_df.select(*required_cols, lit(1).cast("bigint").alias("count"))
    if associative and (slices := Slices(values, group_cols, order_by)).hot_keys:
        sliced = slices.number(values)
        values = _fold_groups(
            sliced, [*group_cols, SLICE_COLUMN], order_by, value_col, reducer, True
        )
        order_by = [SLICE_COLUMN]
    reduced = _fold_groups(
        values, group_cols, order_by, value_col, reducer, associative
    )
    return reduced.select(*group_cols, "count", value_col)


def _fold_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    reducer: Reducer,
    associative: bool,
) -> DataFrame:
    sorted_df = repartition_and_sort(df, group_cols, order_by).select(
        *group_cols, value_col, "count"
    )
    schema = sorted_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    fold = _reduce_pairwise if associative else reduce

    def merge(left: _PartialResult, right: _PartialResult) -> _PartialResult:
        return reducer(left[0], right[0]), left[1] + right[1]

    def iter_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, _PartialResult]]:
        for batch in batches:
            yield from zip(
                iter_tuples(batch, group_cols), iter_tuples(batch, [value_col, "count"])
            )

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = []
        for group_key, group_rows in groupby(iter_partials(batches), key=itemgetter(0)):
            output.append(group_key + fold(merge, map(itemgetter(1), group_rows)))
            if len(output) == _OUTPUT_BATCH_ROWS:
                yield from flush_to_arrow(output, arrow_schema)
        yield from flush_to_arrow(output, arrow_schema)

    return sorted_df.mapInArrow(fold_partition, schema)


def _reduce_pairwise(merge: Reducer, items: Iterator[Any]) -> Any:
    """Tree-reduce adjacent partials of equal size to avoid copying a growing result per item."""
    stack: list[Any] = []
    for index, item in enumerate(items):
        while index & 1:
            item = merge(stack.pop(), item)
            index >>= 1
        stack.append(item)
    return reduce(merge, stack)
