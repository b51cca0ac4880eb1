"""Conversions between Arrow batches and Python values for row-by-row processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from clicktide.functions.columns import ColumnOrName


def repartition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Repartition by `group_cols` and sort each group by `order_by`, spilling to disk if needed.

    The partition count is explicit, as Spark would otherwise coalesce partitions by data size
    without accounting for the cost of Python processing.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *group_cols).sortWithinPartitions(
        *group_cols, *order_by
    )


def iter_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    """Iterate over the batch's rows as tuples of the given `columns`."""
    return zip(*(_to_pylist(batch[name]) for name in columns))


def flush_to_arrow(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield the buffered `rows`, if any, as one Arrow batch, then clear the list."""
    if rows:
        columns = zip(zip(*rows, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, dtype) for values, dtype in columns], schema=schema
        )
        rows.clear()


def _to_pylist(column: pa.Array) -> list:
    """Convert like `to_pylist`, but several times faster where conversion via NumPy is lossless."""
    if column.null_count == len(column):
        return [None] * len(column)
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_integer or column.type in (pa.string(), pa.bool_()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
