"""Tumbling and sliding event-time windows, with aggregations and user-defined transforms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    unix_millis,
    when,
    window,
)
from pyspark.sql.types import StructType

from clicktide.functions.clock import SECOND, floor_to
from clicktide.functions.columns import ColumnOrName, as_column
from clicktide.sources.schemas import conform_to_schema

# The watermarked timestamp column by which streams are windowed.
EVENT_TIME = "event_time"
BOUND_COLUMNS = ("start_ms", "end_ms")
# Grouping columns for a `finish` transform that aggregates a window further, in batch or streaming.
WINDOW_COLUMNS = ("window", *BOUND_COLUMNS)
_SPANS_PER_BLOCK = 6

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Windows:
    """Half-open windows that last `size_ms` and start at every multiple of `slide_ms`."""

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.slide_ms <= 0:
            raise ValueError(
                f"a window's length and slide must be positive, got {self}"
            )
        if self.slide_ms > self.size_ms:
            raise ValueError(
                f"a slide longer than the window would skip rows, got {self}"
            )

    @classmethod
    def tumbling(cls, size_ms: int) -> Windows:
        """Create contiguous, non-overlapping windows."""
        return cls(size_ms, size_ms)

    def assign(self, rows: DataFrame, time: ColumnOrName = "ts_ms") -> DataFrame:
        """Return one copy of each row per window containing it, with `start_ms` and `end_ms`.

        Rows with a null timestamp are dropped.
        """
        time = as_column(time)
        latest_start = floor_to(time, self.slide_ms)
        starts = [
            latest_start - offset_ms
            for offset_ms in range(0, self.size_ms, self.slide_ms)
        ]
        start = explode(array(*starts)) if len(starts) > 1 else latest_start
        windowed_df = rows.where(time.isNotNull()).withColumn("start_ms", start)
        windowed_df = windowed_df.withColumn("end_ms", self.end())
        return (
            windowed_df.where(time < col("end_ms"))
            if self.size_ms % self.slide_ms
            else windowed_df
        )

    def end(self) -> Column:
        """Derive the `end_ms` column from `start_ms`."""
        return (col("start_ms") + self.size_ms).alias("end_ms")


TUMBLING = Windows.tumbling(10 * SECOND)
SLIDING = Windows(10 * SECOND, 5 * SECOND)


def window_aggregate(
    rows: DataFrame,
    windows: Windows,
    aggregates: Sequence[Column],
    keys: Sequence[ColumnOrName] = (),
    finish: Transform | None = None,
    time: ColumnOrName = "ts_ms",
) -> DataFrame:
    """Aggregate incrementally by window and keys, with partial aggregation before the shuffle.

    `finish` receives the aggregated rows with their window bounds. It may select from them, or
    group them by `WINDOW_COLUMNS` to roll up all keys into one row per window.

    Batch input is windowed by `time`, in epoch milliseconds. A stream is windowed by the event time
    set in `with_event_time`, and emits each window once, when the watermark closes it.
    """
    if rows.isStreaming:
        size, slide = (
            f"{ms} milliseconds" for ms in (windows.size_ms, windows.slide_ms)
        )
        grouped = rows.groupBy(window(EVENT_TIME, size, slide), *keys)
        start = unix_millis("window.start")
    else:
        grouped = windows.assign(rows, time).groupBy(
            col("start_ms").alias("window"), *keys
        )
        start = col("window")
    aggregated_df = grouped.agg(*aggregates).select(
        start.alias("start_ms"), (start + windows.size_ms).alias("end_ms"), "*"
    )
    return (finish(aggregated_df) if finish else aggregated_df).drop("window")


def window_apply(
    rows: DataFrame,
    windows: Windows,
    transform: Transform,
    schema: StructType | str,
    time: ColumnOrName = "ts_ms",
) -> DataFrame:
    """Apply a full-window transform to a table; it may emit any number of rows matching `schema`.

    `transform` receives all rows of all windows, with `start_ms` and `end_ms`, as one DataFrame and
    groups it by these bounds, so windows of any size stay distributed across the cluster. To
    process one window at a time in memory, see `make_pandas_transform`.
    """
    return conform_to_schema(transform(windows.assign(rows, time)), schema)


def make_pandas_transform(
    func: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    keys: Sequence[str] = (),
    max_rows: int | None = None,
) -> Transform:
    """Wrap the pandas function ``func((start_ms, end_ms, *keys), rows)`` as a full-window transform.

    Each group must fit in a worker's memory. If `max_rows` is set, group sizes are checked first
    and the transform raises `ValueError` if any group exceeds it.
    """

    def apply(rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy(*BOUND_COLUMNS, *keys)
        if max_rows and (
            oversized := grouped.count().where(col("count") > max_rows).first()
        ):
            raise ValueError(
                f"too large for pandas, use DataFrame code or more keys: {oversized}"
            )
        return grouped.applyInPandas(func, schema)

    return apply


def trailing_sum(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value_column: str,
    span_ms: int,
    output_column: str,
) -> DataFrame:
    """Add `output_column`: the per-key sum of `value_column` over the last `span_ms`, current row included.

    `rows` must be pre-aggregated to one row per key and time. Each row is offset by a negative delta
    when it expires from the span, and the running sum restarts in each time block. Each window
    partition thus holds one block of a key, and the cost is linear however many rows share a span.
    """
    block_ms = _SPANS_PER_BLOCK * span_ms
    event_ms = col(time)
    amount = col(value_column)
    expiry_ms = event_ms + span_ms
    event_block = floor_to(event_ms, block_ms)
    expiry_block = floor_to(expiry_ms, block_ms)

    def make_delta(
        block: Column, timestamp_ms: Column, delta: Column, include_row: bool
    ) -> Column:
        row = when(
            lit(include_row), struct(*[c for c in rows.columns if c not in keys])
        )
        fields = {"_block": block, "_at": timestamp_ms, "_delta": delta, "_row": row}
        return struct(*[column.alias(name) for name, column in fields.items()])

    deltas = array(
        make_delta(event_block, event_ms, amount, True),
        when(
            expiry_block != event_block,
            make_delta(expiry_block, event_ms, amount, False),
        ),
        make_delta(expiry_block, expiry_ms, -amount, False),
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    return (
        rows.select(*keys, inline(deltas))
        .where(col("_block").isNotNull())
        .withColumn(output_column, F.sum("_delta").over(running_window))
        .where(col("_row").isNotNull())
        .select(*keys, "_row.*", output_column)
    )
