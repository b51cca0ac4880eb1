"""Event-time watermarking and buffering for streams.

The watermark is always the maximum `ts_ms` seen, minus the allowed out-of-order delay. Everything
strictly earlier is final: its windows close, its timers fire, and further rows for it are late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, lit, sequence, timestamp_millis

from clicktide.functions.columns import ColumnOrName
from clicktide.operators.windows import (
    BOUND_COLUMNS,
    EVENT_TIME,
    Windows,
    window_aggregate,
)


def with_event_time(
    stream: DataFrame, disorder_ms: int = 0, time_col: ColumnOrName = "ts_ms"
) -> DataFrame:
    """Add the watermarked `event_time` from epoch milliseconds, and drop rows that have none."""
    if disorder_ms < 0:
        raise ValueError(
            f"the tolerated disorder cannot be negative, got {disorder_ms}"
        )
    timestamped_df = stream.withColumn(EVENT_TIME, timestamp_millis(time_col)).dropna(
        subset=[EVENT_TIME]
    )
    return timestamped_df.withWatermark(EVENT_TIME, f"{disorder_ms} milliseconds")


def buffer_until_watermark(stream: DataFrame, period_ms: int = 1) -> DataFrame:
    """Emit each row once the watermark has passed its period, and drop late rows.

    Each output micro-batch contains complete periods, all later than those already emitted, so it
    can be passed to any batch code. Identical rows are collapsed and counted in `copies`. Rows are
    buffered in Spark's state store keyed by all columns, so no user, ID or window is a hot key.
    """
    return _buffer_rows(stream, Windows.tumbling(period_ms)).drop(*BOUND_COLUMNS)


def buffer_until_window_close(stream: DataFrame, windows: Windows) -> DataFrame:
    """Emit all rows of each window, with its bounds, in the micro-batch that closes it."""
    buffered_df = _buffer_rows(stream, windows)
    return buffered_df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _buffer_rows(stream: DataFrame, windows: Windows) -> DataFrame:
    columns = stream.drop(EVENT_TIME).columns
    return window_aggregate(stream, windows, [count("*").alias("copies")], columns)
