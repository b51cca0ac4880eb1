"""Compute the event-time clock (watermark) as of each row's arrival."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, greatest, lit, when

from clicktide.functions.clock import END_OF_TIME_MS
from clicktide.operators.ordered import max_before, scan

# Clock value of a feed before its first row arrives.
INITIAL_CLOCK_MS = -END_OF_TIME_MS


def with_min_clock(
    feed: DataFrame,
    start_clocks_ms: Mapping[str, int],
    arrival_order: Sequence[str],
    max_delay_ms: int = 0,
) -> DataFrame:
    """Add `clock_ms`, the minimum clock across all sides as each row arrives in `arrival_order`.

    A side's clock is its maximum `ts_ms` over preceding rows, minus `max_delay_ms`.
    `start_clocks_ms` maps each `side` to its clock before this batch of the feed.
    """
    watermark = col("ts_ms") - max_delay_ms
    running_maxima = {
        f"_{side}": max_before(when(col("side") == side, watermark))
        for side in start_clocks_ms
    }
    clocks = [
        greatest(f"_{side}", lit(start_ms))
        for side, start_ms in start_clocks_ms.items()
    ]
    scanned = scan(feed, [], arrival_order, **running_maxima)
    return scanned.withColumn("clock_ms", array_min(array(*clocks))).drop(
        *running_maxima
    )
