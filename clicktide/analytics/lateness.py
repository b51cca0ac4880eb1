"""Late data audits of a stored feed: what a streaming job would have seen, fired and dropped.

Rows arrive in `seq` order. The watermark is the maximum `ts_ms` so far, minus the watermark delay,
minus one millisecond; a row at or below it is late. Rows with a null timestamp are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from clicktide.analytics.follow_ups import FOLLOW_UP_DELAY_MS
from clicktide.functions.clock import HOUR, MINUTE, SECOND
from clicktide.operators.joins import tagged_union, lookup_join
from clicktide.operators.ordered import max_before, min_after, scan
from clicktide.operators.windows import BOUND_COLUMNS, Windows
from clicktide.sources.scratch import materialize

WATERMARK_DELAY_CANDIDATES_MS = (0, 100, SECOND, 10 * SECOND, MINUTE, HOUR)


def with_high_watermark(df: DataFrame) -> DataFrame:
    """Add `high_ms`, the maximum `ts_ms` of all earlier arrivals (null for the first row)."""
    return scan(
        df.filter(col("ts_ms").isNotNull()), [], ["seq"], high_ms=max_before("ts_ms")
    )


def watermarks_on_arrival(df: DataFrame, watermark_delay_ms: int = 0) -> DataFrame:
    """Return the watermark at each row's arrival and whether the row was late."""
    watermark = col("high_ms") - watermark_delay_ms - 1
    is_late = coalesce(col("ts_ms") <= watermark, lit(False))
    return with_high_watermark(df).select(
        "seq", "ts_ms", watermark.alias("watermark_ms"), is_late.alias("is_late")
    )


def compute_timer_firings(
    clicks: DataFrame, delay_ms: int = FOLLOW_UP_DELAY_MS
) -> DataFrame:
    """Find the arrival that fired each user's follow-up timers and the watermark at that point.

    A timer that is already overdue when set fires immediately. Any other timer is shared by the
    user's clicks in that millisecond and fired by the first click after its due time, which always
    advances the watermark. Timers still pending at the end of the input have no firing click.
    """
    event_time = col("ts_ms")
    high_watermark = col("high_ms")
    arrivals = materialize(
        with_high_watermark(clicks.select("seq", "user_name", "ts_ms"))
    )
    watermark = greatest(event_time, high_watermark) - 1
    firing = struct(col("seq").alias("fired_seq"), watermark.alias("watermark_ms"))
    timers = arrivals.select(
        "seq",
        "user_name",
        (event_time + delay_ms).alias("due_ms"),
        when(event_time + delay_ms <= watermark, firing).alias("at_once"),
    )
    watermark_advances = arrivals.filter(
        high_watermark.isNull() | (event_time > high_watermark)
    ).select("seq", watermark.alias("due_ms"), firing.alias("firing"))
    # Each new watermark sorts immediately after the last timer due at or before it.
    timeline = scan(
        tagged_union("kind", timer=timers, watermark=watermark_advances),
        [],
        ["due_ms", "kind", "seq"],
        next_firing=min_after("firing"),
    )
    return (
        timeline.filter(col("kind") == "timer")
        .groupBy(
            "user_name", "due_ms", coalesce("at_once", "next_firing").alias("firing")
        )
        .agg(F.min("seq").alias("set_seq"), count("*").alias("clicks"))
        .select("set_seq", "user_name", "due_ms", "clicks", "firing.*")
    )


def count_late_rows_by_delay(
    df: DataFrame,
    watermark_delays_ms: Sequence[int] = WATERMARK_DELAY_CANDIDATES_MS,
    size_ms: int = 10 * SECOND,
) -> DataFrame:
    """For each watermark delay, count late rows and rows dropped because their window closed."""
    high_watermark = col("high_ms")
    window_aggs = [count("*").alias("clicks")]
    delay_summaries = []
    for delay_ms in watermark_delays_ms:
        late_col = f"late_{delay_ms}"
        dropped_col = f"dropped_{delay_ms}"
        window_aggs += [
            count_if(col("ts_ms") < high_watermark - delay_ms).alias(late_col),
            count_if(col("end_ms") <= high_watermark - delay_ms).alias(dropped_col),
        ]
        delay_summaries.append(
            struct(
                lit(delay_ms).cast("bigint").alias("disorder_ms"),
                zeroifnull(F.sum("clicks")).alias("clicks"),
                zeroifnull(F.sum(late_col)).alias("late_clicks"),
                zeroifnull(F.sum(dropped_col)).alias("dropped_clicks"),
                count_if(col(dropped_col) > 0).alias("windows_hit"),
            )
        )
    windowed = Windows.tumbling(size_ms).assign(with_high_watermark(df))
    totals = (
        windowed.groupBy("start_ms")
        .agg(*window_aggs)
        .agg(array(*delay_summaries).alias("all"))
    )
    return totals.select(inline("all"))


def compute_window_closings(clicks: DataFrame, size_ms: int = 10 * SECOND) -> DataFrame:
    """Return when each window closed, with its final counts and the streaming counts at close."""
    windowed = Windows.tumbling(size_ms).assign(clicks)
    first_arrivals = windowed.groupBy(*BOUND_COLUMNS).agg(
        F.min("seq").alias("seq"), min_by("received_ms", "seq").alias("received_ms")
    )
    closing_arrival = min_after(struct("seq", "received_ms"))
    closings = scan(
        materialize(first_arrivals), [], ["start_ms"], closer=closing_arrival
    ).select(
        "start_ms",
        col("closer.seq").alias("closed_seq"),
        (col("closer.received_ms") - col("end_ms")).alias("close_delay_ms"),
    )
    window_keys = [*BOUND_COLUMNS, "closed_seq", "close_delay_ms"]
    is_before_close = coalesce(col("seq") < col("closed_seq"), lit(True))
    return (
        lookup_join(windowed, closings, ["start_ms"])
        .groupBy(*window_keys, "user_name")
        .agg(count("*").alias("clicks"), count_if(is_before_close).alias("live_clicks"))
        .groupBy(*window_keys)
        .agg(
            F.sum("clicks").alias("pv"),
            count("*").alias("uv"),
            F.sum("live_clicks").alias("live_pv"),
            count_if(col("live_clicks") > 0).alias("live_uv"),
        )
    )
