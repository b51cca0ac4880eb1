"""Follow-up events: each row is emitted on arrival and again when its timer fires."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clicktide.functions.clock import SECOND
from clicktide.operators.windows import Windows, window_aggregate

FOLLOW_UP_DELAY_MS = 10 * SECOND


def build_follow_up_events(
    df: DataFrame,
    keys: Sequence[str] = ("user_name",),
    delay_ms: int = FOLLOW_UP_DELAY_MS,
) -> DataFrame:
    """Return an 'arrival' event at each row's `ts_ms`, plus the `build_event_timers` events."""
    arrivals = df.filter(col("ts_ms").isNotNull()).select(
        lit("arrival").alias("kind"), "seq", *keys, col("ts_ms").alias("at_ms")
    )
    return arrivals.unionByName(build_event_timers(df, keys, delay_ms))


def build_event_timers(
    df: DataFrame,
    keys: Sequence[str] = ("user_name",),
    delay_ms: int = FOLLOW_UP_DELAY_MS,
) -> DataFrame:
    """Return one timer per key and millisecond, due `delay_ms` later, with the lowest source `seq`.

    Timers are never cancelled. Streaming input must have its watermark delayed by `delay_ms`; Spark
    then keeps each pending timer as a state row and emits it once event time passes its due time.
    """
    timers = window_aggregate(
        df, Windows.tumbling(1), [F.min("seq").alias("seq")], keys
    )
    due_time = (col("start_ms") + delay_ms).alias("at_ms")
    return timers.select(lit("timer").alias("kind"), "seq", *keys, due_time)
