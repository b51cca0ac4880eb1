"""Joins and sums over time intervals that avoid comparing all pairs of rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from clicktide.functions.clock import floor_to
from clicktide.operators.ordered import max_before, scan, sum_before
from clicktide.sources.scratch import materialize

# Sweep-line event types, in tie-breaking order for equal timestamps.
_ENTERS, _LEFT, _LEAVES = 0, 1, 2
_ROWS_PER_BLOCK = 64


class IntervalJoinResult(NamedTuple):
    """Matched `pairs` as `left` and `right` structs, and all `rows` with an `is_paired` flag."""

    pairs: DataFrame
    rows: DataFrame


def interval_join(
    df: DataFrame,
    is_left: Column,
    keys: Sequence[str],
    before_ms: int,
    after_ms: int,
    time_col: str = "ts_ms",
    tiebreak_col: str = "seq",
) -> IntervalJoinResult:
    """Join each left row to its key's right rows from `before_ms` before to `after_ms` after it.

    Both bounds are inclusive, and `tiebreak_col` must be unique within each side.

    Joining on key and time bucket would compare all rows in a dense bucket with each other, even
    if none match. Instead, a sweep-line scan indexes each key's right rows and counts, at each left
    row, how many have entered and exited its time range. The left row's matches are the indices
    between those counts, which an equi-join fetches in small blocks.
    """
    kind, event_time = col("_kind"), col(time_col)
    num_entered = col("_entered")
    num_exited = col("_left_behind")
    kinds = when(is_left, lit([_LEFT])).otherwise(lit([_ENTERS, _LEAVES]))
    offset_ms = (
        when(kind == _ENTERS, -after_ms).when(kind == _LEAVES, before_ms).otherwise(0)
    )
    scanned = scan(
        df.withColumn("_kind", explode(kinds)).withColumn(
            "_at", event_time + offset_ms
        ),
        keys,
        ["_at", "_kind", tiebreak_col],
        _entered=sum_before((kind == _ENTERS).cast("int")),
        _left_behind=sum_before((kind == _LEAVES).cast("int")),
        _last_left=max_before(when(kind == _LEFT, event_time)),
    )
    has_left_match = coalesce(col("_last_left") >= event_time - after_ms, lit(False))
    is_paired = when(kind == _LEFT, num_entered > num_exited).otherwise(has_left_match)
    flagged = materialize(
        scanned.filter(kind != _ENTERS).withColumn("is_paired", is_paired)
    )

    # Right rows exit in the order they enter, so `_left_behind` is also a right row's index.
    first_block, last_block = (
        floor(n / _ROWS_PER_BLOCK) for n in (num_exited, num_entered - 1)
    )
    row_struct = struct(*df.columns)
    matched = flagged.filter("is_paired")
    left_df = matched.filter(kind == _LEFT).select(
        *keys,
        explode(sequence(first_block, last_block)).alias("_block"),
        row_struct.alias("left"),
        num_entered,
        num_exited,
    )
    right_df = matched.filter(kind == _LEAVES).select(
        *keys,
        first_block.alias("_block"),
        row_struct.alias("right"),
        num_exited.alias("_number"),
    )
    pairs = left_df.join(right_df, [*keys, "_block"])
    return IntervalJoinResult(
        pairs.filter(col("_number").between(num_exited, num_entered - 1)).select(
            "left", "right"
        ),
        flagged.select(*df.columns, "is_paired"),
    )


def sum_active_intervals(
    intervals: DataFrame, value_cols: Sequence[str], period_ms: int
) -> DataFrame:
    """Sum `value_cols` over the intervals that are active at each point in time.

    Intervals run from `since_ms` (inclusive) to `until_ms` (exclusive). Each output row is such an
    interval within one `period`, over which the sums are constant.

    Each interval is clipped to the periods it overlaps and converted to a positive and a negative
    delta. Aggregating deltas per millisecond bounds the number of rows in a period's running sum.
    """
    since = col("since_ms")
    until = col("until_ms")
    period = col("period")
    first_period = floor_to(since, period_ms)
    last_period = floor_to(until - 1, period_ms)
    clipped_start = greatest(since, period)
    clipped_end = least(until, period + period_ms)
    deltas = stack(lit(2), clipped_start, lit(1), clipped_end, lit(-1)).alias(
        "since_ms", "sign"
    )
    running_window = Window.partitionBy("period").orderBy("since_ms")
    return (
        intervals.filter(since < until)
        .withColumn(
            "period", explode(sequence(first_period, last_period, lit(period_ms)))
        )
        .select("period", deltas, *value_cols)
        .groupBy("period", "since_ms")
        .agg(*[F.sum(col("sign") * col(name)).alias(name) for name in value_cols])
        .withColumns({name: F.sum(name).over(running_window) for name in value_cols})
        .withColumn("until_ms", lead(since).over(running_window))
        .filter(until.isNotNull())
    )
