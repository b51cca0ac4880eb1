"""Per-row event-time clocks that make results independent of micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from clicktide.functions.clock import END_OF_TIME_MS
from clicktide.operators.clocks import INITIAL_CLOCK_MS, with_min_clock
from clicktide.operators.joins import union_by_name
from clicktide.sources.scratch import materialize
from clicktide.streaming.job import END_MARKER_MS, MicroBatch, StreamJob


@dataclass(frozen=True)
class ClockedBatch(MicroBatch):
    """A batch with a per-row `clock_ms`. `reached_ms` is its final clock, ignoring end of input."""

    reached_ms: int


class ArrivalClock:
    """The minimum event-time clock across input sides, persisted in job state under `name`."""

    def __init__(
        self, job: StreamJob, name: str, sides: Sequence[str], arrival: Sequence[str]
    ) -> None:
        self._table = job.state_table(f"{name}-clocks", "side string, clock_ms bigint")
        self._sides, self._arrival = sides, arrival
        self._disorder_ms = job.options.disorder_ms

    def advance(self, batch: MicroBatch) -> ClockedBatch:
        """Compute the clock for each row. A marker row or the last batch signals end of input."""
        row_clock = col("ts_ms") - self._disorder_ms
        is_marker = col("ts_ms") == END_MARKER_MS
        by_side = union_by_name(
            self._table.read(before=batch.number), batch.rows
        ).groupBy("side")
        previous_clock = greatest(F.max("clock_ms"), lit(INITIAL_CLOCK_MS))
        clocks_df = by_side.agg(
            previous_clock.alias("before_ms"),
            greatest(previous_clock, F.max(when(~is_marker, row_clock))).alias(
                "clock_ms"
            ),
            bool_or(is_marker).alias("has_ended"),
        )
        clock_rows = clocks_df.collect()
        default_clocks = dict.fromkeys(self._sides, INITIAL_CLOCK_MS)
        self._table.replace_all(batch.number, clocks_df)

        start_clocks = default_clocks | {row.side: row.before_ms for row in clock_rows}
        reached_ms = min(
            (default_clocks | {row.side: row.clock_ms for row in clock_rows}).values()
        )
        has_ended = batch.is_last or any(row.has_ended for row in clock_rows)
        events_df = batch.rows.filter(~is_marker)
        return ClockedBatch(
            batch.number,
            batch.started_ms,
            materialize(
                with_min_clock(
                    events_df, start_clocks, self._arrival, self._disorder_ms
                )
            ),
            since_ms=min(start_clocks.values()),
            until_ms=END_OF_TIME_MS if has_ended else reached_ms,
            reached_ms=reached_ms,
        )
