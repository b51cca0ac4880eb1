"""Window reports whose only state between micro-batches is the rows of open windows.

Spark's built-in windowed aggregation writes every group to the state store, even if its window
closes in the same micro-batch. On a backlog, that is many times the size of the input. Here each
window is reported in the micro-batch that closes it, and only rows of open windows are persisted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit

from clicktide.functions.clock import floor_to
from clicktide.operators.joins import union_by_name
from clicktide.operators.windows import Windows
from clicktide.sources.sinks import Sink
from clicktide.streaming.job import END_MARKER_MS, MicroBatch, StreamJob

WindowReport = Callable[[DataFrame, Column], DataFrame]
# The watermark, stored with each open-window row. These always include the latest row.
_CLOSED_MS_COLUMN = "_closed_ms"


def append_closed_windows(
    job: StreamJob,
    stream: DataFrame,
    windows: Windows,
    label: str,
    schema: str,
    report: WindowReport,
) -> Sink:
    """Append ``report(df, is_closing)`` whenever the watermark on the stream's `ts_ms` advances.

    `is_closing` is a predicate on `end_ms` that selects the windows closing in this batch; the
    report must output only those. `df` contains all rows of those windows and may contain others.
    `stream` comes from `StreamJob.read`.
    """
    sink = job.sink(label, schema)
    event_time = col("ts_ms")
    state = job.state_table(
        f"{label}-open", f"{stream.schema.toDDL()}, {_CLOSED_MS_COLUMN} bigint"
    )

    def process_batch(batch: MicroBatch) -> None:
        df = union_by_name(batch.rows, state.read(before=batch.number))
        previous_watermark = F.max(_CLOSED_MS_COLUMN)
        candidate_watermark = F.max(event_time) - job.options.disorder_ms
        aggregates = (
            count_if(isnull(_CLOSED_MS_COLUMN)),
            previous_watermark,
            greatest(previous_watermark, candidate_watermark),
        )
        new_row_count, since_ms, until_ms = df.agg(*aggregates).first()
        if not new_row_count:
            return
        if until_ms != since_ms:
            is_closing = col("end_ms") <= until_ms
            if since_ms is not None:
                is_closing &= col("end_ms") > since_ms
            sink.put(
                report(
                    df.drop(_CLOSED_MS_COLUMN).filter(event_time < END_MARKER_MS),
                    is_closing,
                ),
                batch,
            )
        pending_df = df.filter(
            floor_to(event_time, windows.slide_ms) > until_ms - windows.size_ms
        )
        state.replace_all(
            batch.number, pending_df.withColumn(_CLOSED_MS_COLUMN, lit(until_ms))
        )

    job.each_stateless_batch(
        job.with_signals(stream).filter(event_time.isNotNull()), label, process_batch
    )
    return sink
