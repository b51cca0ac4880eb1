"""Stream processing with user-defined per-key handlers and event-time timers.

Each micro-batch goes through `keyed_process_incremental`, which splits hot keys and carries keys
with remaining state or timers over to the next one. Handlers should therefore clear unneeded state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, min_by, struct, when

from clicktide.operators.handlers import Handlers
from clicktide.operators.joins import union_by_name
from clicktide.operators.keyed import SAVED_STATE_SCHEMA, keyed_process_incremental
from clicktide.operators.progress import IncrementalResult
from clicktide.operators.windows import EVENT_TIME
from clicktide.sources.scratch import materialize
from clicktide.sources.sinks import Sink
from clicktide.streaming.arrival import ArrivalClock
from clicktide.streaming.event_time import buffer_until_watermark
from clicktide.streaming.job import MicroBatch, StreamJob


def append_processed(
    job: StreamJob,
    stream: DataFrame,
    label: str,
    keys: Sequence[str],
    handlers: Handlers,
    order_by: Sequence[str] = ("ts_ms", "seq"),
    dedup_condition: Column | None = None,
) -> Sink:
    """Configure `job` to run `handlers` on an event-time stream and append their output to a sink.

    Rows are processed once the watermark has passed them, sorted by `order_by`, which must have no
    ties. Timers fire between rows. The result equals that of `keyed_process` over the on-time rows,
    regardless of how they were delivered. Late rows go to the sink ``<label>-late``.

    Rows matching `dedup_condition` are deduplicated across the whole stream, keeping the first per
    key. Spark's state store tracks the keys already seen, so the handlers do not have to.
    """
    columns = stream.drop(EVENT_TIME).columns
    new_keys_df = None
    if dedup_condition is not None:
        candidates_df = buffer_until_watermark(
            stream.filter(dedup_condition).select(*keys, EVENT_TIME)
        )
        new_keys_df = candidates_df.select(*keys).dropDuplicates()

    def process_increment(
        df: DataFrame, state_df: DataFrame, until_ms: int
    ) -> IncrementalResult:
        if dedup_condition is not None:
            df = materialize(_deduplicate_rows(df, keys, order_by, dedup_condition))
        return keyed_process_incremental(
            df.select(columns), state_df, until_ms, keys, handlers, order_by
        )

    result_schema, state_schema = _result_and_state_schemas(stream, keys, handlers)
    return job.append_stepwise(
        stream,
        label,
        result_schema,
        process_increment,
        state_schema,
        beside=new_keys_df,
    )


def append_processed_on_arrival(
    job: StreamJob,
    stream: DataFrame,
    label: str,
    keys: Sequence[str],
    handlers: Handlers,
    arrival_order: Sequence[str] = ("seq",),
) -> Sink:
    """Like `append_processed`, but process every row with a `ts_ms` immediately, even if late.

    `stream` must be delivered in `arrival_order`. The watermark advances with each row, so the
    value that the handlers see does not depend on micro-batch boundaries.
    """
    result_schema, state_schema = _result_and_state_schemas(stream, keys, handlers)
    sink = job.sink(label, result_schema)
    state_table = job.state_table(label, state_schema)
    clock = ArrivalClock(job, label, ["feed"], arrival_order)

    def process_batch(input_batch: MicroBatch) -> None:
        batch = clock.advance(input_batch)
        state_df = state_table.read(before=input_batch.number)
        df = batch.rows.drop("side")
        output_df, new_state_df = keyed_process_incremental(
            df,
            state_df,
            batch.until_ms,
            keys,
            handlers,
            arrival_order,
            "clock_ms",
            batch.reached_ms,
        )
        sink.put(output_df, batch)
        if not batch.is_last:
            state_table.replace_all(batch.number, new_state_df)

    timestamped_df = job.with_signals(stream).dropna(subset=["ts_ms"])
    job.each_batch(timestamped_df.withColumn("side", lit("feed")), label, process_batch)
    return sink


def _result_and_state_schemas(
    stream: DataFrame, keys: Sequence[str], handlers: Handlers
) -> tuple[str, str]:
    """Return the DDL schemas of the results and the saved state."""
    key_schema = stream.select(*keys).schema.toNullable().toDDL()
    return f"{key_schema}, {handlers.schema}", f"{key_schema}, {SAVED_STATE_SCHEMA}"


def _deduplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], dedup_condition: Column
) -> DataFrame:
    """Drop rows matching `dedup_condition`, except the first for each new key.

    `df` holds the finalized rows, plus a marker row with null `copies` for each key that matches
    the condition for the first time.
    """
    is_new_key = col("copies").isNull()
    is_candidate = dedup_condition.eqNullSafe(True)
    first_row = min_by(struct(*df.columns), when(~is_new_key, struct(*order_by)))
    grouped = df.filter(is_new_key | is_candidate).groupBy(*keys)
    first_rows_df = grouped.agg(
        first_row.alias("_row"), bool_or(is_new_key).alias("_is_new")
    )
    return union_by_name(
        first_rows_df.filter("_is_new").select("_row.*"),
        df.filter(~is_new_key & ~is_candidate),
    )
