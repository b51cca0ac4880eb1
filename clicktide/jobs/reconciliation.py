"""Streaming jobs that reconcile app orders with provider payments.

Except in `reconcile_as_rows_arrive`, rows are buffered until both feeds' watermarks pass them, so
results do not depend on which feed is ahead, and an idle feed blocks all output. Each job appends
its rows exactly once to a sink under `output` and checkpoints pending rows and timers under
`restart`. Rows that arrive behind the watermark go to a separate sink, ``<label>-late``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clicktide.analytics.payments import (
    INTERVAL_STATE_COLUMNS,
    advance_interval_pairs,
    advance_payment_alerts,
)
from clicktide.analytics.reconciliation import (
    APP,
    ARRIVAL_ORDER,
    DEFAULT_TIMEOUTS,
    ENTRY_COLUMNS,
    OUTCOME_COLUMNS,
    PAY,
    Waits,
    advance_on_arrival,
    advance_outcomes,
    union_order_feeds,
    outcome_rates,
    reconcile,
    filter_valid_rows,
)
from clicktide.functions.clock import MINUTE
from clicktide.functions.report_lines import reconciliation_line
from clicktide.operators.joins import lookup_join, union_by_name
from clicktide.operators.keyed import SAVED_STATE_SCHEMA
from clicktide.operators.progress import IncrementalResult
from clicktide.sources.feeds import APP_ORDERS, PAYMENTS
from clicktide.sources.scratch import materialize, scratch_scope
from clicktide.sources.sinks import Sink
from clicktide.sources.versioned import VersionedTable
from clicktide.streaming.arrival import ArrivalClock
from clicktide.streaming.job import END_MARKER_MS, MicroBatch, StreamJob
from clicktide.streaming.options import LIVE, StreamOptions

# Sink labels and schemas for `reconcile_and_set_aside`.
OUTCOMES = "outcomes"
ON_TIME = "on-time"
SET_ASIDE = "set-aside"
PROGRESS = "progress"
_SINK_COLUMNS = {
    OUTCOMES: f"{OUTCOME_COLUMNS}, at_ms bigint",
    ON_TIME: f"side string, {PAYMENTS.schema}",
    SET_ASIDE: f"side string, {PAYMENTS.schema}",
    PROGRESS: "number bigint, until_ms bigint",
}


def reconcile_streams(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    waits: Waits = DEFAULT_TIMEOUTS,
) -> DataFrame:
    """Match orders one-to-one with payments and alert when either side times out."""

    def step(events: DataFrame, state: DataFrame, until_ms: int) -> IncrementalResult:
        outcomes, next_state = advance_outcomes(events, state, until_ms, waits)
        return IncrementalResult(
            outcomes.withColumn("message", reconciliation_line()), next_state
        )

    job = StreamJob(spark, output, restart, options)
    sink = job.append_stepwise(
        _read_order_feeds(job, orders, payments),
        "reconciliation",
        f"{OUTCOME_COLUMNS}, message string",
        step,
        waits.carried_columns,
    )
    job.run()
    return sink.read()


def reconcile_as_rows_arrive(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    waits: Waits = DEFAULT_TIMEOUTS,
) -> DataFrame:
    """Match orders with payments as soon as both arrive, without dropping late rows.

    Rows are processed in `received_ms` order rather than buffered and sorted by event time. Only
    alerts wait for the slower feed, so a lagging feed extends the effective timeouts.
    """
    job = StreamJob(spark, output, restart, options)
    sink = job.sink("reconciliation", f"{OUTCOME_COLUMNS}, message string")
    clock = ArrivalClock(job, sink.label, (APP, PAY), ARRIVAL_ORDER)
    step = partial(advance_on_arrival, waits=waits)
    reconcile_batch = job.carrying(
        "waiting", step, f"order_id string, {SAVED_STATE_SCHEMA}"
    )

    def process_batch(batch: MicroBatch) -> None:
        outcomes = reconcile_batch(clock.advance(batch))
        sink.put(outcomes.withColumn("message", reconciliation_line()), batch)

    events = union_order_feeds(
        job.with_signals(job.read(APP_ORDERS, orders, "received_ms")),
        job.read(PAYMENTS, payments, "received_ms"),
    )
    advances_watermark = col("order_id").isNotNull() | (col("ts_ms") == END_MARKER_MS)
    job.each_batch(
        events.filter(advances_watermark).dropna(subset=["ts_ms"]),
        sink.label,
        process_batch,
    )
    job.run()
    return sink.read()


def reconcile_and_set_aside(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    waits: Waits = DEFAULT_TIMEOUTS,
) -> DataFrame:
    """Reconcile the streams and persist the data `correct_outcomes` needs to apply late rows.

    A row is late if, in `received_ms` order, both feeds have already delivered an event time that
    exceeds its own by more than the watermark delay. This is independent of micro-batch boundaries.
    Valid rows go to the 'set-aside' sink if late and to 'on-time' otherwise. On-time rows are
    reconciled into 'outcomes'.
    """
    job = StreamJob(spark, output, restart, options)
    sinks = {label: job.sink(label, schema) for label, schema in _SINK_COLUMNS.items()}
    clock = ArrivalClock(job, OUTCOMES, (APP, PAY), ARRIVAL_ORDER)
    pending_table = job.state_table("not-final", _SINK_COLUMNS[ON_TIME])
    reconcile_batch = job.carrying(
        OUTCOMES, partial(advance_outcomes, waits=waits), waits.carried_columns
    )

    def process_batch(input_batch: MicroBatch, delayed: DataFrame | None) -> None:
        if delayed is not None:
            input_batch = replace(
                input_batch, rows=union_by_name(input_batch.rows, delayed)
            )
        batch = clock.advance(input_batch)
        is_late = col("ts_ms") < col("clock_ms")
        is_final = col("ts_ms") < batch.until_ms
        pending = union_by_name(
            pending_table.read(before=batch.number), batch.rows.filter(~is_late)
        )
        pending_table.replace_all(batch.number, pending.filter(~is_final))
        progress_cols = {"number": lit(batch.number), "until_ms": lit(batch.until_ms)}
        for label, df in {
            OUTCOMES: reconcile_batch(replace(batch, rows=pending.filter(is_final))),
            ON_TIME: batch.rows.filter(~is_late),
            SET_ASIDE: batch.rows.filter(is_late),
            PROGRESS: spark.range(0, 1, 1, 1).withColumns(progress_cols),
        }.items():
            sinks[label].put(df, batch)

    events = union_order_feeds(
        job.read_timed(APP_ORDERS, orders, time="received_ms"),
        job.read_timed(PAYMENTS, payments, time="received_ms"),
    )
    job.each_final_batch(filter_valid_rows(events), OUTCOMES, process_batch)
    job.run()
    return sinks[OUTCOMES].read()


def correct_outcomes(
    spark: SparkSession,
    output: str,
    waits: Waits = DEFAULT_TIMEOUTS,
    sink_format: str = "parquet",
) -> DataFrame:
    """Apply late rows to the outcomes of `reconcile_and_set_aside` and write the 'corrected' table.

    Only order IDs with late rows are reprocessed, up to the streaming job's watermark. That job
    may still be running. Reruns are no-ops until it makes further progress.
    """
    read_sink = partial(written_by_live_job, spark, output, sink_format=sink_format)
    batch_id, until_ms = (
        read_sink(PROGRESS).agg(F.max("number"), F.max("until_ms")).first()
    )
    corrected = VersionedTable(spark, f"{output}/corrected", _SINK_COLUMNS[OUTCOMES])
    if batch_id is None or corrected.has(batch_id):
        return corrected.read()
    with scratch_scope(spark):
        late_ids = materialize(read_sink(SET_ASIDE).select("order_id").distinct())
        affected_events = union_by_name(
            lookup_join(read_sink(ON_TIME), late_ids, ["order_id"], "left_semi"),
            read_sink(SET_ASIDE),
        )
        unchanged = lookup_join(
            read_sink(OUTCOMES), late_ids, ["order_id"], "left_anti"
        )
        all_outcomes = union_by_name(
            unchanged, reconcile(materialize(affected_events), waits)
        )
        corrected.replace_all(batch_id, all_outcomes.filter(col("at_ms") < until_ms))
    return corrected.read()


def written_by_live_job(
    spark: SparkSession, output: str, label: str, sink_format: str = "parquet"
) -> DataFrame:
    """Read one of the sinks written by `reconcile_and_set_aside`."""
    return Sink(spark, output, label, _SINK_COLUMNS[label], sink_format).read()


def monitor_outcome_rates(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    waits: Waits = DEFAULT_TIMEOUTS,
    period_ms: int = MINUTE,
) -> DataFrame:
    """Emit match counts, alert counts and match rates per order channel as each window closes."""

    def step(events: DataFrame, state: DataFrame, until_ms: int) -> IncrementalResult:
        closed_until_ms = until_ms - until_ms % period_ms
        outcomes, next_state = advance_outcomes(events, state, closed_until_ms, waits)
        return IncrementalResult(outcome_rates(outcomes, period_ms), next_state)

    job = StreamJob(spark, output, restart, options)
    sink = job.append_stepwise(
        _read_order_feeds(job, orders, payments),
        "outcome-rates",
        "start_ms bigint, channel string, matched bigint, payment_missing bigint, "
        "app_missing bigint, match_rate double",
        step,
        waits.carried_columns,
        period_ms,
    )
    job.run()
    return sink.read()


def pair_by_interval(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    waits: Waits = DEFAULT_TIMEOUTS,
) -> DataFrame:
    """Interval-join orders to payments on order ID and report unmatched rows.

    By default, an order matches all of its payments in the following 5 seconds.
    """
    job = StreamJob(spark, output, restart, options)
    sink = job.append_stepwise(
        _read_order_feeds(job, orders, payments),
        "interval-pairs",
        "order_id string, outcome string, app_seq bigint, app_ts_ms bigint, "
        "pay_seq bigint, pay_ts_ms bigint, pay_status string",
        lambda *step_args: advance_interval_pairs(*step_args, waits),
        INTERVAL_STATE_COLUMNS,
    )
    job.run()
    return sink.read()


def alert_on_missing_payments(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    wait_ms: int = DEFAULT_TIMEOUTS.app_ms,
) -> DataFrame:
    """Alert on every order with no payment event within `wait_ms` (5 seconds by default)."""
    job = StreamJob(spark, output, restart, options)
    sink = job.append_stepwise(
        _read_order_feeds(job, orders, payments),
        "payment-missing",
        "seq bigint, order_id string, channel string, ts_ms bigint, alert_ms bigint",
        lambda *step_args: advance_payment_alerts(*step_args, wait_ms),
        ENTRY_COLUMNS,
    )
    job.run()
    return sink.read()


def _read_order_feeds(job: StreamJob, orders: str, payments: str) -> DataFrame:
    required_cols = ("seq", "order_id", "channel", "status", "ts_ms")
    events = union_order_feeds(
        job.read_timed(APP_ORDERS.requiring(*required_cols), orders),
        job.read_timed(PAYMENTS.requiring(*required_cols), payments),
    )
    return filter_valid_rows(events)
