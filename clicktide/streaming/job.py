"""Framework for streaming jobs: file sources, labelled sinks and a single checkpoint folder."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, nvl, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktide.functions.clock import END_OF_TIME_MS, floor_to
from clicktide.operators.joins import union_by_name
from clicktide.operators.progress import IncrementalResult
from clicktide.operators.windows import EVENT_TIME, Transform
from clicktide.session import scoped_settings
from clicktide.sources.feeds import Feed
from clicktide.sources.files import SharedPath
from clicktide.sources.scratch import scratch_scope
from clicktide.sources.sinks import CONSOLE, SinkBatch, Sink
from clicktide.sources.versioned import VersionedTable
from clicktide.streaming.backlog import Backlog
from clicktide.streaming.event_time import buffer_until_watermark, with_event_time
from clicktide.streaming.options import LIVE, StreamOptions, Until
from clicktide.streaming.settings import TRACK_STATE_ROWS_KEY, preferred_settings

# End-of-input marker timestamp. It exceeds END_OF_TIME_MS even after any watermark delay.
END_MARKER_MS = 2 * END_OF_TIME_MS
_POLL_SECONDS = 0.2
_OFFSET_LOG_VERSION = "v1"
# Set on incoming rows: the lowest watermark at which the row counts as late.
_LATE_FROM_COLUMN = "_late_from_ms"
_STATELESS_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Delete shuffle files when their action ends, rather than at a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch(SinkBatch):
    """The rows of one trigger, during which the watermark moved from `since_ms` to `until_ms`."""

    rows: DataFrame
    since_ms: int
    until_ms: int

    @property
    def is_last(self) -> bool:
        """Whether the watermark has reached `END_OF_TIME_MS`, so no state needs to be saved."""
        return self.until_ms == END_OF_TIME_MS


IncrementalStep = Callable[[DataFrame, DataFrame, int], IncrementalResult]


class StreamJob:
    """Collects the queries of one job and runs them together.

    Results are written under `output`. Offsets and state are checkpointed under `restart`; a job
    restarted with the same folder resumes without losing or duplicating results. Output written
    from a different checkpoint folder is rejected, as its batch IDs would collide with this job's.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        restart: str,
        options: StreamOptions = LIVE,
    ) -> None:
        self._spark = spark
        self._output = output
        self._restart = SharedPath(spark, restart)
        self.options = options
        self._id = (self._restart / "job-id").text_or(uuid.uuid4().hex)
        self._signals = (self._restart / "signals").make_folder()
        self._end_signal = self._signals / "end-of-input.csv"
        self._backlog = Backlog(self._restart / "backlog", options.replay_rows or 0)
        self._writers: list[DataStreamWriter] = []
        if self._end_signal.exists() and options.until is not Until.END_OF_INPUT:
            raise ValueError(
                f"the input of {restart} has ended; all further rows would be late"
            )

    def read(self, feed: Feed, path: str, order_col: str | None = None) -> DataFrame:
        """Read a feed as a stream without a watermark. Replays follow ascending `order_col`."""
        feed = feed.stored_as(self.options.stored_names)
        file_format = self.options.source_format
        if self.options.replay_rows and order_col:
            return self._backlog.stream(
                feed.name, feed.read(self._spark, path, file_format), order_col
            )
        max_files = self.options.max_files_per_trigger
        options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
        return feed.stream(self._spark, path, file_format, **options)

    def with_signals(self, stream: DataFrame, time: str = "ts_ms") -> DataFrame:
        """Union a stream with the job's file-based control signals.

        End of input is signalled by one row with `END_MARKER_MS` as its `time`. A restart is
        signalled by an empty file: Spark only checks for due windows and timers once a query has
        run a micro-batch, and new input may never arrive.
        """
        signals_df = self._spark.readStream.schema(f"{time} bigint").csv(
            str(self._signals)
        )
        return union_by_name(stream, signals_df)

    def read_timed(
        self, feed: Feed, path: str, extra_delay_ms: int = 0, time: str = "ts_ms"
    ) -> DataFrame:
        """Read a feed with a watermark on `time` that advances past all rows at end of input.

        If a query reads several such feeds, the slowest determines the watermark. The query's
        progress reports show each feed's `highest_ms`.
        """
        df = self.with_signals(self.read(feed, path, time), time)
        watermarked_df = with_event_time(
            df, self.options.disorder_ms + extra_delay_ms, time
        )
        # observe() blocks predicate pushdown, so the watermark tracks the whole feed, including
        # the end marker, regardless of downstream filters.
        observed_df = watermarked_df.observe(feed.name, F.max(time).alias("highest_ms"))
        return observed_df.filter(col(time) < END_MARKER_MS)

    def sink(self, label: str, schema: str) -> Sink:
        """Return a labelled sink under the job's output folder."""
        if self.options.sink_format != CONSOLE:
            self._claim(label)
        return Sink(self._spark, self._output, label, schema, self.options.sink_format)

    def result_table(self, name: str, schema: str, part: Column) -> VersionedTable:
        """Return a table under the job's output folder, with one version per micro-batch."""
        self._claim(name)
        return VersionedTable(self._spark, f"{self._output}/{name}", schema, part)

    def state_table(self, name: str, schema: str) -> VersionedTable:
        """Return a table under the checkpoint folder for state kept between micro-batches."""
        return VersionedTable(self._spark, f"{self._restart}/tables/{name}", schema)

    def state_shards(self) -> int:
        """Return the shard count from the job's first run, as stored state is never resharded."""
        return int(
            (self._restart / "state-shards").text_or(str(self.options.state_shards))
        )

    def append(self, df: DataFrame, label: str) -> Sink:
        """Append a stream's rows to a sink."""
        if self.options.sink_format == CONSOLE:
            return self.append_transformed(
                df, label, df.schema.toDDL(), lambda batch_df: batch_df
            )
        sink = self.sink(label, df.schema.toDDL())
        self._add(sink.stream_writer(df), label)
        return sink

    def append_transformed(
        self, df: DataFrame, label: str, schema: str, transform: Transform
    ) -> Sink:
        """Apply `transform` to each micro-batch and append the result to a sink."""
        sink = self.sink(label, schema)
        self.each_batch(df, label, lambda batch: sink.put(transform(batch.rows), batch))
        return sink

    def append_stepwise(
        self,
        stream: DataFrame,
        label: str,
        schema: str,
        step: IncrementalStep,
        state_schema: str,
        period_ms: int = 1,
        beside: DataFrame | None = None,
    ) -> Sink:
        """Append the results of ``step(df, state_df, until_ms)`` as a stream's rows become final.

        See `each_final_batch` for `period_ms` and `beside`. Late rows are written unchanged to a
        sink whose label ends in ``-late``.
        """
        sink = self.sink(label, schema)
        run_step = self.carrying(label, step, state_schema)
        late_sink = self.sink(f"{label}-late", stream.drop(EVENT_TIME).schema.toDDL())

        def write_batch(batch: MicroBatch, late_df: DataFrame | None) -> None:
            sink.put(run_step(batch), batch)
            if late_df is not None:
                late_sink.put(late_df, batch)

        self.each_final_batch(stream, label, write_batch, period_ms, beside)
        return sink

    def carrying(
        self, name: str, step: IncrementalStep, schema: str
    ) -> Callable[[MicroBatch], DataFrame]:
        """Wrap `step` as a stateful function from a micro-batch to its results.

        State is versioned by batch ID, so a batch retried after a restart reads the same state.
        It is rewritten in full for every batch, so it should contain only pending rows.
        """
        state = self.state_table(name, schema)

        def run_step(batch: MicroBatch) -> DataFrame:
            results_df, state_df = step(
                batch.rows, state.read(before=batch.number), batch.until_ms
            )
            if not batch.is_last:
                state.replace_all(batch.number, state_df)
            return results_df

        return run_step

    def each_final_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: Callable[[MicroBatch, DataFrame | None], None],
        period_ms: int = 1,
        beside: DataFrame | None = None,
    ) -> None:
        """Call ``handler(batch, late_df)`` with the rows `buffer_until_watermark` emits and drops.

        Every row is in exactly one of the two, and `late_df` is None if there are no late rows.
        Rows from the `beside` stream are added to the batch without buffering.
        """
        late_threshold = floor_to(unix_millis(EVENT_TIME), period_ms) + period_ms
        incoming_df = stream.withColumn(_LATE_FROM_COLUMN, late_threshold).drop(
            EVENT_TIME
        )
        streams = [buffer_until_watermark(stream, period_ms), incoming_df, beside]

        def split_late_rows(batch: MicroBatch) -> None:
            final_df, late_df = (
                batch.rows.filter(predicate(_LATE_FROM_COLUMN))
                for predicate in (isnull, isnotnull)
            )
            has_late_rows = batch.since_ms > 0 and not late_df.isEmpty()
            late_df = (
                late_df.select(stream.drop(EVENT_TIME).columns)
                if has_late_rows
                else None
            )
            handler(replace(batch, rows=final_df.drop(_LATE_FROM_COLUMN)), late_df)

        self.each_batch(
            union_by_name(*(df for df in streams if df is not None)),
            name,
            split_late_rows,
        )

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> None:
        """Call `handler` whenever rows arrive or the watermark advances. It must be idempotent."""

        def on_trigger(batch_df: DataFrame, batch_id: int) -> None:
            _, since_ms = self._clocks(name, batch_id - 1)
            started_ms, until_ms = self._clocks(name, batch_id)
            session = batch_df.sparkSession
            if _LATE_FROM_COLUMN in batch_df.columns:
                batch_df = batch_df.filter(
                    nvl(_LATE_FROM_COLUMN, lit(since_ms)) <= since_ms
                )
            # This coalesce only clears the plan's sort order, which can break Spark's caching.
            batch_df = batch_df.coalesce(2**31 - 1).persist()
            try:
                # count() evaluates every partition, which commits the upstream state stores.
                if batch_df.count() or until_ms > since_ms:
                    aqe_scope = scoped_settings(
                        session, {"spark.sql.adaptive.enabled": "true"}
                    )
                    with aqe_scope, scratch_scope(session):
                        handler(
                            MicroBatch(
                                batch_id, started_ms, batch_df, since_ms, until_ms
                            )
                        )
            finally:
                batch_df.unpersist()

        self._add(df.writeStream.outputMode(mode).foreachBatch(on_trigger), name)

    def each_stateless_batch(
        self, df: DataFrame, name: str, handler: Callable[[MicroBatch], None]
    ) -> None:
        """Like `each_batch`, but for stateless file streams, which are re-read instead of cached.

        `handler` is also called for empty batches.
        """

        def on_trigger(batch_df: DataFrame, batch_id: int) -> None:
            started_ms, _ = self._clocks(name, batch_id)
            session = batch_df.sparkSession
            with scoped_settings(session, _STATELESS_BATCH_CONF), scratch_scope(
                session
            ):
                handler(MicroBatch(batch_id, started_ms, batch_df, 0, 0))

        self._add(df.writeStream.foreachBatch(on_trigger), name)

    def run(self) -> None:
        """Run the job's queries until the configured stop condition is met."""
        stop_condition = self.options.until
        if stop_condition is Until.STOPPED:
            self._run_queries(self._periodically())
            return
        if stop_condition is Until.END_OF_INPUT and not self._end_signal.exists():
            chunk_ids = self._backlog.prepare() if self.options.replay_rows else []
            for chunk_id in chunk_ids:
                self._backlog.deliver(chunk_id)
                if chunk_id != chunk_ids[-1]:
                    self._run_queries({"availableNow": True})
            if self.options.max_files_per_trigger:
                self._run_queries({"availableNow": True})
            self._end_signal.publish_text(f"{END_MARKER_MS}\n")
        self._run_queries({"availableNow": True})

    def run_by_wall_clock(self) -> None:
        """Run a job whose state is processing-time timers, waiting for them at end of input."""
        stop_condition = self.options.until

        def is_done(query: StreamingQuery) -> bool:
            progress = query.lastProgress
            if (
                stop_condition is Until.STOPPED
                or progress is None
                or progress.numInputRows
            ):
                return False
            num_state_rows = sum(
                operator.numRowsTotal for operator in progress.stateOperators
            )
            # A micro-batch retried after a restart has not polled for new input.
            has_polled = {"latestOffset", "addBatch"} <= progress.durationMs.keys()
            return has_polled and (
                stop_condition is Until.CAUGHT_UP or not num_state_rows
            )

        with scoped_settings(self._spark, {TRACK_STATE_ROWS_KEY: "true"}):
            self._run_queries(self._periodically(), is_done)

    def _claim(self, name: str) -> None:
        output_dir = SharedPath(self._spark, f"{self._output}/{name}")
        if (output_dir / "_writer").text_or(self._id) != self._id:
            raise ValueError(f"{output_dir} was written from another restart folder")

    def _periodically(self) -> dict[str, str]:
        return {"processingTime": f"{self.options.trigger_ms} milliseconds"}

    def _add(self, writer: DataStreamWriter, name: str) -> None:
        self._writers.append(
            writer.option("checkpointLocation", f"{self._restart}/queries/{name}")
        )

    def _clocks(self, name: str, batch_id: int) -> tuple[int, int]:
        """Read a batch's processing time and watermark from Spark's write-ahead offset log."""
        if batch_id < 0:
            return 0, 0
        offset_file = self._restart / f"queries/{name}/offsets/{batch_id}"
        version, metadata_json, *_ = offset_file.read_text().splitlines()
        if version != _OFFSET_LOG_VERSION:
            raise RuntimeError(
                f"cannot read a watermark from {offset_file}, whose format is {version}"
            )
        metadata = json.loads(metadata_json)
        return metadata["batchTimestampMs"], min(
            END_OF_TIME_MS, metadata["batchWatermarkMs"]
        )

    def _run_queries(
        self,
        trigger: dict,
        is_done: Callable[[StreamingQuery], bool] = lambda query: False,
    ) -> None:
        """Run all queries until each ends or `is_done`. If one fails, the others are stopped."""
        if (self._restart / "queries").exists():
            (self._signals / f"restart-{uuid.uuid4().hex}.csv").publish_text("")
        active_queries: list[StreamingQuery] = []
        try:
            with scoped_settings(self._spark, preferred_settings(self._spark)):
                for writer in self._writers:
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                for query in list(active_queries):
                    if query.awaitTermination(_POLL_SECONDS) or is_done(query):
                        _stop_between_triggers(query)
                        active_queries.remove(query)
        finally:
            for query in active_queries:
                query.stop()


def _stop_between_triggers(query: StreamingQuery, timeout_seconds: float = 2) -> None:
    """Stop the query once idle or on timeout. Interrupting a batch is safe but logs errors."""
    deadline = time.monotonic() + timeout_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.01)
    query.stop()
