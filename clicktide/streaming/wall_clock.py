"""Delayed events and user-defined per-key handlers with processing-time (wall-clock) timers."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from clicktide.functions.clock import now_ms
from clicktide.operators.handlers import Handlers, KeyContext
from clicktide.operators.joins import tagged_union
from clicktide.sources.schemas import as_schema
from clicktide.streaming.shards import (
    DEFAULT_SHARDS,
    SHARD_STATE_SCHEMA,
    as_json,
    group_by_shard,
    load_shard,
    store_shard,
)


def emit_arrivals_and_timers(stream: DataFrame, delay_ms: int) -> DataFrame:
    """Emit each row immediately as an 'arrival', and as a 'timer' after `delay_ms` of wall time.

    `at_ms` is the arrival time or the scheduled time, and `emitted_ms` is the emission time.
    """
    arrivals_df = stream.withColumn("at_ms", now_ms())
    timers_df = delay_stream(arrivals_df, delay_ms).withColumn(
        "at_ms", col("at_ms") + delay_ms
    )
    return tagged_union("kind", arrival=arrivals_df, timer=timers_df).withColumn(
        "emitted_ms", now_ms()
    )


def process_by_wall_clock(
    stream: DataFrame,
    keys: Sequence[str],
    handlers: Handlers,
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Run `handlers` per key with processing-time timers, exposing the current time as `now_ms`.

    State and timers are kept in Spark's state store, whose timeouts fire timers even without new
    input. A key's due timers fire before its new rows, whose order is not guaranteed. Duplicate
    rows are merged before the shuffle and counted in `copies`, so selecting only the columns that
    the handlers need avoids hot keys. All values must be JSON-serializable.
    Keys are stored in `num_shards` entries, and that number must not change across restarts.
    """

    def process_shard(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        output_rows: list[tuple] = []
        contexts: dict[str, KeyContext] = {}
        state_by_key, clock_ms = load_shard(state), state.getCurrentProcessingTimeMs()

        def ensure_context(key: str) -> KeyContext:
            if key not in contexts:
                key_values = tuple(json.loads(key).values())
                contexts[key] = context = KeyContext(
                    key_values, output_rows.append, *state_by_key.pop(key, ())
                )
                context.now_ms = clock_ms
                context.fire_timers(clock_ms + 1, handlers.on_timer)
            return contexts[key]

        def flush_output() -> Iterator[pd.DataFrame]:
            if output_rows:
                yield pd.DataFrame(
                    {
                        "row": [
                            json.dumps(dict(zip(output_columns, row)))
                            for row in output_rows
                        ]
                    }
                )
                output_rows.clear()

        for key in [
            key
            for key, (_, timers) in state_by_key.items()
            if timers and timers[0] <= clock_ms
        ]:
            ensure_context(key)
        yield from flush_output()
        for batch in () if state.hasTimedOut else batches:
            row_counts: Counter[tuple[str, str]] = Counter()
            for key, row, copies in zip(batch["key"], batch["row"], batch["copies"]):
                row_counts[key, row] += copies
            for (key, row), copies in row_counts.items():
                handlers.on_row(
                    json.loads(row) | {"copies": copies}, ensure_context(key)
                )
            for key, _ in row_counts:
                contexts[key].fire_timers(clock_ms + 1, handlers.on_timer)
            yield from flush_output()
        state_by_key |= {
            key: key_state
            for key, context in contexts.items()
            if (key_state := context.save())
        }
        store_shard(state, state_by_key)
        if next_timers := [timers[0] for _, timers in state_by_key.values() if timers]:
            state.setTimeoutDuration(min(next_timers) - clock_ms)

    output_schema = StructType(
        stream.select(*keys).schema.fields + as_schema(handlers.schema).fields
    )
    output_columns = output_schema.names
    serialized_df = stream.select(
        *keys, as_json(*stream.drop(*keys).columns).alias("row")
    )
    counts_df = serialized_df.mapInArrow(
        _count_duplicates, f"{serialized_df.schema.toDDL()}, copies bigint"
    )
    output_df = group_by_shard(counts_df, keys, num_shards).applyInPandasWithState(
        process_shard,
        "row string",
        SHARD_STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return output_df.select(inline(array(from_json("row", output_schema))))


def delay_stream(stream: DataFrame, delay_ms: int) -> DataFrame:
    """Emit each source row `delay_ms` after its micro-batch started, even without new input.

    All rows in a micro-batch are due together, so they are buffered in bundles that share a timeout.
    A bundle is one Arrow batch, which bounds its size regardless of key skew. The rows must be read
    directly from their files, so that a retried task produces the same bundles.
    """

    def buffer_until_timeout(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bundles = list(state.get[0]) if state.exists else []
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"bundle": bundles})
        else:
            state.update(
                (bundles + [bundle for batch in batches for bundle in batch["bundle"]],)
            )
            state.setTimeoutDuration(delay_ms)

    return (
        stream.mapInArrow(_serialize_batches, "bundle binary")
        .withColumns({"arrival_ms": now_ms(), "digest": xxhash64("bundle")})
        .groupBy("arrival_ms", "digest")
        .applyInPandasWithState(
            buffer_until_timeout,
            outputStructType="bundle binary",
            stateStructType="bundles array<binary>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
        )
        .mapInArrow(_deserialize_batches, stream.schema)
    )


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "copies"}).to_batches()


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, batch.schema, options=write_options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"bundle": [buffer.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch["bundle"]:
            yield from pa.ipc.open_stream(bundle.as_buffer())
