"""Run user-defined handlers over each key's rows in order, with per-key state and timers.

Spark partitions and sorts the rows, and each task iterates over them with one key's state in
memory at a time.

Handlers are sequential, but hot keys are parallelized speculatively. All slices of a hot key run
in parallel, each assuming an empty initial state. A slice whose predecessor ended in a different
state is rerun from that state, until every slice's initial state matches its predecessor's final
state. The result is then identical to sequential execution. Logic that depends only on recent
history, such as timeouts and matching, converges in two or three passes. Each further pass chains
twice as many slices per task, so even logic that depends on the full history converges in a
logarithmic number of passes, at sequential speed.
A handler error is raised only if it also occurs with the slice's correct initial state.
"""

from __future__ import annotations

import json
import traceback
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, sha2, struct, to_json, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.functions.clock import END_OF_TIME_MS
from clicktide.functions.columns import lookup_int
from clicktide.operators.arrow_rows import (
    flush_to_arrow,
    repartition_and_sort,
    iter_tuples,
)
from clicktide.operators.handlers import Handlers, KeyContext
from clicktide.operators.joins import union_by_name
from clicktide.operators.progress import IncrementalResult
from clicktide.operators.slices import SLICE_COLUMN, Slices
from clicktide.sources.schemas import as_schema, empty_table
from clicktide.sources.scratch import materialize

# The columns that follow the key columns in a saved state table.
SAVED_STATE_SCHEMA = "saved_state string, saved_timers array<bigint>"
_SAVED_STATE_COLUMNS = ("saved_state", "saved_timers")
# ID of the first slice in a chain: consecutive slices that one task processes sequentially.
_CHAIN_COLUMN = "_chain"
_FAILURE_COLUMN = "_failure"
_MAX_FAILURE_CHARS = 2000


class HandlerError(RuntimeError):
    """A handler failed on a row of a hot key."""


def keyed_process(
    rows: DataFrame,
    keys: Sequence[str],
    handlers: Handlers,
    order: Sequence[str] = ("ts_ms", "seq"),
    clock: str = "ts_ms",
) -> DataFrame:
    """Run `handlers` per key and return the key columns followed by the emitted columns.

    Before each row is processed, its key's timers earlier than the row's `clock` fire. Remaining
    timers fire at the end of the input. Rows with a null `clock` are dropped.
    """
    return (
        _KeyedProcessRunner(
            rows, None, keys, handlers, order, clock, END_OF_TIME_MS, None
        )
        .run()
        .results
    )


def keyed_process_incremental(
    rows: DataFrame,
    state_df: DataFrame,
    until_ms: int,
    keys: Sequence[str],
    handlers: Handlers,
    order: Sequence[str] = ("ts_ms", "seq"),
    clock: str = "ts_ms",
    last_clock_ms: int | None = None,
) -> IncrementalResult:
    """Run `keyed_process` incrementally: resume from `state_df` and fire timers before `until_ms`.

    If `until_ms` is `END_OF_TIME_MS`, `last_clock_ms` can give the last clock value actually reached.
    """
    return _KeyedProcessRunner(
        rows, state_df, keys, handlers, order, clock, until_ms, last_clock_ms
    ).run()


class _KeyedProcessRunner:
    """Runs the Spark jobs for one call. Their output holds both results and final slice states."""

    def __init__(
        self,
        rows: DataFrame,
        state_df: DataFrame | None,
        keys: Sequence[str],
        handlers: Handlers,
        order: Sequence[str],
        clock: str,
        until_ms: int,
        last_clock_ms: int | None,
    ) -> None:
        if not keys:
            raise ValueError("handlers need at least one key column")
        rows = rows.where(col(clock).isNotNull())
        key_fields = rows.select(*keys).schema.fields
        state_fields = as_schema(SAVED_STATE_SCHEMA).fields
        if state_df is None:
            state_df = empty_table(
                rows.sparkSession, StructType(key_fields + state_fields)
            )
        self._rows = rows
        self._saved = state_df
        self._keys = list(keys)
        self._order = list(order)
        self._slices = Slices(rows, keys, order)
        output_fields = as_schema(
            f"{handlers.schema}, {SLICE_COLUMN} int, {_FAILURE_COLUMN} string"
        ).fields
        self._schema = StructType(
            key_fields + output_fields + state_fields
        ).toNullable()
        self._task = _PartitionProcessor(
            handlers=handlers,
            keys=self._keys,
            columns=[name for name in rows.columns if name not in keys],
            clock=clock,
            until_ms=until_ms,
            last_clock_ms=until_ms if last_clock_ms is None else last_clock_ms,
            continued={
                slice_id
                for slice_ids in self._slices.hot_keys
                for slice_id in slice_ids[:-1]
            },
            schema=to_arrow_schema(self._schema),
        )

    def run(self) -> IncrementalResult:
        sliced_df = self._slices.number(union_by_name(self._rows, self._saved))
        output_df = self._one_pass(
            sliced_df.withColumn(_CHAIN_COLUMN, col(SLICE_COLUMN))
        )
        if self._task.continued:
            output_df = self._settle(sliced_df, materialize(output_df))
        elif self._task.until_ms < END_OF_TIME_MS:
            output_df = materialize(output_df)
        return IncrementalResult(
            output_df.where(~_is_state_row()).drop(
                SLICE_COLUMN, _FAILURE_COLUMN, *_SAVED_STATE_COLUMNS
            ),
            output_df.where(_is_state_row() & ~self._is_continued()).select(
                *self._keys, *_SAVED_STATE_COLUMNS
            ),
        )

    def _is_continued(self) -> Column:
        """Return whether a row's slice is followed by another slice of the same key."""
        continued = self._task.continued
        flags = [
            int(slice_id in continued)
            for slice_id in range(max(continued, default=0) + 1)
        ]
        return lookup_int(flags, SLICE_COLUMN).eqNullSafe(1)

    def _one_pass(self, chained_df: DataFrame) -> DataFrame:
        sorted_df = repartition_and_sort(
            chained_df, [*self._keys, _CHAIN_COLUMN], [~_is_state_row(), *self._order]
        )
        # Pass timers as strings: Spark takes quadratic time to convert consecutive null arrays to Arrow.
        sorted_df = sorted_df.withColumn(
            "saved_timers", col("saved_timers").cast("string")
        )
        return sorted_df.mapInArrow(self._task.run, self._schema)

    def _settle(self, sliced_df: DataFrame, first_pass_df: DataFrame) -> DataFrame:
        """Rerun slices until each one's initial state matches its predecessor's final state."""
        passes = [first_pass_df]
        latest_pass = [0] * self._slices.hot_keys[-1].stop
        end_digests = self._end_digests(first_pass_df)
        start_digests: dict[int, str | None] = {}
        while True:
            output_df = union_by_name(
                *[
                    pass_df.where(lookup_int(latest_pass, SLICE_COLUMN) == i)
                    for i, pass_df in enumerate(passes)
                ]
            )
            stale_slices = {
                s + 1
                for s in self._task.continued
                if start_digests.get(s + 1) != end_digests.get(s)
            }
            if not stale_slices:
                if failure := output_df.agg(
                    min_by(_FAILURE_COLUMN, _failed_slice())
                ).first()[0]:
                    raise HandlerError(failure)
                return output_df
            chains = _chain_slices(
                self._slices.hot_keys, stale_slices, 2 ** (len(passes) - 1)
            )
            passes.append(
                materialize(
                    self._one_pass(self._rerun_input(sliced_df, output_df, chains))
                )
            )
            new_digests = self._end_digests(passes[-1])
            for chain in reversed(chains):
                start_digests[chain.start] = end_digests.get(chain.start - 1)
                start_digests.update(
                    {slice_id: new_digests.get(slice_id - 1) for slice_id in chain[1:]}
                )
                for slice_id in chain:
                    end_digests[slice_id] = new_digests.get(slice_id)
                    latest_pass[slice_id] = len(passes) - 1

    def _rerun_input(
        self, sliced_df: DataFrame, output_df: DataFrame, chains: list[range]
    ) -> DataFrame:
        """Return each chain's rows, seeded with the final state of the preceding slice."""
        chain_by_slice: list[int | None] = [None] * chains[-1].stop
        for chain in chains:
            chain_by_slice[chain.start : chain.stop] = [chain.start] * len(chain)
        state_df = (
            output_df.where(_is_state_row())
            .select(
                *self._keys,
                *_SAVED_STATE_COLUMNS,
                (col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN),
            )
            .where(lookup_int(chain_by_slice, SLICE_COLUMN) == col(SLICE_COLUMN))
        )
        chained_df = union_by_name(sliced_df, state_df).withColumn(
            _CHAIN_COLUMN, lookup_int(chain_by_slice, SLICE_COLUMN)
        )
        return chained_df.where(col(_CHAIN_COLUMN).isNotNull())

    def _end_digests(self, output_df: DataFrame) -> dict[int, str]:
        """Collect a hash of the state each slice passes to the next; at most one per boundary."""
        end_state_df = output_df.where(_is_state_row() & self._is_continued())
        return dict(
            end_state_df.select(
                SLICE_COLUMN, sha2(to_json(struct(*_SAVED_STATE_COLUMNS)), 256)
            ).collect()
        )


def _is_state_row() -> Column:
    return col("saved_timers").isNotNull()


def _failed_slice() -> Column:
    return when(col(_FAILURE_COLUMN).isNotNull(), col(SLICE_COLUMN))


def _chain_slices(
    hot_keys: Sequence[range], stale_slices: set[int], max_length: int
) -> list[range]:
    """Cover the stale slices with chains of up to `max_length` consecutive slices of one key."""
    chains: list[range] = []
    for slice_ids in hot_keys:
        for slice_id in slice_ids:
            if slice_id in stale_slices and not (chains and slice_id in chains[-1]):
                chains.append(
                    range(slice_id, min(slice_id + max_length, slice_ids.stop))
                )
    return chains


@dataclass(frozen=True)
class _PartitionProcessor:
    """Runs the handlers over one sorted partition, in which a key's saved state precedes its rows."""

    handlers: Handlers
    keys: list[str]
    columns: list[str]
    clock: str
    until_ms: int
    last_clock_ms: int
    continued: set[int]
    schema: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on_row = self.handlers.on_row
        on_timer = self.handlers.on_timer
        null_result = (None,) * (
            len(self.schema)
            - len(self.keys)
            - len((SLICE_COLUMN, _FAILURE_COLUMN, *_SAVED_STATE_COLUMNS))
        )
        buffer: list[tuple] = []
        failed_slices: set[int] = set()
        context = current_slice = current_chain = None

        def emit(values: tuple) -> None:
            buffer.append((*values, current_slice, None, None, None))

        def advance_clock(clock_ms: int) -> None:
            context.watermark_ms = (
                clock_ms - 1 if abs(clock_ms) < END_OF_TIME_MS else None
            )
            context.fire_timers(clock_ms, on_timer)

        def process_row(row: dict) -> None:
            advance_clock(row[self.clock])
            on_row(row, context)

        def run_step(step: Callable, argument: dict | int) -> None:
            """Run `step`, recording errors instead of raising them if the slice is speculative."""
            try:
                step(argument)
            except Exception:
                if current_slice - 1 not in self.continued:
                    raise
                if current_slice not in failed_slices:
                    failed_slices.add(current_slice)
                    failure = traceback.format_exc()[-_MAX_FAILURE_CHARS:]
                    buffer.append(
                        (*context.key, *null_result, current_slice, failure, None, None)
                    )

        def finalize_slice() -> None:
            if current_slice not in self.continued:
                run_step(advance_clock, self.last_clock_ms)
                run_step(advance_clock, self.until_ms)
            if snapshot := context.save():
                buffer.append(
                    (*context.key, *null_result, current_slice, None, *snapshot)
                )

        for batch in batches:
            column_groups = (
                self.keys,
                (SLICE_COLUMN, _CHAIN_COLUMN, *_SAVED_STATE_COLUMNS),
                self.columns,
            )
            for key, metadata, values in zip(
                *(iter_tuples(batch, columns) for columns in column_groups)
            ):
                slice_id, chain_id, state, timers = metadata
                if slice_id != current_slice or key != context.key:
                    if context:
                        finalize_slice()
                    if chain_id != current_chain or key != context.key:
                        context = KeyContext(
                            key, emit, state, json.loads(timers or "[]")
                        )
                    current_slice, current_chain = slice_id, chain_id
                if timers is None:
                    run_step(process_row, dict(zip(self.columns, values)))
            yield from flush_to_arrow(buffer, self.schema)
        if context:
            finalize_slice()
        yield from flush_to_arrow(buffer, self.schema)
