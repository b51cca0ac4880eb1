"""Tests for user-defined keyed handlers, with and without hot-key slicing."""

from __future__ import annotations

import pytest

from clicktide.functions.clock import END_OF_TIME_MS
from clicktide.operators.handlers import Handlers
from clicktide.operators.keyed import (
    SAVED_STATE_SCHEMA,
    HandlerError,
    keyed_process_incremental,
    keyed_process,
)
from clicktide.sources.schemas import empty_table
from tests.compare import assert_rows_equal

INPUT_SCHEMA = "user string, ts_ms bigint, seq bigint"


def make_checksum_handlers() -> Handlers:
    """Build handlers whose state depends on every prior row, so slice state can't be predicted."""

    def on_row(row, context):
        context.state = ((context.state or 0) * 31 + row["seq"]) % 1_000_003
        context.emit(row["seq"], context.state)

    return Handlers(on_row, lambda due_ms, context: None, "seq bigint, checksum bigint")


def make_countdown_handlers() -> Handlers:
    """Build handlers where each row resets a timer that then reschedules itself twice."""

    def on_row(row, context):
        if context.state:
            context.cancel_timer(context.state["due_ms"])
        context.state = {"due_ms": row["ts_ms"] + 10, "left": 2}
        context.set_timer(row["ts_ms"] + 10)
        context.set_timer(row["ts_ms"] + 10)

    def on_timer(due_ms, context):
        remaining = context.state["left"]
        context.emit(due_ms, remaining)
        context.state = (
            {"due_ms": due_ms + 10, "left": remaining - 1} if remaining else None
        )
        if remaining:
            context.set_timer(due_ms + 10)

    return Handlers(on_row, on_timer, "due_ms bigint, left int")


def test_sliced_hot_keys_match_sequential_processing(spark, tiny_slices):
    rows = [
        (["hot", None, "hot", f"u{seq}"][seq % 4], seq // 3, seq) for seq in range(400)
    ]
    checksums, expected = {}, []
    for user, _, seq in rows:
        checksums[user] = (checksums.get(user, 0) * 31 + seq) % 1_000_003
        expected.append((user, seq, checksums[user]))
    df = spark.createDataFrame(rows[::-1], INPUT_SCHEMA)
    assert_rows_equal(keyed_process(df, ["user"], make_checksum_handlers()), expected)


def test_timers_fire_once_before_strictly_later_rows(spark):
    df = spark.createDataFrame(
        [("ada", 0, 0), ("ada", 10, 1), ("ada", 31, 2)], INPUT_SCHEMA
    )
    expected = [
        ("ada", 20, 2),
        ("ada", 30, 1),
        ("ada", 41, 2),
        ("ada", 51, 1),
        ("ada", 61, 0),
    ]
    assert_rows_equal(keyed_process(df, ["user"], make_countdown_handlers()), expected)


def test_incremental_batches_carry_state_and_evict_finished_keys(spark, tiny_slices):
    empty_state = empty_table(spark, f"user string, {SAVED_STATE_SCHEMA}")
    first_batch = spark.createDataFrame(
        [("ada", 0, n) for n in range(40)] + [("bob", 9, 40)], INPUT_SCHEMA
    )
    results, state = keyed_process_incremental(
        first_batch, empty_state, 19, ["user"], make_countdown_handlers()
    )
    assert_rows_equal(results, [("ada", 10, 2)])
    assert_rows_equal(
        state.select("user", "saved_timers"), [("ada", [20]), ("bob", [19])]
    )

    second_batch = spark.createDataFrame(
        [("ada", 25, n) for n in range(50, 90)], INPUT_SCHEMA
    )
    results, state = keyed_process_incremental(
        second_batch, state, 40, ["user"], make_countdown_handlers()
    )
    expected = [
        ("ada", 20, 1),
        ("ada", 35, 2),
        ("bob", 19, 2),
        ("bob", 29, 1),
        ("bob", 39, 0),
    ]
    assert_rows_equal(results, expected)
    assert_rows_equal(state.select("user", "saved_timers"), [("ada", [45])])


def test_handler_input_preserves_nulls_and_large_integers(spark):
    rows = [("ada", 1, 1, 2**62 + 1, None), ("ada", 2, 2, None, True)]
    df = spark.createDataFrame(rows, f"{INPUT_SCHEMA}, amount bigint, flag boolean")
    echo_handlers = Handlers(
        lambda row, context: context.emit(repr(row["amount"]), repr(row["flag"])),
        lambda due_ms, context: None,
        "amount string, flag string",
    )
    expected = [("ada", str(2**62 + 1), "None"), ("ada", "None", "True")]
    assert_rows_equal(keyed_process(df, ["user"], echo_handlers), expected)


def make_first_row_counter_handlers(fails_at: int | None = None) -> Handlers:
    """Build counting handlers that raise unless processing starts at the key's first row."""

    def on_row(row, context):
        context.state = 0 if row["seq"] == 0 else context.state + 1
        if context.state == fails_at:
            raise KeyError("a true failure")
        context.emit(context.state)

    return Handlers(on_row, lambda due_ms, context: None, "count bigint")


def test_handler_errors_propagate_only_from_actual_slice_state(spark, tiny_slices):
    df = spark.createDataFrame(
        [("hot", n, n) for n in range(40)], INPUT_SCHEMA
    ).coalesce(1)
    counts = keyed_process(df, ["user"], make_first_row_counter_handlers())
    assert_rows_equal(counts, [("hot", n) for n in range(40)])
    with pytest.raises(HandlerError, match="a true failure"):
        keyed_process(df, ["user"], make_first_row_counter_handlers(fails_at=33))


def test_handlers_receive_watermark_until_end_of_input(spark):
    def on_row(row, context):
        context.emit("row", context.watermark_ms)
        context.set_timer(row["ts_ms"] + 10)

    def on_timer(due_ms, context):
        context.emit("timer", context.watermark_ms)

    handlers = Handlers(on_row, on_timer, "kind string, ms bigint")
    df = spark.createDataFrame(
        [("ada", 5, 0), ("ada", 20, 1), ("ada", 25, 2)], INPUT_SCHEMA
    )
    empty_state = empty_table(spark, f"user string, {SAVED_STATE_SCHEMA}")
    results, _ = keyed_process_incremental(
        df, empty_state, END_OF_TIME_MS, ["user"], handlers, last_clock_ms=33
    )
    expected = [
        ("row", 4),
        ("timer", 19),
        ("row", 19),
        ("row", 24),
        ("timer", 32),
        ("timer", None),
    ]
    assert_rows_equal(results.drop("user"), expected)
