"""Match app orders one to one with provider payments, and alert when either side is missing.

Matching rules, per order id:

* Rows are processed by `ts_ms`, orders first, then by `seq`. Rows without id or time are skipped.
* A row matches and clears a pending row from the other feed, regardless of payment status.
* Otherwise it becomes pending, silently replacing any pending row, and sets a timer for its timeout.
* Timers are never cancelled. A timer fires before any strictly later row and expires whichever row
  is pending, even one that came after the row that set the timer.

By default a payment is only pending within its own millisecond. Every order then sets a timer, and
with timers and rows sorted together, each row's disposition depends only on the adjacent entries.
That takes one ordered scan in the JVM. With other timeouts, an id with at most one row per feed is
still resolved by a column expression, and only the remaining ids go through per-key handlers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from clicktide.functions.clock import END_OF_TIME_MS, MINUTE, SECOND, floor_to
from clicktide.operators.clocks import INITIAL_CLOCK_MS, with_min_clock
from clicktide.operators.handlers import Handlers, KeyContext
from clicktide.operators.joins import tagged_union, lookup_join, union_by_name
from clicktide.operators.keyed import (
    SAVED_STATE_SCHEMA,
    keyed_process_incremental,
    keyed_process,
)
from clicktide.operators.ordered import count_before, row_after, row_before, scan
from clicktide.operators.progress import IncrementalResult
from clicktide.sources.scratch import materialize

# Values of `side` in the combined feed. Their alphabetical order is also their processing order.
APP, PAY, TIMER = "app", "pay", "timer"
EVENT_TIME_ORDER = ("ts_ms", "side", "seq")
ARRIVAL_ORDER = ("received_ms", "side", "seq")
OUTCOME_KINDS = ("matched", "payment_missing", "app_missing")

ENTRY_COLUMNS = "order_id string, side string, seq bigint, channel string, ts_ms bigint"
_OUTCOME_FIELDS = (
    "outcome string, app_seq bigint, app_channel string, app_ts_ms bigint, "
    "pay_seq bigint, pay_channel string, pay_status string, pay_ts_ms bigint"
)
OUTCOME_COLUMNS = f"order_id string, {_OUTCOME_FIELDS}"
_OUTPUT_FIELDS_BY_SIDE = {
    APP: ("seq", "channel", "ts_ms"),
    PAY: ("seq", "channel", "status", "ts_ms"),
}
_ALERT_BY_SIDE = {APP: "payment_missing", PAY: "app_missing"}


@dataclass(frozen=True)
class Waits:
    """How long an order waits for its payment, and a payment for its order."""

    app_ms: int = 5 * SECOND
    pay_ms: int = 0

    def __post_init__(self) -> None:
        if self.app_ms < 0 or self.pay_ms < 0:
            raise ValueError(f"waits cannot be negative, got {self}")

    @property
    def carried_columns(self) -> str:
        """The schema of the state that `advance_outcomes` carries between batches."""
        return (
            f"order_id string, {SAVED_STATE_SCHEMA}" if self.pay_ms else ENTRY_COLUMNS
        )


DEFAULT_TIMEOUTS = Waits()


def union_order_feeds(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union both feeds into one table or stream, tagging each row with its `side`."""
    return tagged_union(**{APP: orders, PAY: payments})


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null order id and timestamp."""
    return rows.filter(_is_valid_row())


def _is_valid_row() -> Column:
    return col("order_id").isNotNull() & col("ts_ms").isNotNull()


def _select_entry_columns(feed: DataFrame) -> DataFrame:
    return feed.select("side", "seq", "order_id", "channel", "status", "ts_ms")


def with_event_rank(feed: DataFrame) -> DataFrame:
    """Add `turn`, each row's event-time rank within its order id, or null for skipped rows."""
    rows = _select_entry_columns(feed)
    ranked = scan(
        filter_valid_rows(rows), ["order_id"], EVENT_TIME_ORDER, turn=count_before()
    )
    return union_by_name(
        ranked.withColumn("turn", col("turn") + 1), rows.filter(~_is_valid_row())
    )


def reconcile(feed: DataFrame, waits: Waits = DEFAULT_TIMEOUTS) -> DataFrame:
    """Return one row per match or expiry, with `OUTCOME_COLUMNS` and the outcome time `at_ms`."""
    rows = filter_valid_rows(_select_entry_columns(feed))
    if waits.pay_ms:
        return _reconcile_in_order(rows, waits, EVENT_TIME_ORDER, "ts_ms")
    return _dispositions_to_outcomes(
        _assign_dispositions(_add_timer_entries(rows, waits.app_ms), waits.app_ms)
    )


def classify_rows(
    feed: DataFrame, app_timeout_ms: int = DEFAULT_TIMEOUTS.app_ms
) -> DataFrame:
    """Classify every row as 'skipped', 'matched', 'replaced', 'expired' or 'expired_early'.

    `at_ms` is the time of that disposition, and `partner_seq` identifies the matching or replacing row.
    """
    rows = _select_entry_columns(feed)
    dispositions = _assign_dispositions(
        _add_timer_entries(filter_valid_rows(rows), app_timeout_ms), app_timeout_ms
    )
    skipped = rows.filter(~_is_valid_row()).withColumn("fate", lit("skipped"))
    return union_by_name(dispositions, skipped).select(
        "side",
        "seq",
        "order_id",
        "fate",
        "at_ms",
        col("partner.seq").alias("partner_seq"),
    )


def advance_dispositions(
    feed: DataFrame, carried: DataFrame, until_ms: int, app_timeout_ms: int
) -> IncrementalResult:
    """Reconcile one batch, returning the dispositions before `until_ms` and the pending state.

    `feed` holds the rows since the previous batch, all earlier than `until_ms`. The state has the
    schema `ENTRY_COLUMNS` and holds the pending orders and timers; all other ids are evicted.
    """
    entries = union_by_name(
        _add_timer_entries(
            filter_valid_rows(_select_entry_columns(feed)), app_timeout_ms
        ),
        carried,
    )
    event_time = col("ts_ms")
    pending_orders = (
        entries.filter(event_time.between(until_ms - app_timeout_ms, until_ms - 1))
        .groupBy("order_id")
        .agg(F.max(struct(*EVENT_TIME_ORDER, "channel")).alias("last"))
        .select("order_id", "last.*")
        .filter(col("side") == APP)
    )
    resolved = _assign_dispositions(entries, app_timeout_ms).filter(
        col("at_ms") < until_ms
    )
    return IncrementalResult(
        resolved, union_by_name(pending_orders, entries.filter(event_time >= until_ms))
    )


def advance_outcomes(
    feed: DataFrame, carried: DataFrame, until_ms: int, waits: Waits = DEFAULT_TIMEOUTS
) -> IncrementalResult:
    """Run `reconcile` incrementally. `waits.carried_columns` is the schema of `carried`."""
    if waits.pay_ms:
        return _advance_in_order(
            filter_valid_rows(_select_entry_columns(feed)),
            carried,
            until_ms,
            waits,
            EVENT_TIME_ORDER,
            "ts_ms",
        )
    dispositions, next_state = advance_dispositions(
        feed, carried, until_ms, waits.app_ms
    )
    return IncrementalResult(_dispositions_to_outcomes(dispositions), next_state)


def reconcile_on_arrival(feed: DataFrame, waits: Waits = DEFAULT_TIMEOUTS) -> DataFrame:
    """Reconcile rows in arrival order, by `received_ms`.

    Timers follow the slower feed's maximum `ts_ms`, so a lagging feed extends all timeouts,
    and rows match regardless of their event times.
    """
    rows = filter_valid_rows(feed).select(
        "order_id", "channel", "status", "ts_ms", *ARRIVAL_ORDER
    )
    rows_with_clock = with_min_clock(
        rows, dict.fromkeys((APP, PAY), INITIAL_CLOCK_MS), ARRIVAL_ORDER
    )
    return _reconcile_in_order(
        materialize(rows_with_clock), waits, ARRIVAL_ORDER, "clock_ms"
    )


def advance_on_arrival(
    rows: DataFrame, saved: DataFrame, until_ms: int, waits: Waits = DEFAULT_TIMEOUTS
) -> IncrementalResult:
    """Run `reconcile_on_arrival` incrementally on valid rows that already have `clock_ms`."""
    return _advance_in_order(rows, saved, until_ms, waits, ARRIVAL_ORDER, "clock_ms")


def outcome_rates(outcomes: DataFrame, period_ms: int = MINUTE) -> DataFrame:
    """Compute match counts, alert counts and `match_rate` per period and order channel."""
    counts = [count_if(col("outcome") == kind).alias(kind) for kind in OUTCOME_KINDS]
    rate = count_if(col("outcome") == "matched") / count("*")
    return outcomes.groupBy(
        floor_to("at_ms", period_ms).alias("start_ms"),
        col("app_channel").alias("channel"),
    ).agg(*counts, rate.alias("match_rate"))


def matcher(waits: Waits) -> Handlers:
    """Build the per-key matching handlers. An id's state maps its pending side to that row's fields."""
    timeout_ms = {APP: waits.app_ms, PAY: waits.pay_ms}
    null_fields = {
        side: [None] * len(names) for side, names in _OUTPUT_FIELDS_BY_SIDE.items()
    }

    def emit_and_clear(
        context: KeyContext, outcome: str, fields_by_side: dict[str, list], at_ms: int
    ) -> None:
        fields = null_fields | fields_by_side
        context.emit(outcome, *fields[APP], *fields[PAY], at_ms)
        context.state = None

    def on_row(row: dict[str, Any], context: KeyContext) -> None:
        side = row["side"]
        fields_by_side = (context.state or {}) | {
            side: [row[name] for name in _OUTPUT_FIELDS_BY_SIDE[side]]
        }
        if len(fields_by_side) == len(_OUTPUT_FIELDS_BY_SIDE):
            emit_and_clear(context, "matched", fields_by_side, row["ts_ms"])
        else:
            context.state = fields_by_side
            context.set_timer(row["ts_ms"] + timeout_ms[side])

    def on_timer(deadline_ms: int, context: KeyContext) -> None:
        if context.state:
            (side,) = context.state
            emit_and_clear(context, _ALERT_BY_SIDE[side], context.state, deadline_ms)

    return Handlers(on_row, on_timer, f"{_OUTCOME_FIELDS}, at_ms bigint")


def _reconcile_in_order(
    rows: DataFrame, waits: Waits, order: Sequence[str], clock: str
) -> DataFrame:
    """Reconcile rows sorted by `order`. Timers due before a row's `clock` fire ahead of that row."""
    simple_outcomes, complex_rows = _resolve_simple_pairs(
        rows, rows.limit(0), END_OF_TIME_MS, waits, order, clock
    )
    return keyed_process(
        complex_rows, ["order_id"], matcher(waits), order, clock
    ).unionByName(simple_outcomes)


def _advance_in_order(
    rows: DataFrame,
    saved: DataFrame,
    until_ms: int,
    waits: Waits,
    order: Sequence[str],
    clock: str,
) -> IncrementalResult:
    """Run `_reconcile_in_order` incrementally."""
    simple_outcomes, complex_rows = _resolve_simple_pairs(
        rows, saved, until_ms, waits, order, clock
    )
    complex_outcomes, next_state = keyed_process_incremental(
        complex_rows, saved, until_ms, ["order_id"], matcher(waits), order, clock
    )
    return IncrementalResult(complex_outcomes.unionByName(simple_outcomes), next_state)


def _resolve_simple_pairs(
    rows: DataFrame,
    saved: DataFrame,
    until_ms: int,
    waits: Waits,
    order: Sequence[str],
    clock: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the outcomes of ids that need no stateful handlers, and the rows of all other ids.

    An id needs no handlers if it has no `saved` state, has at most one row per feed, and leaves no
    timer pending at `until_ms`.
    """
    entry = struct(
        struct(*order).alias("turn"),
        col(clock).alias("clock_ms"),
        *_OUTPUT_FIELDS_BY_SIDE[PAY],
    )
    deadline = col("ts_ms") + when(col("side") == APP, waits.app_ms).otherwise(
        waits.pay_ms
    )
    flagged = union_by_name(
        rows.withColumn("is_open", deadline >= until_ms),
        saved.select("order_id", lit(True).alias("is_open")),
    )
    max_rows_per_side = greatest(
        *(count_if(col("side") == side) for side in _OUTPUT_FIELDS_BY_SIDE)
    )
    ids = flagged.groupBy("order_id").agg(
        ((max_rows_per_side > 1) | bool_or("is_open")).alias("is_tangled"),
        *(
            F.max(when(col("side") == side, entry)).alias(side)
            for side in _OUTPUT_FIELDS_BY_SIDE
        ),
    )
    ids = materialize(ids)
    complex_rows = lookup_join(
        rows, ids.filter("is_tangled").select("order_id"), ["order_id"], "left_semi"
    )
    return _simple_pair_outcomes(ids.filter("NOT is_tangled"), waits), materialize(
        complex_rows
    )


def _simple_pair_outcomes(ids: DataFrame, waits: Waits) -> DataFrame:
    """Match each id's single order and payment unless the first one's timer fires between them."""
    order, payment = col(APP), col(PAY)
    deadlines = {
        APP: order["ts_ms"] + waits.app_ms,
        PAY: payment["ts_ms"] + waits.pay_ms,
    }
    order_is_first = order["turn"] < payment["turn"]
    second_entry = when(order_is_first, payment).otherwise(order)
    within_timeout = (
        when(order_is_first, deadlines[APP]).otherwise(deadlines[PAY])
        >= second_entry["clock_ms"]
    )

    def build_outcome(name: str, at_ms: Column, *sides: str) -> Column:
        fields = [
            when(lit(side in sides), col(side)[field]).alias(f"{side}_{field}")
            for side, output_fields in _OUTPUT_FIELDS_BY_SIDE.items()
            for field in output_fields
        ]
        return struct(lit(name).alias("outcome"), *fields, at_ms.alias("at_ms"))

    expiries = array(
        *(
            build_outcome(_ALERT_BY_SIDE[side], deadlines[side], side)
            for side in _OUTPUT_FIELDS_BY_SIDE
        )
    )
    outcomes = when(
        within_timeout, array(build_outcome("matched", second_entry["ts_ms"], APP, PAY))
    )
    return ids.select("order_id", inline(outcomes.otherwise(expiries))).dropna(
        subset=["at_ms"]
    )


def _add_timer_entries(rows: DataFrame, app_timeout_ms: int) -> DataFrame:
    """Add one timer entry per order, timestamped at the order's deadline."""
    side = col("side")
    sides = when(side == APP, lit([APP, TIMER])).otherwise(array(side))
    entries = rows.withColumn("side", explode(sides))
    delay = when(side == TIMER, app_timeout_ms).otherwise(0)
    return entries.withColumn("ts_ms", col("ts_ms") + delay)


def _assign_dispositions(entries: DataFrame, app_timeout_ms: int) -> DataFrame:
    """Derive each row's disposition (`fate`), `at_ms` and `partner` from the adjacent entries."""
    neighbour_columns = ("side", "seq", "channel", "ts_ms")
    rows = scan(
        entries,
        ["order_id"],
        EVENT_TIME_ORDER,
        before=row_before(*neighbour_columns),
        after=row_after(*neighbour_columns),
    ).filter(col("side") != TIMER)

    event_time = col("ts_ms")
    prev_entry = col("before")
    next_entry = col("after")
    is_order = col("side") == APP
    is_matched_payment = ~is_order & (prev_entry["side"] == APP)
    is_matched_order = is_order & (next_entry["side"] == PAY)
    is_replaced = (next_entry["side"] == col("side")) & (
        is_order | (next_entry["ts_ms"] == event_time)
    )
    disposition = (
        when(is_matched_payment | is_matched_order, "matched")
        .when(is_replaced, "replaced")
        .when(
            is_order & (next_entry["ts_ms"] < event_time + app_timeout_ms),
            "expired_early",
        )
        .otherwise("expired")
    )
    return rows.select(
        *entries.columns,
        disposition.alias("fate"),
        when(is_order, next_entry["ts_ms"]).otherwise(event_time).alias("at_ms"),
        when(is_matched_payment, prev_entry)
        .when(is_matched_order | is_replaced, next_entry)
        .alias("partner"),
    )


def _dispositions_to_outcomes(dispositions: DataFrame) -> DataFrame:
    """Return one outcome per expiry or match, taking each match from its payment row."""
    is_payment = col("side") == PAY
    is_matched = col("fate") == "matched"
    alert = when(is_payment, "app_missing").otherwise("payment_missing")
    outcome = when(is_matched, "matched").otherwise(alert)
    order_fields = [
        when(is_payment, col("partner")[name]).otherwise(col(name)).alias(f"app_{name}")
        for name in ("seq", "channel", "ts_ms")
    ]
    payment_fields = [
        when(is_payment, col(name)).alias(f"pay_{name}")
        for name in ("seq", "channel", "status", "ts_ms")
    ]
    outcome_rows = dispositions.filter(
        (is_matched & is_payment) | col("fate").startswith("expired")
    )
    return outcome_rows.select(
        "order_id", outcome.alias("outcome"), *order_fields, *payment_fields, "at_ms"
    )
