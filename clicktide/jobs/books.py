"""Daily reconciliation of orders and payments in incremental batch runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, stack, when

from clicktide.analytics.reconciliation import (
    APP,
    DEFAULT_TIMEOUTS,
    ENTRY_COLUMNS,
    advance_dispositions,
    union_order_feeds,
)
from clicktide.functions.clock import DAY, day_start_ms, utc_day
from clicktide.operators.joins import union_by_name
from clicktide.sources.feeds import APP_ORDERS, PAYMENTS
from clicktide.sources.files import SharedPath
from clicktide.sources.versioned import DatePartitionedTable, VersionedTable

BOOKING_TYPES = ("matched", "replaced", "payment_missing", "app_missing", "carried")
_BOOKING_COLUMNS = (
    "booking string, side string, seq bigint, order_id string, ts_ms bigint, partner_seq bigint, "
    "book_day date"
)


def close_books(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    first_day: date,
    last_day: date,
    wait_ms: int = DEFAULT_TIMEOUTS.app_ms,
) -> DataFrame:
    """Reconcile full UTC days of event time and return the daily totals across all runs.

    Each run reads only its own date range. It restores the pending orders and timers saved by the
    previous run at the start of that range, and saves its own state at the end. Runs must cover
    contiguous date ranges; reruns are idempotent.
    """
    if last_day < first_day:
        raise ValueError(f"the last day, {last_day}, is before the first, {first_day}")
    since_ms = day_start_ms(first_day)
    until_ms = day_start_ms(last_day) + DAY
    opening_entries = _load_opening_entries(spark, output, first_day)
    closing_table = _open_entries_table(spark, output, until_ms)
    events = union_order_feeds(
        APP_ORDERS.read(spark, orders), PAYMENTS.read(spark, payments)
    )
    events_in_range = events.filter(col("ts_ms").between(since_ms, until_ms - 1))

    dispositions, open_entries = advance_dispositions(
        events_in_range, opening_entries, until_ms, wait_ms
    )
    bookings_table(spark, output).replace_days(
        _build_bookings(dispositions, open_entries, first_day), first_day, last_day
    )
    closing_table.replace_all(closing_table.next_version(), open_entries)
    return daily_totals(spark, output)


def bookings_table(spark: SparkSession, output: str) -> DatePartitionedTable:
    """Return the table of bookings from all runs."""
    return DatePartitionedTable(
        spark, f"{output}/bookings", _BOOKING_COLUMNS, "book_day"
    )


def daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Count matches, replaced rows, both expiry types and carried-over orders per booking day."""
    bookings = bookings_table(spark, output).read()
    return bookings.groupBy("book_day").agg(
        *[
            count_if(col("booking") == booking).alias(booking)
            for booking in BOOKING_TYPES
        ]
    )


def _build_bookings(
    dispositions: DataFrame, open_entries: DataFrame, first_day: date
) -> DataFrame:
    """Book dispositions on the day they occur, and orders open past their own day as 'carried'."""
    is_order = col("side") == APP
    disposition = col("fate")
    alert = when(is_order, "payment_missing").otherwise("app_missing")
    # Book each match only once, on the payment side.
    outcome = when(disposition.startswith("expired"), alert).when(
        (disposition == "replaced") | ~is_order, disposition
    )
    event_day = utc_day("ts_ms")
    disposition_day = utc_day("at_ms")
    carried = when(
        ~event_day.eqNullSafe(disposition_day) & (event_day >= first_day), "carried"
    )
    stacked = stack(lit(2), outcome, disposition_day, carried, event_day).alias(
        "booking", "book_day"
    )
    return (
        union_by_name(dispositions, open_entries.filter(is_order))
        .select(
            stacked,
            "side",
            "seq",
            "order_id",
            "ts_ms",
            col("partner.seq").alias("partner_seq"),
        )
        .dropna(subset=["booking"])
    )


def _open_entries_table(
    spark: SparkSession, output: str, midnight_ms: int
) -> VersionedTable:
    """Return the table of orders and timers open at `midnight_ms`, versioned per closing run."""
    return VersionedTable(
        spark, f"{output}/open-at-midnight/{midnight_ms}", ENTRY_COLUMNS
    )


def _load_opening_entries(
    spark: SparkSession, output: str, first_day: date
) -> DataFrame:
    """Load the entries left open by the previous run. The first run starts with empty state."""
    start_marker = SharedPath(spark, f"{output}/opened-on")
    if not start_marker.exists():
        start_marker.publish_text(first_day.isoformat())
    state_table = _open_entries_table(spark, output, day_start_ms(first_day))
    if (
        not state_table.next_version()
        and start_marker.read_text() != first_day.isoformat()
    ):
        raise ValueError(f"no earlier run ended at the start of {first_day}")
    return state_table.read()
