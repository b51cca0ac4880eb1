"""Arithmetic on epoch milliseconds. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_diff,
    timestamp_micros,
    unix_millis,
    when,
)

from clicktide.functions.columns import ColumnOrName, as_column

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = date(1970, 1, 1)
# The largest valid timestamp: the last millisecond of the year 9999.
MAX_TIMESTAMP_MS = 253_402_300_799_999
# Sentinel event time that marks the end of input; later than every window and timer.
END_OF_TIME_MS = 10**15


def floor_to(ms: ColumnOrName, period_ms: int) -> Column:
    """Round `ms` down to the start of its epoch-aligned period. Handles negative timestamps."""
    return as_column(ms) - pmod(ms, lit(period_ms))


def utc_day(ms: ColumnOrName) -> Column:
    """Convert a column of epoch milliseconds to UTC dates."""
    return date_from_unix_date(floor(as_column(ms) / DAY).cast("int"))


def day_start_ms(day: date) -> int:
    """Return the start of `day` (UTC midnight) in epoch milliseconds."""
    return (day - EPOCH).days * DAY


def day_of(ms: int) -> date:
    """Convert a single epoch-millisecond value to a UTC date."""
    return EPOCH + timedelta(days=ms // DAY)


def now_ms() -> Column:
    """Return the wall-clock time in epoch milliseconds, evaluated once per query or micro-batch."""
    return unix_millis(current_timestamp())


def naive_utc_to_ms(timestamp: ColumnOrName) -> Column:
    """A timestamp without a zone, read as UTC and cut down to whole milliseconds."""
    micros = timestamp_diff("MICROSECOND", _naive_epoch(), timestamp)
    return unix_millis(timestamp_micros(micros))


def format_instant(ms: ColumnOrName) -> Column:
    """Format `ms` as a UTC string such as ``2025-03-03 12:00:01.05``.

    Trailing zeros are trimmed, keeping at least one decimal place.
    """
    ms = as_column(ms)
    text = (_naive_epoch() + ms * expr("INTERVAL '0.001' SECOND")).cast("string")
    return concat(text, when(ms % SECOND == 0, ".0").otherwise(""))


def _naive_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
