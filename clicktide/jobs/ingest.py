"""Jobs that ingest raw feeds into validated tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from clicktide.functions.clock import utc_day
from clicktide.functions.parsing import (
    LEDGER_FIELDS,
    OK,
    parse_click_messages,
    parse_ledger_lines,
)
from clicktide.operators.joins import union_by_name
from clicktide.sources.feeds import CLICK_MESSAGES, LEDGER_LINES, PAGE_VIEWS
from clicktide.sources.schemas import conform_to_schema
from clicktide.sources.scratch import materialize, scratch_scope
from clicktide.sources.sinks import insert_if_absent, read_table
from clicktide.streaming.dedup import deduplicate_stream
from clicktide.streaming.job import MicroBatch, StreamJob
from clicktide.streaming.options import LIVE, StreamOptions

CLICK_COLUMNS = "seq bigint, user_name string, url string, ts timestamp, click_day date"
_LEDGER_KEY = ("file_name", "line_no")
_LEDGER_COLUMNS = (
    "file_name string, line_no bigint, feed string, verdict string, "
    "order_id string, channel string, status string, ts_ms bigint"
)


def ingest_clicks(
    spark: SparkSession, source: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Load raw clicks into a typed, date-partitioned table; quarantine those with no timestamp.

    Clicks are keyed by `seq`, so reloading is idempotent. Returns the full table.
    """
    raw = PAGE_VIEWS.read(spark, source, source_format)
    has_timestamp = col("ts_ms").isNotNull()
    typed = raw.filter(has_timestamp).withColumns(
        {"ts": timestamp_millis("ts_ms"), "click_day": utc_day("ts_ms")}
    )
    insert_if_absent(raw.filter(~has_timestamp), f"{output}/quarantine", ["seq"])
    insert_if_absent(
        conform_to_schema(typed, CLICK_COLUMNS),
        f"{output}/clicks",
        ["seq"],
        by=["click_day"],
    )
    return read_table(spark, f"{output}/clicks", CLICK_COLUMNS)


def ingest_ledgers(
    spark: SparkSession, source: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Parse exported ledger lines into order, payment and quarantine tables.

    Lines are keyed by file name and line number, so repeated uploads are idempotent. Returns the
    validation result for every line loaded so far.
    """
    lines = (
        LEDGER_LINES.read(spark, source, source_format)
        .filter(col("line_no") != 1)
        .distinct()
    )
    is_valid = col("verdict") == OK
    metadata_cols = [*_LEDGER_KEY, "feed", "verdict"]
    with scratch_scope(spark):
        parsed = materialize(parse_ledger_lines(lines))
        tables = {
            feed: parsed.filter(is_valid & (col("feed") == feed)).select(
                *metadata_cols, *fields
            )
            for feed, fields in LEDGER_FIELDS.items()
        } | {"quarantine": parsed.filter(~is_valid).select(*metadata_cols, "line")}
        for name, df in tables.items():
            insert_if_absent(df, f"{output}/{name}", _LEDGER_KEY)
    return union_by_name(
        *[read_table(spark, f"{output}/{name}", _LEDGER_COLUMNS) for name in tables]
    )


def ingest_click_messages(
    spark: SparkSession,
    source: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    remember_ms: int | None = None,
) -> DataFrame:
    """Parse a queue of JSON messages into validated clicks, deduplicated by message ID.

    Invalid payloads are quarantined. Message IDs are kept in state indefinitely, or for
    `remember_ms`, the queue's maximum redelivery delay. Returns the validation result for every
    message processed so far.
    """
    job = StreamJob(spark, output, restart, options)
    base_schema = "msg_id bigint, verdict string"
    clicks = job.sink(
        "clicks", f"{base_schema}, user_name string, url string, ts_ms bigint"
    )
    quarantine = job.sink(
        "quarantine", f"{base_schema}, payload string, received_ms bigint"
    )

    def route_batch(batch: MicroBatch) -> None:
        parsed = materialize(parse_click_messages(batch.rows))
        clicks.put(parsed.filter(col("verdict") == OK), batch)
        quarantine.put(parsed.filter(col("verdict") != OK), batch)

    raw_messages = job.read(CLICK_MESSAGES, source, "received_ms")
    messages = deduplicate_stream(raw_messages, ["msg_id"], "received_ms", remember_ms)
    job.each_batch(messages, "messages", route_batch)
    job.run()
    return union_by_name(clicks.read(), quarantine.read().select("msg_id", "verdict"))


def drop_resent_clicks(
    spark: SparkSession,
    source: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    remember_ms: int | None = None,
) -> DataFrame:
    """Deduplicate a click stream by user, URL and timestamp.

    Deduplication state is kept indefinitely, or for `remember_ms` of event time.
    """
    job = StreamJob(spark, output, restart, options)
    dedup_keys = ["user_name", "url", "ts_ms"]
    clicks = job.read(PAGE_VIEWS.only(*dedup_keys, "seq"), source, "ts_ms").dropna(
        subset=["ts_ms"]
    )
    sink = job.append(
        deduplicate_stream(clicks, dedup_keys, "ts_ms", remember_ms), "clicks"
    )
    job.run()
    return sink.read()
