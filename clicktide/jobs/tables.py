"""Jobs that maintain stored tables: report backfills, upserts and visitor summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from clicktide.analytics.rankings import url_ranking
from clicktide.analytics.reconciliation import (
    APP,
    PAY,
    union_order_feeds,
    filter_valid_rows,
)
from clicktide.analytics.traffic import (
    count_clicks_by,
    views_and_visitors,
    visitor_sketch,
)
from clicktide.functions.clock import DAY, HOUR, day_start_ms, floor_to, utc_day
from clicktide.functions.urls import page_path
from clicktide.operators.joins import tagged_union, union_by_name
from clicktide.operators.windows import (
    BOUND_COLUMNS,
    SLIDING,
    TUMBLING,
    Transform,
    window_aggregate,
)
from clicktide.sources.feeds import APP_ORDERS, PAGE_VIEWS, PAYMENTS
from clicktide.sources.files import SharedPath
from clicktide.sources.schemas import empty_table
from clicktide.sources.versioned import DatePartitionedTable, VersionedTable
from clicktide.streaming.job import MicroBatch, StreamJob
from clicktide.streaming.options import LIVE, StreamOptions


class _ReportSpec(NamedTuple):
    build: Transform
    clicks_column: str = "clicks"


REPORTS = {
    "user_tumbling": _ReportSpec(
        lambda clicks: count_clicks_by("user_name", clicks, TUMBLING)
    ),
    "user_sliding": _ReportSpec(
        lambda clicks: count_clicks_by("user_name", clicks, SLIDING)
    ),
    "pv_uv": _ReportSpec(views_and_visitors, "pv"),
    "url_ranking": _ReportSpec(url_ranking),
}


def report_table(spark: SparkSession, output: str, report: str) -> DatePartitionedTable:
    """Return the output table for one of the `REPORTS`."""
    schema = (
        REPORTS[report].build(empty_table(spark, PAGE_VIEWS.schema)).schema.toNullable()
    )
    return DatePartitionedTable(
        spark, f"{output}/{report}", schema.add("report_day", "date"), "report_day"
    )


def backfill_reports(
    spark: SparkSession,
    source: str,
    output: str,
    reports: Sequence[str] = tuple(REPORTS),
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill windowed reports from stored clicks into tables partitioned by window start date.

    Each run atomically overwrites all partitions in its date range, including those that are now
    empty, and leaves the rest unchanged. Returns control totals per report and day, computed from
    the written tables.
    """
    if not reports or not set(reports) <= set(REPORTS):
        raise ValueError(
            f"choose reports from {', '.join(REPORTS)}; got {list(reports)}"
        )
    first_ms = day_start_ms(first_day)
    last_ms = day_start_ms(last_day) + DAY - 1
    # Read beyond the date range because the last day's final windows extend past midnight.
    in_input_range = col("ts_ms").between(first_ms, last_ms + SLIDING.size_ms)
    clicks = (
        PAGE_VIEWS.only("user_name", "url", "ts_ms")
        .read(spark, source)
        .filter(in_input_range)
    )
    in_range = unix_date("report_day").between(first_ms // DAY, last_ms // DAY)

    totals = {}
    for name in reports:
        build, clicks_col = REPORTS[name]
        report_df = (
            build(clicks).withColumn("report_day", utc_day("start_ms")).filter(in_range)
        )
        table = report_table(spark, output, name)
        table.replace_days(report_df, first_day, last_day)
        written_df = table.read().filter(in_range)
        totals[name] = written_df.select("report_day", col(clicks_col).alias("clicks"))
    return (
        tagged_union("report", **totals)
        .groupBy("report", "report_day")
        .agg(count("*").alias("result_rows"), F.sum("clicks").alias("clicks"))
    )


class WindowTraffic:
    """A table of page views and exact unique visitors per window, updated as late clicks arrive.

    An auxiliary table holds one row per window and visitor, so a load can be merged without
    rereading earlier raw clicks. Both tables are partitioned into periods of `part_ms`, and a load
    rewrites only the affected partitions. Use shorter periods for higher traffic volumes.
    """

    def __init__(self, spark: SparkSession, path: str, part_ms: int = HOUR) -> None:
        visitors_schema = "start_ms bigint, end_ms bigint, user_name string, pv bigint, last_seq bigint"
        windows_schema = (
            "start_ms bigint, end_ms bigint, pv bigint, uv bigint, last_seq bigint"
        )
        partition_expr = floor_to(
            "start_ms", get_or_init_partition_period(spark, path, part_ms)
        )
        self._visitors = VersionedTable(
            spark, f"{path}/visitors", visitors_schema, partition_expr
        )
        self._windows = VersionedTable(
            spark, f"{path}/windows", windows_schema, partition_expr, keep_history=True
        )

    def merge(self, clicks: DataFrame, load_number: int) -> None:
        """Merge a load, skipping it if already merged. Load numbers must be increasing."""
        if self._windows.has(load_number):
            return
        partial_aggs = [count("*").alias("pv"), F.max("seq").alias("last_seq")]
        merge_aggs = [F.sum("pv").alias("pv"), F.max("last_seq").alias("last_seq")]
        windowed_clicks = TUMBLING.assign(clicks)
        visitors = union_by_name(
            window_aggregate(clicks, TUMBLING, partial_aggs, ["user_name"]),
            self._visitors.read(parts=self._visitors.parts_of(windowed_clicks)),
        ).groupBy(*BOUND_COLUMNS, "user_name")
        self._visitors.replace_parts(load_number, visitors.agg(*merge_aggs))
        windows = self._visitors.read(
            parts=self._visitors.parts_of(windowed_clicks)
        ).groupBy(*BOUND_COLUMNS)
        self._windows.replace_parts(
            load_number, windows.agg(*merge_aggs, count("*").alias("uv"))
        )

    def read(self) -> DataFrame:
        """Return each window's `pv`, `uv` and `last_seq` across all merged loads."""
        return self._windows.read()


def get_or_init_partition_period(spark: SparkSession, path: str, part_ms: int) -> int:
    """Persist the partition period for a new table, or validate it against the stored value."""
    if (
        stored_period := SharedPath(spark, f"{path}/_part_ms").text_or(str(part_ms))
    ) != str(part_ms):
        raise ValueError(
            f"{path} is stored in periods of {stored_period} ms, not of {part_ms}"
        )
    return part_ms


def merge_click_load(
    spark: SparkSession, source: str, output: str, load_number: int, part_ms: int = HOUR
) -> DataFrame:
    """Merge one numbered load of clicks into the per-window traffic table."""
    table = WindowTraffic(spark, output, part_ms)
    table.merge(PAGE_VIEWS.read(spark, source), load_number)
    return table.read()


def merge_click_history(
    spark: SparkSession, source: str, output: str, loads: int = 3, part_ms: int = HOUR
) -> DataFrame:
    """Backfill per-window traffic from a complete click history, in resumable `seq` ranges."""
    table = WindowTraffic(spark, output, part_ms)
    clicks = PAGE_VIEWS.read(spark, source)
    min_seq, max_seq = clicks.agg(F.min("seq"), F.max("seq")).fillna(0).first()
    bounds = [min_seq + (max_seq - min_seq + 1) * i // loads for i in range(loads + 1)]
    for i in range(loads):
        table.merge(clicks.filter(col("seq").between(bounds[i], bounds[i + 1] - 1)), i)
    return table.read()


def track_order_state(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    restart: str,
    options: StreamOptions = LIVE,
    part_ms: int = HOUR,
) -> DataFrame:
    """Upsert the latest order and payment for each order ID, however late the rows arrive.

    Latest means highest `ts_ms`, then `seq`. Each ID is partitioned by the `part_ms` period in
    which it was first received, and a micro-batch rewrites only the partitions for its IDs.
    """
    job = StreamJob(spark, output, restart, options)
    table = job.result_table(
        "order-state",
        "order_id string, app_channel string, app_ts_ms bigint, "
        "pay_channel string, pay_status string, pay_ts_ms bigint, period_ms bigint",
        part=col("period_ms"),
    )
    period = floor_to(
        "received_ms",
        get_or_init_partition_period(spark, f"{output}/order-state", part_ms),
    )

    def upsert(batch: MicroBatch) -> None:
        partitions = table.parts_of(batch.rows)
        # An ID missing from its target partition is either new or has just been moved there by a
        # row with an earlier `received_ms`.
        unmatched = batch.rows.filter("period_ms < last_period_ms")
        unmatched = unmatched.join(
            table.read(parts=partitions), "order_id", "left_anti"
        )
        min_period, max_period = (
            unmatched.agg(F.min("period_ms"), F.max("last_period_ms")).fillna(0).first()
        )
        partitions |= {
            partition
            for partition in table.parts()
            if min_period < partition <= max_period
        }
        unchanged = table.read(parts=partitions).join(
            batch.rows, "order_id", "left_anti"
        )
        table.replace_parts(
            batch.number, union_by_name(unchanged, batch.rows), emptied=partitions
        )

    events = union_order_feeds(
        job.read(APP_ORDERS, orders, "received_ms"),
        job.read(PAYMENTS, payments, "received_ms"),
    )
    record = struct("ts_ms", "seq", "channel", "status")
    fields_by_side = {APP: ("channel", "ts_ms"), PAY: ("channel", "status", "ts_ms")}
    by_id = filter_valid_rows(events).groupBy("order_id")
    latest = by_id.agg(
        *[
            F.max(when(col("side") == side, record)).alias(side)
            for side in fields_by_side
        ],
        F.min(period).alias("period_ms"),
        F.max(period).alias("last_period_ms"),
    )
    output_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for side in fields_by_side
        for name in fields_by_side[side]
    ]
    updates = latest.select("order_id", *output_cols, "period_ms", "last_period_ms")
    job.each_batch(updates, "latest", upsert, mode="update")
    job.run()
    return table.read().drop("period_ms")


def summarize_page_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Store a daily HyperLogLog sketch of each page's visitors and return rolling 7-day estimates.

    Each run overwrites only the partitions in its date range.
    """
    in_range = col("ts_ms").between(
        day_start_ms(first_day), day_start_ms(last_day) + DAY - 1
    )
    sketches = (
        PAGE_VIEWS.read(spark, source)
        .filter(in_range & col("url").isNotNull())
        .groupBy(page_path().alias("page_path"), utc_day("ts_ms").alias("click_day"))
        .agg(visitor_sketch().alias("visitors"))
    )
    _page_summaries_table(spark, output).replace_days(sketches, first_day, last_day)
    return recent_page_visitors(spark, output)


def recent_page_visitors(spark: SparkSession, output: str, days: int = 7) -> DataFrame:
    """Estimate unique visitors per page over the trailing `days`, using only the stored sketches.

    Returns one row for each page and day on which it was clicked.
    """
    sketches = _page_summaries_table(spark, output).read()
    window_end_days = sequence("click_day", date_add("click_day", days - 1))
    estimates = (
        sketches.withColumn("last_day", explode(window_end_days))
        .groupBy("page_path", "last_day")
        .agg(
            hll_sketch_estimate(hll_union_agg("visitors")).alias("uv_estimate"),
            F.max("click_day").alias("last_clicked"),
        )
    )
    return estimates.filter(col("last_clicked") == col("last_day")).drop("last_clicked")


def list_unused_folders(spark: SparkSession, table: str) -> None:
    """Print the directories that no recent table version references, so they can be deleted."""
    for folder in VersionedTable(spark, table, StructType()).unused_folders():
        print(folder)


def _page_summaries_table(spark: SparkSession, output: str) -> DatePartitionedTable:
    schema = "page_path string, visitors binary, click_day date"
    return DatePartitionedTable(spark, f"{output}/page-visitors", schema, "click_day")
