"""Tests for the batch-by-batch output of streaming jobs before their input ends."""

from __future__ import annotations

import re
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clicktide.analytics.reconciliation import ENTRY_COLUMNS
from clicktide.analytics.traffic import url_concentration
from clicktide.functions.clock import HOUR
from clicktide.jobs import ingest, reconciliation, tables
from clicktide.sources.feeds import APP_ORDERS, PAGE_VIEWS, PAYMENTS, Feed
from clicktide.sources.versioned import VersionedTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.options import REPLAY, StreamOptions, Until
from tests.compare import assert_rows_equal, assert_tables_equal, collect_tuples
from tests.shop import FileStreamSource, clicks, orders, payments


class StreamingJobRunner:
    """Wrap a job and its directories. Each call writes one batch per feed and runs the job."""

    def __init__(self, spark, base_dir: Path, job, *feeds: Feed, **job_kwargs) -> None:
        self.inboxes = [
            FileStreamSource(base_dir, feed) for feed in feeds or [PAGE_VIEWS]
        ]
        source_paths = [str(source.folder) for source in self.inboxes]
        self.run = lambda options: job(
            spark,
            *source_paths,
            f"{base_dir}/out",
            f"{base_dir}/restart",
            options,
            **job_kwargs,
        )

    def __call__(
        self, *batches: list[tuple], until: Until = Until.CAUGHT_UP, **options
    ):
        for source, rows in zip(self.inboxes, batches):
            source.deliver(rows)
        return self.run(StreamOptions(until, **options))


def test_custom_aggregate_and_finalizer_run_on_stream(spark, awkward, tmp_path):
    job = StreamJob(spark, f"{tmp_path}/out", f"{tmp_path}/restart", REPLAY)
    sink = job.append(
        url_concentration(job.read_timed(PAGE_VIEWS, awkward.path(PAGE_VIEWS))), "mix"
    )
    job.run()
    assert_tables_equal(
        sink.read(), url_concentration(PAGE_VIEWS.load(spark, str(awkward)))
    )


def test_alerts_wait_for_slower_feed_and_resolved_ids_are_evicted(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, reconciliation.reconcile_streams, APP_ORDERS, PAYMENTS
    )
    first_result = runner(
        orders(("order-1", 1000), ("order-2", 2000), (None, 60_000)),
        payments(("order-1", 3000), ("order-3", 4000), (None, 7000)),
    )
    expected = [
        ("对账成功：(order-1,app,1000) (order-1,third-party,success,3000)",),
        ("对账失败：(order-3,third-party,success,4000) app信息未到",),
    ]
    assert_rows_equal(first_result.select("message"), expected)
    second_result = runner(
        orders((None, 60_001), first_seq=3), payments((None, 7001), first_seq=3)
    )
    expected.append(("对账失败：(order-2,app,2000) 第三方支付平台信息未到",))
    assert_rows_equal(second_result.select("message"), expected)
    state_table = VersionedTable(
        spark, f"{tmp_path}/restart/tables/reconciliation", ENTRY_COLUMNS
    )
    assert state_table.next_version() and state_table.read().isEmpty()


def test_arrival_order_emits_match_immediately_even_for_late_row(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, reconciliation.reconcile_as_rows_arrive, APP_ORDERS, PAYMENTS
    )
    assert_rows_equal(
        runner(orders(("a", 50_000), ("b", 90_000)), payments(("c", 51_000))), []
    )
    result = runner([], payments(("a", 1000), ("d", 51_001), first_seq=1))
    assert_rows_equal(
        result.select("order_id", "outcome"), [("a", "matched"), ("c", "app_missing")]
    )


def test_clicks_older_than_dedup_retention_are_dropped_not_duplicated(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, ingest.drop_resent_clicks, remember_ms=5000
    )
    runner(clicks(("ada", "/a", 1000), ("ada", "/a", 60_000)))
    result = runner(
        clicks(*[("ada", "/a", ms) for ms in (1000, 55_000, 60_000)], first_seq=2)
    )
    assert_rows_equal(
        result.select("ts_ms", "seq"), [(1000, 0), (60_000, 1), (55_000, 3)]
    )


def rewrite_offsets(offset_file: Path, pattern: str, replacement: str) -> None:
    offset_file.write_text(
        re.sub(pattern, replacement, offset_file.read_text(), count=1)
    )
    offset_file.with_name(f".{offset_file.name}.crc").unlink()


def test_backward_clock_jump_does_not_duplicate_clicks(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, ingest.drop_resent_clicks)
    runner(clicks(("ada", "/a", 1)))
    checkpoint_dir = tmp_path / "restart/queries/clicks"
    rewrite_offsets(
        checkpoint_dir / "offsets/0", r'"batchTimestampMs":\d', '"batchTimestampMs":9'
    )
    for name in ("0", ".0.crc"):
        (checkpoint_dir / "commits" / name).unlink()
    result = runner(clicks(("ada", "/a", 1), ("ada", None, 1), first_seq=1))
    assert_rows_equal(result.select("seq"), [(0,), (2,)])


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (reconciliation.reconcile_streams, "reconciliation"),
        (reconciliation.monitor_outcome_rates, "outcome-rates"),
        (reconciliation.pair_by_interval, "interval-pairs"),
        (reconciliation.alert_on_missing_payments, "payment-missing"),
    ],
)
def test_order_is_either_reconciled_or_routed_to_late_output(
    side_by_side, tmp_path, job, label
):
    def check(spark, job, label):
        runner = StreamingJobRunner(spark, tmp_path / label, job, APP_ORDERS, PAYMENTS)
        runner(orders((None, 60_000)), payments((None, 60_000)))
        order_rows = orders(("late", 59_999), ("in time", 60_000), first_seq=1)
        assert runner(order_rows, until=Until.END_OF_INPUT).count() == 1
        late_df = spark.read.parquet(f"{tmp_path}/{label}/out/{label}-late")
        late_df = late_df.drop("label", "written_day", "written_hour", "batch")
        assert_rows_equal(late_df, [("app", *order_rows[0], None)])

    side_by_side(check)


def test_upsert_rewrites_only_affected_hour_and_rejects_different_checkpoint(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        spark, tmp_path, tables.track_order_state, APP_ORDERS, PAYMENTS
    )
    files_before = set(
        runner(orders(("a", 1), ("b", 2 * HOUR), ("c", 3 * HOUR))).inputFiles()
    )
    updated_df = runner([], payments(("b", HOUR)))
    assert len(files_before & set(updated_df.inputFiles())) == 2
    expected = [("a", 1, None), ("b", 2 * HOUR, HOUR), ("c", 3 * HOUR, None)]
    assert_rows_equal(updated_df.select("order_id", "app_ts_ms", "pay_ts_ms"), expected)
    source_paths = [str(source.folder) for source in runner.inboxes]
    with pytest.raises(ValueError, match="another restart folder"):
        tables.track_order_state(
            spark, *source_paths, f"{tmp_path}/out", f"{tmp_path}/new", REPLAY
        )
