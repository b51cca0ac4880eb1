"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

from __future__ import annotations

import tempfile
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from clicktide.analytics.reconciliation import Waits
from clicktide.functions.clock import DAY
from clicktide.jobs import ingest, reconciliation
from clicktide.plans import reconciliation as reconciliation_plans
from clicktide.plans.common import replay
from clicktide.sources.feeds import (
    APP_ORDERS,
    CLICK_MESSAGES,
    PAGE_VIEWS,
    PAYMENTS,
    Feed,
)
from clicktide.streaming.options import StreamOptions, Until
from tests import brute_force
from tests.compare import assert_rows_equal, assert_tables_equal, collect_tuples
from tests.shop import MIDNIGHT_MS, FileStreamSource, ShopDataset, make_shop_dataset

CLICKS = [PAGE_VIEWS]
ORDERS = [APP_ORDERS, PAYMENTS]
# Batch boundaries as fractions of each feed's row count, staggered so the leading feed alternates.
BATCH_SPLIT_FRACTIONS = {
    PAGE_VIEWS: (0.08, 0.42, 0.55),
    APP_ORDERS: (0.07, 0.45, 0.52),
    PAYMENTS: (0.1, 0.41, 0.56),
    CLICK_MESSAGES: (0.2, 0.6, 0.7),
}


@pytest.fixture(scope="module")
def sane(awkward, tmp_path_factory) -> ShopDataset:
    """Return the edge-case dataset without far-future timestamps, which would close every window."""
    rows_by_feed = {
        feed.name: [
            tuple(row.values())
            for row in awkward.rows(feed)
            if (row.get("ts_ms") or 0) < MIDNIGHT_MS + 9 * DAY
        ]
        for feed in BATCH_SPLIT_FRACTIONS
    }
    return make_shop_dataset(tmp_path_factory.mktemp("sane"), **rows_by_feed)


def delete_last_commits(checkpoint_dir: Path) -> None:
    """Simulate each query crashing after writing its last micro-batch but before committing it."""
    for commits_dir in checkpoint_dir.glob("queries/*/commits"):
        last_commit = max(
            (path for path in commits_dir.glob("[0-9]*")),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_in_batches(
    spark,
    job,
    dataset: ShopDataset,
    feeds: list[Feed],
    base_dir: Path,
    sort_col: str | None,
):
    """Run the job once per batch, simulating a crash after the second, and return the final result."""
    sources = [FileStreamSource(base_dir, feed) for feed in feeds]
    feed_batches = []
    for feed in feeds:
        rows = sorted(dataset.rows(feed), key=lambda row: row.get(sort_col) or 0)
        splits = np.split(
            np.arange(len(rows)),
            [int(frac * len(rows)) for frac in BATCH_SPLIT_FRACTIONS[feed]],
        )
        feed_batches.append(
            [[tuple(rows[i].values()) for i in indices] for indices in splits]
        )

    paths = [
        *(str(source.folder) for source in sources),
        f"{base_dir}/out",
        f"{base_dir}/restart",
    ]
    row_counts = []
    for batch_index, splits in enumerate(zip(*feed_batches)):
        for source, batch_rows in zip(sources, splits):
            source.deliver(batch_rows)
        stop_condition = Until.END_OF_INPUT if batch_index == 3 else Until.CAUGHT_UP
        result = job(spark, *paths, StreamOptions(stop_condition))
        row_counts.append(result.count())
        if batch_index == 1:
            delete_last_commits(base_dir / "restart")
    assert (
        0 < row_counts[2] <= row_counts[3]
    ), "results must appear while the stream is still open"
    return result


def test_reconciliation_on_arrival_resumes_after_restarts(
    spark, sane, tmp_path, tiny_slices
):
    sources = [FileStreamSource(tmp_path, feed) for feed in ORDERS]
    paths = [
        *(str(source.folder) for source in sources),
        f"{tmp_path}/out",
        f"{tmp_path}/restart",
    ]
    bounds_ms = [0, MIDNIGHT_MS - DAY + 9000, MIDNIGHT_MS + 4000, MIDNIGHT_MS + 9 * DAY]
    for start_ms, end_ms in pairwise(bounds_ms):
        for source in sources:
            rows = [tuple(row.values()) for row in sane.rows(source.feed)]
            source.deliver([row for row in rows if start_ms <= row[-1] < end_ms])
        options = StreamOptions(
            Until.END_OF_INPUT if end_ms == bounds_ms[-1] else Until.CAUGHT_UP
        )
        result = reconciliation.reconcile_as_rows_arrive(spark, *paths, options)
        delete_last_commits(tmp_path / "restart")
    expected = brute_force.outcomes_on_arrival(
        brute_force.tag_sides(*map(sane.rows, ORDERS))
    )
    assert_rows_equal(
        result.select("order_id", "outcome", "app_seq", "pay_seq"), expected
    )


def test_late_rows_reach_side_output_once_and_correction_matches_batch(
    spark, sane, tmp_path
):
    job = reconciliation.reconcile_and_set_aside
    output = f"{tmp_path}/out"
    live_df = run_in_batches(spark, job, sane, ORDERS, tmp_path, "received_ms")
    on_time, late = brute_force.split_by_lateness(
        brute_force.tag_sides(*map(sane.rows, ORDERS))
    )
    assert_rows_equal(live_df, brute_force.outcomes(on_time))
    for label, rows in (
        (reconciliation.ON_TIME, on_time),
        (reconciliation.SET_ASIDE, late),
    ):
        written_df = reconciliation.written_by_live_job(spark, output, label)
        assert_rows_equal(
            written_df, [tuple(map(row.get, written_df.columns)) for row in rows]
        )
    corrected_df = reconciliation.correct_outcomes(spark, output)
    assert_rows_equal(corrected_df, brute_force.outcomes(on_time + late))
    rerun_df = reconciliation.correct_outcomes(spark, output)
    assert late and rerun_df.inputFiles() == corrected_df.inputFiles()


def test_late_row_stages_match_brute_force_on_stored_feeds(spark, stored_shop):
    on_time, late = brute_force.split_by_lateness(
        brute_force.tag_sides(*map(stored_shop.rows, ORDERS))
    )
    expected = [
        (stage, *outcome[:3], outcome[5])
        for stage, rows in (("live", on_time), ("corrected", on_time + late))
        for outcome in brute_force.outcomes(rows)
    ]
    for row in late:
        seqs = (row["seq"], None) if row["side"] == "app" else (None, row["seq"])
        expected.append(("set_aside", row["order_id"], "late", *seqs))
    assert_rows_equal(
        reconciliation_plans.reconcile_late_rows_stream(spark, str(stored_shop)),
        expected,
    )


def test_deduplicates_clicks_across_restarts(spark, sane, tmp_path):
    job = ingest.drop_resent_clicks
    result = run_in_batches(spark, job, sane, CLICKS, tmp_path, None)
    assert_tables_equal(
        result.drop("seq"), replay(job, spark, str(sane), PAGE_VIEWS).drop("seq")
    )
