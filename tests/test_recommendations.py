"""Tests for how item recommendation work is partitioned, using synthetic clicks."""

from __future__ import annotations

import pytest

from clicktide.models import recommendations
from clicktide.models.recommendations import suggest_items
from clicktide.session import scoped_settings
from tests.compare import assert_tables_equal
from tests.costs import record_operator_metrics


@pytest.fixture
def views(spark):
    user_items = [("shared", item) for item in range(500)]
    user_items += [
        (f"user-{user}", user * step % 510)
        for user in range(100)
        for step in (1, 7, 11)
    ]
    rows = [(user, f"/item?sku={item}", 1) for user, item in user_items]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.createDataFrame(rows, "user_name string, url string, ts_ms bigint")


def test_shared_account_causes_no_join_explosion_and_partitioning_preserves_results(
    views, monkeypatch
):
    expected = suggest_items(views, cut_ms=2, passes=1).toArrow()
    operator_metrics = record_operator_metrics(monkeypatch, recommendations)
    for name in ("_PANEL_USERS", "_HEAD_PLACES"):
        monkeypatch.setattr(recommendations, name, 2)
    assert_tables_equal(suggest_items(views, cut_ms=2, passes=1), expected)
    join_row_counts = [
        metrics["numOutputRows"]
        for name, metrics in operator_metrics
        if "SortMergeJoin" in name
    ]
    assert 0 < max(join_row_counts) <= views.count()
