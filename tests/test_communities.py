"""Tests for shuffle volume and hub node handling in community detection."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from clicktide.operators import communities
from clicktide.session import scoped_settings
from tests.compare import assert_tables_equal
from tests.costs import record_operator_metrics


def move_nodes(spark, num_nodes: int, edge_condition: str):
    pairs = spark.range(num_nodes**2).selectExpr(
        f"id DIV {num_nodes} AS src", f"id % {num_nodes} AS dst"
    )
    edges = pairs.filter(f"src != dst AND ({edge_condition})").withColumn(
        "weight", lit(1)
    )
    degrees, total_weight, _ = communities._compute_graph_stats(edges)
    return communities._move_nodes(edges, degrees, total_weight)


def test_edges_are_not_reshuffled_on_every_iteration(spark, monkeypatch):
    operator_metrics = record_operator_metrics(monkeypatch, communities)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        labels = move_nodes(spark, 600, "src % 2 = dst % 2")
    assert labels.select(col("id") % 2, "label").distinct().count() == 2
    shuffle_counts = [
        metrics["shuffleRecordsWritten"]
        for name, metrics in operator_metrics
        if name == "Exchange"
    ]
    assert 0 < sum(shuffle_counts) < 3 * 600 * 299


def test_hub_threshold_does_not_change_labels(spark, monkeypatch):
    edge_condition = "src * dst = 0 OR src DIV 8 = dst DIV 8 OR src * dst % 17 = 1"
    expected = move_nodes(spark, 40, edge_condition)
    monkeypatch.setattr(communities, "_HUB_NEIGHBOURS", 10)
    assert_tables_equal(move_nodes(spark, 40, edge_condition), expected)
