"""Cluster near duplicates into connected components without materializing all pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from clicktide.llm.spread import salted_left_join, store, with_group_totals

# A task's summary of its verified edges: each item's edge count and one item it is connected to.
# This preserves connectivity and degrees in at most one row per item.
EDGE_SUMMARY_SCHEMA = "id long, links long, peer long"
_SUMMARIES_PER_BATCH = 256


def summarize_edges(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the summary columns for edges between the items at indices `left` and `right`."""
    num_nodes = len(ids)
    degrees = np.bincount(left, copies[right], num_nodes) + np.bincount(
        right, copies[left], num_nodes
    )
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
    return np.stack([ids, degrees.astype(np.int64), ids[root]])[:, degrees > 0]


def to_summary_batches(summaries: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Convert `summarize_edges` results to record batches matching `EDGE_SUMMARY_SCHEMA`."""
    summaries = iter(summaries)
    while chunk := list(islice(summaries, _SUMMARIES_PER_BATCH)):
        yield pa.record_batch(
            list(np.concatenate(chunk, axis=1)), ["id", "links", "peer"]
        )


def with_canonical_ids(items: DataFrame) -> DataFrame:
    """Replace `digest` with its group's minimum `id` (`original`) and row count (`copies`)."""
    aggregations = {"original": (F.min, "id"), "copies": (F.sum, lit(1))}
    return with_group_totals(items, "digest", "id", **aggregations).drop("digest")


def label_components(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each item's `id`, `n_links` and `component_id` from edges between canonical items."""
    summaries = store(
        summaries.groupBy("id", "peer").agg(F.sum("links").alias("links"))
    )
    degrees = summaries.groupBy("id").agg(F.sum("links").alias("links"))
    nodes = degrees.join(
        connected_components(summaries.select("id", "peer")), "id", "left"
    )
    labelled = salted_left_join(
        items, nodes.withColumnRenamed("id", "original"), ["original"], "id"
    )
    return labelled.select(
        "id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("root", "original").alias("component_id"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `id` to its `root`, the minimum id in its connected component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star
    forest. Each iteration is written to shared storage, and the edges of high-degree nodes stay
    distributed across partitions.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.toDF("id", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "id", "peer"
    )
    return oriented.filter("id != peer").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    parents = edges.groupBy(col("id").alias("peer")).agg(F.min("peer").alias("least"))
    edges_with_min = salted_left_join(edges, parents, ["peer"], "id")
    return edges_with_min.select("id", coalesce("least", "peer").alias("peer"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = with_group_totals(edges, "id", "peer", least=(F.min, "peer"))
    node = when(col("peer") == col("least"), col("id")).otherwise(col("peer"))
    return _orient_edges(edges_with_min.select(node.alias("id"), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, id, 1, peer, 0) AS (node, is_child)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return node_stats.filter("is_child = 1 AND n > 1").count() == 0
