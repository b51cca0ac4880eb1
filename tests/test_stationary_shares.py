"""Tests for the stationary distribution on a graph with a long tail of pages of in-degree one."""

from __future__ import annotations

import numpy as np
import pytest

from clicktide.operators import graph
from tests.compare import collect_tuples


def test_in_degree_one_pages_are_pruned_from_iterations_but_still_scored(
    spark, monkeypatch
):
    tail_pages = range(5, 505)
    edges = [(0, 1), (1, 0), (1, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 0)]
    edges += [(0, page) for page in tail_pages] + [
        (page, page % 3) for page in tail_pages[::2]
    ]
    src_ids, dst_ids = np.transpose(edges)
    transition_matrix = np.zeros((505, 505))
    transition_matrix[dst_ids, src_ids] = 0.85 / np.bincount(src_ids)[src_ids]
    visits = np.linalg.solve(np.eye(505) - transition_matrix, np.ones(505))
    weighted_edges = [
        (src, dst, float(transition_matrix[dst, src])) for src, dst in edges
    ]
    edges_df = spark.createDataFrame(
        weighted_edges, "src bigint, dst bigint, weight double"
    )

    captured_edges, original_along = [], graph._along
    monkeypatch.setattr(
        graph,
        "_along",
        lambda *args: captured_edges.append(args[0]) or original_along(*args),
    )
    shares = dict(
        collect_tuples(
            graph.stationary_shares(spark.range(505), edges_df, tolerance=0.001)
        )
    )
    assert shares == pytest.approx(dict(enumerate(visits / visits.sum())), rel=0.001)
    assert captured_edges[-1].count() < 20
