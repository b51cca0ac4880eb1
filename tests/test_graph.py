"""Tests for the graph operators on graphs with known results."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clicktide.operators.communities import find_communities
from clicktide.operators.graph import distances, stationary_shares
from tests.compare import assert_rows_equal, collect_tuples


def test_distances_on_long_paths_with_shortcuts_and_unreachable_cycle(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(3000)]
    edges += [(rng.randrange(3000), rng.randrange(3000)) for _ in range(6)]
    edges += [(5000 + n, 5000 + (n + 1) % 7) for n in range(7)] + [(5003, 2500), (9, 9)]
    # Attach a sparse random subgraph to the source node.
    subgraph = range(6000, 6400)
    edges += [
        (0, 6000),
        *((node, rng.choice(subgraph)) for node in [*subgraph, *subgraph[:60]]),
    ]
    expected, queue = {0: 0}, [0]
    for node in queue:
        for dst in {dst for src, dst in edges if src == node and dst not in expected}:
            expected[dst] = expected[node] + 1
            queue.append(dst)
    assert max(expected.values()) > 1000 and len(expected.keys() & set(subgraph)) > 50
    result = distances(
        spark.range(1), spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert_rows_equal(result, expected.items())


def test_stationary_shares_with_cycles_self_loops_and_dangling_nodes(spark):
    edges = [(n, (n + 1) % 9) for n in range(9)] + [
        (9, 0),
        (9, 10),
        (10, 10),
        (11, 12),
        (13, 9),
    ]
    transition_matrix = np.zeros((15, 15))
    for src, dst in edges:
        transition_matrix[dst, src] = 0.85 / sum(edge[0] == src for edge in edges)
    visits = np.linalg.solve(np.eye(15) - transition_matrix, np.ones(15))
    weighted_edges = [
        (src, dst, float(transition_matrix[dst, src])) for src, dst in edges
    ]
    edges_df = spark.createDataFrame(
        weighted_edges, "src bigint, dst bigint, weight double"
    )
    shares = dict(
        collect_tuples(stationary_shares(spark.range(15), edges_df, tolerance=0.001))
    )
    assert shares == pytest.approx(dict(enumerate(visits / visits.sum())), rel=0.001)


def test_cliques_connected_by_hub_form_separate_communities(spark):
    cliques = [range(start, start + 8) for start in (0, 8, 16, 24)]
    hub, isolated_node = 32, 33
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges_df = spark.createDataFrame(
        edges + [(hub, n) for n in range(32)], "src bigint, dst bigint"
    )
    label_by_node = dict(
        collect_tuples(
            find_communities(spark.range(34), edges_df.withColumn("weight", lit(1)))
        )
    )
    clique_labels = [{label_by_node[node] for node in clique} for clique in cliques]
    assert (
        all(len(labels) == 1 for labels in clique_labels)
        and len(set().union(*clique_labels)) == 4
    )
    assert label_by_node[isolated_node] == isolated_node
