"""Tests for top-k vector search and near-duplicate detection against brute-force results."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import search
from clicktide.llm.embeddings import embedding_classes, choose_lsh_params
from clicktide.llm.search import PivotIndex
from tests.compare import assert_rows_equal
from tests.llm.corpus import brute_force_components, vectors, with_conflicting_columns

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 0.0],
]


def brute_force_top_k(
    vectors_by_id: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors_by_id[query_id], v))
            for n, v in vectors_by_id.items()
        }
        ranked = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))
        rows += [
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(ranked[:k], 1)
        ]
    return rows


def make_clustered_vectors(count: int) -> list[list[float]]:
    rng = np.random.default_rng(0)
    centroids = rng.integers(-40, 40, (6, 4))
    return (centroids[np.arange(count) % 6] + rng.integers(-2, 3, (count, 4))).tolist()


@pytest.mark.parametrize(("count", "k"), [(2000, 7), (3, 400)])
def test_top_k_is_exact_with_ties_duplicates_and_edge_case_vectors(
    side_by_side, count, k
):
    def check(spark, count, k):
        duplicates = [[30, 30, 30, 30]] * 300
        edge_cases = [[0, 0, 0, 0], [], [50], [900, 1, 1, 1]]
        valid = dict(
            enumerate([*make_clustered_vectors(count), *duplicates, *edge_cases])
        )
        rows = [
            (n, vector, 0)
            for n, vector in (*valid.items(), *enumerate(INVALID_VECTORS, -9))
        ]
        df = with_conflicting_columns(
            vectors(spark, [*rows, *rows[:5], (None, [99, 99], 0)])
        )
        query_ids = [*range(0, len(valid) - 4, 101), *range(len(valid) - 4, len(valid))]
        queries = df.filter(df["vec_id"].isin(*query_ids, -8, -7))
        actual = PivotIndex.build(df, block_rows=64).top_k(queries, k)
        assert_rows_equal(actual, brute_force_top_k(valid, query_ids, k))

    side_by_side(check)


def test_score_lower_bound_prunes_annuli_of_other_clusters(spark):
    points = np.array(make_clustered_vectors(3000), float)
    points *= 100 / np.linalg.norm(points, axis=1, keepdims=True)
    index = PivotIndex.build(
        vectors(spark, [(n, p, 0) for n, p in enumerate(points)]), 64
    )
    min_score = np.sort(points @ points[0])[-10]
    query_batch = pa.table(
        {"query_id": [0], "vector": [points[0]], "floor": [min_score]}
    )
    probes = search._plan_probes(
        query_batch, range(10**6), index.pivots, index.directory
    )
    assert 0 < len(list(probes)) < index.directory.num_rows / 2


@pytest.mark.parametrize("block_size", [512, 16])
def test_near_duplicates_match_brute_force(side_by_side, block_size):
    def check(spark, block_size):
        rng = np.random.default_rng(1)
        centroids = rng.standard_normal((30, 16))
        points = centroids[np.minimum(np.arange(360) % 45, 29)] + rng.normal(
            0, 0.14, (360, 16)
        )
        valid = [(vector, n % 2) for n, vector in enumerate(points.tolist())]
        valid += [valid[0]] * 40 + [
            ([1e200, 0.0], 0),
            ([1e-200, 0.0], 0),
            ([1.0, 0.0, 0.0], 0),
        ]
        singletons = [
            *((v, 0) for v in [*INVALID_VECTORS, [], [0.0, 0.0]] * 2),
            *[(valid[0][0], None)] * 2,
        ]
        rows = [(n, *row) for n, row in enumerate(valid + singletons)]

        unit_vectors = [np.array(vector) / math.hypot(*vector) for vector, _ in valid]
        edges = [
            (a, b)
            for a, b in combinations(range(len(valid)), 2)
            if (valid[a][1], len(unit_vectors[a]))
            == (valid[b][1], len(unit_vectors[b]))
            and unit_vectors[a] @ unit_vectors[b] >= 0.98
        ]
        components = brute_force_components(range(len(rows)), edges)
        df = with_conflicting_columns(
            vectors(spark, [*rows, *rows[:9], (None, *valid[1])])
        )
        actual = embedding_classes(
            df, 0.98, "label", miss_rate=1e-7, block_size=block_size
        )
        assert_rows_equal(
            actual,
            [(n, degree, root, n == root) for n, (root, degree) in components.items()],
        )

    side_by_side(check)


@pytest.mark.parametrize("count", [0, 10**4, 10**11])
@pytest.mark.parametrize("threshold", [0.5, 0.98])
def test_lsh_params_meet_target_miss_rate_at_any_scale(count, threshold):
    num_bits, num_tables = choose_lsh_params(count, threshold, 1e-4)
    assert (1 - (1 - math.acos(threshold) / math.pi) ** num_bits) ** num_tables <= 1e-4
    assert num_tables < 500
