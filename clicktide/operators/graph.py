"""Random walks and shortest paths on a directed graph, using iterative joins and aggregations.

Nodes have an `id`; links have `src` and `dst`. Each block of steps runs as one Spark job and is
materialized to shared scratch space, so query plans stay short and losing an executor costs only
one block. Sums are partially aggregated before the shuffle, and the joins let Spark split the
skewed partitions of hub nodes.
"""

from __future__ import annotations

import math
from itertools import count, pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from clicktide.operators.joins import lookup_join, union_by_name
from clicktide.session import iterative
from clicktide.sources.scratch import materialize

_WALK_STEPS_PER_BLOCK = 10
_SEARCH_STEPS_PER_BLOCK = 5
_INCREMENT_COLUMNS = [f"increment_{i}" for i in range(4)]
# Cap on link lengths, above any real path. They would double indefinitely on an unreachable cycle.
_INFINITE_DISTANCE = 2**60


@iterative
def propagate(values: DataFrame, links: DataFrame, steps: int) -> DataFrame:
    """Propagate each node's `value` along its links, scaled by `weight`, for `steps` iterations.

    Nodes that receive no value are omitted from the result.
    """
    for step in range(1, steps + 1):
        values = _along(links, values).agg(
            F.sum(col("value") * col("weight")).alias("value")
        )
        if step % _WALK_STEPS_PER_BLOCK == 0 or step == steps:
            values = materialize(values)
    return values


@iterative
def stationary_shares(
    nodes: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    """Compute each node's `share` of a random walk's stationary distribution (PageRank).

    The walk follows a link with probability `weight`, and otherwise teleports to a random node; a
    node's weights must sum to less than 1. Every share is accurate to the relative `tolerance`.

    The shares are proportional to the solution of ``visits = 1 + inflow(visits)``, whose residual
    gives a strict convergence criterion; see `_relative_error`. Nodes with a single incoming link
    are excluded from the iterations and computed from their predecessor at the end.
    """
    links = materialize(links.select("src", "dst", "weight"))
    contractible = materialize(_find_single_predecessor_nodes(links))
    visits = _solve_visits(*_contract_nodes(contractible, nodes, links), tolerance)
    with_origin_visits = lookup_join(
        contractible, visits.withColumnRenamed("id", "origin"), ["origin"]
    )
    derived_visits = (1 + col("lead") * col("visits")).alias("visits")
    visits = materialize(
        union_by_name(visits, with_origin_visits.select("id", derived_visits))
    )
    (total,) = visits.agg(F.sum("visits")).first()
    return visits.select("id", (col("visits") / lit(total)).alias("share"))


def _find_single_predecessor_nodes(links: DataFrame) -> DataFrame:
    """Find nodes of in-degree 1 whose predecessor, `origin`, does not itself have in-degree 1.

    `lead` is the weight of the incoming link.
    """
    candidates = materialize(
        links.groupBy(col("dst").alias("id"))
        .agg(
            F.count("*").alias("n"),
            F.min("src").alias("origin"),
            F.min("weight").alias("lead"),
        )
        .filter(col("n") == 1)
        .drop("n")
    )
    return lookup_join(
        candidates, candidates.select("id").toDF("origin"), ["origin"], "left_anti"
    )


def _contract_nodes(
    contractible: DataFrame, nodes: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and links left after removing `contractible` nodes, preserving visits.

    A removed node's outgoing links are moved to its predecessor. Walks that start at the node are
    added to the `starts` of its successors.
    """
    joined_links = lookup_join(
        links, contractible.withColumnRenamed("id", "src"), ["src"], "left"
    )
    weight = col("weight")
    incoming_weight = col("lead")
    merged = materialize(
        lookup_join(
            joined_links, contractible.select("id").toDF("dst"), ["dst"], "left_anti"
        ).select(
            coalesce("origin", "src").alias("src"),
            "dst",
            coalesce(incoming_weight * weight, weight).alias("weight"),
            when(incoming_weight.isNotNull(), weight).alias("starts"),
        )
    )
    direct = merged.filter(isnull("starts"))
    rerouted = merged.filter(isnotnull("starts"))
    remaining_nodes = nodes.join(contractible, "id", "left_anti").select(
        "id", lit(1.0).alias("starts")
    )
    starts = union_by_name(
        remaining_nodes, rerouted.select(col("dst").alias("id"), "starts")
    )
    shortcuts = rerouted.groupBy("src", "dst").agg(F.sum(weight).alias("weight"))
    return starts.groupBy("id").agg(F.sum("starts").alias("starts")), union_by_name(
        direct, shortcuts
    )


def _solve_visits(nodes: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """Solve ``visits = starts + inflow(visits)`` until the shares are within `tolerance`.

    After each block, the last iterates are linearly combined to cancel their errors (reduced rank
    extrapolation), which saves about two thirds of the steps.
    """
    weight = col("weight")
    is_self_loop = col("src") == col("dst")
    # Handle self-loops in closed form: each arrival counts as `dwell` visits.
    nodes = materialize(
        union_by_name(
            nodes, links.filter(is_self_loop).select(col("src").alias("id"), weight)
        )
        .groupBy("id")
        .agg(
            F.sum("starts").alias("starts"),
            (1 / (1 - _sum_or_zero(weight))).alias("dwell"),
        )
    )
    amplification = _error_amplification_bound(nodes, links)
    dwell = col("dwell")
    outgoing = lookup_join(
        links.filter(~is_self_loop), nodes.withColumnRenamed("id", "src"), ["src"]
    )
    # Null-weight self-loops carry each node's `visits` and latest increments to the next step.
    self_loops = nodes.select(col("id").alias("src"), col("id").alias("dst"))
    links = materialize(
        union_by_name(
            outgoing.select("src", "dst", (weight * dwell).alias("weight")), self_loops
        )
    )

    first_col = _INCREMENT_COLUMNS[0]
    estimate = nodes.select(
        "id", lit(0.0).alias("visits"), col("starts").alias(first_col)
    )
    while True:
        estimate, max_error = _extrapolate(
            materialize(_run_iteration_block(links, estimate)), amplification
        )
        if 2 * max_error <= tolerance * (1 - 2 * max_error):
            visits = (col("visits") * dwell).alias("visits")
            return estimate.join(nodes, "id").select("id", visits)


def _run_iteration_block(links: DataFrame, estimate: DataFrame) -> DataFrame:
    """Run one block of steps, keeping only the last few increments separate from `visits`."""
    weight = col("weight")
    first_col = _INCREMENT_COLUMNS[0]

    def run_step(
        df: DataFrame, state_cols: dict[str, Column], input_col: str, output_col: str
    ) -> DataFrame:
        state_aggs = [
            F.sum(when(weight.isNull(), value)).alias(name)
            for name, value in state_cols.items()
        ]
        return _along(links, df).agg(
            *state_aggs, _sum_or_zero(col(input_col) * weight).alias(output_col)
        )

    for _ in range(_WALK_STEPS_PER_BLOCK - len(_INCREMENT_COLUMNS) + 1):
        estimate = run_step(
            estimate, {"visits": col("visits") + col(first_col)}, first_col, first_col
        )
    for current_col, next_col in pairwise(_INCREMENT_COLUMNS):
        state_cols = {name: col(name) for name in estimate.columns if name != "id"}
        estimate = run_step(estimate, state_cols, current_col, next_col)
    return estimate


def _sum_or_zero(value: Column) -> Column:
    return zeroifnull(F.sum(value))


def _error_amplification_bound(nodes: DataFrame, links: DataFrame) -> float:
    """Bound the ratio of a node's total inflow to its visits if all visits propagate indefinitely.

    The inflow per step is bounded by both the node's own visits, which are at least 1, and the
    total remaining mass, which decays by the maximum probability of following a link.
    """
    follow_probs = links.groupBy("src").agg(F.sum("weight").alias("chance"))
    (damping,), (total_starts,) = (
        follow_probs.agg(F.max("chance")).first(),
        nodes.agg(F.sum("starts")).first(),
    )
    if not damping or damping >= 1:
        return math.inf
    return math.ceil(math.log((total_starts or 1) / (1 - damping), 1 / damping)) + 1 / (
        1 - damping
    )


def _relative_error(visits: Column, residual: Column, amplification: float) -> Column:
    """Return an aggregate that bounds, to first order, the relative error of any node's `visits`.

    If the absolute `residual` is at most ``a + b * visits`` at every node, that error is at most
    ``a + b * amplification``. Without b, the step count would grow with the largest hub's visits.
    """
    return least(
        F.max(F.abs(residual)),
        F.max(2 * F.abs(residual) / (1 + F.abs(visits) / amplification)),
    )


def _extrapolate(block: DataFrame, amplification: float) -> tuple[DataFrame, float]:
    """Return the best linear combination of a block's last iterates and its `_relative_error`.

    An iterate's residual is its next increment. Falls back to the last iterate if the combination
    is no better, so that every block makes progress.
    """
    size = len(_INCREMENT_COLUMNS)
    dot_products = block.selectExpr(
        *[f"sum({a} * {b})" for a, b in product(_INCREMENT_COLUMNS, repeat=2)]
    ).first()
    gram_matrix = np.reshape([value or 0.0 for value in dot_products], (size, size))
    ridge = np.diag(1e-13 * gram_matrix.diagonal() + 1e-100)
    least_squares = np.linalg.solve(gram_matrix + ridge, np.ones(size))

    def combine_increments(coeffs: np.ndarray) -> Column:
        return sum(
            col(name) * float(coeff) for name, coeff in zip(_INCREMENT_COLUMNS, coeffs)
        )

    candidates = [
        (
            col("visits") + combine_increments(1 - weights.cumsum()),
            combine_increments(weights),
        )
        for weights in (np.eye(size)[-1], least_squares / least_squares.sum())
    ]
    error_aggs = [
        array(
            *map(
                zeroifnull,
                [
                    F.sum(F.abs(residual)),
                    _relative_error(visits, residual, amplification),
                ],
            )
        )
        for visits, residual in candidates
    ]
    errors = list(block.agg(*error_aggs).first())
    (visits, residual), (_, max_error) = candidates[errors.index(min(errors))], min(
        errors
    )
    return (
        block.select(
            "id", visits.alias("visits"), residual.alias(_INCREMENT_COLUMNS[0])
        ),
        max_error,
    )


@iterative
def distances(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable node's shortest-path `distance`, in hops, from any of `sources`.

    After each block, settled nodes and their links are pruned. Unbranched chains, such as those
    left by crawlers, are also halved each time, so they take a logarithmic number of blocks.
    """
    links = links.select("src", "dst", lit(1).alias("length"))
    visited = frontier = sources.select("id", lit(0).cast("bigint").alias("distance"))
    for block in count(1):
        self_loops = links.select(
            col("dst").alias("src"), "dst", lit(0).alias("length")
        ).distinct()
        search_links = materialize(links.unionByName(self_loops))
        reached = frontier
        for _ in range(_SEARCH_STEPS_PER_BLOCK):
            min_distance = F.min(col("distance") + col("length")).alias("distance")
            reached = _along(search_links, reached).agg(min_distance)
        merged = materialize(
            union_by_name(visited.withColumn("before", col("distance")), reached)
            .groupBy("id")
            .agg(F.min("distance").alias("distance"), F.min("before").alias("before"))
        )
        # A distance below the number of steps taken is final and has already been propagated.
        is_settled = col("distance") < block * _SEARCH_STEPS_PER_BLOCK
        visited = merged.drop("before")
        if merged.filter(
            ~is_settled & ~col("distance").eqNullSafe(col("before"))
        ).isEmpty():
            return visited
        settled = visited.filter(is_settled)
        frontier = visited.filter(~is_settled)
        links = search_links.filter(col("src") != col("dst"))
        for endpoint in ("src", "dst"):
            links = links.join(
                settled.select(col("id").alias(endpoint)), endpoint, "left_anti"
            )
        links = _shortcut_chain_nodes(materialize(links), visited)


def _shortcut_chain_nodes(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Replace each unvisited link source of in-degree 1 with its predecessor (pointer jumping)."""
    chain_nodes = (
        links.groupBy(col("dst").alias("id"))
        .agg(
            F.count("*").alias("n"),
            F.min("src").alias("origin"),
            F.min("length").alias("lead"),
        )
        .filter(col("n") == 1)
        .join(visited, "id", "left_anti")
    )
    joined_links = lookup_join(
        links, chain_nodes.withColumnRenamed("id", "src"), ["src"], "left"
    )
    return joined_links.select(
        coalesce("origin", "src").alias("src"),
        "dst",
        least(col("length") + zeroifnull("lead"), lit(_INFINITE_DISTANCE)).alias(
            "length"
        ),
    )


def _along(links: DataFrame, values: DataFrame) -> GroupedData:
    """Join each link to its source node's values and group by the destination `id`."""
    messages = lookup_join(links, values.withColumnRenamed("id", "src"), ["src"])
    return messages.groupBy(col("dst").alias("id"))
