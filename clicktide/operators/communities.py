"""Community detection on a weighted graph, using a parallel variant of the Louvain method.

Nodes move to the neighbouring community with the highest modularity gain; the communities then
become the nodes of the next level (Blondel et al., "Fast unfolding of communities in large
networks", 2008). Modularity discounts the links expected from a hub's degree, so the start page
does not collapse the graph into one community, as it does under plain label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from clicktide.operators.joins import lookup_join, union_by_name
from clicktide.operators.sizing import estimate_num_tasks
from clicktide.session import iterative, scoped_settings
from clicktide.sources.scratch import materialize

_ITERATIONS_PER_LEVEL = 4
# Stop once a level improves modularity by less than this.
_MIN_GAIN = 0.01
# Nodes with more neighbours than this are hubs, whose links are spread across tasks to avoid skew.
_HUB_NEIGHBOURS = 100_000
# Lets two tables co-partitioned by block be joined on block and node without another shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@iterative
def find_communities(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `community`, a representative node `id`, to `nodes`, treating `links` as undirected."""
    src, dst = col("src"), col("dst")
    both_directions = stack(lit(2), src, dst, dst, src).alias("src", "dst")
    links = _sum_edge_weights(
        links.filter(src != dst).select(both_directions, "weight")
    )
    assignments = nodes.withColumn("community", col("id"))
    degrees, total_degree, modularity = _compute_graph_stats(links)
    while total_degree:
        labels = _move_nodes(links, degrees, total_degree)
        links = _sum_edge_weights(
            _relabel(_relabel(links, "src", labels), "dst", labels)
        )
        previous_modularity = modularity
        degrees, _, modularity = _compute_graph_stats(links)
        if modularity > previous_modularity:
            assignments = _relabel(assignments, "community", labels)
        if modularity < previous_modularity + _MIN_GAIN:
            break
    return assignments


def _sum_edge_weights(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _compute_graph_stats(links: DataFrame) -> tuple[DataFrame, float, float]:
    """Return each node's `degree`, the total degree, and modularity with one community per node."""
    self_loop_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
    sums = [
        F.sum("weight").cast("double").alias("degree"),
        F.sum(self_loop_weight).alias("inner"),
    ]
    degrees = materialize(
        links.groupBy("src").agg(*sums, count("*").alias("neighbours"))
    )
    totals = degrees.agg(F.sum("degree"), F.sum("inner"), F.sum(F.pow("degree", 2)))
    total, internal_weight, sum_squares = totals.first()
    return (
        degrees,
        total,
        internal_weight / total - sum_squares / total**2 if total else 0.0,
    )


def _move_nodes(links: DataFrame, degrees: DataFrame, total_degree: float) -> DataFrame:
    """Run a fixed number of synchronous local-move iterations and return each node's `label`.

    Iterations alternate between moves to higher and lower labels, so two nodes never just swap.
    Links are partitioned once into blocks by source node. Each iteration then sends a label once
    to every block that needs it. Only the links of hubs are reshuffled.
    """
    num_blocks = estimate_num_tasks(links)

    def repartition_by_block(rows: DataFrame) -> DataFrame:
        # Use more partitions than blocks to reduce hash collisions.
        return rows.repartition(3 * num_blocks, "block")

    hubs = materialize(
        degrees.filter(col("neighbours") > _HUB_NEIGHBOURS).select("src", "degree")
    )
    self_loops = degrees.select(
        "src", "degree", col("src").alias("dst"), lit(0).alias("weight")
    )
    edges = union_by_name(links.filter(col("src") != col("dst")), self_loops)
    hub_edges = (
        None
        if hubs.isEmpty()
        else materialize(lookup_join(edges.drop("degree"), hubs, ["src"]))
    )
    block = pmod(xxhash64("src"), lit(num_blocks)).cast("int")
    block_edges = (
        repartition_by_block(
            lookup_join(edges, hubs, ["src"], "left_anti").withColumn("block", block)
        )
        .withColumn("degree", F.max("degree").over(Window.partitionBy("block", "src")))
        .persist()
    )
    labels = degrees.select(col("src").alias("id"), "degree", col("src").alias("label"))
    try:
        routing_table = materialize(
            block_edges.groupBy("dst").agg(collect_set("block").alias("block"))
        )
        for iteration in range(_ITERATIONS_PER_LEVEL):
            volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
            dst_labels = lookup_join(
                labels.select(col("id").alias("dst"), "label"), volumes, ["label"]
            )
            messages = repartition_by_block(
                lookup_join(routing_table, dst_labels, ["dst"]).withColumn(
                    "block", explode("block")
                )
            )
            new_labels = _choose_labels(
                block_edges.join(messages, ["block", "dst"]),
                total_degree,
                iteration,
                "block",
            )
            if hub_edges is not None:
                new_labels = union_by_name(
                    new_labels,
                    _choose_labels(
                        lookup_join(hub_edges, dst_labels, ["dst"]),
                        total_degree,
                        iteration,
                    ),
                )
            with scoped_settings(links.sparkSession, _COPARTITIONED_JOIN_CONF):
                labels = materialize(new_labels)
    finally:
        block_edges.unpersist()
    return labels.drop("degree")


def _choose_labels(
    edges: DataFrame, total_degree: float, iteration: int, *within: str
) -> DataFrame:
    """Choose each node's next `label`, given edges with their destination's `label` and `volume`."""
    degree = col("degree")
    is_own = col("is_own")
    label = col("label")
    volume_without_node = col("volume") - when(is_own, degree).otherwise(0)
    gain = col("weight") - degree * volume_without_node / total_degree
    contains_node = bool_or(col("src") == col("dst"))
    restrict_direction = least if iteration % 2 else greatest
    best_label = max_by(label, struct(gain, is_own, label))
    current_label = F.max(when(is_own, label))
    return (
        edges.groupBy(*within, "src", "degree", "label", "volume")
        .agg(F.sum("weight").alias("weight"), contains_node.alias("is_own"))
        .groupBy(*within, "src", "degree")
        .agg(restrict_direction(best_label, current_label).alias("label"))
        .select(col("src").alias("id"), "degree", "label")
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(
        rows, labels.withColumnRenamed("id", column), [column], "left"
    )
    return labelled.withColumn(column, coalesce("label", column)).drop("label")
