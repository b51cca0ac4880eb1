"""Site graph analytics. Nodes are URLs, including query strings, and edges are page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clicktide.analytics.journeys import with_page_transitions
from clicktide.functions.urls import CHECKOUT_PAGE, START_PAGE
from clicktide.operators.communities import find_communities
from clicktide.operators.graph import distances, propagate, stationary_shares
from clicktide.operators.joins import lookup_join
from clicktide.sources.scratch import materialize


def importance(
    clicks: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each URL's PageRank, a random surfer's stationary probability, as `importance`.

    With probability `damping`, the surfer follows one of the URL's observed transitions, if any.
    Otherwise the surfer jumps to a random URL.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            f"the chance to follow a move must lie in [0, 1), got {damping}"
        )
    urls, edges = _build_indexed_graph(clicks)
    probability = damping * col("moves") / col("exits")
    scores = stationary_shares(urls, edges.withColumn("weight", probability), tolerance)
    return urls.join(scores, "id").select("url", col("share").alias("importance"))


def click_depth(clicks: DataFrame, start_url: str = START_PAGE) -> DataFrame:
    """Compute each URL's shortest-path `depth` from `start_url`, or null if it is unreachable.

    A path may combine transitions from different users.
    """
    urls, edges = _build_indexed_graph(clicks)
    depths = distances(urls.filter(col("url") == start_url), edges)
    return urls.join(depths, "id", "left").select("url", col("distance").alias("depth"))


def reach_probability(
    clicks: DataFrame, goal_prefix: str = f"{CHECKOUT_PAGE}?", max_steps: int = 10
) -> DataFrame:
    """Compute `reach`, the probability that a random walk from a URL hits a goal within `max_steps`.

    At each URL the walk samples one of its clicks and follows that click's transition. The walk
    stops if the click was the last of its visit.
    """
    urls, edges = _build_indexed_graph(clicks)
    goals = urls.filter(col("url").startswith(goal_prefix))
    # Propagate probabilities along reversed edges. Goals are absorbing, so each gets a self-loop.
    reversed_edges = edges.filter(~col("url").startswith(goal_prefix)).select(
        col("dst").alias("src"),
        col("src").alias("dst"),
        (col("moves") / col("clicks")).alias("weight"),
    )
    reversed_edges = materialize(
        reversed_edges.union(goals.select("id", "id", lit(1.0)))
    )
    probabilities = propagate(
        goals.select("id", lit(1.0).alias("value")), reversed_edges, max_steps
    )
    reach = least(zeroifnull("value"), lit(1.0)).alias("reach")
    return urls.join(probabilities, "id", "left").select("url", "clicks", reach)


def detect_communities(clicks: DataFrame) -> DataFrame:
    """Assign each URL to a `community` of pages that are browsed together.

    A community is named after its most clicked URL, and `community_urls` is its size.
    """
    transitions = _count_url_transitions(clicks)
    urls = transitions.groupBy("url").agg(F.sum("moves").alias("clicks"))
    edges = transitions.dropna().select(
        xxhash64("url").alias("src"),
        xxhash64("next_url").alias("dst"),
        col("moves").alias("weight"),
    )
    members = materialize(
        find_communities(urls.withColumn("id", xxhash64("url")), edges)
    )
    summaries = members.groupBy("community").agg(
        min_by("url", struct(-col("clicks"), "url")).alias("lead_url"),
        count("*").alias("community_urls"),
    )
    return lookup_join(members, summaries, ["community"]).select(
        "url", "clicks", col("lead_url").alias("community"), "community_urls"
    )


def _count_url_transitions(clicks: DataFrame) -> DataFrame:
    """Count transitions from each `url` to each `next_url`, which is null at the end of a visit."""
    transitions = with_page_transitions(clicks).groupBy("page", "next_page").count()
    return materialize(transitions.toDF("url", "next_url", "moves"))


def _build_indexed_graph(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return URLs with `id`, `clicks` and `exits`, and edges with `moves` and source URL columns."""
    transitions = _count_url_transitions(clicks)
    outgoing_count = F.sum(when(col("next_url").isNotNull(), col("moves")))
    url_counts = transitions.groupBy("url").agg(
        F.sum("moves").alias("clicks"), outgoing_count.alias("exits")
    )
    urls = materialize(url_counts.withColumn("id", monotonically_increasing_id()))
    destinations = urls.select(col("url").alias("next_url"), col("id").alias("dst"))
    return urls, transitions.join(urls.withColumnRenamed("id", "src"), "url").join(
        destinations, "next_url"
    )
