"""Recommend item pages that a visitor has not viewed yet.

Items are clustered into groups that tend to be viewed by the same users. Each user is then
recommended the most popular unseen items from their preferred groups. Item-item pairs are never
computed, so the cost is linear in the number of clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clicktide.analytics.journeys import filter_attributable_clicks
from clicktide.functions.urls import item_url
from clicktide.operators.joins import lookup_join, union_by_name
from clicktide.operators.ranking import rank
from clicktide.operators.sizing import estimate_num_tasks
from clicktide.session import iterative
from clicktide.sources.scratch import materialize

# Fallback group containing all items, weighted as if every user had viewed one item in it.
_ALL_ITEMS_GROUP = 0
# Fixed-point scale for votes, so that their sums do not depend on row order.
_VOTE_SCALE = 10_000
# Approximate number of an item's viewers per salt bucket (`panel`).
_PANEL_USERS = 20_000
# Number of top-ranked items per group to broadcast, as they are candidates for nearly all users.
_HEAD_PLACES = 200


@iterative
def suggest_items(
    clicks: DataFrame, cut_ms: int, top: int = 5, max_groups: int = 64, passes: int = 2
) -> DataFrame:
    """Return the `top` unseen items, ranked, for each user who viewed an item before `cut_ms`.

    The `max_groups` most popular items each seed a group, and all items are then reassigned
    `passes` times. The result is the exact top-k by model score over the whole catalogue.
    """
    seen = materialize(
        filter_attributable_clicks(clicks)
        .filter(col("ts_ms") < cut_ms)
        .select("user_name", item_url().alias("item_url"))
        .dropna()
        .distinct()
    )
    items = materialize(seen.groupBy("item_url").agg(count("*").alias("users")))
    seed_items = items.orderBy(desc("users"), "item_url").limit(max_groups)
    item_groups = materialize(_assign_group_ids(seed_items))
    num_tasks = estimate_num_tasks(seen, fan_out=2 * (top + 1))
    num_voting_tasks = max(num_tasks, estimate_num_tasks(items, fan_out=max_groups))
    for _ in range(passes):
        item_groups = materialize(
            _reassign_groups(seen, items, item_groups, num_voting_tasks)
        )

    rankings = _rank_items_by_group(
        union_by_name(item_groups, items.withColumn("group", lit(_ALL_ITEMS_GROUP)))
    )
    unseen = _top_unseen_ranks(seen, rankings, top, num_tasks)
    is_head = col("pos") <= _HEAD_PLACES
    candidates = union_by_name(
        lookup_join(
            unseen.filter(is_head),
            broadcast(rankings.filter(is_head)),
            ["group", "pos"],
        ),
        lookup_join(unseen.filter(~is_head), rankings, ["group", "pos"]),
    )
    scores = (
        candidates.select(
            "user_name", "item_url", (col("liking") * col("pull")).alias("score")
        )
        .repartition(num_tasks, "user_name")
        .groupBy("user_name", "item_url")
        .agg(F.max("score").alias("score"))
    )
    top_items = rank(scores, ["user_name"], "score", ["item_url"], top)
    return top_items.select("user_name", "pos", "item_url")


def _assign_group_ids(seed_items: DataFrame) -> DataFrame:
    """Assign each of the few seed items a small integer `group` ID, which keeps arrays compact."""
    seed_struct = struct(xxhash64("item_url").alias("order"), "item_url", "users")
    collected = seed_items.agg(sort_array(collect_list(seed_struct)).alias("all"))
    indexed = collected.select(posexplode("all"))
    return indexed.select("col.item_url", "col.users", (col("pos") + 1).alias("group"))


def _rank_items_by_group(item_groups: DataFrame) -> DataFrame:
    """Rank each group's items by popularity and add `pull`, their share of the group's views."""
    ranked = rank(item_groups, ["group"], "users", ["item_url"])
    ranked = ranked.join(broadcast(_sum_group_views(item_groups)), "group")
    view_share = (col("users") / col("views")).alias("pull")
    return materialize(ranked.select("group", "pos", "item_url", view_share))


def _sum_group_views(item_groups: DataFrame) -> DataFrame:
    """Return total `views` per group. The result is small, as the number of groups is bounded."""
    return item_groups.groupBy("group").agg(F.sum("users").alias("views"))


def _reassign_groups(
    seen: DataFrame, items: DataFrame, item_groups: DataFrame, num_tasks: int
) -> DataFrame:
    """Assign each item to the group most overrepresented among its viewers' other items.

    Each viewer has one vote, split across their groups, so robots and shared accounts carry no
    extra weight. A viewer's groups are shuffled as one array and exploded only after repartitioning
    by item, which spreads an account that has viewed everything across all tasks.
    """
    current_groups = item_groups.select("item_url", col("group").alias("own"))
    salt = pmod(xxhash64("user_name"), ceil(col("users") / _PANEL_USERS)).alias("panel")
    user_items = lookup_join(
        seen, lookup_join(items, current_groups, ["item_url"], "left"), ["item_url"]
    )
    user_items = materialize(user_items.select("user_name", "item_url", "own", salt))
    user_group_counts = (
        user_items.dropna(subset=["own"])
        .groupBy("user_name", col("own").alias("group"))
        .count()
        .groupBy("user_name")
        .agg(
            collect_list(struct("group", "count")).alias("tastes"),
            F.sum("count").alias("total"),
        )
        .select(
            "user_name", "total", "tastes.group", col("tastes.count").cast("array<int>")
        )
        .toDF("user_name", "total", "group", "count")
    )
    other_item_count = col("count") - col("group").eqNullSafe(col("own")).cast("bigint")
    total_views = item_groups.agg(F.sum("users")).scalar()
    expected_votes = (
        col("views") / total_views * F.sum("votes").over(Window.partitionBy("item_url"))
    )
    return (
        lookup_join(user_items, user_group_counts, ["user_name"])
        .repartition(num_tasks, "item_url", "panel")
        .select(
            "item_url", "panel", "own", "total", inline(arrays_zip("group", "count"))
        )
        .groupBy("item_url", "panel", "group")
        .agg(F.sum(floor(_VOTE_SCALE * other_item_count / col("total"))).alias("votes"))
        .repartition(num_tasks, "item_url")
        .groupBy("item_url", "group")
        .agg(F.sum("votes").alias("votes"))
        .join(broadcast(_sum_group_views(item_groups)), "group")
        .withColumn("excess", col("votes") - expected_votes)
        .groupBy("item_url")
        .agg(max_by("group", struct("excess", "group")).alias("group"))
        .join(items, "item_url")
    )


def _top_unseen_ranks(
    seen: DataFrame, rankings: DataFrame, top: int, num_tasks: int
) -> DataFrame:
    """Return unseen candidate ranks, including the first `top` in each of a user's groups.

    Each candidate is at most `top` positions after the start of the ranking or a seen rank, and
    never exceeds `top` plus the number of seen ranks. `liking` is the user's weight for the group.
    """
    seen_ranks = lookup_join(seen, rankings, ["item_url"]).select(
        "user_name", "group", "pos"
    )
    counts = seen_ranks.groupBy("user_name", "group").count()
    zero_ranks = counts.withColumn("pos", lit(0))
    start_ranks = union_by_name(
        lookup_join(seen_ranks, counts, ["user_name", "group"]), zero_ranks
    )
    max_rank = col("count") + top
    offset = col("step")
    offsets = sequence(lit(0), least(lit(top), max_rank - col("pos")))
    affinity = (
        when(col("group") == _ALL_ITEMS_GROUP, 1)
        .otherwise(col("count"))
        .alias("liking")
    )
    return (
        start_ranks.filter(col("pos") <= max_rank)
        .repartition(num_tasks, "user_name", "group")
        .withColumn("step", explode(offsets))
        .groupBy("user_name", "group", affinity, (col("pos") + offset).alias("pos"))
        .agg(F.min(offset).alias("step"))
        .filter(offset > 0)
    )
