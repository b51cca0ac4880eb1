"""User journey analytics: sessions, routes, retention, conversion funnel and attribution.

Each user's clicks are ordered by `ts_ms`, then `seq`. Clicks with no user or timestamp are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    lag,
    min_by,
    struct,
    when,
)

from clicktide.analytics.payments import SUCCESS
from clicktide.functions.clock import MINUTE, floor_to, utc_day
from clicktide.functions.columns import ColumnOrName, as_column
from clicktide.functions.urls import BASKET_PAGE, checkout_order_id, item_url, page_path
from clicktide.operators.joins import tagged_union, lookup_join, union_by_name
from clicktide.operators.ordered import (
    latest_before,
    max_before,
    min_before,
    row_after,
    row_before,
    scan,
)
from clicktide.operators.ranking import rank
from clicktide.sources.scratch import materialize

# Inactivity timeout: a longer gap between two clicks ends the session.
SESSION_GAP_MS = 30 * MINUTE
CLICK_ORDER = ("ts_ms", "seq")


def filter_attributable_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks that have both a user and a timestamp. Supports batch and streaming input."""
    return clicks.filter(col("user_name").isNotNull() & col("ts_ms").isNotNull())


def with_page_transitions(
    clicks: DataFrame, page: ColumnOrName = "url", gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return each page view with the user's `previous_page`, `next_page` and dwell time `stay_ms`.

    A transition links two consecutive clicks at most `gap_ms` apart; without one, the columns for
    that direction are null. `page` identifies a page, for example by its full URL or its path.
    """
    page_views = filter_attributable_clicks(clicks).filter(col("url").isNotNull())
    page_views = page_views.select(
        "user_name", *CLICK_ORDER, as_column(page).alias("page")
    )
    with_adjacent = scan(
        page_views,
        ["user_name"],
        CLICK_ORDER,
        before=row_before("ts_ms", "page"),
        after=row_after("ts_ms", "page"),
    )
    previous_gap = col("ts_ms") - col("before.ts_ms")
    dwell_time = col("after.ts_ms") - col("ts_ms")
    return with_adjacent.select(
        *page_views.columns,
        when(previous_gap <= gap_ms, col("before.page")).alias("previous_page"),
        when(previous_gap <= gap_ms, col("before.ts_ms")).alias("previous_ms"),
        when(dwell_time <= gap_ms, col("after.page")).alias("next_page"),
        when(dwell_time <= gap_ms, dwell_time).alias("stay_ms"),
    )


def sessions(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return each user's sessions, numbered from 1, with time range, counts and entry/exit pages.

    Clicks within one gap-sized period always belong to the same session. They are therefore
    pre-aggregated per period, so the window sorts only a few dozen rows a day for the busiest user.
    """
    valid_clicks = filter_attributable_clicks(clicks).withColumn(
        "period", floor_to("ts_ms", gap_ms + 1)
    )
    click = struct(*CLICK_ORDER, "url")
    periods = valid_clicks.groupBy("user_name", "period").agg(
        F.min(click).alias("entry"),
        F.max(click).alias("exit"),
        count("*").alias("clicks"),
    )
    user_window = Window.partitionBy("user_name").orderBy("period")
    idle_time = col("entry.ts_ms") - lag("exit.ts_ms").over(user_window)
    session_no = 1 + count_if(idle_time > gap_ms).over(user_window)
    sessionized = materialize(periods.withColumn("session_no", session_no))

    session_keys = ["user_name", "session_no"]
    period_urls = valid_clicks.select("user_name", "period", "url").dropna().distinct()
    session_urls = (
        lookup_join(period_urls, sessionized, ["user_name", "period"])
        .select(*session_keys, "url")
        .distinct()
    )
    return (
        union_by_name(sessionized, session_urls)
        .groupBy(*session_keys)
        .agg(
            F.min("entry.ts_ms").alias("first_ms"),
            F.max("exit.ts_ms").alias("last_ms"),
            F.min("entry")["url"].alias("entry_url"),
            F.max("exit")["url"].alias("exit_url"),
            F.sum("clicks").alias("clicks"),
            count("url").alias("urls"),
        )
    )


def transitions(clicks: DataFrame) -> DataFrame:
    """Return each path pair's transition count, share of the source's exits and mean dwell time."""
    pairs = materialize(
        with_page_transitions(clicks, page_path())
        .filter(col("next_page").isNotNull())
        .groupBy(col("page").alias("from_path"), col("next_page").alias("to_path"))
        .agg(count("*").alias("moves"), F.sum("stay_ms").alias("stay_ms"))
    )
    exit_counts = pairs.groupBy("from_path").agg(F.sum("moves").alias("exits"))
    return lookup_join(pairs, exit_counts, ["from_path"]).select(
        "from_path",
        "to_path",
        "moves",
        (col("moves") / col("exits")).alias("move_share"),
        (col("stay_ms") / col("moves")).alias("mean_stay_ms"),
    )


def top_routes(clicks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most frequent three-path routes, with `trips` and `users` counts."""
    path_cols = ["path_1", "path_2", "path_3"]
    routes = (
        with_page_transitions(clicks, page_path())
        .withColumnsRenamed(
            dict(zip(["previous_page", "page", "next_page"], path_cols))
        )
        .dropna(subset=path_cols)
        .groupBy(utc_day("previous_ms").alias("route_day"), *path_cols)
        .agg(count("*").alias("trips"), count_distinct("user_name").alias("users"))
    )
    ranked = rank(routes, ["route_day"], "trips", path_cols, top_n)
    return ranked.select("route_day", "pos", *path_cols, "trips", "users")


def retention(clicks: DataFrame) -> DataFrame:
    """Compute cohort retention: active users by first-seen day and `days_later`.

    Each partition of both window functions holds at most one row per calendar day.
    """
    active_days = (
        filter_attributable_clicks(clicks)
        .select("user_name", utc_day("ts_ms").alias("day"))
        .distinct()
    )
    cohorts = (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_name"))
        )
        .groupBy(
            "cohort_day",
            date_diff("day", "cohort_day").cast("bigint").alias("days_later"),
        )
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
    )
    return cohorts.withColumn("retention", col("visitors") / col("cohort_size"))


def _orders_with_paid_flag(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each non-empty id in `orders` with an `is_paid` flag, ignoring timestamps."""
    successful_payments = payments.filter(col("status") == SUCCESS)
    return (
        tagged_union(
            app=orders.select("order_id"), pay=successful_payments.select("order_id")
        )
        .filter(col("order_id") != "")
        .groupBy("order_id")
        .agg(
            bool_or(col("side") == "app").alias("is_placed"),
            bool_or(col("side") == "pay").alias("is_paid"),
        )
        .filter("is_placed")
    )


def compute_daily_funnel(
    clicks: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count users per day at each funnel stage: item view, basket, checkout, order and payment."""
    user_day_keys = ["funnel_day", "user_name"]
    events = filter_attributable_clicks(clicks).select(
        utc_day("ts_ms").alias("funnel_day"),
        "user_name",
        *CLICK_ORDER,
        item_url().isNotNull().alias("is_item"),
        (col("url") == BASKET_PAGE).alias("is_basket"),
        checkout_order_id().alias("order_id"),
    )
    sort_key = struct(*CLICK_ORDER)
    history = scan(
        events,
        user_day_keys,
        CLICK_ORDER,
        first_item=min_before(when(col("is_item"), sort_key)),
        last_basket=max_before(when(col("is_basket"), sort_key)),
    )
    funnel_order_id = when(col("first_item") < col("last_basket"), col("order_id"))
    reached_basket = col("is_basket") & col("first_item").isNotNull()
    per_checkout = history.groupBy(
        *user_day_keys, funnel_order_id.alias("order_id")
    ).agg(bool_or("is_item").alias("viewed"), bool_or(reached_basket).alias("basketed"))
    stages = {
        "viewed": col("viewed"),
        "basketed": col("basketed"),
        "checked_out": col("order_id").isNotNull(),
        "ordered": col("is_placed"),
        "paid": col("is_paid"),
    }
    return (
        lookup_join(
            per_checkout, _orders_with_paid_flag(orders, payments), ["order_id"], "left"
        )
        .groupBy(*user_day_keys)
        .agg(*[bool_or(reached).alias(stage) for stage, reached in stages.items()])
        .groupBy("funnel_day")
        .agg(
            count("*").alias("visitors"),
            *[count_if(stage).alias(stage) for stage in stages],
        )
    )


def attribute_orders_to_items(
    clicks: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    lookback_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Count paid orders per item page using last-touch attribution.

    Each order is attributed to the last item the buyer viewed before its first checkout click, or
    to null if there is no such view within `lookback_ms`.
    """
    events = (
        filter_attributable_clicks(clicks)
        .withColumns({"item": item_url(), "id": checkout_order_id()})
        .select("user_name", *CLICK_ORDER, "item", "id")
        .filter(col("item").isNotNull() | col("id").isNotNull())
    )
    item_click = when(col("item").isNotNull(), struct("ts_ms", "item"))
    attributed_item = when(
        col("ts_ms") - col("seen.ts_ms") <= lookback_ms, col("seen.item")
    )
    attributions = (
        scan(events, ["user_name"], CLICK_ORDER, seen=latest_before(item_click))
        .filter(col("id").isNotNull())
        .groupBy(col("id").alias("order_id"))
        .agg(min_by(attributed_item, struct(*CLICK_ORDER)).alias("item_url"))
    )
    paid_orders = (
        _orders_with_paid_flag(orders, payments)
        .filter("is_paid")
        .join(attributions, "order_id", "left")
    )
    return paid_orders.groupBy("item_url").agg(count("*").alias("paid_orders"))
