"""Tests that each model beats a naive baseline on held-out data, without data leakage."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32

from clicktide.functions.clock import DAY, HOUR
from clicktide.models.forecast import hourly_forecast
from clicktide.models.payment_risk import predict_unpaid_risk
from clicktide.models.recommendations import suggest_items
from clicktide.models.robots import score_robots
from clicktide.plans import models
from clicktide.plans.common import load_order_feed
from clicktide.plans.models import CUTOFF_MS
from clicktide.sources.feeds import APP_ORDERS, PAGE_VIEWS, PAYMENTS, VISITOR_LABELS
from tests import brute_force
from tests.compare import assert_rows_equal, assert_tables_equal, collect_tuples
from tests.shop import ShopDataset, make_shop_dataset


@pytest.fixture(scope="module")
def large_shop(data_root) -> ShopDataset:
    return ShopDataset(data_root / "sf0.1")


def test_forecast_beats_weekly_mean_baseline(spark, stored_shop):
    timestamps = [click["ts_ms"] for click in stored_shop.rows(PAGE_VIEWS)]
    hourly_counts = Counter(ms - ms % HOUR for ms in timestamps if ms is not None)
    weekly_mean = np.mean(
        [hourly_counts[CUTOFF_MS - lag * HOUR] for lag in range(1, 169)]
    )
    rows = sorted(collect_tuples(models.traffic_forecast(spark, str(stored_shop))))
    hour_starts, actual, forecast = np.array(rows).T
    assert list(hour_starts) == list(range(CUTOFF_MS, CUTOFF_MS + 3 * DAY, HOUR))
    assert list(actual) == [hourly_counts[start] for start in hour_starts]
    assert forecast.min() >= 0
    assert abs(actual - forecast).sum() <= 0.5 * abs(actual - weekly_mean).sum()


def test_forecast_is_independent_of_history_age(spark, stored_shop):
    clicks = PAGE_VIEWS.load(spark, str(stored_shop)).filter(col("ts_ms") < CUTOFF_MS)
    near_df, far_df = (
        hourly_forecast(clicks, CUTOFF_MS + weeks * 7 * DAY) for weeks in (0, 3000)
    )
    forecasts = [
        [row[2] for row in sorted(collect_tuples(result))]
        for result in (near_df, far_df)
    ]
    assert sum(forecasts[0]) > 0 and forecasts[1] == pytest.approx(forecasts[0])


def test_forecast_ignores_clicks_after_cutoff(spark, shop):
    clicks = PAGE_VIEWS.load(spark, str(shop))
    expected = hourly_forecast(clicks.filter(col("ts_ms") < CUTOFF_MS), CUTOFF_MS)
    assert_tables_equal(
        hourly_forecast(clicks, CUTOFF_MS).drop("actual_pv"), expected.drop("actual_pv")
    )


def test_robots_score_higher_than_humans_on_test_split(spark, large_shop):
    rows = collect_tuples(
        models.robot_visitor_scores(spark, str(large_shop)).filter(
            "data_split = 'test'"
        )
    )
    robot_scores = np.array([score for _, is_robot, _, score in rows if is_robot])
    human_scores = np.array([score for _, is_robot, _, score in rows if not is_robot])
    assert min(len(robot_scores), len(human_scores)) >= 30
    assert (robot_scores[:, None] > human_scores).mean() >= 0.85


def test_every_non_null_user_is_scored_and_split_by_name_hash(spark, shop):
    labels_by_user = defaultdict(list)
    for row in shop.rows(VISITOR_LABELS):
        labels_by_user[row["user_name"]] += (
            [] if row["is_robot"] is None else [row["is_robot"]]
        )
    expected = []
    for name in {click["user_name"] for click in shop.rows(PAGE_VIEWS)} - {None}:
        split = "train" if zlib.crc32(name.encode()) % 5 else "test"
        labels = labels_by_user[name]
        expected.append(
            (name, any(labels), split) if labels else (name, None, "unlabelled")
        )
    scores = models.robot_visitor_scores(spark, str(shop))
    assert_rows_equal(scores.filter(col("score").between(0, 1)).drop("score"), expected)


def test_held_out_labels_do_not_change_scores(spark, stored_shop):
    clicks, labels = (
        feed.load(spark, str(stored_shop)) for feed in (PAGE_VIEWS, VISITOR_LABELS)
    )
    is_held_out = crc32(col("user_name").cast("binary")) % 5 == 0
    flipped_labels = labels.withColumn("is_robot", col("is_robot") != is_held_out)
    assert_tables_equal(
        *[score_robots(clicks, df).drop("is_robot") for df in (labels, flipped_labels)]
    )


def test_unpaid_risk_is_no_worse_than_channel_rate_baseline(spark, stored_shop):
    payments_by_order = brute_force.group_by_key(stored_shop.rows(PAYMENTS), "order_id")
    labels_by_channel = defaultdict(list)
    held_out = {}
    for order_id, orders in brute_force.group_by_key(
        stored_shop.rows(APP_ORDERS), "order_id"
    ).items():
        for order in orders:
            unpaid = not any(
                0 <= p["ts_ms"] - order["ts_ms"] <= 5000
                for p in payments_by_order[order_id]
            )
            if order["ts_ms"] < CUTOFF_MS:
                labels_by_channel[order["channel"]].append(unpaid)
            else:
                held_out[order["seq"], order_id, unpaid] = order["channel"]
    train_labels = sum(labels_by_channel.values(), [])
    baseline_errors = [
        (unpaid - np.mean(labels_by_channel.get(channel, train_labels))) ** 2
        for (*_, unpaid), channel in held_out.items()
    ]

    rows = collect_tuples(models.unpaid_order_risk(spark, str(stored_shop)))
    assert sorted(row[:3] for row in rows) == sorted(held_out)
    assert all(0 <= row[3] <= 1 for row in rows)
    assert np.mean([(unpaid - risk) ** 2 for *_, unpaid, risk in rows]) <= np.mean(
        baseline_errors
    )


def test_unpaid_risk_ignores_future_rows(spark, shop):
    feed = load_order_feed(spark, str(shop))
    risks = dict(
        collect_tuples(predict_unpaid_risk(feed, CUTOFF_MS).select("seq", "risk"))
    )
    truncated_result = predict_unpaid_risk(
        feed.filter(col("ts_ms") < CUTOFF_MS + 6 * HOUR), CUTOFF_MS
    )
    truncated_risks = dict(collect_tuples(truncated_result.select("seq", "risk")))
    assert truncated_risks and truncated_risks.items() < risks.items()


def test_next_page_is_no_worse_than_most_frequent_successor_baseline(
    spark, stored_shop
):
    successors, held_out = defaultdict(Counter), []
    for click, next_click in brute_force.moves(stored_shop.rows(PAGE_VIEWS)):
        src, dst = brute_force.url_path(click["url"]), brute_force.url_path(
            next_click["url"]
        )
        if next_click["ts_ms"] < CUTOFF_MS:
            successors[src][dst] += 1
        if click["ts_ms"] >= CUTOFF_MS:
            held_out.append((click["seq"], src, dst))
    top_successor = {
        path: min(counts, key=lambda dst: (-counts[dst], dst))
        for path, counts in successors.items()
    }

    rows = collect_tuples(models.next_page_prediction(spark, str(stored_shop)))
    assert sorted(row[:3] for row in rows if row[3] is not None) == sorted(held_out)
    baseline_accuracy = np.mean(
        [top_successor.get(src) == dst for _, src, dst in held_out]
    )
    assert (
        np.mean([actual == predicted for *_, actual, predicted in rows])
        >= baseline_accuracy
    )


def test_segments_are_compact_and_converged(spark, stored_shop):
    prefixes = ("/shelf", "/search", "/item", "/basket", "/checkout")
    clicks = [
        click for click in stored_shop.rows(PAGE_VIEWS) if click["url"] is not None
    ]
    clicks_by_user = brute_force.group_by_key(clicks, "user_name")
    rows = sorted(collect_tuples(models.visitor_segments(spark, str(stored_shop))))
    assert [row[:2] for row in rows] == sorted(
        (name, len(group)) for name, group in clicks_by_user.items()
    )

    profiles = np.array(
        [
            np.mean(
                [
                    [click["url"].startswith(prefix) for prefix in prefixes]
                    for click in clicks_by_user[name]
                ],
                0,
            )
            for name, *_ in rows
        ]
    )
    segments = np.array([row[2] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.98
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.7 * len(
        rows
    ) * profiles.var(0).sum()


@pytest.mark.parametrize(
    "urls", [["/shelf/a"] * 3, ["/shelf/a", "/shelf/b", "/basket"]]
)
def test_fewer_profiles_than_segments(spark, tmp_path, urls):
    rows = [(n, f"user-{n}", url, 1, 1) for n, url in enumerate(urls)]
    result = collect_tuples(
        models.visitor_segments(
            spark, str(make_shop_dataset(tmp_path, page_views=rows))
        )
    )
    assert len(result) == 3
    assert len({segment for *_, segment in result}) == len({url[:6] for url in urls})


def split_item_views(shop: ShopDataset) -> tuple[dict[str, set], dict[str, set]]:
    """Split each user's viewed items into train (before the cutoff) and test (at or after it)."""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for user, clicks in brute_force.group_by_key(
        shop.rows(PAGE_VIEWS), "user_name"
    ).items():
        for click in clicks:
            if item_match := re.match(r"/item\?[^&#]*", click["url"] or ""):
                (train_items if click["ts_ms"] < CUTOFF_MS else test_items)[user].add(
                    item_match[0]
                )
    return train_items, test_items


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    train_items, test_items = split_item_views(large_shop)
    viewer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline_hits = sum(
        len(
            test_items[user].intersection(
                islice((item for item in popular_items if item not in seen), 5)
            )
        )
        for user, seen in train_items.items()
    )
    rows = collect_tuples(models.item_recommendations(spark, str(large_shop)))
    assert (
        sum(item in test_items[user] for user, _, item in rows) >= 1.5 * baseline_hits
    )


def test_recommendations_are_complete_exclude_seen_items_and_ignore_future_clicks(
    spark, shop
):
    train_items, _ = split_item_views(shop)
    known_items = set().union(*train_items.values())
    result = models.item_recommendations(spark, str(shop))
    recommended = defaultdict(dict)
    for user, rank, item in collect_tuples(result):
        recommended[user][rank] = item
    assert recommended.keys() <= train_items.keys()
    for user, seen in train_items.items():
        assert sorted(recommended[user]) == list(
            range(1, min(5, len(known_items - seen)) + 1)
        )
        assert len(set(recommended[user].values()) & (known_items - seen)) == len(
            recommended[user]
        )
    train_clicks = PAGE_VIEWS.load(spark, str(shop)).filter(col("ts_ms") < CUTOFF_MS)
    assert_tables_equal(suggest_items(train_clicks.repartition(3), CUTOFF_MS), result)
