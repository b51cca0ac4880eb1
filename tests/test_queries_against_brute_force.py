"""Compare queries that have no SQL equivalent against row-by-row reference implementations."""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from clicktide.functions.clock import HOUR, day_of
from clicktide.jobs.books import BOOKING_TYPES
from clicktide.plans import feed_audits, ingest, reconciliation, site_graph
from clicktide.sources.feeds import APP_ORDERS, CLICK_MESSAGES, PAGE_VIEWS, PAYMENTS
from tests import brute_force
from tests.compare import assert_rows_equal, collect_tuples


@pytest.fixture
def feed(shop) -> list[dict]:
    return brute_force.tag_sides(shop.rows(APP_ORDERS), shop.rows(PAYMENTS))


@pytest.fixture
def clicks(shop) -> list[dict]:
    return [click for click in shop.rows(PAGE_VIEWS) if click["ts_ms"] is not None]


def test_streaming_reconciliation(spark, shop, feed):
    expected = map(brute_force.outcome_with_message, brute_force.outcomes(feed))
    assert_rows_equal(reconciliation.reconcile_stream(spark, str(shop)), expected)


def test_outcome_rates(spark, shop, feed):
    rates = reconciliation.reconcile_outcome_rates_stream(spark, str(shop))
    assert_rows_equal(rates, brute_force.outcome_rates(feed))


def test_per_row_outcomes(spark, shop, feed):
    expected = {
        (row["side"], row["seq"], row["order_id"]): ("skipped", None, None)
        for row in feed
    }
    for row, outcome, at_ms, matched_row in brute_force.match_outcomes(feed):
        expected[row["side"], row["seq"], row["order_id"]] = (
            outcome,
            at_ms,
            matched_row and matched_row["seq"],
        )
    result = reconciliation.reconcile_row_fates(spark, str(shop))
    assert_rows_equal(result, [key + value for key, value in expected.items()])


def test_reconciliation_with_payment_grace_period(spark, shop, feed):
    result = reconciliation.reconcile_with_grace(spark, str(shop))
    assert_rows_equal(result, brute_force.outcomes(feed, 5000, 5000))


def test_reconciliation_in_arrival_order(spark, shop, feed):
    result = reconciliation.reconcile_arrival_order(spark, str(shop))
    assert_rows_equal(result, brute_force.outcomes_on_arrival(feed))


def test_streaming_reconciliation_in_arrival_order(spark, shop, feed):
    result = reconciliation.reconcile_arrival_order_stream(spark, str(shop))
    outcomes = result.select("order_id", "outcome", "app_seq", "pay_seq")
    assert_rows_equal(outcomes, brute_force.outcomes_on_arrival(feed))


def test_daily_reconciliation_with_carryover(spark, shop, feed):
    daily_counts = defaultdict(Counter)
    for _, outcome, *_, at_ms in brute_force.outcomes(feed):
        daily_counts[day_of(at_ms)][outcome] += 1
    for row, row_outcome, at_ms, _ in brute_force.match_outcomes(feed):
        daily_counts[day_of(at_ms)]["replaced"] += row_outcome == "replaced"
        daily_counts[day_of(row["ts_ms"])]["carried"] += day_of(at_ms) != day_of(
            row["ts_ms"]
        )
    expected = [
        (day, *[counts[booking] for booking in BOOKING_TYPES])
        for day, counts in daily_counts.items()
    ]
    assert_rows_equal(
        reconciliation.reconcile_daily_carryover(spark, str(shop)), expected
    )


def test_timer_firings(spark, shop, clicks):
    assert_rows_equal(
        feed_audits.timer_firing_trace(spark, str(shop)),
        brute_force.timer_firings(clicks),
    )


def test_click_message_validation(spark, shop):
    expected = {
        (
            row["msg_id"],
            *brute_force.validate_message(row["payload"], row["received_ms"]),
        )
        for row in shop.rows(CLICK_MESSAGES)
    }
    assert_rows_equal(ingest.click_messages_ingest_stream(spark, str(shop)), expected)


def test_resent_clicks_are_deduplicated(spark, shop, clicks):
    input_rows = {
        (click["user_name"], click["url"], click["ts_ms"], click["seq"])
        for click in clicks
    }
    deduplicated = collect_tuples(ingest.resent_clicks_dedup_stream(spark, str(shop)))
    assert set(deduplicated) <= input_rows
    assert Counter(row[:3] for row in deduplicated) == Counter(
        {row[:3] for row in input_rows}
    )


def assert_estimates_within_tolerance(estimates: dict, visitors: dict) -> None:
    assert estimates.keys() == visitors.keys()
    errors = [
        (abs(estimates[key] - len(names)), len(names))
        for key, names in visitors.items()
    ]
    assert min(estimates.values()) >= 1
    assert all(error <= max(0.05 * exact_count, 2) for error, exact_count in errors)


def test_weekly_visitor_estimates(spark, shop, clicks):
    daily_visitors = defaultdict(set)
    for click in clicks:
        if click["url"] is not None:
            daily_visitors[
                brute_force.url_path(click["url"]), day_of(click["ts_ms"])
            ].add(click["user_name"])
    weekly_visitors = {
        (path, day): set().union(
            *[daily_visitors.get((path, day - timedelta(n)), ()) for n in range(7)]
        )
        for path, day in daily_visitors
    }
    rows = collect_tuples(ingest.approx_weekly_visitors(spark, str(shop)))
    assert_estimates_within_tolerance(
        {row[:2]: row[2] for row in rows}, weekly_visitors
    )


def test_lag_quantiles(spark, shop):
    lags = defaultdict(list)
    for source in (PAGE_VIEWS, APP_ORDERS, PAYMENTS):
        for row in shop.rows(source):
            if row["ts_ms"] is not None:
                hour = row["received_ms"] - row["received_ms"] % HOUR
                lags[source.name, hour].append(row["received_ms"] - row["ts_ms"])
    rows = collect_tuples(feed_audits.arrival_lag_quantiles(spark, str(shop)))
    assert sorted(row[:2] for row in rows) == sorted(lags)
    for name, hour, count, *quantiles, max_lag in rows:
        exact_lags = np.array(lags[name, hour])
        assert (count, max_lag) == (len(exact_lags), exact_lags.max())
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in exact_lags
            assert (
                (exact_lags < value).mean() - 0.002
                <= probability
                <= (exact_lags <= value).mean() + 0.002
            )


def test_url_importance(spark, shop, clicks):
    urls, src, dst = brute_force.url_graph(clicks)
    edge_weights = 0.85 / np.bincount(src)[src]
    pagerank = np.full(len(urls), 1 / len(urls))
    for _ in range(300):
        contributions = np.bincount(dst, edge_weights * pagerank[src], len(urls))
        pagerank = contributions + (1 - contributions.sum()) / len(urls)
    result = dict(collect_tuples(site_graph.url_importance(spark, str(shop))))
    assert result == pytest.approx(dict(zip(urls, pagerank)), rel=0.001)
    assert sum(result.values()) == pytest.approx(1, abs=1e-9)


def test_click_depth(spark, shop, clicks):
    urls, src, dst = brute_force.url_graph(clicks)
    depths = np.where(np.array([url == "/start" for url in urls]), 0, np.inf)
    while (depths[dst] > depths[src] + 1).any():
        np.minimum.at(depths, dst, depths[src] + 1)
    expected = [
        (url, None if np.isinf(depth) else int(depth))
        for url, depth in zip(urls, depths)
    ]
    assert_rows_equal(site_graph.url_click_depth(spark, str(shop)), expected)


def test_checkout_reach_probability(spark, shop, clicks):
    urls, src, dst = brute_force.url_graph(clicks)
    is_checkout = np.array([url.startswith("/checkout?") for url in urls])
    reach_probs = is_checkout.astype(float)
    for _ in range(10):
        next_probs = np.bincount(src, reach_probs[dst], len(urls)) / list(urls.values())
        reach_probs = np.where(is_checkout, 1, next_probs)
    expected = zip(urls, urls.values(), reach_probs.tolist())
    assert_rows_equal(site_graph.checkout_reach_probability(spark, str(shop)), expected)


def test_url_communities_exceed_modularity_threshold(spark, stored_shop):
    urls, src, dst = brute_force.url_graph(stored_shop.rows(PAGE_VIEWS))
    rows = collect_tuples(site_graph.url_communities(spark, str(stored_shop)))
    assert sorted(row[:2] for row in rows) == sorted(urls.items())
    community_by_url = {url: name for url, _, name, _ in rows}
    sizes = Counter(community_by_url.values())
    for _, count, name, size in rows:
        assert (
            size == sizes[name]
            and community_by_url[name] == name
            and urls[name] >= count
        )

    labels = np.unique([community_by_url[url] for url in urls], return_inverse=True)[1]
    a = labels[src[src != dst]]
    b = labels[dst[src != dst]]
    modularity = (a == b).mean() - ((np.bincount([*a, *b]) / (2 * len(a))) ** 2).sum()
    assert modularity > 0.33
