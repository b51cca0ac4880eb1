"""Tests for each reconciliation rule on a minimal example, and for the daily close."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from clicktide.analytics import reconciliation
from clicktide.analytics.payments import interval_pairs
from clicktide.analytics.reconciliation import (
    EVENT_TIME_ORDER,
    Waits,
    matcher,
    union_order_feeds,
    reconcile,
    filter_valid_rows,
)
from clicktide.functions.clock import DAY, END_OF_TIME_MS
from clicktide.jobs.books import close_books
from clicktide.operators.keyed import keyed_process
from clicktide.plans.common import load_order_feed
from clicktide.plans.payments import INTERVAL_PAIRS_SQL
from clicktide.sources.feeds import APP_ORDERS, PAYMENTS
from clicktide.sources.schemas import empty_table
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.shop import make_shop_dataset, orders, payments

# Order ID -> (order timestamps, payment timestamps, expected (order, payment) timestamp pairs).
CASES = {
    "on the deadline": ([1000], [6000], [(1000, 6000)]),
    "past the deadline": ([1000], [6001], [(1000, None), (None, 6001)]),
    "same instant": ([1000], [1000], [(1000, 1000)]),
    "payment first": ([2000], [1000], [(None, 1000), (2000, None)]),
    "order replaced": ([1000, 2000], [3000], [(2000, 3000)]),
    "payment replaced": ([], [1000, 1000], [(None, 1000)]),
    "paid twice": ([1000], [2000, 3000], [(1000, 2000), (None, 3000)]),
    "leftover timer": (
        [1000, 5000],
        [2000, 7000],
        [(1000, 2000), (5000, None), (None, 7000)],
    ),
}


@pytest.fixture(scope="module")
def cases(spark):
    order_rows = orders(*[(name, ms) for name, case in CASES.items() for ms in case[0]])
    payment_rows = payments(
        *[(name, ms) for name, case in CASES.items() for ms in case[1]]
    )
    return union_order_feeds(
        spark.createDataFrame(order_rows, APP_ORDERS.schema),
        spark.createDataFrame(payment_rows, PAYMENTS.schema),
    )


def test_reconciliation_rules(cases):
    expected = [
        (name, *timestamps) for name, case in CASES.items() for timestamps in case[2]
    ]
    assert_rows_equal(
        reconcile(cases).select("order_id", "app_ts_ms", "pay_ts_ms"), expected
    )


def test_interval_join_matches_reconcile_for_unique_ids(cases):
    unique_df = cases.filter(cases.order_id.isin(list(CASES)[:4]))
    pairs = interval_pairs(unique_df)
    assert_tables_equal(pairs, reconcile(unique_df).select(pairs.columns))


@pytest.mark.parametrize("wait_ms", [0, 1000, 600_000])
def test_ordered_scan_matches_keyed_handlers(spark, awkward, tiny_slices, wait_ms):
    feed = filter_valid_rows(load_order_feed(spark, str(awkward)))
    timeouts = Waits(wait_ms, 0)
    assert_tables_equal(
        reconcile(feed, timeouts),
        keyed_process(feed, ["order_id"], matcher(timeouts), EVENT_TIME_ORDER),
    )


def test_ids_with_one_row_per_feed_bypass_handlers(cases, monkeypatch):
    unique_df = cases.filter(cases.order_id.isin(list(CASES)[:4]))
    timeouts = Waits(5000, 1000)
    expected = keyed_process(
        unique_df, ["order_id"], matcher(timeouts), EVENT_TIME_ORDER
    )
    monkeypatch.setattr(
        reconciliation, "matcher", lambda _: replace(matcher(timeouts), on_row=None)
    )
    assert_tables_equal(reconcile(unique_df, timeouts), expected)
    assert reconciliation.reconcile_on_arrival(unique_df).count() == 4


def test_incremental_batch_resolves_completed_pairs_without_handlers(
    spark, cases, monkeypatch
):
    unique_df = cases.filter(cases.order_id.isin(list(CASES)[:4]))
    timeouts = Waits(5000, 1000)
    expected = keyed_process(
        unique_df, ["order_id"], matcher(timeouts), EVENT_TIME_ORDER
    )
    monkeypatch.setattr(
        reconciliation, "matcher", lambda _: replace(matcher(timeouts), on_row=None)
    )
    empty_state = empty_table(spark, timeouts.carried_columns)
    outcomes, pending_state = reconciliation.advance_outcomes(
        unique_df, empty_state, 10_000, timeouts
    )
    assert_tables_equal(outcomes, expected)
    assert pending_state.isEmpty()


def test_pairs_pending_at_cutoff_carry_over_to_next_batch(spark, cases):
    timeouts = Waits(5000, 1000)
    before_cutoff = col("ts_ms") < 6000
    empty_state = empty_table(spark, timeouts.carried_columns)
    first_result, pending_state = reconciliation.advance_outcomes(
        cases.filter(before_cutoff), empty_state, 6000, timeouts
    )
    second_batch = cases.filter(~before_cutoff)
    second_result, _ = reconciliation.advance_outcomes(
        second_batch, pending_state, END_OF_TIME_MS, timeouts
    )
    assert_tables_equal(
        first_result.union(second_result),
        keyed_process(cases, ["order_id"], matcher(timeouts), EVENT_TIME_ORDER),
    )


def test_interval_join_cost_on_hot_key_scales_with_output_size(spark):
    num_rows, row_id = 300_000, col("id")
    hot_key_df = spark.range(num_rows).select(
        row_id.alias("seq"), lit("probe").alias("order_id")
    )
    # All but one payment are 1 ms too early to match; comparing all pairs would take hours.
    paid_ms = when(col("seq") == 7, 1000).otherwise(999)
    feed = union_order_feeds(
        hot_key_df.withColumn("ts_ms", lit(1000)),
        hot_key_df.withColumns({"ts_ms": paid_ms, "status": lit("success")}),
    )
    counts = interval_pairs(feed).groupBy("outcome").count()
    assert_rows_equal(counts, [("matched", num_rows), ("app_missing", num_rows - 1)])


def test_interval_join_with_timeouts_on_both_sides(spark, awkward, tiny_slices):
    widened_bounds = "o.ts_ms - 250 AND o.ts_ms + 600000"
    expected = awkward.sql(
        INTERVAL_PAIRS_SQL.replace("o.ts_ms AND o.ts_ms + 5000", widened_bounds)
    )
    feed = load_order_feed(spark, str(awkward))
    assert_tables_equal(interval_pairs(feed, Waits(600_000, 250)), expected)


def test_negative_timeouts_are_rejected():
    with pytest.raises(ValueError):
        Waits(5000, -1)


def test_daily_close_restores_pending_orders_and_timers_from_saved_state(
    spark, tmp_path
):
    day1, day2, day3 = (date(1970, 1, day) for day in (1, 2, 3))
    day1_shop = make_shop_dataset(
        tmp_path / "eve",
        app_orders=orders(
            ("a", DAY - 1), ("b", DAY - 5000), ("c", DAY - 5001), ("d", DAY - 2000)
        ),
        payments=payments(("d", DAY - 1000)),
    )
    # This input has no day 1 rows, but day 1's last timer must still expire the new order for "d".
    day2_shop = make_shop_dataset(
        tmp_path / "morning",
        app_orders=orders(("d", DAY + 1000), first_seq=9),
        payments=payments(("a", DAY + 1), ("d", DAY + 4000), first_seq=9),
    )

    def close_day(shop, day):
        paths = shop.path(APP_ORDERS), shop.path(PAYMENTS), f"{tmp_path}/books"
        return close_books(spark, *paths, day, day)

    expected = [(day1, 1, 0, 1, 0, 2), (day2, 1, 0, 2, 1, 0)]
    assert_rows_equal(close_day(day1_shop, day1), expected[:1])
    with pytest.raises(ValueError, match="no earlier run"):
        close_day(day2_shop, day3)
    for shop, day in [(day2_shop, day2), (day2_shop, day2), (day1_shop, day1)]:
        assert_rows_equal(close_day(shop, day), expected)
