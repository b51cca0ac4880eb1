"""Reports that compare orders and payments by event time only.

Unlike one-to-one reconciliation, matching does not consume rows: one payment can match several
orders with the same id. Rows without an id or timestamp are excluded. The nearest row in the other
feed determines whether a row has a match, so only `interval_pairs` needs to build pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from clicktide.analytics.reconciliation import (
    APP,
    DEFAULT_TIMEOUTS,
    PAY,
    EVENT_TIME_ORDER,
    Waits,
    filter_valid_rows,
)
from clicktide.functions.clock import END_OF_TIME_MS, MINUTE, SECOND, floor_to, utc_day
from clicktide.operators.intervals import interval_join, sum_active_intervals
from clicktide.operators.joins import lookup_join, union_by_name
from clicktide.operators.ordered import count_before, max_before, min_after, scan
from clicktide.operators.progress import IncrementalResult
from clicktide.operators.ranking import exact_percentiles
from clicktide.operators.windows import Windows
from clicktide.sources.schemas import empty_table
from clicktide.sources.scratch import materialize

APP_TIMEOUT_CANDIDATES_MS = (SECOND, 5 * SECOND, 30 * SECOND, 5 * MINUTE)
PAY_TIMEOUT_CANDIDATES_MS = (0, SECOND, 5 * SECOND)
DELAY_PERCENTILES = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99}
SUCCESS, REFUNDED = "success", "refunded"
INTERVAL_STATE_COLUMNS = "order_id string, side string, seq bigint, status string, ts_ms bigint, was_covered boolean"


def with_nearest_counterpart_times(feed: DataFrame) -> DataFrame:
    """Add `earlier_ms` and `later_ms`, the other feed's nearest timestamps for the same order id.

    Orders sort before payments when timestamps are equal.
    """
    is_order = col("side") == APP
    order_time = when(is_order, col("ts_ms"))
    payment_time = when(~is_order, col("ts_ms"))
    scanned = scan(
        filter_valid_rows(feed),
        ["order_id"],
        EVENT_TIME_ORDER,
        last_order=max_before(order_time),
        last_payment=max_before(payment_time),
        next_order=min_after(order_time),
        next_payment=min_after(payment_time),
    )
    return scanned.select(
        *feed.columns,
        when(is_order, col("last_payment"))
        .otherwise(col("last_order"))
        .alias("earlier_ms"),
        when(is_order, col("next_payment"))
        .otherwise(col("next_order"))
        .alias("later_ms"),
    )


def _timeout_for_side(waits: Waits) -> Column:
    return when(col("side") == APP, waits.app_ms).otherwise(waits.pay_ms)


def _has_match_within_timeout(waits: Waits) -> Column:
    """Check whether a row from `with_nearest_counterpart_times` has a match within the timeouts."""
    event_time = col("ts_ms")
    own_timeout = _timeout_for_side(waits)
    other_timeout = waits.app_ms + waits.pay_ms - own_timeout
    has_match = (col("later_ms") - event_time <= own_timeout) | (
        event_time - col("earlier_ms") <= other_timeout
    )
    return coalesce(has_match, lit(False))


def flag_unpaid_orders(
    feed: DataFrame, timeout_ms: int = DEFAULT_TIMEOUTS.app_ms
) -> DataFrame:
    """Return each order with the next and previous payment times for its id and an `unpaid` flag."""
    payment_time = when(col("side") == PAY, col("ts_ms"))
    nearest_payments = {
        "paid_ms": min_after(payment_time),
        "last_paid_ms": max_before(payment_time),
    }
    scanned = scan(
        filter_valid_rows(feed), ["order_id"], EVENT_TIME_ORDER, **nearest_payments
    )
    is_unpaid = coalesce(col("paid_ms") > col("ts_ms") + timeout_ms, lit(True))
    return scanned.filter(col("side") == APP).withColumn("unpaid", is_unpaid)


def advance_payment_alerts(
    feed: DataFrame,
    state: DataFrame,
    until_ms: int,
    timeout_ms: int = DEFAULT_TIMEOUTS.app_ms,
) -> IncrementalResult:
    """Emit unpaid orders that timed out before `until_ms` and keep the pending ones as state."""
    unpaid = flag_unpaid_orders(union_by_name(feed, state), timeout_ms).filter("unpaid")
    unpaid = unpaid.withColumn("alert_ms", col("ts_ms") + timeout_ms)
    is_expired = col("alert_ms") < until_ms
    return IncrementalResult(unpaid.filter(is_expired), unpaid.filter(~is_expired))


def interval_pairs(feed: DataFrame, waits: Waits = DEFAULT_TIMEOUTS) -> DataFrame:
    """Interval join orders and payments on id, returning all 'matched' pairs and unmatched rows."""
    empty_state = empty_table(feed.sparkSession, INTERVAL_STATE_COLUMNS)
    return advance_interval_pairs(feed, empty_state, END_OF_TIME_MS, waits).results


def advance_interval_pairs(
    feed: DataFrame, state: DataFrame, until_ms: int, waits: Waits = DEFAULT_TIMEOUTS
) -> IncrementalResult:
    """Compute `interval_pairs` incrementally, keeping rows not expired by `until_ms` as state."""
    is_order = col("side") == APP
    was_matched = col("was_covered")
    events = union_by_name(filter_valid_rows(feed).drop("received_ms"), state).drop(
        "channel"
    )
    pairs, flagged = interval_join(
        events, is_order, ["order_id"], waits.pay_ms, waits.app_ms
    )
    flagged = flagged.withColumn(
        "was_covered", col("is_paired") | was_matched.eqNullSafe(True)
    )
    is_expired = col("ts_ms") + _timeout_for_side(waits) < until_ms

    order = col("left")
    payment = col("right")
    row = struct(*events.columns)
    new_pairs = pairs.filter(
        order["was_covered"].isNull() | payment["was_covered"].isNull()
    )
    unmatched = flagged.filter(is_expired & ~was_matched).select(
        when(is_order, row), when(~is_order, row)
    )
    outcome = when(payment.isNull(), "payment_missing").when(
        order.isNull(), "app_missing"
    )
    results = new_pairs.union(unmatched).select(
        coalesce(order, payment)["order_id"].alias("order_id"),
        outcome.otherwise("matched").alias("outcome"),
        *[order[name].alias(f"app_{name}") for name in ("seq", "ts_ms")],
        *[payment[name].alias(f"pay_{name}") for name in ("seq", "ts_ms", "status")],
    )
    return IncrementalResult(results, flagged.filter(~is_expired))


def find_orphan_payments(
    feed: DataFrame, timeout_ms: int = DEFAULT_TIMEOUTS.app_ms
) -> DataFrame:
    """Find payments with no preceding order within the timeout, and their id's nearest order."""
    event_time = col("ts_ms")
    earlier = col("earlier_ms")
    later = col("later_ms")
    nearest = when(later - event_time < event_time - earlier, later).otherwise(
        coalesce(earlier, later)
    )
    cause = when(nearest.isNull(), "no_order").when(nearest > event_time, "paid_first")
    orphans = with_nearest_counterpart_times(feed).filter(
        (col("side") == PAY) & ~_has_match_within_timeout(Waits(timeout_ms, 0))
    )
    return orphans.select(
        "seq",
        "order_id",
        "status",
        "ts_ms",
        nearest.alias("nearest_order_ms"),
        cause.otherwise("paid_late").alias("cause"),
    )


def count_alerts_by_timeout(
    feed: DataFrame,
    app_timeouts_ms: Sequence[int] = APP_TIMEOUT_CANDIDATES_MS,
    pay_timeouts_ms: Sequence[int] = PAY_TIMEOUT_CANDIDATES_MS,
) -> DataFrame:
    """Count the alerts of each type that every timeout combination would raise, in one pass."""
    is_order = col("side") == APP
    timeout_summaries = [
        struct(
            lit(timeouts.app_ms).cast("bigint").alias("app_wait_ms"),
            lit(timeouts.pay_ms).cast("bigint").alias("pay_wait_ms"),
            count_if(is_order).alias("order_rows"),
            count_if(~is_order).alias("payment_rows"),
            count_if(is_order & ~_has_match_within_timeout(timeouts)).alias(
                "payment_missing"
            ),
            count_if(~is_order & ~_has_match_within_timeout(timeouts)).alias(
                "app_missing"
            ),
        )
        for timeouts in (
            Waits(*pair) for pair in product(app_timeouts_ms, pay_timeouts_ms)
        )
    ]
    return (
        with_nearest_counterpart_times(feed)
        .agg(array(*timeout_summaries).alias("all"))
        .select(inline("all"))
    )


def find_unsettled_orders(
    feed: DataFrame, timeout_ms: int = DEFAULT_TIMEOUTS.app_ms
) -> DataFrame:
    """Find and classify ids with no successful payment within the timeout after the first order."""
    event_time = col("ts_ms")
    is_order = col("side") == APP
    scanned = scan(
        filter_valid_rows(feed),
        ["order_id"],
        EVENT_TIME_ORDER,
        last_order=max_before(when(is_order, event_time)),
    )
    is_success = col("status") == SUCCESS
    is_after_order = col("last_order").isNotNull()
    per_id = scanned.groupBy("order_id").agg(
        F.min(when(is_order, event_time)).alias("order_ms"),
        F.min(when(is_success & is_after_order, event_time)).alias("paid_after"),
        F.max(when(is_success & ~is_after_order, event_time)).alias("paid_before"),
        bool_or(~is_order).alias("attempted"),
    )
    is_settled = coalesce(col("paid_after") <= col("order_ms") + timeout_ms, lit(False))
    resolution = (
        when(col("paid_after").isNotNull(), "paid_late")
        .when(col("paid_before").isNotNull(), "paid_first")
        .when(col("attempted"), "failed")
        .otherwise("unpaid")
    )
    return per_id.filter(col("order_ms").isNotNull() & ~is_settled).select(
        "order_id",
        "order_ms",
        resolution.alias("resolution"),
        coalesce("paid_after", "paid_before").alias("paid_ms"),
    )


def find_double_charges(payments: DataFrame) -> DataFrame:
    """Find ids with two or more successful payments after deduplicating resent notifications."""
    is_charge = col("status") == SUCCESS
    charged_at = when(is_charge, col("ts_ms"))
    deduplicated = (
        filter_valid_rows(payments)
        .filter(col("status").isin(SUCCESS, REFUNDED))
        .select("order_id", "channel", "status", "ts_ms")
        .distinct()
    )
    per_id = deduplicated.groupBy("order_id").agg(
        count_if(is_charge).alias("charges"),
        count_if(~is_charge).alias("refunds"),
        count_distinct(when(is_charge, col("channel"))).alias("providers"),
        F.min(charged_at).alias("first_ms"),
        F.max(charged_at).alias("last_ms"),
    )
    return per_id.filter(col("charges") >= 2)


def delay_percentiles(
    orders: DataFrame, payments: DataFrame, timeout_ms: int = DEFAULT_TIMEOUTS.app_ms
) -> DataFrame:
    """Compute exact percentiles of the delay from each id's first order to its next payment.

    Returns one row per order day and provider, including the share of delays within the timeout.
    """
    first_orders = (
        filter_valid_rows(orders)
        .groupBy("order_id")
        .agg(F.min("ts_ms").alias("order_ms"))
    )
    delays = (
        lookup_join(filter_valid_rows(payments), first_orders, ["order_id"])
        .filter(col("ts_ms") >= col("order_ms"))
        .groupBy("order_id", "order_ms")
        .agg(F.min(struct("ts_ms", "seq", "channel")).alias("payment"))
        .select(
            utc_day("order_ms").alias("order_day"),
            "payment.channel",
            (col("payment.ts_ms") - col("order_ms")).alias("delay"),
        )
    )
    on_time_count = F.sum(
        when(col("delay") <= timeout_ms, col("frequency")).otherwise(0)
    )
    group_keys = ["order_day", "channel"]
    return exact_percentiles(
        delays,
        group_keys,
        "delay",
        DELAY_PERCENTILES,
        F.sum("frequency").alias("paid_orders"),
        (on_time_count / F.sum("frequency")).alias("in_time_share"),
    ).select(*group_keys, "paid_orders", *DELAY_PERCENTILES, "in_time_share")


def backlog(
    feed: DataFrame,
    size_ms: int = 10 * SECOND,
    timeout_ms: int = DEFAULT_TIMEOUTS.app_ms,
) -> DataFrame:
    """Compute the peak and mean number of orders concurrently awaiting payment per window."""
    pending_intervals = flag_unpaid_orders(feed, timeout_ms).select(
        col("ts_ms").alias("since_ms"),
        least("paid_ms", col("ts_ms") + timeout_ms).alias("until_ms"),
        lit(1).alias("waiting"),
    )
    total_wait_ms = F.sum(col("waiting") * (col("until_ms") - col("since_ms")))
    return (
        sum_active_intervals(pending_intervals, ["waiting"], size_ms)
        .withColumnRenamed("period", "start_ms")
        .groupBy("start_ms", Windows.tumbling(size_ms).end())
        .agg(
            F.max("waiting").alias("peak_waiting"),
            (total_wait_ms / size_ms).alias("mean_waiting"),
        )
    )


def detect_outages(
    feed: DataFrame,
    period_ms: int = 5 * MINUTE,
    min_orders: int = 3,
    timeout_ms: int = DEFAULT_TIMEOUTS.app_ms,
) -> DataFrame:
    """Find runs of consecutive periods, each with at least `min_orders` orders, over half unpaid."""
    outage_periods = (
        flag_unpaid_orders(feed, timeout_ms)
        .groupBy(floor_to("ts_ms", period_ms).alias("period"))
        .agg(count("*").alias("orders"), count_if("unpaid").alias("unpaid"))
        .filter((col("orders") >= min_orders) & (col("unpaid") * 2 > col("orders")))
    )
    ranked = scan(materialize(outage_periods), [], ["period"], earlier=count_before())
    # Gaps and islands: consecutive outage periods share the same offset from their rank.
    outage_id = (col("period") - col("earlier") * period_ms).alias("episode")
    outages = ranked.groupBy(outage_id).agg(
        F.min("period").alias("start_ms"),
        (F.max("period") + period_ms).alias("end_ms"),
        F.sum("orders").alias("order_rows"),
        F.sum("unpaid").alias("unpaid_rows"),
    )
    return outages.drop("episode")
