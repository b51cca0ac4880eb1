"""Predict, when an order is placed, whether its payment will time out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from clicktide.analytics.payments import flag_unpaid_orders
from clicktide.analytics.reconciliation import DEFAULT_TIMEOUTS
from clicktide.functions.clock import MINUTE, floor_to
from clicktide.operators.joins import lookup_join
from clicktide.sources.scratch import materialize

# Grouping keys from coarse to fine. Each level's unpaid rate is shrunk towards the previous one's.
_GROUPINGS = (
    ["channel"],
    ["channel", "paid_before"],
    ["channel", "paid_before", "in_outage"],
)
# Weight of the coarser estimate (the prior), as a pseudo-count of orders.
_PRIOR_ORDERS = 20


def predict_unpaid_risk(
    feed_df: DataFrame,
    cutoff_ms: int,
    timeout_ms: int = DEFAULT_TIMEOUTS.app_ms,
    period_ms: int = 5 * MINUTE,
) -> DataFrame:
    """Return the predicted `risk` and actual `unpaid` label of each order at or after `cutoff_ms`.

    The risk is the smoothed unpaid rate of historical orders that share three features known at
    order time: the channel, whether the order ID was paid before, and whether most orders whose
    payment deadline fell in the last complete period went unpaid.
    """
    orders_df = materialize(
        flag_unpaid_orders(feed_df, timeout_ms).select(
            "seq",
            "order_id",
            "channel",
            "ts_ms",
            "unpaid",
            col("last_paid_ms").isNotNull().alias("paid_before"),
        )
    )
    unpaid_count = count_if("unpaid")
    order_count = count("*")
    available_from = floor_to(col("ts_ms") + timeout_ms, period_ms) + period_ms
    is_outage = (2 * unpaid_count > order_count + 1).alias("in_outage")
    outages_df = orders_df.groupBy(available_from.alias("period")).agg(is_outage)
    with_period_df = orders_df.withColumn("period", floor_to("ts_ms", period_ms))
    orders_df = lookup_join(
        with_period_df, outages_df.filter("in_outage"), ["period"], "left"
    )

    history_df = materialize(
        orders_df.filter(col("ts_ms") < cutoff_ms)
        .groupBy(*_GROUPINGS[-1])
        .agg(unpaid_count.alias("missed"), order_count.alias("placed"))
    )
    aggregations = [
        zeroifnull(F.sum(name)).alias(name) for name in ("missed", "placed")
    ]
    total_unpaid, total_orders = history_df.agg(*aggregations).first()
    scored_df = orders_df.filter(col("ts_ms") >= cutoff_ms)
    scored_df = scored_df.withColumn(
        "risk", lit((total_unpaid + 1) / (total_orders + 2))
    )
    smoothed_risk = (col("missed") + _PRIOR_ORDERS * col("risk")) / (
        col("placed") + _PRIOR_ORDERS
    )
    for keys in _GROUPINGS:
        scored_df = lookup_join(
            scored_df, history_df.groupBy(*keys).agg(*aggregations), keys, "left"
        )
        scored_df = scored_df.withColumn("risk", coalesce(smoothed_risk, "risk")).drop(
            "missed", "placed"
        )
    return scored_df.select("seq", "order_id", "unpaid", "risk")
