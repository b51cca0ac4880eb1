"""One-to-one reconciliation of the stored order and payment feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when

from clicktide.analytics import reconciliation
from clicktide.functions.clock import MAX_TIMESTAMP_MS, SECOND, day_of
from clicktide.jobs.books import close_books
from clicktide.jobs.reconciliation import (
    SET_ASIDE,
    correct_outcomes,
    monitor_outcome_rates,
    reconcile_and_set_aside,
    reconcile_as_rows_arrive,
    reconcile_streams,
    written_by_live_job,
)
from clicktide.operators.joins import tagged_union
from clicktide.plans.common import create_output_dir, replay, load_order_feed
from clicktide.sources.feeds import APP_ORDERS, PAYMENTS


def connect_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union orders and payments, adding each row's side and event-time rank within its order id."""
    return reconciliation.with_event_rank(load_order_feed(spark, data_dir))


CONNECTED_FEED_SQL = """
WITH feed AS (
    SELECT 'app' AS side, seq, order_id, channel, NULL::VARCHAR AS status, ts_ms FROM app_orders
    UNION ALL SELECT 'pay', seq, order_id, channel, status, ts_ms FROM payments)
SELECT *, if(order_id IS NULL OR ts_ms IS NULL, NULL, row_number() OVER turns) AS turn
FROM feed WINDOW turns AS (PARTITION BY order_id ORDER BY ts_ms NULLS LAST, side, seq)
"""


def reconcile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to payments and emit an alert when either side is missing."""
    return replay(reconcile_streams, spark, data_dir, APP_ORDERS, PAYMENTS)


def reconcile_late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming outcomes, quarantined late rows and corrected outcomes, by stage."""
    output_dir = create_output_dir(spark)
    live_df = replay(
        reconcile_and_set_aside,
        spark,
        data_dir,
        APP_ORDERS,
        PAYMENTS,
        output=output_dir,
    )
    late_df = written_by_live_job(spark, output_dir, SET_ASIDE).withColumn(
        "outcome", lit("late")
    )
    for side in (reconciliation.APP, reconciliation.PAY):
        late_df = late_df.withColumn(
            f"{side}_seq", when(col("side") == side, col("seq"))
        )
    stages_df = tagged_union(
        "stage",
        live=live_df,
        set_aside=late_df,
        corrected=correct_outcomes(spark, output_dir),
    )
    return stages_df.select("stage", "order_id", "outcome", "app_seq", "pay_seq")


def reconcile_outcome_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match counts, alert counts and the match rate per minute and order channel."""
    return replay(monitor_outcome_rates, spark, data_dir, APP_ORDERS, PAYMENTS)


def reconcile_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every order and payment, including those overwritten or expired by a stale timer."""
    return reconciliation.classify_rows(load_order_feed(spark, data_dir))


def reconcile_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with a 5-second timeout for both orders and payments to tolerate clock skew."""
    timeouts = reconciliation.Waits(app_ms=5 * SECOND, pay_ms=5 * SECOND)
    return reconciliation.reconcile(load_order_feed(spark, data_dir), timeouts)


def reconcile_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders and payments in arrival order."""
    outcomes_df = reconciliation.reconcile_on_arrival(load_order_feed(spark, data_dir))
    return outcomes_df.select("order_id", "outcome", "app_seq", "pay_seq")


def reconcile_arrival_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the streams in arrival order, returning both sides' fields and the report line."""
    return replay(reconcile_as_rows_arrive, spark, data_dir, APP_ORDERS, PAYMENTS)


def reconcile_daily_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily reconciliation close in two batches that each cover about half of the rows."""
    time_aggs = [F.min("ts_ms"), percentile_approx("ts_ms", 0.5, 100), F.max("ts_ms")]
    min_ms, median_ms, max_ms = (
        load_order_feed(spark, data_dir).agg(*time_aggs).fillna(0).first()
    )
    last_day = day_of(
        min(max_ms + reconciliation.DEFAULT_TIMEOUTS.app_ms, MAX_TIMESTAMP_MS)
    )
    split_day = day_of(median_ms)
    one_day = timedelta(days=1)

    paths = (
        APP_ORDERS.path_in(data_dir),
        PAYMENTS.path_in(data_dir),
        create_output_dir(spark),
    )
    close_books(spark, *paths, day_of(min_ms) - one_day, split_day - one_day)
    return close_books(spark, *paths, split_day, last_day)
