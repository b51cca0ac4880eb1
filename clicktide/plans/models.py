"""Models trained on the stored feeds and applied to unseen data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.clock import day_start_ms
from clicktide.models.forecast import hourly_forecast
from clicktide.models.next_page import predict_next_pages
from clicktide.models.payment_risk import predict_unpaid_risk
from clicktide.models.recommendations import suggest_items
from clicktide.models.robots import score_robots
from clicktide.models.segments import segment_visitors
from clicktide.plans.common import load_order_feed
from clicktide.sources.feeds import PAGE_VIEWS, VISITOR_LABELS

# Default train/test cutoff (midnight UTC). Predictive models train on the rows before it.
CUTOFF_MS = day_start_ms(date(2025, 3, 14))


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Return forecast and actual hourly page views for the three days starting at the cutoff."""
    return hourly_forecast(PAGE_VIEWS.load(spark, data_dir), cutoff_ms)


def robot_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's bot score with a model trained on the labelled accounts."""
    return score_robots(
        PAGE_VIEWS.load(spark, data_dir), VISITOR_LABELS.load(spark, data_dir)
    )


def unpaid_order_risk(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """The risk that each order from the cut on ends in a payment-missing alert."""
    return predict_unpaid_risk(load_order_feed(spark, data_dir), cutoff_ms)


def next_page_prediction(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Return the predicted and actual next page for each transition at or after the cutoff."""
    return predict_next_pages(PAGE_VIEWS.load(spark, data_dir), cutoff_ms)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into four segments by the page types they click."""
    return segment_visitors(PAGE_VIEWS.load(spark, data_dir))


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Recommend five unseen item pages per visitor, based on item clicks before the cutoff."""
    return suggest_items(PAGE_VIEWS.load(spark, data_dir), cutoff_ms)
