"""Shared helpers for the named queries: job runners and SQL fragments."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics.reconciliation import union_order_feeds
from clicktide.sources.feeds import APP_ORDERS, PAYMENTS, Feed
from clicktide.sources.scratch import create_scratch_folder
from clicktide.streaming.options import REPLAY, StreamOptions


def load_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored orders and payments and union them into one DataFrame."""
    return union_order_feeds(
        APP_ORDERS.load(spark, data_dir), PAYMENTS.load(spark, data_dir)
    )


def create_output_dir(spark: SparkSession) -> str:
    """Create a new output directory in shared scratch space."""
    return str(create_scratch_folder(spark, "output"))


def replay(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *feeds: Feed,
    options: StreamOptions = REPLAY,
    output: str | None = None,
    **job_kwargs: Any,
) -> DataFrame:
    """Run a streaming job over stored feeds until all input is consumed, and return its result."""
    source_paths = [feed.path_in(data_dir) for feed in feeds]
    output = output or create_output_dir(spark)
    checkpoint_dir = create_scratch_folder(spark, "restart")
    try:
        return job(
            spark, *source_paths, output, str(checkpoint_dir), options, **job_kwargs
        )
    finally:
        checkpoint_dir.remove()


def day_sql(epoch_ms: str) -> str:
    """The UTC date of epoch milliseconds."""
    return f"CAST(epoch_ms({epoch_ms}) AS DATE)"


def instant_sql(epoch_ms: str) -> str:
    """Epoch milliseconds as they appear in report lines."""
    return f"regexp_replace(strftime(epoch_ms({epoch_ms}), '%Y-%m-%d %H:%M:%S.%g'), '0{{1,2}}$', '')"


PATH_SQL = "split_part(split_part(url, '?', 1), '#', 1)"
ITEM_SQL = (
    "if(starts_with(url, '/item?'), split_part(split_part(url, '&', 1), '#', 1), NULL)"
)
CHECKOUT_ID_SQL = r"nullif(regexp_extract(url, '^/checkout\?order=([^&#]*)', 1), '')"

# Opens a WITH clause with CTEs for timestamped clicks and their tumbling and sliding windows.
WITH_CLICKS_SQL = """
WITH clicks AS (SELECT * FROM page_views WHERE ts_ms IS NOT NULL),
user_clicks AS (SELECT * FROM clicks WHERE user_name IS NOT NULL),
tumbling AS (SELECT *, ts_ms - ts_ms % 10000 AS start_ms, start_ms + 10000 AS end_ms FROM clicks),
sliding AS (
    SELECT *, start_ms + 10000 AS end_ms
    FROM (SELECT *, ts_ms - ts_ms % 5000 - unnest([0, 5000]) AS start_ms FROM clicks))"""
