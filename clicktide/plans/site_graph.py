"""URL metrics on the page transition graph built from stored clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import site_graph
from clicktide.sources.feeds import PAGE_VIEWS


def url_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score URLs by steady-state visit probability rather than by raw click count."""
    return site_graph.importance(PAGE_VIEWS.load(spark, data_dir))


def url_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in clicks, from the start page to each URL."""
    return site_graph.click_depth(PAGE_VIEWS.load(spark, data_dir))


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching checkout from each URL within ten clicks."""
    return site_graph.reach_probability(PAGE_VIEWS.load(spark, data_dir))


def url_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of URLs that visitors browse together."""
    return site_graph.detect_communities(PAGE_VIEWS.load(spark, data_dir))
