"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, when

from clicktide.operators.joins import lookup_join
from clicktide.plans import feed_audits, journeys, payments, reconciliation, traffic
from clicktide.session import scoped_settings


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        traffic.url_traffic_sliding,
        traffic.top_users_per_window,
        traffic.window_apply_heavy_users,
        traffic.unique_visitors_trailing_hour,
        traffic.traffic_spikes,
        feed_audits.watermark_trace,
        feed_audits.timer_firing_trace,
        journeys.user_sessions,
        journeys.purchase_funnel,
        payments.reconcile_interval,
        payments.waiting_orders_backlog,
        reconciliation.reconcile_row_fates,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, awkward, query):
    plan = get_physical_plan(query(spark, str(awkward)))
    for operator in (
        "SinglePartition",
        "Cartesian",
        "NestedLoop",
        "Python",
        "Arrow",
        "Pandas",
    ):
        assert operator not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward):
    plan = get_physical_plan(traffic.window_aggregate_url_mix(spark, str(awkward)))
    assert "ReadSchema: struct<url:string,ts_ms:bigint>" in plan
    assert "PushedFilters: [IsNotNull(ts_ms)]" in plan


def test_final_sessions_plan_scans_clicks_once_with_hot_keys(
    spark, awkward, tiny_slices
):
    result = journeys.user_sessions(spark, str(awkward))
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*ts_ms", final_plan)) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, awkward):
    plan = get_physical_plan(traffic.trending_urls(spark, str(awkward)))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    row_id = col("id")
    join_key = when(row_id % 3 == 0, None).otherwise(row_id).alias("key")
    df = spark.range(0, 300_000, 1, 16).select(
        join_key, md5(row_id.cast("string")).alias("text")
    )
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
    }
    with scoped_settings(spark, cluster_like_conf):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        totals = joined.agg(F.max("text"), F.sum("count"))
        assert totals.collect()[0][1] == 100_000**2 + 200_000
    assert "skew=true" in get_physical_plan(totals)
