"""Tests for ordered scans, with and without hot-key slicing."""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from clicktide.operators import ordered
from clicktide.operators.ordered import scan, scan_slices
from clicktide.operators.slices import MIN_SLICE_ROWS_KEY, SLICE_COLUMN, Slices
from clicktide.session import scoped_settings
from tests.compare import assert_rows_equal, collect_tuples

KEYS = st.sampled_from(["hot", "hot", "hot", None, None, "", "cold", "\U0001f98a", "￮"])
ROWS = st.lists(
    st.tuples(KEYS, st.none() | st.integers(-2, 2), st.none() | st.integers(-9, 9))
)
SCAN_FUNCTIONS = (
    ordered.row_before,
    ordered.row_after,
    ordered.latest_before,
    ordered.max_before,
    ordered.min_before,
    ordered.min_after,
    ordered.sum_before,
    ordered.sum_after,
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(samples=ROWS.map(lambda rows: rows * 5), keys=st.sampled_from([["key"], []]))
def test_scan_functions_match_reference_implementation(spark, samples, keys):
    rows = [(key, ts, seq, value) for seq, (key, ts, value) in enumerate(samples)]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2]))
    expected = []
    for row in rows:
        partition = [other for other in sorted_rows if not keys or other[0] == row[0]]
        preceding, following = (
            partition[: partition.index(row)],
            partition[partition.index(row) + 1 :],
        )
        values_before, values_after = (
            [r[3] for r in frame if r[3] is not None]
            for frame in (preceding, following)
        )
        expected.append(
            (
                *row,
                {"value": preceding[-1][3]} if preceding else None,
                {"value": following[0][3]} if following else None,
                values_before[-1] if values_before else None,
                max(values_before, default=None),
                min(values_before, default=None),
                min(values_after, default=None),
                sum(values_before),
                sum(values_after),
                len(preceding),
            )
        )
    aggregations = {scan_fn.__name__: scan_fn("value") for scan_fn in SCAN_FUNCTIONS}
    df = spark.createDataFrame(rows, "key string, time int, seq bigint, value bigint")
    with scoped_settings(spark, {MIN_SLICE_ROWS_KEY: "2"}):
        result = scan(
            df, keys, ["time", "seq"], **aggregations, count=ordered.count_before()
        )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("same_time", [False, True])
def test_hot_key_is_split_into_small_slices(spark, same_time):
    row_id = col("id")
    df = spark.range(900_000).select(
        when(row_id % 3 == 0, "hot")
        .otherwise(concat(lit("u"), row_id % 5000))
        .alias("user"),
        (lit(7) if same_time else xxhash64(row_id)).alias("time"),
        row_id.alias("seq"),
    )
    slices = Slices(df, ["user"], ["time", "seq"])
    slice_sizes = collect_tuples(
        slices.number(df).groupBy("user", SLICE_COLUMN).count()
    )
    assert max(size for *_, size in slice_sizes) < 120_000
    assert {user for user, slice_id, _ in slice_sizes if slice_id} == {"hot"}


def test_large_slice_count_is_planned_quickly(spark, tiny_slices):
    df = spark.range(40_000)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        slices = Slices(df, [], ["id"])
    assert len(slices.hot_keys[0]) == 20_000
    start_time = time.monotonic()
    result = scan_slices(df, slices, earlier=ordered.count_before())
    assert result.filter("earlier <> id").isEmpty()
    assert time.monotonic() - start_time < 120


def test_scan_without_hot_keys_uses_one_shuffle_and_no_join(spark):
    df = spark.range(300_000).select((col("id") % 1000).alias("user"), "id")
    result = scan(df, ["user"], ["id"], earlier=ordered.count_before())
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_supports_date_keys_and_microsecond_ordering(spark, tiny_slices):
    start = datetime(2025, 3, 3)
    rows = [
        (date(2025, 3, 3 + n % 2), start + timedelta(microseconds=n), n)
        for n in range(200)
    ]
    df = spark.createDataFrame(rows, "day date, at timestamp, n int")
    slices = Slices(df, ["day"], ["at"])
    assert len(slices.hot_keys) == 2
    result = scan_slices(df, slices, earlier=ordered.count_before())
    assert_rows_equal(result.select("n", "earlier"), [(n, n // 2) for n in range(200)])


def test_hot_keys_with_hash_collisions_or_invalid_utf8_stay_distinct(
    spark, tiny_slices
):
    # Hashing skips nulls, so the first two keys collide. The third is synthetic invalid UTF-8.
    df = spark.range(300).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'a' WHEN 2 THEN CAST(X'80' AS string) END AS first",
        "CASE id % 3 WHEN 1 THEN 'a' END AS second",
    )
    result = scan(df, ["first", "second"], ["id"], earlier=ordered.count_before())
    assert_rows_equal(result.select("id", "earlier"), [(n, n // 3) for n in range(300)])
