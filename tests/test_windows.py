"""Tests for windowing, windowed reports and user-defined functions on a small click dataset."""

from __future__ import annotations

from functools import reduce

import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    length,
    lit,
    timestamp_millis,
    unix_millis,
    window,
)

from clicktide.analytics import lateness, traffic
from clicktide.operators.folding import window_reduce
from clicktide.operators.ranking import rank
from clicktide.operators.windows import (
    BOUND_COLUMNS,
    SLIDING,
    TUMBLING,
    Windows,
    make_pandas_transform,
    window_apply,
)
from clicktide.sources.feeds import PAGE_VIEWS
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.shop import clicks

CLICKS = clicks(
    ("ada", "/start", 1000),
    ("bob", "/start", 2000),
    ("ada", "/basket", 4999),
    ("ada", "/start", 5000),
    ("cy", "/help", 7000),
    ("bob", "/item?sku=1", 9999),
    ("mo", "/basket", 10_000),
    ("mo", "/basket", 14_000),
    ("ada", "/item?sku=2", 31_000),
    ("ada", "/start", None),
)


@pytest.fixture(scope="module")
def few(spark):
    return spark.createDataFrame(CLICKS, PAGE_VIEWS.schema)


def test_windows_are_half_open_and_empty_windows_are_omitted(few):
    expected = [
        (0, 10_000, 6, 3, 2.0),
        (10_000, 20_000, 2, 1, 2.0),
        (30_000, 40_000, 1, 1, 1.0),
    ]
    assert_rows_equal(traffic.views_and_visitors(few), expected)


@pytest.mark.parametrize(
    "windows", [Windows(7000, 3000), Windows(1, 1), Windows(9000, 3000)]
)
def test_batch_window_assignment_matches_native_spark_window(few, windows):
    durations = (f"{ms} milliseconds" for ms in (windows.size_ms, windows.slide_ms))
    native_df = few.select("seq", window(timestamp_millis("ts_ms"), *durations))
    bounds = [
        unix_millis(f"window.{bound}").alias(f"{bound}_ms")
        for bound in ("start", "end")
    ]
    assert_tables_equal(
        windows.assign(few).select("seq", *BOUND_COLUMNS),
        native_df.select("seq", *bounds),
    )


@pytest.mark.parametrize("lengths", [(0, 0), (-5, 5), (5, 0), (5, -1), (5, 6)])
def test_invalid_window_lengths_are_rejected(lengths):
    with pytest.raises(ValueError):
        Windows(*lengths)


def test_time_keys_and_visitor_accept_column_expressions(few):
    result = traffic.views_and_visitors(
        few,
        Windows.tumbling(100_000),
        keys=[col("url").startswith("/item").alias("is_item")],
        visitor=length("user_name"),
        time=col("ts_ms") + 100_000,
    )
    assert_rows_equal(
        result.drop("end_ms"), [(100_000, False, 7, 2, 3.5), (100_000, True, 2, 1, 2.0)]
    )


@pytest.mark.parametrize(
    "windows", [Windows(12_000, 1000), Windows(5000, 5000), SLIDING]
)
def test_trailing_visitors_match_sliding_window_aggregation(spark, awkward, windows):
    clicks_df = PAGE_VIEWS.load(spark, str(awkward))
    expected_df = traffic.views_and_visitors(clicks_df, windows).drop("pv_per_uv")
    assert_tables_equal(traffic.trailing_visitors(clicks_df, windows), expected_df)


def test_non_associative_reducer_is_applied_left_to_right(spark, tiny_slices):
    rows = [("ada", 9999 - seq // 4, seq) for seq in range(25_000)]
    df = spark.createDataFrame(rows, "user_name string, ts_ms bigint, seq bigint")

    def reducer(acc, value):
        return (acc * 31 - value) % 1_000_003

    expected = reduce(reducer, [seq for *_, seq in sorted(rows)])
    result = window_reduce(df, TUMBLING, ["user_name"], "seq", reducer)
    assert_rows_equal(result, [(0, 10_000, "ada", len(rows), expected)])


def test_pandas_transform_receives_window_bounds_and_rows(few):
    def count_visitors(bounds, pdf):
        return pd.DataFrame([(*bounds, pdf["user_name"].nunique(dropna=False))])

    schema = "start_ms bigint, end_ms bigint, uv bigint"
    result = window_apply(
        few, SLIDING, make_pandas_transform(count_visitors, schema), schema
    )
    assert_tables_equal(
        result, window_apply(few, SLIDING, traffic.visitors_in_window, schema)
    )
    with pytest.raises(ValueError, match="too large"):
        window_apply(
            few,
            TUMBLING,
            make_pandas_transform(count_visitors, schema, max_rows=5),
            schema,
        )


def test_large_top_n_is_prefix_of_full_ranking(spark, tiny_slices):
    df = spark.range(3000).select(
        lit(1).alias("group"), (col("id") % 2).alias("score"), "id"
    )
    result = rank(df, ["group"], "score", ["id"], top=1200).select("pos", "id")
    assert_rows_equal(result, [(n + 1, 2 * n + 1) for n in range(1200)])


def test_row_at_max_event_time_is_not_late(spark):
    rows = clicks(*[("ada", "/a", ms) for ms in (1000, 1000, 12_000, 500, 11_000)])
    df = spark.createDataFrame(rows, PAGE_VIEWS.schema)
    on_time = [(0, None, False), (1, 999, False), (2, 999, False)]
    late = [(3, 11_999, True), (4, 11_999, True)]
    assert_rows_equal(lateness.watermarks_on_arrival(df).drop("ts_ms"), on_time + late)
    assert_rows_equal(
        lateness.watermarks_on_arrival(df, 1000).where("is_late").select("seq"), [(3,)]
    )
