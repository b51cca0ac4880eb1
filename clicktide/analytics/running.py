"""Traffic metrics that are updated incrementally, for example per streaming micro-batch.

Each function takes the new rows and the state from the previous batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    unix_millis,
    when,
    window,
    zeroifnull,
)

from clicktide.analytics.lateness import with_high_watermark
from clicktide.functions.clock import utc_day
from clicktide.operators.joins import lookup_join, union_by_name
from clicktide.operators.progress import IncrementalResult
from clicktide.operators.ranking import rank
from clicktide.operators.windows import BOUND_COLUMNS, Windows, window_aggregate
from clicktide.sources.scratch import materialize

DAY_VISITOR_KEY = ("day", "user_name")
DAY_TOTAL_COLUMNS = "day date, clicks bigint, visitors bigint"
URL_SUMMARY_COLUMNS = (
    "click_day date, url string, day_clicks bigint, clicks_estimate bigint"
)


def counts_and_new_visitors(clicks: DataFrame, windows: Windows) -> DataFrame:
    """Return a stream of `clicks` per `day`, closed window and user, plus each day's new users.

    A new user is emitted as a row with null window bounds, in the micro-batch that closes the
    user's first window. Spark's state store retains each day's users until the day ends.
    """

    def select_user_day(counts: DataFrame) -> DataFrame:
        return counts.select("user_name", window("window", "1 day").alias("whole_day"))

    aggregations = [count("*").alias("clicks")]
    counts = window_aggregate(clicks, windows, aggregations, ["user_name"])
    daily_visitors = window_aggregate(
        clicks, windows, aggregations, ["user_name"], select_user_day
    ).dropDuplicates()
    day = utc_day(coalesce("start_ms", unix_millis("whole_day.start")))
    return (
        union_by_name(counts, daily_visitors).withColumn("day", day).drop("whole_day")
    )


def get_first_visits(batch: DataFrame) -> DataFrame:
    """Return the first window of each new user in a micro-batch of `counts_and_new_visitors`."""
    is_new = bool_or(col("clicks").isNull()).alias("is_new")
    first_windows = batch.groupBy(*DAY_VISITOR_KEY).agg(
        is_new, *[F.min(bound).alias(bound) for bound in BOUND_COLUMNS]
    )
    return first_windows.filter("is_new").drop("is_new")


def advance_day_totals(
    counts: DataFrame, new_visitors: DataFrame, totals: DataFrame
) -> IncrementalResult:
    """Compute the day's cumulative page views and exact visitors as of each newly closed window.

    `counts` has the `clicks` per day, window and user, and `new_visitors` comes from
    `get_first_visits`. The daily `totals` are the state carried between batches. The running sums
    process only one row per window of a day.
    """
    increments = union_by_name(
        counts, new_visitors.withColumn("visitors", lit(1)), totals
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("clicks", "visitors")]
    # Previous totals have null window bounds, so they sort before the day's new windows.
    cumulative_window = Window.partitionBy("day").orderBy("start_ms")
    metrics = (
        increments.groupBy("day", *BOUND_COLUMNS)
        .agg(*sums)
        .select(
            *BOUND_COLUMNS,
            F.sum("clicks").over(cumulative_window).alias("pv_today"),
            F.sum("visitors").over(cumulative_window).alias("uv_today"),
            col("visitors").alias("new_visitors"),
        )
    )
    return IncrementalResult(
        metrics.dropna(subset=["start_ms"]), increments.groupBy("day").agg(*sums)
    )


def count_on_time_and_late_clicks(
    clicks: DataFrame,
    open_counts: DataFrame,
    prev_watermark_ms: int | None,
    windows: Windows,
    watermark_delay_ms: int,
) -> DataFrame:
    """Count on-time `clicks` and `dropped` late clicks per window and user.

    A click is late if an earlier arrival had already closed its window. This is evaluated per row,
    in `seq` order, so it does not depend on batch boundaries. The `open_counts` from previous
    batches are added in; those batches closed the windows that end by `prev_watermark_ms`.
    """
    watermark = greatest(col("high_ms") - watermark_delay_ms, lit(prev_watermark_ms))
    is_late = coalesce(col("end_ms") <= watermark, lit(False)).cast("bigint")
    windowed_clicks = windows.assign(with_high_watermark(clicks))
    windowed_clicks = windowed_clicks.withColumns(
        {"clicks": 1 - is_late, "dropped": is_late}
    )
    return materialize(
        union_by_name(windowed_clicks, open_counts)
        .groupBy(*BOUND_COLUMNS, "user_name")
        .agg(F.sum("clicks").alias("clicks"), F.sum("dropped").alias("dropped"))
    )


def merge_url_summaries(
    clicks: DataFrame, summaries: DataFrame, num_counters: int
) -> DataFrame:
    """Merge clicks into one Misra-Gries summary per `click_day`, of at most `num_counters` rows.

    Each day keeps its top `num_counters` counts, minus the smallest of them if the summary is full.
    Regardless of arrival order, an estimate never exceeds the true count and undercounts by at
    most `day_clicks` / `num_counters` (Agarwal et al., "Mergeable Summaries", 2012).
    """
    new_clicks = clicks.select("click_day", "url", lit(1).alias("weight"))
    counts = (
        union_by_name(
            new_clicks, summaries.withColumnRenamed("clicks_estimate", "weight")
        )
        .groupBy("click_day", "url")
        .agg(F.sum("weight").alias("weight"))
    )
    prev_totals = summaries.select(
        "click_day", col("day_clicks").alias("weight")
    ).distinct()
    grouped_by_day = union_by_name(new_clicks, prev_totals).groupBy("click_day")
    totals = grouped_by_day.agg(F.sum("weight").alias("day_clicks"))
    decrement = F.max(when(col("pos") == num_counters, col("weight")).otherwise(0))
    estimate = col("weight") - decrement.over(Window.partitionBy("click_day"))
    top_urls = rank(counts, ["click_day"], "weight", ["url"], num_counters)
    return lookup_join(
        top_urls.withColumn("clicks_estimate", estimate), totals, ["click_day"]
    )
