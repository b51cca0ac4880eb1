"""Traffic metrics per event-time window: clicks, page views (pv) and exact unique visitors (uv).

Clicks have the columns `user_name`, `url` and `ts_ms`; those with a null timestamp are excluded.
Strings are compared exactly, and all null user names count as one visitor. Visitors are always
aggregated in two stages, first per visitor and then per window, to avoid collecting sets of names
and to avoid skew from a hot window or user.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lag,
    lit,
    log2,
    median,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clicktide.functions.clock import DAY, HOUR, MINUTE, SECOND, floor_to
from clicktide.functions.columns import ColumnOrName, as_column
from clicktide.operators.intervals import sum_active_intervals
from clicktide.operators.joins import lookup_join, union_by_name
from clicktide.operators.sizing import estimate_num_tasks
from clicktide.operators.windows import (
    BOUND_COLUMNS,
    SLIDING,
    TUMBLING,
    WINDOW_COLUMNS,
    Windows,
    trailing_sum,
    window_aggregate,
)

GRAINS = {"10s": 10 * SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY}
TRAILING_HOUR = Windows(HOUR, MINUTE)
_SKETCH_LOG2_BUCKETS = 14


def count_clicks_by(
    key: ColumnOrName, clicks: DataFrame, windows: Windows = TUMBLING
) -> DataFrame:
    """Count `clicks` per window and `key`, such as user or URL. Supports batch and streaming."""
    return window_aggregate(clicks, windows, [count("*").alias("clicks")], [key])


def views_and_visitors(
    rows: DataFrame,
    windows: Windows = TUMBLING,
    keys: Sequence[ColumnOrName] = (),
    visitor: ColumnOrName = "user_name",
    time: ColumnOrName = "ts_ms",
) -> DataFrame:
    """Compute `pv`, `uv` and `pv_per_uv` per window and keys, for a table or stream of any schema."""
    key_names = rows.select(*keys).columns
    return window_aggregate(
        rows,
        windows,
        [count("*").alias("clicks")],
        [*keys, as_column(visitor).alias("_visitor")],
        finish=lambda visitors: _aggregate_pv_uv(visitors, *WINDOW_COLUMNS, *key_names),
        time=time,
    )


def _aggregate_pv_uv(visitors: DataFrame, *group_columns: str) -> DataFrame:
    totals = visitors.groupBy(*group_columns).agg(
        F.sum("clicks").alias("pv"), count("*").alias("uv")
    )
    return totals.withColumn("pv_per_uv", col("pv") / col("uv"))


def visitor_sketch(visitor: ColumnOrName = "user_name") -> Column:
    """Aggregate visitors into a mergeable HyperLogLog sketch of at most 16 KB, with about 1% error.

    Names are hashed first, because the sketch would skip null and empty ones.
    """
    return hll_sketch_agg(xxhash64(visitor), _SKETCH_LOG2_BUCKETS)


def estimate_visitors(clicks: DataFrame, windows: Windows) -> DataFrame:
    """Compute the exact `pv` and a `uv_estimate` per window. Supports batch and streaming."""
    estimate = hll_sketch_estimate(visitor_sketch()).alias("uv_estimate")
    return window_aggregate(clicks, windows, [count("*").alias("pv"), estimate])


def url_traffic(clicks: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Compute `clicks`, `uv` and `click_share` (fraction of the window total) per window and URL."""
    per_url = views_and_visitors(clicks, windows, ["url"])
    # Rescanning only the timestamps is cheaper than reprocessing the shuffled per-URL rows.
    totals = window_aggregate(clicks, windows, [count("*").alias("total")]).drop(
        "end_ms"
    )
    share = (col("pv") / col("total")).alias("click_share")
    return lookup_join(per_url, totals, ["start_ms"]).select(
        *BOUND_COLUMNS, "url", col("pv").alias("clicks"), "uv", share
    )


def url_concentration(clicks: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Measure traffic concentration across URLs in each window. Supports batch and streaming."""

    def compute_concentration(per_url: DataFrame) -> DataFrame:
        total, url_count = F.sum("clicks"), count("*")
        entropy = log2(total) - F.sum(col("clicks") * log2("clicks")) / total
        window_seconds = (col("end_ms") - col("start_ms")) / SECOND
        return per_url.groupBy(*WINDOW_COLUMNS).agg(
            url_count.alias("urls"),
            (F.max("clicks") / total).alias("top_share"),
            when(url_count == 1, 0.0).otherwise(entropy).alias("entropy_bits"),
            (total / window_seconds).alias("clicks_per_second"),
        )

    return window_aggregate(
        clicks, windows, [count("*").alias("clicks")], ["url"], compute_concentration
    )


def visitors_in_window(window_clicks: DataFrame) -> DataFrame:
    """Compute `uv` from the complete set of clicks in each window."""
    visitors = window_clicks.select(*BOUND_COLUMNS, "user_name").distinct()
    return visitors.groupBy(*BOUND_COLUMNS).agg(count("*").alias("uv"))


def heavy_users_in_window(window_clicks: DataFrame, factor: float = 2) -> DataFrame:
    """Return the users with more than `factor` times the median clicks in each complete window.

    Spark's median keeps one counter per distinct value, and n clicks produce at most sqrt(2n)
    distinct counts, so the median is exact and uses little memory for any window.
    """
    per_user = window_clicks.groupBy(*BOUND_COLUMNS, "user_name").agg(
        count("*").alias("clicks")
    )
    medians = (
        per_user.groupBy("start_ms")
        .agg(median("clicks").alias("median_clicks"), F.max("clicks").alias("most"))
        .filter(col("most") > factor * col("median_clicks"))
    )
    with_medians = lookup_join(per_user, medians.drop("most"), ["start_ms"])
    return with_medians.filter(col("clicks") > factor * col("median_clicks"))


def rollup_traffic(clicks: DataFrame, grains: Mapping[str, int] = GRAINS) -> DataFrame:
    """Roll up `pv`, `uv` and `pv_per_uv` to every time grain, plus an 'all' grain starting at 0.

    Each grain must be a multiple of the finest, whose per-visitor counts feed all the others.
    Even the most active visitor has only one count per period, so partitioning by visitor is safe.
    """
    finest_grain_ms = min(grains.values())
    if any(period % finest_grain_ms for period in grains.values()):
        raise ValueError(f"every grain must be a multiple of the finest, got {grains}")
    period_starts = {
        name: floor_to("start_ms", period) for name, period in grains.items()
    }
    periods = [
        struct(lit(name).alias("grain"), start.alias("start_ms"))
        for name, start in (period_starts | {"all": lit(0)}).items()
    ]
    visitors = (
        count_clicks_by("user_name", clicks, Windows.tumbling(finest_grain_ms))
        .repartition(estimate_num_tasks(clicks, fan_out=len(periods)), "user_name")
        .select(inline(array(*periods)), "user_name", "clicks")
        .groupBy("grain", "start_ms", "user_name")
        .agg(F.sum("clicks").alias("clicks"))
    )
    return _aggregate_pv_uv(visitors, "grain", "start_ms")


def trailing_visitors(clicks: DataFrame, windows: Windows = TRAILING_HOUR) -> DataFrame:
    """Compute `pv` and `uv` for long windows with a short slide, without copying clicks per window.

    Each click adds a view to a range of window starts. A visitor's clicks within one window length
    add a visitor to one contiguous range, trimmed where it overlaps that visitor's previous range.
    The window function for this sees one row per user and window length, regardless of click volume.
    """
    size, slide = windows.size_ms, windows.slide_ms
    if size % slide:
        raise ValueError(f"the slide must divide the window's length, got {windows}")
    range_end = floor_to("ts_ms", slide) + slide
    ranges = clicks.filter(col("ts_ms").isNotNull()).withColumns(
        {"since_ms": range_end - size, "until_ms": range_end}
    )
    views = ranges.groupBy("since_ms", "until_ms").agg(count("*").alias("pv"))
    prev_range_end = lag("until_ms").over(
        Window.partitionBy("user_name").orderBy("until_ms")
    )
    visitors = (
        ranges.groupBy("user_name", floor_to("ts_ms", size))
        .agg(F.min("since_ms").alias("since_ms"), F.max("until_ms").alias("until_ms"))
        .select(greatest("since_ms", prev_range_end).alias("since_ms"), "until_ms")
        .withColumn("uv", lit(1))
    )
    window_starts = sequence("since_ms", col("until_ms") - slide, lit(slide))
    return (
        sum_active_intervals(union_by_name(views, visitors), ["pv", "uv"], size)
        .filter(col("pv") > 0)
        .withColumn("start_ms", explode(window_starts))
        .select("start_ms", windows.end(), "pv", "uv")
    )


def detect_spikes(
    clicks: DataFrame,
    size_ms: int = 10 * SECOND,
    lookback_windows: int = 360,
    factor: int = 5,
    min_pv: int = 10,
) -> DataFrame:
    """Return windows with at least `min_pv` clicks and more than `factor` times their `baseline`.

    The baseline is the mean over the preceding `lookback_windows` windows, including empty ones.
    `uv` and `top_user_clicks` distinguish a surge of visitors from a single runaway client.
    """
    per_window = (
        count_clicks_by("user_name", clicks, Windows.tumbling(size_ms))
        .groupBy(*BOUND_COLUMNS)
        .agg(
            F.sum("clicks").alias("pv"),
            count("*").alias("uv"),
            F.max("clicks").alias("top_user_clicks"),
        )
    )
    pv = col("pv")
    lookback_pv = col("recent") - pv
    return (
        trailing_sum(
            per_window, [], "start_ms", "pv", (lookback_windows + 1) * size_ms, "recent"
        )
        .filter((pv >= min_pv) & (pv * lookback_windows > lookback_pv * factor))
        .select(
            *BOUND_COLUMNS,
            "pv",
            (lookback_pv / lookback_windows).alias("baseline"),
            "uv",
            "top_user_clicks",
        )
    )


def shop_activity(
    feeds: DataFrame, windows: Windows = Windows.tumbling(MINUTE)
) -> DataFrame:
    """Compute traffic, distinct orders and distinct paid orders per window, in batch or streaming.

    `feeds` is the union of clicks, orders and payments, with `side` set to 'click', 'app' and 'pay'.
    """
    side = col("side")
    entity_id = when(side == "click", col("user_name")).when(
        (side == "app") | (col("status") == "success"), col("order_id")
    )

    def compute_metrics(per_entity: DataFrame) -> DataFrame:
        has_id = col("member").isNotNull()
        totals = per_entity.groupBy(*WINDOW_COLUMNS).agg(
            F.sum(when(side == "click", col("rows")).otherwise(0)).alias("pv"),
            count_if(side == "click").alias("uv"),
            count_if((side == "app") & has_id).alias("ordered"),
            count_if((side == "pay") & has_id).alias("paid"),
        )
        return totals.withColumn("orders_per_visitor", try_divide("ordered", "uv"))

    keys = ["side", entity_id.alias("member")]
    return window_aggregate(
        feeds, windows, [count("*").alias("rows")], keys, compute_metrics
    )
