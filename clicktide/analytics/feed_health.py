"""Health checks for the live feeds: data quality, gaps and ingestion lag.

Feeds are passed by name. Each has `seq`, `ts_ms` and `received_ms` in addition to its own columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    percentile_approx,
    zeroifnull,
)

from clicktide.functions.clock import HOUR, MINUTE, floor_to, utc_day
from clicktide.operators.joins import tagged_union, lookup_join
from clicktide.operators.ordered import row_before, scan, sum_before
from clicktide.sources.scratch import materialize

LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def daily_quality_metrics(feed: DataFrame, key: str, stale_ms: int = HOUR) -> DataFrame:
    """Count null timestamps, invalid keys, future or stale events and duplicates per arrival day.

    A row is a duplicate (`resent`) if it matches a row with a lower `seq`, from any day, on every
    column except `seq` and `received_ms`.
    """
    lag = col("received_ms") - col("ts_ms")
    key_col = col(key)
    day = utc_day("received_ms")
    metrics = feed.groupBy(day.alias("received_day")).agg(
        count("*").alias("total_rows"),
        count_if(col("ts_ms").isNull()).alias("null_times"),
        count_if(key_col.isNull() | (key_col == "")).alias("blank_keys"),
        count_if(key_col.startswith(" ") | key_col.endswith(" ")).alias("padded_keys"),
        count_if(lag < 0).alias("ahead"),
        count_if(lag > stale_ms).alias("stale"),
    )
    deduplicated_counts = (
        feed.groupBy(*feed.drop("seq", "received_ms").columns)
        .agg(min_by(day, "seq").alias("received_day"))
        .groupBy("received_day")
        .count()
    )
    return (
        metrics.join(deduplicated_counts, "received_day", "left")
        .withColumn("resent", col("total_rows") - zeroifnull("count"))
        .drop("count")
    )


def detect_feed_gaps(feeds: Mapping[str, DataFrame], gap_ms: int = MINUTE) -> DataFrame:
    """Find each feed's gaps longer than `gap_ms` and count the other feeds' rows during each gap.

    Arrivals are aggregated into periods of `gap_ms`, so no such gap fits within one period. The row
    count for a gap is then a difference of running totals, adjusted for its two boundary periods.
    """
    received = col("received_ms")
    arrivals = tagged_union(
        "feed", **{name: df.select(received) for name, df in feeds.items()}
    )
    bounds = _arrival_bounds_per_period(
        arrivals.withColumn("period", floor_to(received, gap_ms))
    )
    with_previous = scan(
        bounds, ["feed"], ["first_ms"], previous=row_before("last_ms", "rows_through")
    )
    return with_previous.filter(
        col("first_ms") - col("previous.last_ms") > gap_ms
    ).select(
        "feed",
        col("previous.last_ms").alias("from_ms"),
        col("first_ms").alias("to_ms"),
        (col("rows_before") - col("previous.rows_through")).alias("other_rows"),
    )


def _arrival_bounds_per_period(arrivals: DataFrame) -> DataFrame:
    """Return first and last arrivals per feed and period, with running row counts across feeds."""
    received = col("received_ms")
    first = col("first_ms")
    last = col("last_ms")
    bound_aggs = [F.min(received).alias("first_ms"), F.max(received).alias("last_ms")]
    bounds = materialize(
        arrivals.groupBy("feed", "period").agg(*bound_aggs, count("*").alias("rows"))
    )
    period_counts = bounds.groupBy("period").agg(F.sum("rows").alias("rows"))
    running_totals = scan(
        period_counts, [], ["period"], earlier=sum_before("rows")
    ).drop("rows")
    conditions = {"rows_before": received < first, "rows_through": received <= last}
    return materialize(
        lookup_join(arrivals.drop("feed"), bounds, ["period"])
        .groupBy("feed", "period", first, last)
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .join(running_totals, "period")
        .withColumns({name: col("earlier") + col(name) for name in conditions})
    )


def lag_quantiles(
    feeds: Mapping[str, DataFrame], period_ms: int = HOUR, accuracy: int = 5000
) -> DataFrame:
    """Compute ingestion lag quantiles (arrival minus event time) per feed and arrival period.

    The quantiles come from mergeable sketches, with a rank error of at most about 1/`accuracy`.
    """
    lag = (col("received_ms") - col("ts_ms")).alias("lag")
    period = floor_to("received_ms", period_ms).alias("start_ms")
    lags = tagged_union(
        "feed", **{name: df.select(period, lag) for name, df in feeds.items()}
    )
    quantiles = percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy)
    return (
        lags.dropna(subset=["lag"])
        .groupBy("feed", "start_ms")
        .agg(
            count("*").alias("timed_rows"),
            *[quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)],
            F.max("lag").alias("max_lag_ms"),
        )
    )
