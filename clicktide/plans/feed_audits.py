"""Audits of the stored feeds: data quality, late data, stalls and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import feed_health, lateness
from clicktide.operators.joins import tagged_union
from clicktide.plans.common import WITH_CLICKS_SQL, day_sql
from clicktide.sources.feeds import APP_ORDERS, PAGE_VIEWS, PAYMENTS

# Maps each live feed to its key column.
_FEED_KEY_COLUMNS = {
    PAGE_VIEWS: "user_name",
    APP_ORDERS: "order_id",
    PAYMENTS: "order_id",
}

_WITH_FEEDS_SQL = """
WITH feeds AS (
    SELECT 'page_views' AS feed, seq, user_name AS id, [url] AS rest, ts_ms, received_ms
    FROM page_views
    UNION ALL SELECT 'app_orders', seq, order_id, [channel], ts_ms, received_ms FROM app_orders
    UNION ALL SELECT 'payments', seq, order_id, [channel, status], ts_ms, received_ms FROM payments
)"""
_WITH_ARRIVALS_SQL = f"""{WITH_CLICKS_SQL},
arrivals AS (
    SELECT *, max(ts_ms) OVER earlier AS high_ms FROM tumbling
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def _load_live_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed.name: feed.load(spark, data_dir) for feed in _FEED_KEY_COLUMNS}


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null timestamps, invalid keys, clock skew and duplicate rows per feed and day."""
    metrics_by_feed = {
        feed.name: feed_health.daily_quality_metrics(
            feed.load(spark, data_dir), key_column
        )
        for feed, key_column in _FEED_KEY_COLUMNS.items()
    }
    return tagged_union("feed", **metrics_by_feed)


FEED_QUALITY_SQL = f"""{_WITH_FEEDS_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, id, rest, ts_ms ORDER BY seq) AS nth FROM feeds)
SELECT feed, {day_sql("received_ms")} AS received_day, count(*) AS total_rows,
    count(*) FILTER (ts_ms IS NULL) AS null_times,
    count(*) FILTER (coalesce(id, '') = '') AS blank_keys,
    count(*) FILTER (id LIKE ' %' OR id LIKE '% ') AS padded_keys,
    count(*) FILTER (ts_ms > received_ms) AS ahead,
    count(*) FILTER (received_ms > ts_ms + 3600000) AS stale,
    count(*) FILTER (nth > 1) AS resent
FROM numbered GROUP BY ALL
"""


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a minute in each feed and count the rows other feeds received during them."""
    return feed_health.detect_feed_gaps(_load_live_feeds(spark, data_dir))


FEED_STALLS_SQL = f"""{_WITH_FEEDS_SQL},
stalls AS (
    SELECT feed, lag(received_ms) OVER (PARTITION BY feed ORDER BY received_ms) AS from_ms,
        received_ms AS to_ms
    FROM feeds QUALIFY to_ms - from_ms > 60000)
SELECT s.feed, from_ms, to_ms, count(f.seq) AS other_rows
FROM stalls s LEFT JOIN feeds f ON f.received_ms > from_ms AND f.received_ms < to_ms
GROUP BY ALL
"""


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the lag from event time to arrival, per feed and hour."""
    return feed_health.lag_quantiles(_load_live_feeds(spark, data_dir))


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark at each click's arrival and whether the click was late."""
    return lateness.watermarks_on_arrival(PAGE_VIEWS.load(spark, data_dir))


WATERMARK_TRACE_SQL = f"""{_WITH_ARRIVALS_SQL}
SELECT seq, ts_ms, high_ms - 1 AS watermark_ms, coalesce(ts_ms < high_ms, false) AS is_late
FROM arrivals
"""


def timer_firing_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click that fired each 10-second follow-up timer and the watermark at that point."""
    return lateness.compute_timer_firings(PAGE_VIEWS.load(spark, data_dir))


TIMER_FIRINGS_SQL = f"""{_WITH_ARRIVALS_SQL},
raises AS (SELECT seq, ts_ms FROM arrivals WHERE coalesce(ts_ms > high_ms, true)),
fired AS (
    SELECT a.seq, a.user_name, a.ts_ms + 10000 AS due_ms,
        if(a.high_ms > due_ms, a.seq, r.seq) AS fired_seq,
        if(a.high_ms > due_ms, a.high_ms, r.ts_ms) - 1 AS watermark_ms
    FROM arrivals a ASOF LEFT JOIN raises r ON a.ts_ms + 10000 < r.ts_ms)
SELECT min(seq) AS set_seq, user_name, due_ms, count(*) AS clicks, fired_seq, watermark_ms
FROM fired GROUP BY ALL
"""


def disorder_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks that would be late or dropped under each candidate watermark delay."""
    return lateness.count_late_rows_by_delay(PAGE_VIEWS.load(spark, data_dir))


DISORDER_LOSSES_SQL = f"""{_WITH_ARRIVALS_SQL},
candidates AS (SELECT unnest([0, 100, 1000, 10000, 60000, 3600000])::BIGINT AS disorder_ms)
SELECT disorder_ms, count(seq) AS clicks,
    count(*) FILTER (ts_ms < high_ms - disorder_ms) AS late_clicks,
    count(*) FILTER (end_ms <= high_ms - disorder_ms) AS dropped_clicks,
    count(DISTINCT start_ms) FILTER (end_ms <= high_ms - disorder_ms) AS windows_hit
FROM candidates LEFT JOIN arrivals ON true GROUP BY ALL
"""


def window_close_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when a live job would close each window, and its counts versus the complete counts."""
    return lateness.compute_window_closings(PAGE_VIEWS.load(spark, data_dir))


WINDOW_CLOSINGS_SQL = f"""{_WITH_ARRIVALS_SQL},
raises AS (SELECT seq, ts_ms, received_ms FROM arrivals WHERE coalesce(ts_ms > high_ms, true))
SELECT start_ms, end_ms, r.seq AS closed_seq, r.received_ms - end_ms AS close_delay_ms,
    count(*) AS pv, count(DISTINCT [user_name]) AS uv,
    count(*) FILTER (coalesce(high_ms < end_ms, true)) AS live_pv,
    count(DISTINCT [user_name]) FILTER (coalesce(high_ms < end_ms, true)) AS live_uv
FROM arrivals a ASOF LEFT JOIN raises r ON a.end_ms <= r.ts_ms GROUP BY ALL
"""
