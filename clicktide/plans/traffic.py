"""Traffic reports and rankings over stored clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import rankings, traffic
from clicktide.functions.clock import HOUR, naive_utc_to_ms
from clicktide.operators.folding import window_reduce
from clicktide.operators.windows import TUMBLING, Windows, window_apply
from clicktide.plans.common import WITH_CLICKS_SQL
from clicktide.plans.live_traffic import URL_TOP_THREE_SQL
from clicktide.sources.feeds import EVENTS, PAGE_VIEWS


def url_traffic_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, exact unique visitors and traffic share per URL and sliding window."""
    return traffic.url_traffic(PAGE_VIEWS.load(spark, data_dir))


URL_TRAFFIC_SQL = f"""{WITH_CLICKS_SQL}
SELECT start_ms, end_ms, url, count(*) AS clicks, count(DISTINCT [user_name]) AS uv,
    count(*) / sum(count(*)) OVER (PARTITION BY start_ms) AS click_share
FROM sliding GROUP BY start_ms, end_ms, url
"""


def top_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three users by click count in each 10-second window, including ties."""
    return rankings.top_users(PAGE_VIEWS.load(spark, data_dir))


TOP_USERS_SQL = f"""{WITH_CLICKS_SQL}
SELECT start_ms, end_ms, user_name, count(*) AS clicks,
    rank() OVER (PARTITION BY start_ms ORDER BY count(*) DESC) AS place
FROM tumbling GROUP BY start_ms, end_ms, user_name QUALIFY place <= 3
"""


def url_top_three_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs that enter, leave or change rank in the top three between sliding windows."""
    return rankings.ranking_changes(PAGE_VIEWS.load(spark, data_dir))


TOP_THREE_CHANGES_SQL = f"""
WITH leaders AS ({URL_TOP_THREE_SQL})
SELECT coalesce(n.start_ms, o.start_ms + 5000) AS start_ms,
    coalesce(n.end_ms, o.end_ms + 5000) AS end_ms, coalesce(n.url, o.url) AS url,
    CASE WHEN o.pos IS NULL THEN 'entered' WHEN n.pos IS NULL THEN 'left' ELSE 'moved' END
        AS movement,
    o.pos AS old_pos, n.pos AS new_pos
FROM leaders n FULL JOIN leaders o
    ON n.start_ms = o.start_ms + 5000 AND n.url IS NOT DISTINCT FROM o.url
WHERE n.pos IS DISTINCT FROM o.pos
"""


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three URLs by click gain versus the previous 10 seconds, every 5 seconds."""
    return rankings.trending(PAGE_VIEWS.load(spark, data_dir))


TRENDING_URLS_SQL = f"""{WITH_CLICKS_SQL},
counts AS (SELECT start_ms, end_ms, url, count(*) AS n FROM sliding GROUP BY ALL),
gains AS (
    SELECT c.*, coalesce(e.n, 0) AS earlier_clicks, c.n - earlier_clicks AS gain
    FROM counts c LEFT JOIN counts e ON e.end_ms = c.start_ms AND e.url IS NOT DISTINCT FROM c.url)
SELECT start_ms, end_ms,
    row_number() OVER (PARTITION BY start_ms ORDER BY gain DESC, url NULLS FIRST) AS pos,
    url, n AS clicks, earlier_clicks, gain
FROM gains WHERE gain > 0 QUALIFY pos <= 3
"""


def window_reduce_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's click path per window by concatenating URLs with a reduce function."""
    clicks_df = PAGE_VIEWS.load(spark, data_dir).dropna(subset=["url"])
    click_paths_df = window_reduce(
        clicks_df,
        TUMBLING,
        ["user_name"],
        "url",
        lambda a, b: f"{a} > {b}",
        associative=True,
    )
    return click_paths_df.withColumnsRenamed({"count": "clicks", "url": "trail"})


URL_TRAILS_SQL = f"""{WITH_CLICKS_SQL}
SELECT start_ms, end_ms, user_name, count(*) AS clicks,
    string_agg(url, ' > ' ORDER BY ts_ms, seq) AS trail
FROM tumbling WHERE url IS NOT NULL GROUP BY ALL
"""


def window_aggregate_url_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure traffic concentration across URLs in each sliding window."""
    return traffic.url_concentration(PAGE_VIEWS.load(spark, data_dir))


URL_MIX_SQL = f"""
SELECT start_ms, end_ms, count(*) AS urls, max(click_share) AS top_share,
    sum(click_share * log2(1 / click_share)) AS entropy_bits, sum(clicks) / 10 AS clicks_per_second
FROM ({URL_TRAFFIC_SQL}) GROUP BY ALL
"""


def window_apply_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with more than twice their window's median clicks, using a per-window function."""
    return window_apply(
        PAGE_VIEWS.load(spark, data_dir),
        TUMBLING,
        traffic.heavy_users_in_window,
        "start_ms bigint, end_ms bigint, user_name string, clicks bigint, median_clicks double",
    )


HEAVY_USERS_SQL = f"""{WITH_CLICKS_SQL}
SELECT start_ms, end_ms, user_name, count(*) AS clicks,
    median(count(*)) OVER (PARTITION BY start_ms) AS median_clicks
FROM tumbling GROUP BY start_ms, end_ms, user_name QUALIFY count(*) > 2 * median_clicks
"""


def custom_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per event type on a custom schema, in 6-hour windows with a 3-hour slide."""
    return traffic.views_and_visitors(
        EVENTS.load(spark, data_dir),
        Windows(6 * HOUR, 3 * HOUR),
        keys=["event_type"],
        visitor="user_id",
        time=naive_utc_to_ms("ts"),
    )


EVENT_TYPE_TRAFFIC_SQL = """
WITH placed AS (
    SELECT *, (floor(epoch_us(ts) / 10800000000)::BIGINT - unnest([0, 1])) * 10800000 AS start_ms
    FROM events WHERE ts IS NOT NULL)
SELECT start_ms, start_ms + 21600000 AS end_ms, event_type, count(*) AS pv,
    count(DISTINCT [user_id]) AS uv, pv / uv AS pv_per_uv
FROM placed GROUP BY start_ms, event_type
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page views and exact unique visitors by 10 seconds, minute, hour, day and overall."""
    return traffic.rollup_traffic(PAGE_VIEWS.load(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""{WITH_CLICKS_SQL},
periods AS (
    SELECT user_name, unnest(['10s', 'minute', 'hour', 'day', 'all']) AS grain,
        ts_ms - ts_ms % unnest([10000, 60000, 3600000, 86400000, ts_ms + 1]) AS start_ms
    FROM clicks)
SELECT grain, start_ms, count(*) AS pv, count(DISTINCT [user_name]) AS uv, pv / uv AS pv_per_uv
FROM periods GROUP BY grain, start_ms
"""


def unique_visitors_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors over the trailing hour, every minute."""
    return traffic.trailing_visitors(PAGE_VIEWS.load(spark, data_dir))


TRAILING_HOUR_SQL = f"""{WITH_CLICKS_SQL},
placed AS (SELECT user_name, (ts_ms // 60000 - unnest(range(60))) * 60000 AS start_ms FROM clicks)
SELECT start_ms, start_ms + 3600000 AS end_ms, count(*) AS pv, count(DISTINCT [user_name]) AS uv
FROM placed GROUP BY start_ms
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 10-second windows with more than five times the previous hour's average traffic."""
    return traffic.detect_spikes(PAGE_VIEWS.load(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""{WITH_CLICKS_SQL},
visitors AS (SELECT start_ms, end_ms, user_name, count(*) AS n FROM tumbling GROUP BY ALL),
windows AS (
    SELECT start_ms, end_ms, sum(n)::BIGINT AS pv, count(*) AS uv, max(n) AS top_user_clicks,
        coalesce(sum(sum(n)) OVER hour_before, 0) AS earlier
    FROM visitors GROUP BY start_ms, end_ms
    WINDOW hour_before AS (ORDER BY start_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING))
SELECT start_ms, end_ms, pv, earlier / 360 AS baseline, uv, top_user_clicks
FROM windows WHERE pv >= 10 AND pv * 360 > earlier * 5
"""
