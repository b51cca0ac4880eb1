"""User journey reports over stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import journeys
from clicktide.plans.common import (
    CHECKOUT_ID_SQL,
    ITEM_SQL,
    PATH_SQL,
    WITH_CLICKS_SQL,
    day_sql,
)
from clicktide.sources.feeds import APP_ORDERS, PAGE_VIEWS, PAYMENTS

_WITH_STEPS_SQL = f"""{WITH_CLICKS_SQL},
pages AS (SELECT *, {PATH_SQL} AS page FROM user_clicks WHERE url IS NOT NULL),
steps AS (
    SELECT user_name, ts_ms, page AS path_1, lead(page) OVER made AS path_2,
        lead(page, 2) OVER made AS path_3, lead(ts_ms) OVER made - ts_ms AS stay_1,
        lead(ts_ms, 2) OVER made - lead(ts_ms) OVER made AS stay_2
    FROM pages WINDOW made AS (PARTITION BY user_name ORDER BY ts_ms, seq))"""
_WITH_SHOPPING_SQL = f"""{WITH_CLICKS_SQL},
shopping AS (
    SELECT *, {day_sql("ts_ms")} AS funnel_day, {ITEM_SQL} AS item, {CHECKOUT_ID_SQL} AS order_id,
        row_number() OVER (ORDER BY ts_ms, seq) AS nth
    FROM user_clicks),
paid_ids AS (
    SELECT order_id FROM app_orders WHERE order_id <> ''
    INTERSECT SELECT order_id FROM payments WHERE status = 'success')"""


def _load_shop_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [feed.load(spark, data_dir) for feed in (PAGE_VIEWS, APP_ORDERS, PAYMENTS)]


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks, splitting on inactivity gaps of more than 30 minutes."""
    return journeys.sessions(PAGE_VIEWS.load(spark, data_dir))


SESSIONS_SQL = f"""{WITH_CLICKS_SQL},
marked AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER made > 1800000, true) AS opens
    FROM user_clicks WINDOW made AS (PARTITION BY user_name ORDER BY ts_ms, seq)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER so_far AS session_no
    FROM marked WINDOW so_far AS (PARTITION BY user_name ORDER BY ts_ms, seq))
SELECT user_name, session_no, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
    first(url ORDER BY ts_ms, seq) AS entry_url, last(url ORDER BY ts_ms, seq) AS exit_url,
    count(*) AS clicks, count(DISTINCT url) AS urls
FROM numbered GROUP BY ALL
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and mean dwell time of each page-to-page transition."""
    return journeys.transitions(PAGE_VIEWS.load(spark, data_dir))


TRANSITIONS_SQL = f"""{_WITH_STEPS_SQL}
SELECT path_1 AS from_path, path_2 AS to_path, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY path_1) AS move_share, avg(stay_1) AS mean_stay_ms
FROM steps WHERE stay_1 <= 1800000 GROUP BY path_1, path_2
"""


def top_click_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent three-page click paths per day."""
    return journeys.top_routes(PAGE_VIEWS.load(spark, data_dir))


TOP_ROUTES_SQL = f"""{_WITH_STEPS_SQL}
SELECT {day_sql("ts_ms")} AS route_day,
    row_number() OVER (PARTITION BY route_day ORDER BY count(*) DESC, path_1, path_2, path_3)
        AS pos,
    path_1, path_2, path_3, count(*) AS trips, count(DISTINCT user_name) AS users
FROM steps WHERE stay_1 <= 1800000 AND stay_2 <= 1800000
GROUP BY route_day, path_1, path_2, path_3 QUALIFY pos <= 10
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return journeys.retention(PAGE_VIEWS.load(spark, data_dir))


RETENTION_SQL = f"""{WITH_CLICKS_SQL},
active AS (SELECT DISTINCT user_name, {day_sql("ts_ms")} AS active_day FROM user_clicks),
cohorts AS (
    SELECT user_name, min(active_day) AS cohort_day,
        count(*) OVER (PARTITION BY min(active_day)) AS cohort_size
    FROM active GROUP BY user_name)
SELECT cohort_day, active_day - cohort_day AS days_later, count(*) AS visitors, cohort_size,
    visitors / cohort_size AS retention
FROM active JOIN cohorts USING (user_name) GROUP BY cohort_day, days_later, cohort_size
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors at each funnel stage, from item view to paid order."""
    return journeys.compute_daily_funnel(*_load_shop_feeds(spark, data_dir))


FUNNEL_SQL = f"""{_WITH_SHOPPING_SQL},
after_item AS (
    SELECT *, url = '/basket' AND count(item) OVER today > 0 AS is_basket
    FROM shopping WINDOW today AS (PARTITION BY funnel_day, user_name ORDER BY nth)),
after_basket AS (
    SELECT *, if(bool_or(is_basket) OVER so_far, order_id, NULL) AS checkout
    FROM after_item WINDOW so_far AS (PARTITION BY funnel_day, user_name ORDER BY nth))
SELECT funnel_day, count(DISTINCT user_name) AS visitors,
    count(DISTINCT user_name) FILTER (item IS NOT NULL) AS viewed,
    count(DISTINCT user_name) FILTER (is_basket) AS basketed,
    count(DISTINCT user_name) FILTER (checkout IS NOT NULL) AS checked_out,
    count(DISTINCT user_name) FILTER (checkout IN (SELECT order_id FROM app_orders)) AS ordered,
    count(DISTINCT user_name) FILTER (checkout IN (SELECT order_id FROM paid_ids)) AS paid
FROM after_basket GROUP BY funnel_day
"""


def paid_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid orders by the last item page viewed before checkout (last-touch attribution)."""
    return journeys.attribute_orders_to_items(*_load_shop_feeds(spark, data_dir))


ATTRIBUTION_SQL = f"""{_WITH_SHOPPING_SQL},
checkouts AS (
    SELECT * FROM shopping WHERE order_id IS NOT NULL
    QUALIFY nth = min(nth) OVER (PARTITION BY order_id)),
credits AS (
    SELECT c.order_id, if(c.ts_ms - i.ts_ms <= 1800000, i.item, NULL) AS item_url
    FROM checkouts c ASOF JOIN (FROM shopping WHERE item IS NOT NULL) i
        ON c.user_name = i.user_name AND c.nth > i.nth)
SELECT item_url, count(*) AS paid_orders
FROM paid_ids LEFT JOIN credits USING (order_id) GROUP BY item_url
"""
