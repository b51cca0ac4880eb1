"""Payment matching and latency reports over stored orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import payments
from clicktide.jobs.reconciliation import alert_on_missing_payments, pair_by_interval
from clicktide.plans.common import day_sql, replay, load_order_feed
from clicktide.sources.feeds import APP_ORDERS, PAYMENTS

_WITH_USABLE_SQL = """
WITH o AS (SELECT * FROM app_orders WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL),
p AS (SELECT * FROM payments WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL),
first_orders AS (SELECT order_id, min(ts_ms) AS order_ms FROM o GROUP BY ALL),
judged AS (
    SELECT o.*, p.ts_ms AS paid_ms, coalesce(paid_ms > o.ts_ms + 5000, true) AS unpaid
    FROM o ASOF LEFT JOIN p ON o.order_id = p.order_id AND o.ts_ms <= p.ts_ms)"""


def reconcile_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders to payments with the same order id in the next 5 seconds."""
    return payments.interval_pairs(load_order_feed(spark, data_dir))


def reconcile_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interval join on streams, appending matched and unmatched rows as both advance."""
    return replay(pair_by_interval, spark, data_dir, APP_ORDERS, PAYMENTS)


INTERVAL_PAIRS_SQL = f"""{_WITH_USABLE_SQL}
SELECT coalesce(o.order_id, p.order_id) AS order_id,
    CASE WHEN p.seq IS NULL THEN 'payment_missing' WHEN o.seq IS NULL THEN 'app_missing'
        ELSE 'matched' END AS outcome,
    o.seq AS app_seq, o.ts_ms AS app_ts_ms, p.seq AS pay_seq, p.ts_ms AS pay_ts_ms,
    p.status AS pay_status
FROM o FULL JOIN p ON o.order_id = p.order_id AND p.ts_ms BETWEEN o.ts_ms AND o.ts_ms + 5000
"""


def payment_missing_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every order with no payment event within 5 seconds."""
    return replay(alert_on_missing_payments, spark, data_dir, APP_ORDERS, PAYMENTS)


UNPAID_ORDERS_SQL = f"""{_WITH_USABLE_SQL}
SELECT seq, order_id, channel, ts_ms, ts_ms + 5000 AS alert_ms FROM judged WHERE unpaid
"""


def app_missing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with no order in the preceding 5 seconds and add the nearest order's time."""
    return payments.find_orphan_payments(load_order_feed(spark, data_dir))


ORDERLESS_PAYMENTS_SQL = f"""{_WITH_USABLE_SQL}
SELECT p.seq, p.order_id, p.status, p.ts_ms,
    first(o.ts_ms ORDER BY abs(o.ts_ms - p.ts_ms), o.ts_ms) AS nearest_order_ms,
    CASE WHEN nearest_order_ms IS NULL THEN 'no_order'
        WHEN nearest_order_ms > p.ts_ms THEN 'paid_first' ELSE 'paid_late' END AS cause
FROM p LEFT JOIN o ON o.order_id = p.order_id
GROUP BY p.seq, p.order_id, p.status, p.ts_ms
HAVING count(*) FILTER (p.ts_ms - o.ts_ms BETWEEN 0 AND 5000) = 0
"""


def reconcile_wait_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts of each type that each candidate pair of match timeouts would raise."""
    return payments.count_alerts_by_timeout(load_order_feed(spark, data_dir))


WAIT_SWEEP_SQL = f"""{_WITH_USABLE_SQL},
candidates AS (
    SELECT app_wait_ms, unnest([0, 1000, 5000])::BIGINT AS pay_wait_ms
    FROM (SELECT unnest([1000, 5000, 30000, 300000])::BIGINT AS app_wait_ms)),
pairs AS (
    SELECT o.seq AS app_seq, p.seq AS pay_seq, p.ts_ms - o.ts_ms AS delay
    FROM o JOIN p USING (order_id))
SELECT app_wait_ms, pay_wait_ms,
    (SELECT count(*) FROM o) AS order_rows, (SELECT count(*) FROM p) AS payment_rows,
    (SELECT count(*) FROM o) - count(DISTINCT app_seq) AS payment_missing,
    (SELECT count(*) FROM p) - count(DISTINCT pay_seq) AS app_missing
FROM candidates LEFT JOIN pairs ON delay BETWEEN -pay_wait_ms AND app_wait_ms
GROUP BY app_wait_ms, pay_wait_ms
"""


def unsettled_order_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no successful payment within the timeout and report their resolution."""
    return payments.find_unsettled_orders(load_order_feed(spark, data_dir))


UNSETTLED_ORDERS_SQL = f"""{_WITH_USABLE_SQL},
history AS (
    SELECT order_id, order_ms, count(p.seq) AS attempts,
        min(ts_ms) FILTER (status = 'success' AND ts_ms >= order_ms) AS paid_after,
        max(ts_ms) FILTER (status = 'success' AND ts_ms < order_ms) AS paid_before
    FROM first_orders LEFT JOIN p USING (order_id) GROUP BY ALL)
SELECT order_id, order_ms,
    CASE WHEN paid_after IS NOT NULL THEN 'paid_late' WHEN paid_before IS NOT NULL THEN 'paid_first'
        WHEN attempts > 0 THEN 'failed' ELSE 'unpaid' END AS resolution,
    coalesce(paid_after, paid_before) AS paid_ms
FROM history WHERE coalesce(paid_after > order_ms + 5000, true)
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders charged more than once, after deduplicating resent payment events."""
    return payments.find_double_charges(PAYMENTS.load(spark, data_dir))


DOUBLE_CHARGES_SQL = f"""{_WITH_USABLE_SQL}
SELECT order_id, count(*) FILTER (status = 'success') AS charges,
    count(*) FILTER (status = 'refunded') AS refunds,
    count(DISTINCT channel) FILTER (status = 'success') AS providers,
    min(ts_ms) FILTER (status = 'success') AS first_ms,
    max(ts_ms) FILTER (status = 'success') AS last_ms
FROM (SELECT DISTINCT order_id, channel, status, ts_ms FROM p) GROUP BY ALL HAVING charges >= 2
"""


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of order-to-payment latency per provider and day."""
    orders_df = APP_ORDERS.load(spark, data_dir)
    return payments.delay_percentiles(orders_df, PAYMENTS.load(spark, data_dir))


DELAY_PERCENTILES_SQL = f"""{_WITH_USABLE_SQL},
delays AS (
    SELECT {day_sql("order_ms")} AS order_day, channel, ts_ms - order_ms AS delay
    FROM first_orders JOIN p USING (order_id) WHERE ts_ms >= order_ms
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, seq) = 1),
listed AS (
    SELECT order_day, channel, count(*) AS n, list(delay ORDER BY delay) AS sorted,
        count(*) FILTER (delay <= 5000) AS in_time
    FROM delays GROUP BY ALL)
SELECT order_day, channel, n AS paid_orders, sorted[(n * 50 + 99) // 100] AS p50_ms,
    sorted[(n * 90 + 99) // 100] AS p90_ms, sorted[(n * 99 + 99) // 100] AS p99_ms,
    in_time / n AS in_time_share
FROM listed
"""


def waiting_orders_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and mean number of orders awaiting payment per 10-second window."""
    return payments.backlog(load_order_feed(spark, data_dir))


BACKLOG_SQL = f"""{_WITH_USABLE_SQL},
waits AS (
    SELECT seq, ts_ms AS since, least(paid_ms, ts_ms + 5000) AS till
    FROM judged WHERE till > since),
clipped AS (
    SELECT seq, start_ms, greatest(since, start_ms) AS since, least(till, start_ms + 10000) AS till
    FROM (SELECT *, unnest(range(since - since % 10000, till, 10000)) AS start_ms FROM waits)),
crowds AS (
    SELECT a.start_ms, a.seq, a.till - a.since AS waited, count(*) AS waiting
    FROM clipped a JOIN clipped b
        ON a.start_ms = b.start_ms AND b.since <= a.since AND a.since < b.till
    GROUP BY ALL)
SELECT start_ms, start_ms + 10000 AS end_ms, max(waiting) AS peak_waiting,
    sum(waited) / 10000 AS mean_waiting
FROM crowds GROUP BY start_ms
"""


def payment_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive periods with a high unpaid order rate into outage intervals."""
    return payments.detect_outages(load_order_feed(spark, data_dir))


OUTAGE_EPISODES_SQL = f"""{_WITH_USABLE_SQL},
bad AS (
    SELECT ts_ms // 300000 AS period, count(*) AS placed, count(*) FILTER (unpaid) AS missed,
        period - row_number() OVER (ORDER BY period) AS episode
    FROM judged GROUP BY period HAVING placed >= 3 AND missed * 2 > placed)
SELECT min(period) * 300000 AS start_ms, (max(period) + 1) * 300000 AS end_ms,
    sum(placed)::BIGINT AS order_rows, sum(missed)::BIGINT AS unpaid_rows
FROM bad GROUP BY episode
"""
