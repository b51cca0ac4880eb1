"""Ingestion and table maintenance jobs that read stored feeds and write to new tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import ingest, tables
from clicktide.jobs.archive import ClickArchive
from clicktide.operators.windows import BOUND_COLUMNS
from clicktide.plans.common import WITH_CLICKS_SQL, day_sql, create_output_dir, replay
from clicktide.sources.feeds import (
    APP_ORDERS,
    CLICK_MESSAGES,
    LEDGER_LINES,
    PAGE_VIEWS,
    PAYMENTS,
    VISITOR_LABELS,
)


def click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clicks that have a timestamp to a typed table partitioned by day and read it back."""
    return ingest.ingest_clicks(
        spark, PAGE_VIEWS.path_in(data_dir), create_output_dir(spark)
    )


TYPED_CLICKS_SQL = f"""{WITH_CLICKS_SQL}
SELECT seq, user_name, url, epoch_ms(ts_ms) AS ts, {day_sql("ts_ms")} AS click_day FROM clicks
"""


def click_messages_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON click message's validation status and, if valid, the parsed click."""
    return replay(ingest.ingest_click_messages, spark, data_dir, CLICK_MESSAGES)


def ledger_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger export line's validation status and, if valid, its parsed fields."""
    return ingest.ingest_ledgers(
        spark, LEDGER_LINES.path_in(data_dir), create_output_dir(spark)
    )


LEDGER_VERDICTS_SQL = r"""
WITH split AS (
    SELECT DISTINCT file_name, line_no, feed, regexp_replace(line, '\r\z', '') AS body,
        string_split(body, ',') AS fields
    FROM ledger_lines WHERE line_no <> 1)
SELECT file_name, line_no, feed,
    CASE
        WHEN coalesce(body, '') = '' THEN 'blank'
        WHEN (feed, len(fields)) NOT IN (('orders', 3), ('payments', 4)) THEN 'bad_shape'
        WHEN fields[1] = '' THEN 'no_order_id'
        WHEN NOT regexp_full_match(fields[-1], '[0-9]{1,14}') THEN 'bad_time'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', fields[1], NULL) AS order_id,
    if(verdict = 'ok', nullif(fields[2], ''), NULL) AS channel,
    if(verdict = 'ok' AND feed = 'payments', nullif(fields[3], ''), NULL) AS status,
    if(verdict = 'ok', fields[-1], NULL)::BIGINT AS ts_ms
FROM split
"""


def resent_clicks_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent clicks, keeping the `seq` of an arbitrary duplicate."""
    return replay(ingest.drop_resent_clicks, spark, data_dir, PAGE_VIEWS)


def traffic_reports_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four window reports and return their daily control totals."""
    return tables.backfill_reports(
        spark, PAGE_VIEWS.path_in(data_dir), create_output_dir(spark)
    )


REPORT_TOTALS_SQL = f"""{WITH_CLICKS_SQL},
placed AS (
    SELECT 'user_tumbling' AS report, start_ms, user_name AS member FROM tumbling
    UNION ALL SELECT 'user_sliding', start_ms, user_name FROM sliding
    UNION ALL SELECT 'pv_uv', start_ms, NULL FROM tumbling
    UNION ALL SELECT 'url_ranking', start_ms, url FROM sliding)
SELECT report, {day_sql("start_ms")} AS report_day,
    count(DISTINCT (start_ms, member)) AS result_rows, count(*) AS clicks
FROM placed GROUP BY ALL
"""


def window_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-window traffic from three incremental click loads and return the table."""
    return tables.merge_click_history(
        spark, PAGE_VIEWS.path_in(data_dir), create_output_dir(spark)
    )


WINDOW_TRAFFIC_SQL = f"""{WITH_CLICKS_SQL}
SELECT start_ms, end_ms, count(*) AS pv, count(DISTINCT [user_name]) AS uv, max(seq) AS last_seq
FROM tumbling GROUP BY ALL
"""


def robot_traffic_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored traffic per window before and after deleting clicks from known bots."""
    archive = ClickArchive(spark, create_output_dir(spark))
    archive.store(PAGE_VIEWS.load(spark, data_dir))
    before_df = archive.traffic.read().selectExpr(
        *BOUND_COLUMNS, "pv AS pv_before", "uv AS uv_before"
    )
    archive.purge(VISITOR_LABELS.load(spark, data_dir).filter("is_robot"))
    after_df = archive.traffic.read().drop("day")
    return before_df.join(after_df, list(BOUND_COLUMNS), "left").fillna(0, ["pv", "uv"])


TRAFFIC_WITHOUT_ROBOTS_SQL = f"""{WITH_CLICKS_SQL},
judged AS (
    SELECT *,
        NOT EXISTS (FROM visitor_labels l WHERE is_robot AND l.user_name = t.user_name) AS stays
    FROM tumbling t)
SELECT start_ms, end_ms, count(*) AS pv_before, count(DISTINCT [user_name]) AS uv_before,
    count(*) FILTER (stays) AS pv, count(DISTINCT [user_name]) FILTER (stays) AS uv,
    pv / nullif(uv, 0) AS pv_per_uv
FROM judged GROUP BY start_ms, end_ms
"""


def order_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest order and latest payment for each order id from both streams."""
    return replay(tables.track_order_state, spark, data_dir, APP_ORDERS, PAYMENTS)


_LATEST_SQL = """
    WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, seq DESC) = 1"""
ORDER_STATE_SQL = f"""
SELECT order_id, a.channel AS app_channel, a.ts_ms AS app_ts_ms,
    p.channel AS pay_channel, p.status AS pay_status, p.ts_ms AS pay_ts_ms
FROM (FROM app_orders {_LATEST_SQL}) a FULL JOIN (FROM payments {_LATEST_SQL}) p USING (order_id)
"""


def approx_weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's trailing seven-day unique visitors from stored daily summaries."""
    return tables.summarize_page_visitors(
        spark, PAGE_VIEWS.path_in(data_dir), create_output_dir(spark)
    )
