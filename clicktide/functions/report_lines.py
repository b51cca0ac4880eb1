"""Format results as text lines for downstream consumers."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from clicktide.functions.clock import format_instant
from clicktide.functions.columns import ColumnOrName, as_column

# Report line templates. Downstream consumers match on the exact text, so do not change it.
CLICK = "Event{{name='{user_name}', url='{url}', timeStamp={time}}}"
USER_COUNT = "({user_name},{clicks})"
VISITORS = "当前窗口时间信息：{start} ~ {end}, UV数为： {uv}"
ARRIVAL = "数据到达，当前时间为：{time}"
TIMER = "定时器逻辑触发，当前处理时间为：{time}"
WITH_WATERMARK = "{line}, watermark为：{watermark}"
ORDER = "({order_id},{app_channel},{app_ts_ms})"
PAYMENT = "({order_id},{pay_channel},{pay_status},{pay_ts_ms})"
MATCHED = "对账成功：{order} {payment}"
PAYMENT_MISSING = "对账失败：{order} 第三方支付平台信息未到"
APP_MISSING = "对账失败：{payment} app信息未到"


def render_template(template: str, **fields: ColumnOrName) -> Column:
    """Render a template. Fields default to the column of the same name; nulls become ``null``."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field:
            value = as_column(fields.get(field, field)).cast("string")
            parts.append(coalesce(value, lit("null")))
    return concat(*parts)


def click_line() -> Column:
    """Format a click from `user_name`, `url` and `ts_ms`."""
    return render_template(CLICK, time=format_instant("ts_ms"))


def user_count_line() -> Column:
    """Format a user's click count from `user_name` and `clicks`."""
    return render_template(USER_COUNT)


def visitors_line() -> Column:
    """Format a window's unique visitor count from `start_ms`, `end_ms` and `uv`."""
    return render_template(
        VISITORS, start=format_instant("start_ms"), end=format_instant("end_ms")
    )


def follow_up_line(watermark_ms: ColumnOrName | None = None) -> Column:
    """Format an arrival or timer event from `kind` and `at_ms`, with an optional watermark."""
    time = format_instant("at_ms")
    line = when(col("kind") == "arrival", render_template(ARRIVAL, time=time))
    line = line.otherwise(render_template(TIMER, time=time))
    if watermark_ms is None:
        return line
    return render_template(
        WITH_WATERMARK, line=line, watermark=format_instant(watermark_ms)
    )


def reconciliation_line() -> Column:
    """Format a match or alert from `outcome`, `order_id` and the `app_*` and `pay_*` columns."""
    sides = {"order": render_template(ORDER), "payment": render_template(PAYMENT)}
    return (
        when(col("outcome") == "matched", render_template(MATCHED, **sides))
        .when(
            col("outcome") == "payment_missing",
            render_template(PAYMENT_MISSING, **sides),
        )
        .otherwise(render_template(APP_MISSING, **sides))
    )
