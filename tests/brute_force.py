"""Slow, row-by-row reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from clicktide.functions.clock import day_of


class MatchOutcome(NamedTuple):
    row: dict
    fate: str
    at_ms: int
    partner: dict | None = None


def group_by_key(
    rows: Iterable[dict], key: str, order_by: tuple[str, ...] = ("ts_ms", "seq")
) -> dict:
    """Group rows by key and sort each group, skipping rows with a null key or timestamp."""
    valid_rows = [
        row for row in rows if row[key] is not None and row["ts_ms"] is not None
    ]
    groups = defaultdict(list)
    for row in sorted(valid_rows, key=lambda row: [row[name] for name in order_by]):
        groups[row[key]].append(row)
    return groups


def tag_sides(orders: list[dict], payments: list[dict]) -> list[dict]:
    return [row | {"side": "app"} for row in orders] + [
        row | {"side": "pay"} for row in payments
    ]


def match_outcomes(
    feed: list[dict], app_timeout_ms: int = 5000, pay_timeout_ms: int = 0
) -> list[MatchOutcome]:
    timeouts = {"app": app_timeout_ms, "pay": pay_timeout_ms}
    results = []
    for rows in group_by_key(feed, "order_id", ("ts_ms", "side", "seq")).values():
        pending, timers = None, []
        for row in [*rows, {"ts_ms": math.inf}]:
            fired = [due_ms for due_ms in timers if due_ms < row["ts_ms"]]
            timers = [due_ms for due_ms in timers if due_ms >= row["ts_ms"]]
            if fired and pending:
                on_time = min(fired) == pending["ts_ms"] + timeouts[pending["side"]]
                results.append(
                    MatchOutcome(
                        pending, "expired" if on_time else "expired_early", min(fired)
                    )
                )
                pending = None
            if "side" not in row:
                break
            if pending and pending["side"] != row["side"]:
                results.append(MatchOutcome(pending, "matched", row["ts_ms"], row))
                results.append(MatchOutcome(row, "matched", row["ts_ms"], pending))
                pending = None
                continue
            if pending:
                results.append(MatchOutcome(pending, "replaced", row["ts_ms"], row))
            pending = row
            timers.append(row["ts_ms"] + timeouts[row["side"]])
    return results


def outcomes(feed: list[dict], *waits: int) -> list[tuple]:
    """Return matches and expirations with both sides' fields, followed by the outcome timestamp."""
    rows = []
    for row, match_status, at_ms, counterpart in match_outcomes(feed, *waits):
        if match_status == "matched" and row["side"] == "app":
            outcome, order, payment = "matched", row, counterpart
        elif match_status.startswith("expired") and row["side"] == "app":
            outcome, order, payment = "payment_missing", row, {}
        elif match_status.startswith("expired"):
            outcome, order, payment = "app_missing", {}, row
        else:
            continue
        fields = [order.get(name) for name in ("seq", "channel", "ts_ms")]
        fields += [payment.get(name) for name in ("seq", "channel", "status", "ts_ms")]
        rows.append((row["order_id"], outcome, *fields, at_ms))
    return rows


def outcome_with_message(outcome: tuple) -> tuple:
    fields = ["null" if value is None else str(value) for value in outcome]
    order = f"({fields[0]},{fields[3]},{fields[4]})"
    payment = f"({fields[0]},{fields[6]},{fields[7]},{fields[8]})"
    messages = {
        "matched": f"对账成功：{order} {payment}",
        "payment_missing": f"对账失败：{order} 第三方支付平台信息未到",
        "app_missing": f"对账失败：{payment} app信息未到",
    }
    return (*outcome[:-1], messages[outcome[1]])


def outcome_rates(feed: list[dict]) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, outcome, _, channel, *_, at_ms in outcomes(feed):
        counts[at_ms - at_ms % 60_000, channel][outcome] += 1
    return [
        (
            *key,
            n["matched"],
            n["payment_missing"],
            n["app_missing"],
            n["matched"] / n.total(),
        )
        for key, n in counts.items()
    ]


def outcomes_on_arrival(feed: list[dict]) -> list[tuple]:
    valid_rows = [
        row for row in feed if row["order_id"] is not None and row["ts_ms"] is not None
    ]
    pending = {}
    timers = []
    max_ts_by_side = {"app": -math.inf, "pay": -math.inf}
    results = []

    def fire_timers(watermark: float) -> None:
        for _, order_id in [timer for timer in timers if timer[0] <= watermark]:
            if row := pending.pop(order_id, None):
                seqs = (
                    (row["seq"], None) if row["side"] == "app" else (None, row["seq"])
                )
                outcome = "payment_missing" if row["side"] == "app" else "app_missing"
                results.append((order_id, outcome, *seqs))
        timers[:] = [timer for timer in timers if timer[0] > watermark]

    for row in sorted(
        valid_rows, key=lambda row: (row["received_ms"], row["side"], row["seq"])
    ):
        order_id, side = row["order_id"], row["side"]
        pending_row = pending.pop(order_id, None)
        if pending_row and pending_row["side"] != side:
            seqs = {side: row["seq"], pending_row["side"]: pending_row["seq"]}
            results.append((order_id, "matched", seqs["app"], seqs["pay"]))
        else:
            pending[order_id] = row
            timers.append((row["ts_ms"] + (5000 if side == "app" else 0), order_id))
        max_ts_by_side[side] = max(max_ts_by_side[side], row["ts_ms"])
        fire_timers(min(max_ts_by_side.values()) - 1)
    fire_timers(math.inf)
    return results


def timer_firings(clicks: list[dict]) -> list[tuple]:
    pending, results, watermark = defaultdict(list), [], -math.inf
    for click in sorted(clicks, key=lambda click: click["seq"]):
        if click["ts_ms"] is None:
            continue
        pending[click["user_name"], click["ts_ms"] + 10_000].append(click["seq"])
        watermark = max(watermark, click["ts_ms"] - 1)
        for timer in [timer for timer in pending if timer[1] <= watermark]:
            seqs = pending.pop(timer)
            results.append((seqs[0], *timer, len(seqs), click["seq"], watermark))
    return results + [
        (seqs[0], *timer, len(seqs), None, None) for timer, seqs in pending.items()
    ]


def burst_alerts(clicks: list[dict]) -> list[tuple]:
    alerts = []
    for user, rows in group_by_key(clicks, "user_name").items():
        timestamps = np.array([row["ts_ms"] for row in rows])
        last_alert_ms = -math.inf
        for ts_ms in sorted(set(timestamps.tolist())):
            click_count = int(
                ((timestamps > ts_ms - 10_000) & (timestamps <= ts_ms)).sum()
            )
            if click_count >= 10 and ts_ms - last_alert_ms >= 60_000:
                alerts.append((user, ts_ms, click_count))
                last_alert_ms = ts_ms
    return alerts


def url_path(url: str | None) -> str | None:
    return url and url.split("?")[0].split("#")[0]


def basket_reminders(clicks: list[dict]) -> list[tuple]:
    reminders = []
    for user, rows in group_by_key(clicks, "user_name").items():
        basket_times = []
        for row in [*rows, {"ts_ms": math.inf, "url": None}]:
            if basket_times and row["ts_ms"] > basket_times[0] + 600_000:
                reminders.append(
                    (
                        user,
                        basket_times[0],
                        basket_times[0] + 600_000,
                        len(basket_times),
                    )
                )
                basket_times = []
            if url_path(row["url"]) == "/basket":
                basket_times.append(row["ts_ms"])
            elif url_path(row["url"]) == "/checkout":
                basket_times = []
    return reminders


def validate_message(payload: str | None, received_ms: int) -> tuple:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        fields = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "malformed", None, None, None
    name, url, ts_ms = (fields.get(field) for field in ("name", "url", "timeStamp"))
    strings_are_valid = all(
        value is None or isinstance(value, str) for value in (name, url)
    )
    timestamp_is_valid = ts_ms is None or (
        type(ts_ms) is int and 0 <= ts_ms <= 253402300799999
    )
    if not (strings_are_valid and timestamp_is_valid):
        return "bad_field", None, None, None
    return "ok", name, url, received_ms if ts_ms is None else ts_ms


def format_timestamp(ts_ms: int) -> str:
    timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=ts_ms)
    return f"{timestamp:%Y-%m-%d %H:%M:%S}." + (f"{ts_ms % 1000:03}".rstrip("0") or "0")


def moves(clicks: list[dict]) -> list[tuple[dict, dict]]:
    clicks_by_user = group_by_key(
        [click for click in clicks if click["url"] is not None], "user_name"
    )
    pairs = (pair for rows in clicks_by_user.values() for pair in pairwise(rows))
    return [
        (src, dst) for src, dst in pairs if dst["ts_ms"] - src["ts_ms"] <= 1_800_000
    ]


def url_graph(clicks: list[dict]) -> tuple[Counter, np.ndarray, np.ndarray]:
    """Return click counts per URL, and each edge's source and destination as indices into them."""
    url_counts = Counter(
        row["url"]
        for rows in group_by_key(clicks, "user_name").values()
        for row in rows
    )
    del url_counts[None]
    url_index = {url: i for i, url in enumerate(url_counts)}
    edges = np.array(
        [(url_index[src["url"]], url_index[dst["url"]]) for src, dst in moves(clicks)],
        dtype=int,
    )
    return url_counts, *edges.reshape(-1, 2).T


def assert_heavy_hitter_urls(
    rows: list[tuple], clicks: list[dict], min_share: float
) -> None:
    """Assert that every URL with at least `min_share` of a day's clicks is reported.

    Estimated counts must be accurate to within half that share.
    """
    daily_totals = Counter(day_of(click["ts_ms"]) for click in clicks)
    counts = Counter((day_of(click["ts_ms"]), click["url"]) for click in clicks)
    reported = Counter(row[:2] for row in rows)
    assert all(
        reported[key] == 1
        for key, n in counts.items()
        if n >= min_share * daily_totals[key[0]]
    )
    for day, url, day_clicks, estimate in rows:
        assert day_clicks == daily_totals[day] and reported[day, url] == 1
        assert (
            abs(estimate - counts[day, url])
            <= min_share / 2 * day_clicks
            <= counts[day, url]
        )


def split_by_lateness(feed: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split valid rows into on-time and late. A row is late if both feeds have passed its time."""
    valid_rows = [
        row for row in feed if row["order_id"] is not None and row["ts_ms"] is not None
    ]
    max_ts_by_side = {"app": -math.inf, "pay": -math.inf}
    on_time = []
    late = []
    for row in sorted(
        valid_rows, key=lambda row: (row["received_ms"], row["side"], row["seq"])
    ):
        (late if row["ts_ms"] < min(max_ts_by_side.values()) else on_time).append(row)
        max_ts_by_side[row["side"]] = max(max_ts_by_side[row["side"]], row["ts_ms"])
    return on_time, late


def late_episodes(clicks: list[dict]) -> list[tuple]:
    watermark = -math.inf
    latest_by_user = {}
    episodes = []
    for click in sorted(
        (c for c in clicks if c["ts_ms"] is not None), key=lambda c: c["seq"]
    ):
        user = click["user_name"]
        if click["ts_ms"] <= watermark:
            if (
                user not in latest_by_user
                or latest_by_user[user]["due_ms"] <= watermark
            ):
                latest_by_user[user] = {
                    "first": click,
                    "due_ms": watermark + 10_000,
                    "times": [],
                }
                episodes.append(latest_by_user[user])
            latest_by_user[user]["times"].append(click["ts_ms"])
        watermark = max(watermark, click["ts_ms"] - 1)
    return [
        (
            e["first"]["seq"],
            e["first"]["user_name"],
            e["due_ms"],
            len(e["times"]),
            min(e["times"]),
        )
        for e in episodes
    ]
