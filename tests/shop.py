"""Builders for test feed datasets. All rows are synthetic, including the corrupt ones."""

from __future__ import annotations

import json
import os
import random
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clicktide.functions.clock import DAY, HOUR, MAX_TIMESTAMP_MS, MINUTE
from clicktide.sources import feeds
from clicktide.sources.feeds import Feed

ALL_FEEDS = [feed for feed in vars(feeds).values() if isinstance(feed, Feed)]
MIDNIGHT_MS = 1_741_910_400_000
# A slice size small enough that a key with a few dozen rows is treated as a hot key.
TINY_SLICE_ROWS = "5"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_USERS = ["guest"] * 5 + [
    "ada",
    "Ada",
    "ada ",
    "",
    None,
    "zo\u00eb",
    "zoe\u0308",
    "o'\"k",
    "🦊",
]
_IDS = ["probe"] * 6 + ["", None, "A", "a", " a"] + [f"od-{n}" for n in range(7)]
_URLS = [
    *["/start"] * 5,
    *["/basket", "/basket", "/basket?from=mail", "/basket#top", "/Basket", "/basket/"],
    *[
        "/item?sku=1",
        "/item?sku=1&from=mail",
        "/item?sku=2#more",
        "/item?sku=3",
        "/item",
    ],
    *[
        "/checkout",
        "/checkout?order=",
        "/checkout?order=probe&try=2",
        "/checkout?order=a#x",
    ],
    *[f"/checkout?order=od-{n}" for n in range(9)],
    *["/shelf/hats?page=2", "/search?q=￮", "/search?q=🦊", "/a\nb?c", "?x", "", None],
]
# Time increments that fall on, just before and just after each timeout, window and gap boundary.
_SMALL_STEPS_MS = [0, 0, 0, 0, 1, 1, 249, 250, 250, 500, 1000, 2500]
_LARGE_STEPS_MS = [
    4999,
    5000,
    5001,
    9999,
    10_000,
    10_001,
    MINUTE,
    10 * MINUTE,
    30 * MINUTE,
]


@dataclass(frozen=True)
class ShopDataset:
    """A directory of Parquet feeds, readable with Spark, with DuckDB or as Python rows."""

    folder: Path

    def __str__(self) -> str:
        return str(self.folder)

    def path(self, feed: Feed) -> str:
        return feed.path_in(str(self))

    def rows(self, feed: Feed) -> list[dict]:
        return pq.read_table(self.path(feed)).to_pylist()

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as conn:
            for table_path in self.folder.glob("*.parquet"):
                conn.read_parquet(str(table_path)).create_view(table_path.stem)
            return pa.table(conn.sql(query))


def to_arrow_table(feed: Feed, rows: list[tuple]) -> pa.Table:
    fields = [column.split() for column in feed.schema.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_shop_dataset(data_dir: Path, **rows: list[tuple]) -> ShopDataset:
    """Write a dataset from rows keyed by feed name. Omitted feeds are written as empty tables."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for feed in ALL_FEEDS:
        pq.write_table(
            to_arrow_table(feed, rows.get(feed.name, [])), feed.path_in(str(data_dir))
        )
    return ShopDataset(data_dir)


class FileStreamSource:
    """A streaming source directory that tests populate one file at a time."""

    def __init__(self, parent: Path, feed: Feed) -> None:
        self.feed = feed
        self.folder = parent / feed.name
        self.folder.mkdir(parents=True)

    def deliver(self, rows: list[tuple]) -> None:
        file_index = len(list(self.folder.iterdir()))
        temp_file = self.folder / ".draft"
        pq.write_table(to_arrow_table(self.feed, rows), temp_file)
        os.utime(temp_file, (temp_file.stat().st_mtime + file_index,) * 2)
        temp_file.rename(self.folder / f"{file_index}.parquet")


def clicks(*rows: tuple, first_seq: int = 0) -> list[tuple]:
    """Build page view rows from (user, url, timestamp), with sequence numbers in input order."""
    return [(seq, *row, row[-1] or 0) for seq, row in enumerate(rows, first_seq)]


def orders(*rows: tuple, first_seq: int = 0) -> list[tuple]:
    """Build app order rows from (id, timestamp)."""
    return [
        (seq, key, "app", ms, ms or 0) for seq, (key, ms) in enumerate(rows, first_seq)
    ]


def payments(*rows: tuple, first_seq: int = 0) -> list[tuple]:
    """Build successful payment rows from (id, timestamp)."""
    numbered = enumerate(rows, first_seq)
    return [
        (seq, key, "third-party", "success", ms, ms or 0) for seq, (key, ms) in numbered
    ]


def make_edge_case_dataset(data_dir: Path, seed: int = 7) -> ShopDataset:
    """Write small feeds with ties, nulls, similar strings, duplicates, clock skew and hot keys."""
    rng = random.Random(seed)
    channels = ["kiosk", "web", "Web", "", None]
    statuses = ["success"] * 4 + ["Success", "declined", "refunded", "", None]
    ids = _IDS * 12 + [f"once-{n}" for n in range(100)]
    epoch = datetime(1970, 1, 1)
    boundaries = [epoch + timedelta(hours=hours) for hours in (0, 3, 27)]
    timestamps = [
        None,
        *boundaries,
        *(boundary - timedelta(microseconds=1) for boundary in boundaries),
    ]
    return make_shop_dataset(
        data_dir,
        page_views=_generate_feed_rows(rng, 1500, _USERS, _URLS),
        app_orders=_generate_feed_rows(rng, 700, ids, channels),
        payments=_generate_feed_rows(rng, 700, ids, channels, statuses),
        click_messages=[(n, text, 1000 + n) for n, text in enumerate(PAYLOADS)] * 2,
        ledger_lines=_generate_ledger_lines() * 2,
        visitor_labels=[
            ("ada", True),
            ("ada", False),
            ("guest", None),
            ("gone", False),
        ],
        events=[
            (
                rng.choice(timestamps),
                rng.choice([1, 2, None]),
                rng.choice(["view", "View", None]),
            )
            for _ in range(60)
        ],
    )


def _generate_feed_rows(rng: random.Random, size: int, *choices: list) -> list[tuple]:
    """Generate shuffled rows. All feeds sample the same timestamps so that joins find matches."""
    clock_rng = random.Random(0)
    timestamps = []
    for current_ms in (
        MIDNIGHT_MS - DAY - 2000,
        MIDNIGHT_MS - 6000,
        MIDNIGHT_MS + 5 * HOUR,
    ):
        for step in range(130):
            is_gap = step > 40 and clock_rng.random() < 0.2
            current_ms += clock_rng.choice(
                _LARGE_STEPS_MS if is_gap else _SMALL_STEPS_MS
            )
            timestamps.append(current_ms)

    rows = []
    for _ in range(size):
        sent_ms = rng.choice(timestamps)
        ts_ms = rng.choice([None, 0, 4999]) if rng.random() < 0.03 else sent_ms
        field_values = [rng.choice(values) for values in choices]
        for _ in range(1 + (rng.random() < 0.05)):
            lag_ms = rng.choice(
                [-300, 7000, 2 * HOUR] if rng.random() < 0.1 else [0, 40]
            )
            rows.append((*field_values, ts_ms, sent_ms + lag_ms))
    rows.sort(key=lambda row: row[-1])
    rows[-9] = (
        *[values[0] for values in choices],
        MAX_TIMESTAMP_MS - 9 * DAY,
        rows[-9][-1],
    )
    numbered = [(n * 1000 - 5000, *row) for n, row in enumerate(rows)]
    rng.shuffle(numbered)
    return numbered


# Synthetic payloads: valid messages, wrong field types and deliberately malformed JSON.
PAYLOADS = [
    json.dumps(
        {"name": " zoë\n🦊", "url": '/a?b="c"', "timeStamp": 5, "more": {"name": 1}}
    ),
    *[
        f'{{"timeStamp":{n}}}'
        for n in ("0", "-0", "-1", MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS + 1, 10**25)
    ],
    *[
        f'{{"timeStamp":{n}}}'
        for n in ("1.0", "1e3", '"12"', '""', "01", "true", "null", "[1]")
    ],
    *[
        '{"name":7}',
        '{"url":["/a"]}',
        '{"name":{"k":1,"k":2}}',
        '{"name":null,"url":""}',
    ],
    *[
        '{"Name":7,"timestamp":"x"}',
        '{"name":"a","name":"a"}',
        '{"x":{"k":1,"k":2}}',
        " {} \n",
    ],
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        '[{"name":"a"}]',
        "not json",
        '{"name":"a"',
    ],
    *[
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},"x":1',
        "{'name':'a'}",
        '{"x":NaN}',
        '{"name":"a",}',
    ],
    *[
        '{"x":"\\q"}',
        '{"x":"a\tb"}',
        '{"unreadable":"x"}',
        "\ufeff{}",
        '{name:"a"}',
        "{}/**/",
    ],
]


def _generate_ledger_lines() -> list[tuple]:
    """Generate synthetic ledger export lines, most of them deliberately malformed."""
    lines = [
        *[
            "header",
            None,
            "",
            "\r",
            "\r\r",
            " ",
            "a,web,5",
            "a,web,5\r",
            "a,web,5\r\r",
            "a,,007",
        ],
        *[
            ",web,5",
            " ,web,5",
            "a,web,",
            "a,web, 5",
            "a,web,-5",
            "a,web,5.0",
            "a,web,٥",
        ],
        *[
            "a,web," + "9" * 14,
            "a,web," + "9" * 15,
            "a,gate,success,5",
            "a,,,5",
            ",,,",
            ",,",
        ],
        *['"a,b",web,5', "a,gate,success,5,", "a", "a,web,5\n"],
    ]
    return [
        (f"{feed}/day.csv", line_number, feed, line)
        for feed in ("orders", "payments", "Orders")
        for line_number, line in enumerate(lines, 1)
    ]
