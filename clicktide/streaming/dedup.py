"""Streaming deduplication and latest-row lookup per key, backed by Spark's state store.

Spark shuffles every row of a key to the task that holds its state. Rows are therefore deduplicated
by key within each Arrow batch first, which makes the cost of a hot key negligible.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clicktide.operators.windows import EVENT_TIME
from clicktide.streaming.event_time import with_event_time
from clicktide.streaming.shards import (
    DEFAULT_SHARDS,
    SHARD_STATE_SCHEMA,
    group_by_shard,
    load_shard,
    store_shard,
)


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    retention_ms: int | None = None,
) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Keys stay in state indefinitely unless `retention_ms` is set. In that case, rows whose
    `time_col` is more than `retention_ms` behind the latest are evicted from state, or dropped as
    late on arrival, and duplicates must have the same `time_col` value.
    """
    deduplicated_df = _deduplicate_within_batch(stream, keys, time_col)
    if retention_ms is None:
        return deduplicated_df.dropDuplicates(list(keys))
    watermarked_df = with_event_time(deduplicated_df, retention_ms + 1, time_col)
    return watermarked_df.dropDuplicates([*keys, EVENT_TIME]).drop(EVENT_TIME)


def latest_from_previous_batches(
    stream: DataFrame,
    keys: Sequence[str],
    order_col: str,
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """For each key in a micro-batch, emit its latest row from previous batches, if any.

    The latest row has the highest value in the integer column `order_col`. Keys are stored in
    `num_shards` state entries; this number must not change across restarts.
    """

    def update_state(
        _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous, latest = load_shard(state), {}
        for chunk in chunks:
            for key, *candidate in zip(
                *(chunk[name].tolist() for name in ("key", "place", "row"))
            ):
                latest[key] = max(
                    candidate, latest.get(key) or previous.get(key) or candidate
                )
        store_shard(state, previous | latest)
        if previous_rows := [previous[key][1] for key in latest if key in previous]:
            yield pd.DataFrame({"row": previous_rows})

    serialized_df = _deduplicate_within_batch(stream, keys, order_col).select(
        *keys, col(order_col).alias("place"), to_json(struct("*")).alias("row")
    )
    previous_df = group_by_shard(
        serialized_df, keys, num_shards
    ).applyInPandasWithState(
        update_state,
        "row string",
        SHARD_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return previous_df.select(inline(array(from_json("row", stream.schema))))


def _deduplicate_within_batch(
    stream: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(order_col)
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_at", [np.arange(len(batch))]
            )
            last_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "max")]
            )
            yield batch.take(last_indices["_at_max"].to_numpy())

    return stream.mapInArrow(keep_latest, stream.schema)
