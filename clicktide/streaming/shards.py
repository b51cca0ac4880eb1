"""Per-key state for Python code, stored as one Spark state store entry per shard of keys.

Spark adds milliseconds of overhead for each stateful group it passes to Python, however little work
the group needs. Sharding the keys keeps that overhead from growing with key cardinality.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, struct, to_json, xxhash64
from pyspark.sql.streaming.state import GroupState

DEFAULT_SHARDS = 4096
SHARD_STATE_SCHEMA = "by_key string"


def as_json(*columns: str) -> Column:
    """Serialize `columns` to a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def group_by_shard(df: DataFrame, keys: Sequence[str], num_shards: int) -> GroupedData:
    """Group rows by a hash of `keys`, replacing those columns with a single JSON column `key`."""
    shard = pmod(xxhash64(*keys), lit(num_shards)).alias("shard")
    sharded_df = df.select(shard, as_json(*keys).alias("key"), *df.drop(*keys).columns)
    return sharded_df.groupBy("shard")


def load_shard(state: GroupState) -> dict[str, Any]:
    """Return the saved state for each `key` in a shard."""
    return json.loads(state.get[0]) if state.exists else {}


def store_shard(state: GroupState, state_by_key: dict[str, Any]) -> None:
    """Save `state_by_key` for later micro-batches, or remove the shard's state if it is empty."""
    if state_by_key:
        state.update((json.dumps(state_by_key),))
    else:
        state.remove()
