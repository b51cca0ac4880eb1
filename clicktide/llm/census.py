"""Corpus-wide word n-gram counts that shuffle only a few bytes per n-gram.

Documents are partitioned into bundles of a few megabytes. Each bundle requests a count once per
distinct hash, so even a passage that makes up a third of the corpus does not create a hot key.
Requests and responses are shuffled as packed arrays, one per requester and hash range. With very
many bundles these would shrink to single hashes, so intermediate hops then merge the requests.

Only 32 bits of a hash are compared within its final range. Collisions can therefore overcount but
never undercount, and every bundle receives the same count for the same hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from clicktide.llm.batches import (
    lengths_to_offsets,
    to_python_list,
    compress_array,
    run_offsets,
    decompress_array,
)
from clicktide.llm.spread import hash_partition_id, choose_num_partitions

BUNDLE_BYTES = 2**22
# Session config: the maximum number of hash ranges that one task splits its requests into.
FAN_OUT_CONF_KEY = "spark.clicktide.censusFanOut"
DEFAULT_FAN_OUT = 2**14
REQUEST_SCHEMA = "shard long, asker long, keys binary, counts binary, indexed binary"
_RESPONSE_SCHEMA = "shard long, asker long, totals binary"


def partition_into_bundles(
    docs: DataFrame, bundle_bytes: int, *keys: Column | str
) -> tuple[GroupedData, CountRouter]:
    """Hash documents by `keys` into `bundle` groups of about `bundle_bytes` of `text` each."""
    spark = docs.sparkSession
    row_bytes = octet_length("text").cast("long") + 32
    num_bundles = choose_num_partitions(
        spark, docs.agg(F.sum(row_bytes)).first()[0] or 0, bundle_bytes
    )
    hops = max(
        1,
        math.ceil(
            math.log(
                num_bundles, int(spark.conf.get(FAN_OUT_CONF_KEY, str(DEFAULT_FAN_OUT)))
            )
        ),
    )
    router = CountRouter(hops, math.ceil(num_bundles ** (1 / hops)))
    return (
        docs.withColumn("bundle", hash_partition_id(num_bundles, *keys)).groupBy(
            "bundle"
        ),
        router,
    )


@dataclass(frozen=True)
class CountRouter:
    """Routes count requests to the shards that aggregate them.

    Each hop merges `fan_out` requesters and narrows the hash range by the same factor.
    """

    hops: int
    fan_out: int

    @property
    def shards(self) -> int:
        """The number of hash ranges at the final hop, roughly equal to the number of bundles."""
        return self.fan_out**self.hops

    def ask(
        self,
        requester_id: int,
        hashes: np.ndarray,
        counts: np.ndarray,
        indexed: np.ndarray,
        hop: int = 1,
    ) -> pa.Table:
        """Build `REQUEST_SCHEMA` rows from sorted distinct `hashes` and their local `counts`."""
        num_ranges = self.fan_out**hop
        range_ids = ((hashes >> np.uint64(32)) * np.uint64(num_ranges)) >> np.uint64(32)
        offsets = run_offsets(range_ids)
        keys = hashes.astype(np.uint32) if hop == self.hops else hashes
        return pa.table(
            {
                "shard": requester_id
                - requester_id % num_ranges
                + range_ids[offsets[:-1]].astype(np.int64),
                "asker": np.full(len(offsets) - 1, requester_id, np.int64),
                "keys": pa.array(
                    [keys[a:b].tobytes() for a, b in pairwise(offsets)], pa.binary()
                ),
                "counts": _compress_slices(
                    np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
                ),
                "indexed": _compress_slices(indexed, offsets),
            }
        )

    def answer(self, requests: DataFrame, hop: int = 1) -> GroupedData:
        """Return each hash's total count (0 if no bundle indexed it), grouped by requester."""
        shards = requests.groupBy("shard")
        if hop == self.hops:
            return shards.applyInArrow(_lookup_totals, _RESPONSE_SCHEMA).groupBy(
                "asker"
            )

        def forward_requests(asked: pa.Table) -> pa.Table:
            hashes, inverse = np.unique(_keys(asked, np.uint64), return_inverse=True)
            counts = np.bincount(
                inverse, _decompress_column(asked["counts"], np.uint32)
            )
            indexed = (
                np.bincount(inverse, _decompress_column(asked["indexed"], np.bool_)) > 0
            )
            return self.ask(asked["shard"][0].as_py(), hashes, counts, indexed, hop + 1)

        responses = self.answer(
            shards.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        return (
            shards.cogroup(responses)
            .applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
            .groupBy("asker")
        )


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode one requester's responses into total counts, in request order."""
    return _decompress_column(answers.sort_by("shard")["totals"], np.uint32)


def _lookup_totals(asked: pa.Table) -> pa.Table:
    keys = _keys(asked, np.uint32)
    indexed_keys = keys[_decompress_column(asked["indexed"], np.bool_)]
    missing_idx = len(indexed_keys)
    key_idx = (
        pc.index_in(pa.array(keys), pa.array(indexed_keys))
        .fill_null(missing_idx)
        .to_numpy()
    )
    totals = np.bincount(
        key_idx, _decompress_column(asked["counts"], np.uint32), missing_idx + 1
    )
    totals[missing_idx] = 0
    return _build_responses(
        asked, np.minimum(totals, 2**32 - 1).astype(np.uint32)[key_idx], keys.itemsize
    )


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    hashes, inverse = np.unique(_keys(asked, np.uint64), return_inverse=True)
    return _build_responses(asked, decode_totals(answers)[inverse], hashes.itemsize)


def _build_responses(asked: pa.Table, totals: np.ndarray, key_bytes: int) -> pa.Table:
    offsets = lengths_to_offsets(
        pc.binary_length(asked["keys"]).to_numpy() // key_bytes
    )
    return asked.select(["shard", "asker"]).append_column(
        "totals", _compress_slices(totals, offsets)
    )


def _keys(asked: pa.Table, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(to_python_list(asked["keys"])), dtype)


def _compress_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [compress_array(values[start:stop]) for start, stop in pairwise(offsets)],
        pa.binary(),
    )


def _decompress_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0, dtype),
            *(decompress_array(part, dtype) for part in to_python_list(column)),
        ]
    )
