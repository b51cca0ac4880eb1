"""Near-duplicate vector detection using multi-table random-hyperplane LSH.

Identical vectors are deduplicated first. The rest get one signature per hash table, and only those
that share a bucket with another are shuffled in full for verification. Candidates are verified by
exact cosine similarity in tiles of bounded size, and each pair is counted only in the first table
in which it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from clicktide.llm.batches import make_sliced_udf
from clicktide.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    label_components,
    summarize_edges,
    to_summary_batches,
    with_canonical_ids,
)
from clicktide.llm.spread import (
    hash_partition_id,
    store,
    storing_only_its_result,
    with_group_totals,
)
from clicktide.llm.vectors import as_matrix, is_finite

_COMPONENTS_PER_SLICE = 2**17


@storing_only_its_result
def embedding_classes(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-4,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by connecting pairs whose `embedding` cosine similarity is at least `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the connected component) and
    `kept` for each row. Vectors are compared in double precision, and only if they have the same
    dimension and the same value in the optional `within` column. There are no false positives,
    and a pair exactly at the threshold is missed with probability `miss_rate`.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null
    `within` have no edges. Rows with a null id are dropped. If valid rows share an id, the one
    that sorts last is used. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    df = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
        (col(within).cast("string") if within else lit("")).alias("scope"),
    ).filter("id IS NOT NULL")
    is_valid = (
        is_finite("vector") & exists("vector", lambda x: x != 0) & isnotnull("scope")
    )
    scope = concat_ws(" ", size("vector"), "scope").alias("scope")
    deduplicated = df.groupBy("id").agg(
        F.max(when(is_valid, struct(scope, "vector"))).alias("row")
    )
    df = store(deduplicated.select("id", "row.*"))

    digest = unhex(md5(to_json(struct("scope", "vector")))).alias("digest")
    items = store(
        with_canonical_ids(df.filter("scope IS NOT NULL").select("id", digest))
    )
    canonical_items = items.filter("id = original").select("id", "copies")
    num_bits, num_tables = choose_lsh_params(
        canonical_items.count(), threshold, miss_rate
    )
    hashed = df.join(canonical_items, "id").withColumn(
        "signatures", _lsh_signatures(num_bits, num_tables, seed)
    )

    def verify_batches(batches):
        return to_summary_batches(
            s for batch in batches for s in _verify_candidates(batch, threshold)
        )

    summaries = _build_candidate_tiles(store(hashed), block_size).mapInArrow(
        verify_batches, EDGE_SUMMARY_SCHEMA
    )
    component_id = coalesce("component_id", "id")
    return df.join(label_components(items, summaries), "id", "left").select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose enough bits to give most vectors their own bucket, and tables to meet `miss_rate`."""
    num_bits = min(62, num_vectors.bit_length() + 6)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    while collision_prob < 0.02:
        num_bits -= 1
        collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, max(
        2, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def _lsh_signatures(num_bits: int, num_tables: int, seed: int) -> Column:
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        dims = np.diff(vectors.offsets)
        signatures = np.zeros((len(vectors), num_tables), np.int64)
        for dim in np.unique(dims):
            planes = np.random.default_rng([seed, dim]).standard_normal(
                (dim, num_tables * num_bits)
            )
            sign_bits = (
                _normalize_rows(as_matrix(vectors.filter(dims == dim))) @ planes > 0
            )
            signatures[dims == dim] = sign_bits.reshape(-1, num_tables, num_bits) @ (
                1 << np.arange(num_bits)
            )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * num_tables
        return pa.ListArray.from_arrays(offsets, signatures.ravel())

    return make_sliced_udf(
        lambda: compute_signatures, "array<long>", _COMPONENTS_PER_SLICE
    )(col("vector"))


def _build_candidate_tiles(hashed: DataFrame, block_size: int) -> DataFrame:
    """Collect candidates into one tile per shared bucket, or per block pair for large buckets."""
    entries = hashed.select(
        "id", "scope", posexplode("signatures").alias("table", "signature")
    )
    bucket = xxhash64("scope", "table", "signature").alias("bucket")
    entries = entries.select("id", "table", bucket)
    candidates = with_group_totals(
        entries, "bucket", "id", size=(F.sum, lit(1))
    ).filter("size > 1")
    num_blocks = ceil(col("size") / block_size)
    partitioned = candidates.join(hashed, "id").withColumn(
        "block", hash_partition_id(num_blocks, "id")
    )
    tiles = partitioned.withColumn(
        "partner", explode(sequence(lit(0), num_blocks - 1))
    ).select(
        "table",
        "bucket",
        "scope",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        struct("id", "copies", "block", "vector", "signatures").alias("member"),
    )
    keys = tiles.columns[:-1]
    members = (
        tiles.repartition(*keys)
        .groupBy(*keys)
        .agg(collect_list("member").alias("members"))
    )
    return members.select("table", "low", "high", "members")


def _verify_candidates(tiles: pa.RecordBatch, threshold: float) -> Iterator[np.ndarray]:
    tile_keys = zip(*(tiles[name].to_numpy() for name in ("table", "low", "high")))
    for (table, low, high), members in zip(tile_keys, tiles["members"]):
        ids, copies, blocks, vectors, signatures = members.values.flatten()
        unit_vectors = _normalize_rows(as_matrix(vectors))
        signatures = as_matrix(signatures).T
        low_idx, high_idx = (
            np.flatnonzero(blocks.to_numpy() == block) for block in (low, high)
        )
        left, right = np.nonzero(
            unit_vectors[low_idx] @ unit_vectors[high_idx].T >= threshold
        )
        left, right = low_idx[left], high_idx[right]
        is_new = signatures[table, left] == signatures[table, right]
        is_new &= (low < high) | (left < right)
        left, right = left[is_new], right[is_new]
        for prev_signatures in signatures[:table]:
            if not len(left):
                break
            is_new = prev_signatures[left] != prev_signatures[right]
            left, right = left[is_new], right[is_new]
        if len(left):
            yield summarize_edges(ids.to_numpy(), copies.to_numpy(), left, right)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling it first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
