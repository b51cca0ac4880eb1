"""Exact top-k maximum inner product search using a pivot-distance index.

Indexed vectors are augmented with one extra dimension so they all have the same norm, which reduces
maximum inner product search to nearest-neighbour search. Each vector is keyed by its nearest pivot
and its distance to that pivot. A pivot's vectors are stored in annuli, sorted by that distance.

A query probes annuli in order of their triangle-inequality lower bounds, in rounds of increasing
size. Its current k-th best score defines a search radius, and it stops once no remaining annulus
lies within that radius. Neither side is broadcast: query tiles are joined to the blocks they probe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from clicktide.llm.batches import make_sliced_udf, compress_array, decompress_array
from clicktide.llm.spread import hash_partition_id, choose_num_partitions, store
from clicktide.llm.vectors import as_matrix, is_finite

ANNULI_PER_PIVOT = 4
_SAMPLE_PER_PIVOT = 32
_KMEANS_ITERATIONS = 5
_WAVE_GROWTH = 8
_QUERIES_PER_TILE = 1024
_COMPONENTS_PER_SLICE = 2**17
# Bounds are relaxed by this fraction of the norms involved to absorb floating-point error.
_TOLERANCE = 1e-6
_PROBE_SCHEMA = (
    "annulus long, blocks long, query_ids binary, queries binary, "
    "floors binary, lows binary, highs binary"
)
_SCORE_SCHEMA = "query_id long, vec_id long, score double"


class _Pivots(NamedTuple):
    """Pivots in the augmented vector space and the distance boundaries between their annuli."""

    length: float
    centres: np.ndarray
    cuts: np.ndarray

    @property
    def width(self) -> int:
        return self.centres.shape[1] - 1

    def locate(self, vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            _augment_vectors(as_matrix(vectors, self.width), self.length), self.centres
        )
        pivot = distances.argmin(axis=1)
        distance = distances.min(axis=1)
        annulus = pivot * ANNULI_PER_PIVOT + (distance[:, None] > self.cuts[pivot]).sum(
            axis=1
        )
        return pa.StructArray.from_arrays([annulus, distance], ["annulus", "distance"])


@dataclass(frozen=True)
class PivotIndex:
    """Stored vector blocks and a directory of at most `ANNULI_PER_PIVOT` annuli per pivot."""

    blocks: DataFrame
    pivots: _Pivots
    directory: pa.Table

    @classmethod
    def build(
        cls, vectors: DataFrame, block_rows: int = 2048, max_pivots: int = 1024
    ) -> PivotIndex:
        """Index each `embedding` by its `vec_id`.

        Pivots are fitted on a sample of at most 32 vectors per pivot, which affects only speed.
        An annulus with more than `block_rows` vectors is split into multiple blocks.

        Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter
        vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts last.
        Other columns are ignored.
        """
        rows = store(_clean_vectors(vectors))
        sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        count, width, max_sq_norm = rows.agg(
            F.count("*"), F.max(size("vector")), F.max(sq_norm)
        ).first()
        n_pivots = min(
            max_pivots,
            max(1, math.isqrt(count) // 16, count // (ANNULI_PER_PIVOT * block_rows)),
        )
        sample = (
            rows.orderBy(xxhash64("id")).limit(_SAMPLE_PER_PIVOT * n_pivots).toArrow()
        )
        pivots = _fit_pivots(
            as_matrix(sample["vector"], width or 0),
            math.sqrt(max_sq_norm or 0),
            n_pivots,
        )

        key_type = "struct<annulus:long,distance:double>"
        locate_udf = make_sliced_udf(
            lambda: pivots.locate, key_type, _COMPONENTS_PER_SLICE
        )
        keyed = store(
            rows.withColumn("key", locate_udf("vector")).select("id", "vector", "key.*")
        )
        annuli = keyed.groupBy("annulus").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            ceil(F.count("*") / block_rows).alias("blocks"),
        )
        directory = annuli.toArrow().sort_by("annulus")
        directory_df = broadcast(
            rows.sparkSession.createDataFrame(directory, annuli.schema)
        )
        partitioned = keyed.join(directory_df, "annulus").withColumn(
            "block", hash_partition_id(col("blocks"), "id")
        )
        schema = (
            "annulus long, block long, ids binary, distances binary, vectors binary"
        )
        blocks = partitioned.groupBy("annulus", "block").applyInArrow(
            _build_sorted_block, schema
        )
        return cls(store(blocks), pivots, directory)

    def top_k(self, queries: DataFrame, k: int, exclude_self: bool = True) -> DataFrame:
        """Return the `k` highest inner products for each query, or all of them if there are fewer.

        Queries are cleaned the same way as indexed rows. Returns `query_id`, `rank` (1-based),
        `vec_id` and `score`; ties go to the smaller id. Scores of integer vectors are exact below
        2**53.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = store(_clean_vectors(queries).toDF("query_id", "vector"))
        n_tiles = choose_num_partitions(
            queries.sparkSession, queries.count(), _QUERIES_PER_TILE
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        top_matches = queries.limit(0).selectExpr(
            "query_id", "0L AS vec_id", "0D AS score", "0 AS rank"
        )
        probe_range = range(0, 2)
        while probe_range.start < self.directory.num_rows:
            min_scores = top_matches.filter(col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            tiled_queries = queries.join(min_scores, "query_id", "left")
            tiled_queries = tiled_queries.withColumn(
                "tile", hash_partition_id(n_tiles, "query_id")
            )
            scores = top_matches.drop("rank").union(
                self._scores(tiled_queries, probe_range, k, exclude_self)
            )
            ranked = scores.withColumn("rank", row_number().over(rank_window))
            top_matches = store(ranked.filter(col("rank") <= k))
            probe_range = range(probe_range.stop, probe_range.stop * _WAVE_GROWTH)
        return top_matches.select("query_id", "rank", "vec_id", "score")

    def _scores(
        self, tiled_queries: DataFrame, probe_range: range, k: int, exclude_self: bool
    ) -> DataFrame:
        pivots, directory = self.pivots, self.directory

        def plan_tile_probes(
            tile: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for probe in _plan_probes(
                pa.Table.from_batches(tile), probe_range, pivots, directory
            ):
                yield pa.RecordBatch.from_pylist([probe])

        def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield from _scan_block(
                        batch.slice(row, 1).to_pylist()[0], k, exclude_self
                    )

        probes = tiled_queries.groupBy("tile").applyInArrow(
            plan_tile_probes, _PROBE_SCHEMA
        )
        probes = probes.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        return probes.join(self.blocks, ["annulus", "block"]).mapInArrow(
            scan_blocks, _SCORE_SCHEMA
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    valid_rows = rows.filter(isnotnull("id") & is_finite("vector"))
    return valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    return np.c_[
        vectors, np.sqrt(np.maximum(max_norm**2 - (vectors**2).sum(axis=1), 0))
    ]


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (centres**2).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _fit_pivots(sample: np.ndarray, max_norm: float, n_pivots: int) -> _Pivots:
    """Fit pivots with k-means and set annulus boundaries at evenly spaced distance quantiles."""
    points = _augment_vectors(
        sample if len(sample) else np.zeros((1, sample.shape[1])), max_norm
    )
    centres = points[:n_pivots].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pairwise_distances(points, centres).argmin(axis=1)
        for pivot in np.unique(nearest):
            centres[pivot] = points[nearest == pivot].mean(axis=0)
    distances = _pairwise_distances(points, centres)
    nearest = distances.argmin(axis=1)
    boundaries = np.zeros((len(centres), ANNULI_PER_PIVOT - 1))
    for pivot in np.unique(nearest):
        boundaries[pivot] = np.quantile(
            distances[nearest == pivot, pivot],
            np.arange(1, ANNULI_PER_PIVOT) / ANNULI_PER_PIVOT,
        )
    return _Pivots(max_norm, centres, boundaries)


def _build_sorted_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("distance")
    arrays = {
        "ids": rows["id"].to_numpy(),
        "distances": rows["distance"].to_numpy(),
        "vectors": as_matrix(rows["vector"]),
    }
    block_key = {name: rows[name][:1] for name in ("annulus", "block")}
    return pa.table(
        block_key | {name: [compress_array(values)] for name, values in arrays.items()}
    )


def _plan_probes(
    tile: pa.Table, probe_range: range, pivots: _Pivots, directory: pa.Table
) -> Iterator[dict]:
    """For each annulus, yield the tile's queries scheduled this round whose radius overlaps it."""
    queries = as_matrix(tile["vector"], pivots.width)
    min_scores = tile["floor"].fill_null(-np.inf).to_numpy()
    sq_norm_sums = (queries**2).sum(axis=1) + pivots.length**2
    radius = np.sqrt(
        np.maximum(sq_norm_sums - 2 * min_scores, 0)
    ) + _TOLERANCE * np.sqrt(sq_norm_sums)

    annuli, inner, outer, block_counts = (
        column.to_numpy() for column in directory.columns
    )
    pivot_distances = _pivot_distances(queries, pivots)[:, annuli // ANNULI_PER_PIVOT]
    lower_bounds = np.maximum(pivot_distances - outer, inner - pivot_distances)
    probe_order = np.argsort(lower_bounds, axis=1, kind="stable")
    probe_mask = np.zeros(lower_bounds.shape, bool)
    np.put_along_axis(
        probe_mask, probe_order[:, probe_range.start : probe_range.stop], True, axis=1
    )
    probe_mask &= lower_bounds <= radius[:, None]

    for annulus_index in np.flatnonzero(probe_mask.any(axis=0)):
        query_mask = probe_mask[:, annulus_index]
        arrays = {
            "query_ids": tile["query_id"].to_numpy()[query_mask],
            "queries": queries[query_mask],
            "floors": min_scores[query_mask],
            "lows": pivot_distances[query_mask, annulus_index] - radius[query_mask],
            "highs": pivot_distances[query_mask, annulus_index] + radius[query_mask],
        }
        compressed = {name: compress_array(values) for name, values in arrays.items()}
        yield {
            "annulus": annuli[annulus_index],
            "blocks": block_counts[annulus_index],
        } | compressed


def _pivot_distances(queries: np.ndarray, pivots: _Pivots) -> np.ndarray:
    """Compute the distance from each query to each pivot.

    Sums one dimension at a time because matrix products may round differently between probe rounds.
    """
    sq_distances = np.tile(pivots.centres[:, -1] ** 2, (len(queries), 1))
    for dim in range(pivots.width):
        sq_distances += (queries[:, dim, None] - pivots.centres[:, dim]) ** 2
    return np.sqrt(sq_distances)


def _scan_block(probe: dict, k: int, exclude_self: bool) -> Iterator[pa.RecordBatch]:
    """Score the slice of a block within the search radii and yield each query's top candidates."""
    query_ids, ids = (
        decompress_array(probe[name], np.int64) for name in ("query_ids", "ids")
    )
    min_scores, lows, highs, distances, queries, vectors = (
        decompress_array(probe[name], np.float64)
        for name in ("floors", "lows", "highs", "distances", "queries", "vectors")
    )
    start = distances.searchsorted(lows.min())
    stop = distances.searchsorted(highs.max(), "right")
    if start == stop:
        return
    id_order = start + np.argsort(ids[start:stop])
    vectors = vectors.reshape(len(ids), len(vectors) // len(ids))[id_order]
    queries = queries.reshape(len(query_ids), len(queries) // len(query_ids))
    ids = ids[id_order]
    scores = queries[:, : vectors.shape[1]] @ vectors.T
    if exclude_self:
        scores[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=1)[:, -k])
    is_tied = (scores == min_scores[:, None]) & (scores > -np.inf)
    is_candidate = (scores > min_scores[:, None]) | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
    )
    rows, columns = np.nonzero(is_candidate)
    candidates = [query_ids[rows], ids[columns], scores[rows, columns]]
    yield pa.record_batch(candidates, ["query_id", "vec_id", "score"])
