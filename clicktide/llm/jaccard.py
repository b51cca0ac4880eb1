"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Global document frequencies identify the shingles each document shares with others. Documents
   with too few shared shingles cannot match and are pruned; the rest keep only the shared tokens.
2. Identical sets are deduplicated, and similar ones are partitioned into groups of bounded size.
3. Each group stores the union of its members' tokens: its row of the token-group matrix. The matrix
   is sparse, so candidates come from prefix filtering on the rarest tokens, never a cross join.
4. A document's overlap with a group's union is an upper bound on its overlap with every member.
   The document is compared with the individual members only if that bound reaches the threshold.

Counting the edges in a large cluster of near duplicates requires comparing all its groups pairwise.
When only the connected components are needed, the groups are first compared along a tree. The sets
this connects form a precluster (the `knot` column), whose members need no further comparison with
each other, only with documents outside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from clicktide.llm.batches import compress_array, run_offsets, decompress_array
from clicktide.llm.census import (
    BUNDLE_BYTES,
    REQUEST_SCHEMA,
    CountRouter,
    partition_into_bundles,
    decode_totals,
)
from clicktide.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    connected_components,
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
from clicktide.llm.words import rolling_hashes, split_words, sanitize_text

_PROFILE_SCHEMA = (
    "id long, size long, tokens binary, n_rare long, family long, digest binary"
)
_GROUP_SCHEMA = (
    "group long, ids array<long>, copies array<long>, sizes array<long>, "
    "tokens binary, cells binary, rare array<long>, knot long"
)
# Minimum load per document, in tokens. Longer documents weigh more and so form smaller groups.
_TOKENS_PER_SLOT = 1024
_COLUMNS_PER_CHUNK = 4096
# Up to this many groups per MinHash bucket, pairwise comparison is cheaper than preclustering.
_SMALL_FAMILY_PARTS = 16


@storing_only_its_result
def jaccard_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_size: int = 512,
    bundle_bytes: int = BUNDLE_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking shingle sets with a Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    connected component) and `n_links`. Text is split on ASCII whitespace, with A-Z lowercased. A
    text of fewer than `width` words is a single shingle. Shingles are compared by 64-bit hashes.

    If `count_links` is false, `n_links` is omitted. The components are the same, but the cost of a
    cluster of near duplicates is linear rather than quadratic in its size.

    Null and blank texts have an empty set and no links. Rows with a null id are dropped. Rows are
    deduplicated by id, keeping the text that sorts last. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text("text").alias("text")
    )
    bundles, router = partition_into_bundles(
        texts.filter("id IS NOT NULL"), bundle_bytes, "id"
    )
    join = _JaccardJoin(width, Fraction(threshold).limit_denominator(10**6), router)

    requests = bundles.applyInArrow(
        lambda bundle: join.count_shingles(bundle), REQUEST_SCHEMA
    )
    cogrouped = bundles.cogroup(router.answer(requests))
    profiles = store(
        cogrouped.applyInArrow(
            lambda bundle, responses: join.profile(bundle, responses), _PROFILE_SCHEMA
        )
    )
    candidates = profiles.filter("digest IS NOT NULL")
    items = store(with_canonical_ids(candidates.drop("tokens")))
    sets = items.filter("id = original").withColumn("knot", lit(None).cast("long"))
    find_edges = _find_all_edges if count_links else _find_spanning_edges
    summaries = find_edges(sets, candidates.select("id", "tokens"), join, group_size)
    components = label_components(items.select("id", "original", "copies"), summaries)
    labelled = profiles.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return labelled if count_links else labelled.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the minimum id per `jaccard_classes` component, preserving all columns."""
    components = jaccard_classes(docs, width, threshold, count_links=False)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    ranked = rows.join(canonical_ids, "doc_id", "left_semi").withColumn(
        "place", row_number
    )
    return ranked.filter("place = 1").select("row.*")


def _find_all_edges(
    sets: DataFrame, tokens: DataFrame, join: _JaccardJoin, group_size: int
) -> DataFrame:
    """Return summaries of all edges between sets, except those within a precluster."""
    matrix = store(_token_group_matrix(_assign_groups(sets, group_size), tokens))
    return _opened(
        _join_group_pairs(matrix, _find_candidate_group_pairs(matrix, join.threshold)),
        join,
    )


def _find_spanning_edges(
    sets: DataFrame, tokens: DataFrame, join: _JaccardJoin, group_size: int
) -> DataFrame:
    """Return edge summaries that preserve the connected components but not the edge counts."""
    bucket_loads = sets.groupBy("family").agg(F.sum(_set_load()).alias("load"))
    if (
        bucket_loads.filter(_num_partitions(group_size) > _SMALL_FAMILY_PARTS).count()
        == 0
    ):
        return _find_all_edges(sets, tokens, join, group_size)
    salted_sets = store(_assign_groups(sets, group_size).filter("parts > 1"))
    preclusters = store(_find_preclusters(salted_sets, tokens, join, group_size))
    bucket = when(isnotnull("knot"), xxhash64("knot")).otherwise(col("family"))
    regrouped = (
        sets.drop("knot").join(preclusters, "id", "left").withColumn("family", bucket)
    )
    precluster_edges = preclusters.selectExpr("id", "1L AS links", "knot AS peer")
    return _find_all_edges(regrouped, tokens, join, group_size).union(precluster_edges)


def _find_preclusters(
    salted_sets: DataFrame, tokens: DataFrame, join: _JaccardJoin, group_size: int
) -> DataFrame:
    """Return the `id` and precluster id (`knot`) of each set in a precluster larger than one group.

    Only a few groups are compared: each group in a MinHash bucket with its parent in a binary tree,
    and the roots of those trees with each other.
    """
    matrix = store(_token_group_matrix(salted_sets, tokens))
    groups = salted_sets.select("group", "family", "part").distinct()
    parent_pairs = groups.filter("part > 0").selectExpr(
        "group", "xxhash64(family, (part - 1) div 2)"
    )
    root_groups = matrix.join(groups.filter("part = 0"), "group", "left_semi")
    pairs = _find_candidate_group_pairs(root_groups, join.threshold).union(parent_pairs)
    components = connected_components(
        store(_opened(_join_group_pairs(matrix, pairs), join).drop("links"))
    )
    clustered = salted_sets.join(components, "id", "left").selectExpr(
        "id", "size", "nvl(root, id) AS knot"
    )
    with_load = with_group_totals(clustered, "knot", "id", load=(F.sum, _set_load()))
    return with_load.filter(_num_partitions(group_size) > 1).select("id", "knot")


def _assign_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Assign each set a `group`, salting oversized MinHash buckets (`family`) into `parts` groups."""
    with_load = with_group_totals(sets, "family", "id", load=(F.sum, _set_load()))
    salted = with_load.withColumn("parts", _num_partitions(group_size))
    salted = salted.withColumn("part", hash_partition_id(col("parts"), "id"))
    return salted.withColumn("group", xxhash64("family", "part"))


def _set_load() -> Column:
    return greatest("size", lit(_TOKENS_PER_SLOT))


def _num_partitions(group_size: int) -> Column:
    return ceil(col("load") / (group_size * _TOKENS_PER_SLOT))


def _token_group_matrix(assignments: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build the token-group matrix, with one row per group."""
    member = struct("id", "copies", "size", "n_rare", "tokens")
    groups = (
        assignments.join(tokens, "id").repartition("group").groupBy("group", "knot")
    )
    return groups.agg(collect_list(member).alias("members")).mapInArrow(
        _merge_group_members, _GROUP_SCHEMA
    )


def _merge_group_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = zip(batch["group"], batch["members"])
        rows = [
            _build_matrix_row(group.as_py(), members.as_py())
            for group, members in groups
        ]
        yield pa.RecordBatch.from_pylist(rows).append_column("knot", batch["knot"])


def _build_matrix_row(group: int, members: list[dict]) -> dict:
    sets = [np.frombuffer(member["tokens"], np.int64) for member in members]
    union, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    prefixes = [tokens[: member["n_rare"]] for tokens, member in zip(sets, members)]
    return {
        "group": group,
        "ids": [member["id"] for member in members],
        "copies": [member["copies"] for member in members],
        "sizes": [member["size"] for member in members],
        "tokens": union.tobytes(),
        "cells": compress_array(
            np.diff(np.sort(rows * len(union) + columns), prepend=0)
        ),
        "rare": np.unique(np.concatenate(prefixes)),
    }


def _find_candidate_group_pairs(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return group pairs that pass the size and prefix filters and are not in the same precluster.

    If two sets reach the threshold, their rarest common token is in both prefixes. The target
    precluster is part of the join key, so pairs within a precluster are never generated.
    """
    postings = matrix.select(
        "group",
        "knot",
        array_min("sizes").alias("least"),
        array_max("sizes").alias("most"),
        explode("rare").alias("token"),
    )
    preclusters = (
        postings.filter("knot IS NOT NULL")
        .selectExpr("token", "knot AS wanted")
        .distinct()
    )
    probes = postings.join(preclusters, "token").filter("knot IS NULL OR knot < wanted")
    probes = probes.unionByName(
        postings.filter("knot IS NULL"), allowMissingColumns=True
    )
    numerator, denominator = threshold.as_integer_ratio()
    join_condition = expr(
        "a.token = b.token AND a.wanted <=> b.knot AND (b.knot IS NOT NULL OR a.group < b.group)"
        f" AND {denominator} * a.most >= {numerator} * b.least AND {denominator} * b.most >= {numerator} * a.least"
    )
    pairs = probes.alias("a").join(postings.alias("b"), join_condition)
    return pairs.selectExpr(
        "a.group AS query_group", "b.group AS target_group"
    ).distinct()


def _join_group_pairs(matrix: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join group pairs to their matrix rows, adding self-pairs for groups outside any precluster."""
    row = struct(*_TokenGroup._fields)
    rows = matrix.select("group", row)
    cross_pairs = pairs.join(rows.toDF("query_group", "queries"), "query_group")
    cross_pairs = cross_pairs.join(rows.toDF("target_group", "target"), "target_group")
    self_pairs = matrix.filter("knot IS NULL AND size(ids) > 1").select(row, row)
    return cross_pairs.select("queries", "target").union(self_pairs)


def _opened(meetings: DataFrame, join: _JaccardJoin) -> DataFrame:
    def compare_groups(batches):
        rows = (row for batch in batches for row in zip(*batch.columns))
        return to_summary_batches(
            join.links(*map(_TokenGroup.read, pair)) for pair in rows
        )

    return meetings.mapInArrow(compare_groups, EDGE_SUMMARY_SCHEMA)


class _TokenGroup(NamedTuple):
    """A matrix row: the members, their sorted token union and the member-token incidence matrix."""

    group: int
    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: bytes

    @classmethod
    def read(cls, row: pa.StructScalar) -> _TokenGroup:
        arrays = (row[name].values.to_numpy() for name in ("ids", "copies", "sizes"))
        tokens = np.frombuffer(row["tokens"].as_py(), np.int64)
        return cls(row["group"].as_py(), *arrays, tokens, row["cells"].as_py())

    def holdings(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero cells in `columns`, as member indices and indices into `columns`."""
        members, token_indices = np.divmod(
            np.cumsum(decompress_array(self.cells, np.int64)), len(self.tokens)
        )
        position = np.full(len(self.tokens), -1)
        position[columns] = np.arange(len(columns))
        is_selected = position[token_indices] >= 0
        return members[is_selected], position[token_indices[is_selected]]


@dataclass(frozen=True)
class _JaccardJoin:
    """Executor-side steps of the similarity join."""

    width: int
    threshold: Fraction
    census: CountRouter

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def shingle_sets(self, bundle: pa.Table) -> tuple[np.ndarray, ...]:
        """Return a bundle's ids, distinct shingles and (doc, shingle) index pairs, sorted by id."""
        bundle = bundle.sort_by([("id", "ascending"), ("text", "descending")])
        bundle = bundle.take(run_offsets(bundle["id"].to_numpy())[:-1])
        words = split_words(pc.ascii_lower(bundle["text"]))
        starts, docs = words.windows(self.width)
        short_docs = np.flatnonzero(
            (words.counts() > 0) & (words.counts() < self.width)
        )
        starts = np.r_[starts, words.bounds[short_docs]]
        docs = np.r_[docs, short_docs]
        hashes = rolling_hashes(
            words.hashes(), starts, np.minimum(words.counts(), self.width)[docs]
        )
        distinct, shingles = np.unique(hashes, return_inverse=True)
        pairs = np.sort((docs << 32) | shingles)
        pairs = pairs[run_offsets(pairs)[:-1]]
        return bundle["id"].to_numpy(), distinct, pairs >> 32, pairs & 0xFFFFFFFF

    def count_shingles(self, bundle: pa.Table) -> pa.Table:
        _, distinct, _, shingles = self.shingle_sets(bundle)
        counts = np.bincount(shingles)
        return self.census.ask(
            bundle["bundle"][0].as_py(), distinct, counts, counts > 0
        )

    def profile(self, bundle: pa.Table, responses: pa.Table) -> pa.Table:
        """Return each document's set size and, if it could match, its shared tokens, rarest first."""
        ids, distinct, docs, shingles = self.shingle_sets(bundle)
        sizes = np.bincount(docs, minlength=len(ids))
        frequencies = decode_totals(responses)[shingles]
        is_shared = frequencies > 1
        tokens = distinct.view(np.int64)[shingles[is_shared]]
        frequencies = frequencies[is_shared]
        offsets = np.searchsorted(docs[is_shared], np.arange(len(ids) + 1))
        prefix_lengths = np.diff(offsets) - self.least_overlap(sizes) + 1
        sorted_tokens, buckets, digests = ([None] * len(ids) for _ in range(3))
        for doc in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
            doc_slice = slice(offsets[doc], offsets[doc + 1])
            sorted_tokens[doc] = tokens[doc_slice][
                np.argsort(frequencies[doc_slice], kind="stable")
            ].tobytes()
            buckets[doc] = _family_minhash(tokens[doc_slice], frequencies[doc_slice])
            has_unshared_tokens = doc_slice.stop - doc_slice.start < sizes[doc]
            digests[doc] = (
                ids[doc].tobytes()
                if has_unshared_tokens
                else xxhash.xxh3_128_digest(sorted_tokens[doc])
            )
        return pa.table(
            {
                "id": ids,
                "size": sizes,
                "tokens": pa.array(sorted_tokens, pa.binary()),
                "n_rare": prefix_lengths,
                "family": pa.array(buckets, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    def links(self, queries: _TokenGroup, target: _TokenGroup) -> np.ndarray:
        """Prune queries by an upper bound on overlap, then verify the rest against `target` members."""
        _, query_columns, target_columns = np.intersect1d(
            queries.tokens, target.tokens, True, True
        )
        members, columns = queries.holdings(query_columns)
        upper_bound = np.bincount(members, minlength=len(queries.ids))
        is_candidate = upper_bound >= self.least_overlap(queries.sizes)
        left = right = np.flatnonzero(is_candidate)
        if len(left):
            cell_mask = is_candidate[members]
            overlap = _intersection_sizes(
                (np.searchsorted(left, members[cell_mask]), columns[cell_mask]),
                target.holdings(target_columns),
                (len(left), len(target.ids), len(target_columns)),
            )
            union = queries.sizes[left, None] + target.sizes - overlap
            rows, right = np.nonzero(overlap >= self.least_overlap(union))
            left = left[rows]
        if queries.group == target.group:
            upper_triangle = left < right
            return summarize_edges(
                target.ids, target.copies, left[upper_triangle], right[upper_triangle]
            )
        ids = np.r_[queries.ids, target.ids]
        copies = np.r_[queries.copies, target.copies]
        return summarize_edges(ids, copies, left, len(queries.ids) + right)


def _family_minhash(tokens: np.ndarray, frequencies: np.ndarray) -> int:
    """Return the MinHash of tokens near the median frequency, to exclude edits and boilerplate."""
    median = float(np.sort(frequencies)[len(frequencies) // 2])
    return int(tokens[(frequencies >= median / 2) & (frequencies <= median * 2)].min())


def _intersection_sizes(
    left: tuple, right: tuple, shape: tuple[int, int, int]
) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse binary matrices given as (row, column) index arrays."""
    left_rows, right_rows, n_columns = shape
    overlap = np.zeros((left_rows, right_rows), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
        width = min(_COLUMNS_PER_CHUNK, n_columns - start)
        chunks = []
        for (row, column), height in ((left, left_rows), (right, right_rows)):
            in_chunk = (column >= start) & (column < start + width)
            chunks.append(np.zeros((height, width), np.float32))
            chunks[-1][row[in_chunk], column[in_chunk] - start] = 1
        overlap += (chunks[0] @ chunks[1].T).astype(np.int64)
    return overlap
