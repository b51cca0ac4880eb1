"""Pack document pieces into few training sequences using swap-based local search.

Pieces are partitioned into shards with the same length distribution, so packing each shard
independently is nearly as efficient as packing globally. Each shard starts with best-fit
decreasing. Its underfull bins then swap pieces (one for one, two for one or a plain move) whenever
that makes the fuller bin fuller. This increases the sum of squared bin loads and eventually empties
the least-loaded bins.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from clicktide.llm.batches import lengths_to_offsets
from clicktide.llm.spread import hash_partition_id, store, with_salted_row_number

_SHARDS_PER_GROUP = 16
_ADDED_COLUMNS = ("sequence_id", "offset")

Bin = list[int]


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 2**15
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Requires `doc_id`, `piece` and `length` columns. Each task packs about `shard_pieces` pieces.
    Duplicate rows are placed separately. A piece whose length is null or outside 1 to `capacity`
    gets nulls. Other columns are preserved; existing `sequence_id` and `offset` are overwritten.
    """
    rows = store(
        pieces.drop(*_ADDED_COLUMNS).select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_id")
        )
    )
    items = rows.select("row_id", "row.doc_id", "row.piece", "row.length")
    items = items.filter(col("length").between(1, capacity))
    n_shards = max(1, math.ceil(items.count() / shard_pieces))
    n_groups = math.ceil(n_shards / _SHARDS_PER_GROUP)

    # Within each shard group (`district`), assign pieces of the same length to shards round-robin.
    group_size = math.ceil(n_shards / n_groups)
    items = items.withColumn("district", hash_partition_id(n_groups, "doc_id", "piece"))
    local_shard = (
        col("turn") + hash_partition_id(group_size, "district", "length")
    ) % group_size
    sharded = with_salted_row_number(items, ["district", "length"], ["doc_id", "piece"])
    sharded = sharded.withColumn("shard", col("district") * group_size + local_shard)

    def pack_shard(shard):
        return _pack_shard(shard, capacity)

    schema = "row_id long, sequence_id long, offset long"
    assignments = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return rows.join(assignments, "row_id", "left").select("row.*", *_ADDED_COLUMNS)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    part = struct("offset", "doc_id", "length", "ids")
    sequences = packed_pieces.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(sort_array(collect_list(part)).alias("parts")).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack the lengths, then assign the slots of each length to matching pieces in order."""
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "row_id")]
    )
    bins = improve_by_swaps(
        best_fit_decreasing(shard["length"].to_numpy().tolist(), capacity), capacity
    )
    lengths = np.concatenate(bins)
    counts = [len(contents) for contents in bins]
    bin_ids = np.repeat(np.arange(len(bins)), counts)
    shard_offsets = lengths_to_offsets(lengths)
    offsets = shard_offsets[:-1] - shard_offsets[lengths_to_offsets(counts)[bin_ids]]
    order = np.argsort(lengths, kind="stable")
    sequence_ids = (shard["shard"][0].as_py() << 32) + bin_ids[order]
    return pa.table(
        [shard["row_id"], sequence_ids, offsets[order]], ["row_id", *_ADDED_COLUMNS]
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each length, longest first, in the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free space.
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap between underfull bins until no swap helps or the bin count reaches its lower bound."""
    min_bins = math.ceil(sum(map(sum, bins)) / capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [b for b in bins if sum(b) < capacity], capacity
    ):
        bins = [contents for contents in bins if contents]
    return bins


def _run_swap_pass(underfull: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from less-loaded bins. Return whether any swap was made."""
    underfull.sort(key=sum, reverse=True)
    swap_index, swapped = _SwapIndex(underfull), False
    for bin_id, receiver in enumerate(underfull):
        swap_index.withdraw(bin_id)
        while swap := swap_index.best_trade(receiver, capacity):
            outgoing, incoming, donor_id = swap
            for source, target, lengths in (
                (receiver, underfull[donor_id], outgoing),
                (underfull[donor_id], receiver, incoming),
            ):
                for length in lengths:
                    source.remove(length)
                    target.append(length)
            swap_index.renew(donor_id)
            swapped = True
    return swapped


def _swap_candidates(contents: Bin) -> dict[int, tuple[int, ...]]:
    """Map each total length a bin can swap out to one or two piece lengths that sum to it."""
    lengths = sorted(set(contents))
    pairs = (
        (a, b)
        for i, a in enumerate(lengths)
        for b in lengths[i + (contents.count(a) < 2) :]
    )
    return {a + b: (a, b) for a, b in pairs} | {length: (length,) for length in lengths}


class _SwapIndex:
    """Swap candidates indexed by total length, with the least-loaded bin first."""

    def __init__(self, bins: list[Bin]) -> None:
        self._bins = bins
        self._versions = [0] * len(bins)
        self._by_total: dict[int, list[tuple]] = defaultdict(list)
        self._totals = (
            0  # Bit t is set while a candidate of total length t may still be valid.
        )
        for bin_id in range(len(bins)):
            self.renew(bin_id)

    def withdraw(self, bin_id: int) -> None:
        self._versions[bin_id] += 1

    def renew(self, bin_id: int) -> None:
        self.withdraw(bin_id)
        load = sum(self._bins[bin_id])
        for total, lengths in _swap_candidates(self._bins[bin_id]).items():
            heapq.heappush(
                self._by_total[total], (load, bin_id, self._versions[bin_id], lengths)
            )
            self._totals |= 1 << total

    def best_trade(
        self, receiver: Bin, capacity: int
    ) -> tuple[tuple, tuple, int] | None:
        """Find the swap that adds most to `receiver` while increasing the sum of squared loads.

        Returns the outgoing lengths, incoming lengths and donor bin id, or None if none is found.
        """
        load, gain, best_swap = sum(receiver), 0, None
        for total, outgoing in ({0: ()} | _swap_candidates(receiver)).items():
            if candidate := self._largest(total + gain + 1, total + capacity - load):
                donor_load, donor_id, _, incoming = candidate
                if load + sum(incoming) - total > donor_load:
                    gain = sum(incoming) - total
                    best_swap = (outgoing, incoming, donor_id)
        return best_swap

    def _largest(self, min_total: int, max_total: int) -> tuple | None:
        while (
            total := (self._totals & ((2 << max_total) - 1)).bit_length() - 1
        ) >= min_total:
            candidates = self._by_total[total]
            while candidates and candidates[0][2] != self._versions[candidates[0][1]]:
                heapq.heappop(candidates)
            if candidates:
                return candidates[0]
            self._totals ^= 1 << total
        return None
