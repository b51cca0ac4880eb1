"""Exact substring deduplication using fixed-size blocks as anchors.

1. Split each document into blocks of half the minimum repeat length, so every repeat contains a
   full block. Index these anchors and probe the index with every sliding window of that width.
2. Shuffle each hit to its anchor along with the surrounding words. If a window contains several
   hits, select one by content, so a passage is shuffled a few times rather than once per word.
3. Extend all hits of an anchor together, word by word, to the left and right. Hits are refined
   into smaller equivalence classes as they diverge, which avoids pairwise comparisons.
4. Merge the overlapping extensions of adjacent anchors into maximal repeats.

Hashes are only used to route hits. Removal is based on an exact comparison of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, when

from clicktide.llm.batches import run_offsets
from clicktide.llm.census import (
    BUNDLE_BYTES,
    REQUEST_SCHEMA,
    CountRouter,
    partition_into_bundles,
    decode_totals,
)
from clicktide.llm.words import WordBatch, rolling_hashes, split_words, sanitize_text

_HIT_SCHEMA = (
    "shard long, bundle long, start long, end long, anchor long, context binary"
)
_SPAN_SCHEMA = "bundle long, start long, end long"
_RESULT_SCHEMA = "rest string, n_words long, n_removed long, repeats array<struct<start:long,end:long>>"
_ADDED_COLUMNS = ("n_words", "n_removed", "repeats")
_HITS_PER_BATCH = 2**15


def remove_repeated_passages(
    docs_df: DataFrame,
    min_words: int = 35,
    skew_threshold: int = 1024,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    those within a single document, and the remaining text keeps its formatting. Adds `n_words`,
    `n_removed` and `repeats`, the maximal removed spans as half-open word index ranges. Anchors
    with more than `skew_threshold` hits are distributed across tasks without affecting the result.

    Every row is returned regardless of `doc_id`, so duplicate rows count as repeats of each other.
    Null text stays null and has no words. Other columns are preserved unless their name collides
    with an added column.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    row = struct(*map(_passthrough_column, docs_df.drop(*_ADDED_COLUMNS).columns))
    packed_df = docs_df.select(
        "doc_id", sanitize_text("text").alias("text"), row.alias("row")
    )
    bundles, router = partition_into_bundles(packed_df, bundle_bytes, "doc_id", "text")
    finder = _RepeatFinder(min_words, skew_threshold, router)
    responses = router.answer(
        bundles.applyInArrow(lambda bundle: finder.probe(bundle), REQUEST_SCHEMA)
    )
    hits_df = bundles.cogroup(responses).applyInArrow(
        lambda bundle, responses: finder.cut_out_hits(bundle, responses), _HIT_SCHEMA
    )
    spans_df = hits_df.groupBy("shard").applyInArrow(
        lambda hits: finder.extend(hits), _SPAN_SCHEMA
    )

    schema = packed_df.select(
        "row", lit(None).cast(f"struct<{_RESULT_SCHEMA}>").alias("found")
    ).schema
    cleaned_df = bundles.cogroup(spans_df.groupBy("bundle")).applyInArrow(
        _remove_spans, schema
    )
    updated_row = col("row").withField("text", concat("row.text", "found.rest"))
    result_columns = [f"found.{name}" for name in _ADDED_COLUMNS]
    return cleaned_df.withColumn("row", updated_row).select("row.*", *result_columns)


def _passthrough_column(name: str) -> Column:
    """Select a column to pass through. For `text`, retain only whether it is null."""
    column = col("`" + name.replace("`", "``") + "`")
    return when(column.isNotNull(), lit("")).alias(name) if name == "text" else column


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps of the repeat search. Positions are word indices within a bundle."""

    min_words: int
    crowd: int
    census: CountRouter

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """Number of words a block must be extended by to reach the minimum repeat length."""
        return self.min_words - self.block

    def probe(self, bundle: pa.Table) -> pa.Table:
        """Index a bundle's blocks and request counts for all of its windows."""
        words = split_words(_sort_bundle(bundle)["text"])
        starts, text_indices = words.windows(self.block)
        hashes = rolling_hashes(words.hashes(), starts, self.block)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        anchor_hashes = np.sort(
            hashes[(starts - words.bounds[text_indices]) % self.block == 0]
        )
        is_indexed = np.zeros(len(unique_hashes), bool)
        is_indexed[np.searchsorted(unique_hashes, anchor_hashes)] = True
        return self.census.ask(
            bundle["bundle"][0].as_py(), unique_hashes, counts, is_indexed
        )

    def cut_out_hits(self, bundle: pa.Table, responses: pa.Table) -> pa.Table:
        """Extract representative hits for a bundle's candidate repeats, each with its context."""
        words = split_words(_sort_bundle(bundle)["text"])
        word_hashes = words.hashes()
        starts, _ = words.windows(self.block)
        hashes, totals = np.zeros((2, len(word_hashes)), np.uint64)
        hashes[starts] = rolling_hashes(word_hashes, starts, self.block)
        _, request_indices = np.unique(hashes[starts], return_inverse=True)
        totals[starts] = decode_totals(responses)[request_indices]

        # A window can only be a repeat if the aligned block it contains has a match elsewhere.
        windows, text_indices = words.windows(self.min_words)
        windows = windows[
            totals[windows + (words.bounds[text_indices] - windows) % self.block] > 1
        ]
        anchors = self._chosen_hits(windows, hashes, totals)

        # To avoid skew, route each window of a hot anchor separately by its own content hash.
        is_hot = totals[anchors] > self.crowd
        shard_keys = np.where(
            is_hot,
            rolling_hashes(word_hashes, windows, self.min_words),
            hashes[anchors],
        )
        offsets = run_offsets(np.where(is_hot, -1 - windows, anchors))
        first, last = offsets[:-1], offsets[1:] - 1
        hits = pd.DataFrame(
            {
                "shard": (shard_keys[first] >> np.uint64(32)).astype(np.int64)
                % self.census.shards,
                "bundle": bundle["bundle"][0].as_py(),
                "start": windows[first],
                "end": windows[last] + self.min_words,
                "anchor": anchors[first],
            }
        )
        return pa.concat_tables(_attach_contexts(hits, words))

    def _chosen_hits(self, windows: np.ndarray, hashes: np.ndarray, totals: np.ndarray):
        """Select the leftmost minimum-hash hit in each window, ranking hot anchors last."""
        rank = (hashes >> np.uint64(34)).astype(np.uint32)
        rank[totals > self.crowd] += 2**30
        rank[totals < 2] = 2**31
        selected = windows.copy()
        best_rank = rank[windows]
        for offset in range(1, self.reach + 1):
            candidate_rank = rank[windows + offset]
            selected = np.where(candidate_rank < best_rank, windows + offset, selected)
            best_rank = np.minimum(best_rank, candidate_rank)
        return selected

    def extend(self, hits: pa.Table) -> pa.Table:
        """Extend each hit while it matches another, and return spans of at least `min_words`."""
        confirmed_spans = hits.filter(hits["context"].is_null()).select(
            ["bundle", "start", "end"]
        )
        hits = hits.drop_null()
        words = split_words(hits["context"])
        num_hits = hits.num_rows
        anchors = hits["anchor"].to_numpy()
        positions = words.bounds[:-1] + anchors - hits["start"].to_numpy()
        unique_sentinels = len(words.vocabulary) + np.arange(num_hits)

        def refine_classes(class_ids: np.ndarray, offsets: range) -> list[np.ndarray]:
            refinements = [class_ids]
            for offset in offsets:
                in_bounds = (positions + offset >= words.bounds[:-1]) & (
                    positions + offset < words.bounds[1:]
                )
                codes = np.where(
                    in_bounds,
                    words.codes.take(positions + offset, mode="clip"),
                    unique_sentinels,
                )
                refinements.append(_combine_class_ids(refinements[-1], codes))
            return refinements

        block_classes = refine_classes(np.zeros(num_hits, np.int64), range(self.block))[
            -1
        ]
        left_classes = refine_classes(block_classes, range(-1, -self.reach - 1, -1))
        right_classes = refine_classes(block_classes, range(self.block, self.min_words))
        left, right = np.full((2, num_hits), -1)
        for left_words in range(self.reach + 1):
            class_ids = _combine_class_ids(
                left_classes[left_words], right_classes[self.reach - left_words]
            )
            has_match = np.bincount(class_ids)[class_ids] > 1
            left[has_match] = left_words
            right[has_match & (right < 0)] = self.reach - left_words
        spans = {"start": anchors - left, "end": anchors + self.block + right}
        extended_spans = pa.table({"bundle": hits["bundle"], **spans}).filter(left >= 0)
        return pa.concat_tables([confirmed_spans, extended_spans])


def _sort_bundle(bundle: pa.Table) -> pa.Table:
    """Sort a bundle so positions are consistent across steps, regardless of shuffle fetch order."""
    return bundle.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _combine_class_ids(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return pd.factorize((left_ids << 32) | right_ids)[0]


def _attach_contexts(hits: pd.DataFrame, words: WordBatch) -> Iterator[pa.Table]:
    """Yield hits with their context text, deduplicating contexts within each batch.

    Identical contexts are confirmed repeats, so one copy is emitted, followed by their spans
    without text.
    """
    text = words.data.tobytes()
    for batch_start in range(0, max(len(hits), 1), _HITS_PER_BATCH):
        batch = hits[batch_start : batch_start + _HITS_PER_BATCH]
        byte_ranges = zip(
            words.starts[batch["start"]].tolist(), words.ends[batch["end"] - 1].tolist()
        )
        contexts = pd.Series(
            [text[start:end] for start, end in byte_ranges], batch.index, object
        )
        is_first = ~contexts.duplicated()
        yield _build_hit_table(
            batch[is_first], pa.array(contexts[is_first], pa.binary())
        )

        duplicates = batch[contexts.duplicated(keep=False)]
        span_ids = (
            duplicates["start"] > duplicates["end"].shift(fill_value=-1)
        ).cumsum()
        spans = (
            duplicates.groupby(span_ids)
            .first()
            .assign(end=duplicates.groupby(span_ids)["end"].max())
        )
        yield _build_hit_table(
            spans.assign(shard=spans["bundle"]), pa.nulls(len(spans), pa.binary())
        )


def _build_hit_table(hits: pd.DataFrame, contexts: pa.Array) -> pa.Table:
    return pa.table(
        {name: hits[name].to_numpy(np.int64) for name in hits} | {"context": contexts}
    )


def _remove_spans(bundle: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge a bundle's extended hits into maximal repeats and remove them from its texts."""
    bundle = _sort_bundle(bundle)
    words = split_words(bundle["text"])
    size = len(words.codes) + 1
    start_counts, end_counts = (
        np.bincount(spans[column].to_numpy(), None, size) for column in ("start", "end")
    )
    is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    word_to_text = np.repeat(np.arange(bundle.num_rows), words.counts())
    runs = run_offsets(np.where(is_covered, word_to_text, -1))
    is_repeat = is_covered[runs[:-1]]
    starts = runs[:-1][is_repeat]
    ends = runs[1:][is_repeat]
    text_indices = word_to_text[starts]

    # Also remove a repeat's trailing whitespace, or its leading whitespace if it ends the text.
    keep_mask = np.ones(len(words.data), bool)
    lengths = np.diff(words.byte_bounds)
    for text_index, start, end in zip(
        text_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        if end < words.bounds[text_index + 1]:
            byte_start = words.starts[start]
            byte_end = words.starts[end]
        else:
            byte_start = (
                words.ends[start - 1]
                if start > words.bounds[text_index]
                else words.starts[start]
            )
            byte_end = words.ends[end - 1]
        keep_mask[byte_start:byte_end] = False
        lengths[text_index] -= byte_end - byte_start

    offsets = pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int32))
    text_starts = words.bounds[text_indices]
    repeats = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    repeat_offsets = np.searchsorted(text_indices, np.arange(bundle.num_rows + 1))
    result_arrays = [
        pa.StringArray.from_buffers(
            bundle.num_rows, offsets, pa.py_buffer(words.data[keep_mask])
        ),
        words.counts(),
        np.bincount(text_indices, ends - starts, bundle.num_rows).astype(np.int64),
        pa.ListArray.from_arrays(repeat_offsets.astype(np.int32), repeats),
    ]
    result = pa.StructArray.from_arrays(result_arrays, ["rest", *_ADDED_COLUMNS])
    return pa.table({"row": bundle["row"], "found": result})
