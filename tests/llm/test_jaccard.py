"""Tests for the Jaccard similarity join and connected components against brute-force results."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from clicktide.llm import jaccard
from clicktide.llm.components import connected_components
from clicktide.llm.jaccard import drop_near_duplicates, jaccard_classes
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)


def brute_force_jaccard(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return [
        (node, len(shingles[node]), *result)
        for node, result in brute_force_components(shingles, edges).items()
    ]


def make_edge_case_corpus() -> list[tuple]:
    """Build exact and near duplicates, a similarity chain, boilerplate and threshold cases."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(0, 40)] * 60]
    for variant in range(120):
        words = generate_text(1, 110).split()
        for _ in range(variant % 3 + 1):
            words[rng.randrange(110)] = f"edit{rng.randrange(2)}"
        texts.append(" ".join(words))
    base_words = generate_text(2, 400).split()
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        " ".join(generate_text(3, 54).split()[:length]).upper()
        for length in (54, 44, 35)
    ]
    texts += [
        f"{generate_text(4, 60)}\n{generate_text(100 + length, length)}"
        for length in range(25)
    ]
    texts += [generate_text(200 + seed, 40, vocabulary=2) for seed in range(30)]
    texts += [generate_text(5, 9000), generate_text(5, 8000)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "group_size"), [(5, 80, 512), (5, 80, 8), (2, 50, 16)]
)
def test_jaccard_classes_match_brute_force(side_by_side, width, percent, group_size):
    def check(spark, width, percent, group_size):
        rows = make_edge_case_corpus()
        docs = with_conflicting_columns(documents(spark, rows))
        actual = jaccard_classes(
            docs, width, percent / 100, group_size, bundle_bytes=20_000
        )
        assert_rows_equal(actual, brute_force_jaccard(rows, width, percent))

    side_by_side(check)


@pytest.mark.parametrize(("width", "percent", "group_size"), [(5, 80, 4), (2, 50, 2)])
def test_jaccard_classes_match_without_link_counts(
    side_by_side, width, percent, group_size
):
    def check(spark, width, percent, group_size):
        rows = make_edge_case_corpus()
        docs = documents(spark, rows)
        actual = jaccard_classes(
            docs, width, percent / 100, group_size, count_links=False
        )
        assert_rows_equal(
            actual, [row[:3] for row in brute_force_jaccard(rows, width, percent)]
        )

    side_by_side(check)


def test_dense_clusters_need_few_comparisons_and_keep_bridge_edge(spark, monkeypatch):
    base_words = generate_text(6, 130).split()
    candidate_counts = []
    original_opened = jaccard._opened
    text_a = " ".join(base_words[:104])
    text_b = " ".join(base_words[11:115])
    # Only the two base texts are similar enough to bridge the clusters; `outlier` matches one text.
    variants = [
        f"{text} own{n} own{n}" for n, text in enumerate([text_a, text_b] * 400)
    ]
    outlier = " ".join(base_words[22:126])
    rows = list(enumerate([*variants, text_a, text_b, outlier]))

    def spy_opened(candidates, join):
        candidate_counts.append(candidates.count())
        return original_opened(candidates, join)

    monkeypatch.setattr(jaccard, "_opened", spy_opened)
    actual = jaccard_classes(documents(spark, rows), group_size=8, count_links=False)
    assert_rows_equal(actual.select("component_id").distinct(), [(0,)])
    candidate_counts.clear()
    actual = jaccard_classes(
        documents(spark, rows[:800:2]), group_size=8, count_links=False
    )
    assert_rows_equal(actual.select("component_id").distinct(), [(0,)])
    assert sum(candidate_counts) <= 2 * 400 / 8


def test_deduplication_keeps_one_row_per_class_and_all_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (None, "c"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    deduped = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert deduped.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        deduped,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(2, "A  B"), (4, None), (5, None), (6, "")]
        ],
    )


def test_connected_components_on_long_path_and_star_with_high_id_hub(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(100, 300)), (7, 7)]
    actual = connected_components(table(spark, edges, id=pa.int64(), peer=pa.int64()))
    star = [(node, 100) for node in (*range(101, 300), 999)]
    assert_rows_equal(actual, [(node, 0) for node in range(1, 60)] + star)
