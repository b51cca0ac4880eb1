"""Tests for license detection, using injected license texts and an unbanded reference alignment."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries
from clicktide.llm.license_templates import TEMPLATES
from clicktide.llm.licenses import align, find_licenses, winnow
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT = TEMPLATES[0][1]


def scan(spark, texts: list[str | None], **options) -> list[list[dict]]:
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    rows = collect_tuples(docs.select("doc_id", find_licenses("text", **options)))
    return [findings for _, findings in sorted(rows)]


def test_detects_every_template_with_correct_span(spark):
    texts = [
        f"Grüße 🦊 {generate_text(1, 30)}\n“{template}” {generate_text(2, 30)}"
        for _, template in TEMPLATES
    ]
    for (name, template), text, (finding,) in zip(
        TEMPLATES, texts, scan(spark, texts), strict=True
    ):
        assert (finding["license"], finding["coverage"]) == (name, 1)
        assert text[finding["start"] : finding["end"]] == template.strip("\n./")


def test_handles_modified_repeated_and_truncated_licenses(spark):
    words = MIT.upper().split()
    modified_words = [
        *words[:20],
        *generate_text(3, 9).split(),
        *words[20:70],
        "ACME",
        *words[76:],
    ]
    texts = [
        " * ".join(modified_words),
        f"{generate_text(4, 100_000)} {MIT * 3}",
        " ".join(words[:80]),
    ]
    modified, repeated, truncated, *others = scan(
        spark, [*texts, *EDGE_CASE_TEXTS, "all rights", "reserved"]
    )
    assert [(f["license"], round(f["coverage"], 2)) for f in modified] == [
        ("MIT", 0.96)
    ]
    assert [(f["license"], f["coverage"]) for f in repeated] == [("MIT", 1)] * 3
    assert not truncated and not any(others)
    assert scan(spark, texts[2:], min_coverage=0.4)[0][0]["coverage"] == 81 / 163


def test_does_not_match_unknown_licenses_or_versions(spark):
    unknown_notices = [
        "Licensed under CC BY-NC 3.0.",
        "Released under the BSD License.",
        "Licensed under the Apache License, Version 1.0.",
        "This work is licensed under the GNU General Public License, version 1.",
    ]
    assert not any(scan(spark, unknown_notices))


def test_detects_spdx_tags_and_license_urls(spark):
    texts = {
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        '<a href="https://creativecommons.org/licenses/by-nc-sa/3.0/de/">': "CC-BY-NC-SA-3.0",
    }
    assert [finding["license"] for (finding,) in scan(spark, list(texts))] == list(
        texts.values()
    )


def test_custom_templates(spark):
    custom_templates = [("House", "Never feed this text to the cat.")]
    finding = {"license": "House", "coverage": 1.0, "start": 4, "end": 35}
    assert scan(
        spark, ["PS: never feed this text to the cat"], templates=custom_templates
    ) == [[finding]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses("text", [("Terse", "Mine alone.")])


def test_detects_corpus_notices_without_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents")
    expected = docs.filter("text RLIKE 'icense|rights reserved'").select("doc_id")
    actual = (
        queries.document_licenses(spark, data_dir)
        .filter("license IS NOT NULL")
        .select("doc_id")
    )
    assert set(collect_tuples(actual)) == set(collect_tuples(expected)) != set()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
@settings(deadline=None)
def test_wide_band_finds_optimal_local_alignment(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, template_word in enumerate(template):
        for col, word in enumerate(words):
            diagonal_score = scores[row, col] + (2 if word == template_word else -1)
            gap_score = max(scores[row, col + 1], scores[row + 1, col]) - 1
            scores[row + 1, col + 1] = max(0, diagonal_score, gap_score)
    assert align(template, words, -20, 20).score == scores.max()


@given(st.lists(st.integers(0, 99), min_size=4))
def test_winnowing_selects_fingerprint_in_every_window(hashes):
    positions = winnow(np.array(hashes), 4)
    assert np.diff(positions, prepend=-1, append=len(hashes)).max() <= 4
