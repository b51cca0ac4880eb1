"""Tests for repeated passage removal against brute-force n-gram counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clicktide.llm.census import FAN_OUT_CONF_KEY
from clicktide.llm.substrings import remove_repeated_passages
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def find_duplicate_word_positions(
    texts: list[str | None], width: int
) -> list[set[int]]:
    ngrams_by_doc = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(width)
        }
        for ngrams in ngrams_by_doc
    ]


def make_repetitive_texts(width: int) -> list[str | None]:
    """Build near-minimum-length repeats at every offset, plus frequent, periodic and long ones."""
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]

    def make_random_text(num_words: int) -> str:
        return generate_text(rng.random(), num_words)

    for offset in range(width):
        passage = make_random_text(width - 1 + offset % 3)
        texts += [
            f"{make_random_text(offset)} {passage}\n{make_random_text(3)}",
            f"{make_random_text(rng.randrange(40))}\t{passage}",
        ]
    shared_words = make_random_text(3 * width).split()
    for _ in range(60):
        start = rng.randrange(width)
        middle = " ".join(shared_words[start : len(shared_words) - start])
        texts.append(
            f"{make_random_text(rng.randrange(20))} {middle} {make_random_text(5)}"
        )
    texts += [
        "la " * width,
        "li " * (width + 1),
        "do re mi " * width,
        generate_text(1, 900, vocabulary=2),
    ]
    return [
        *texts,
        generate_text(2, 20_000),
        f"{make_random_text(7)} {generate_text(2, 5000)}",
    ]


@pytest.mark.parametrize(
    ("width", "crowd", "fan_out"),
    [(35, 1024, 1000), (35, 3, 6), (12, 20, 3), (1, 2, 1000)],
)
def test_removed_words_match_brute_force(side_by_side, width, crowd, fan_out):
    def check(spark, width, crowd, fan_out):
        spark.conf.set(FAN_OUT_CONF_KEY, fan_out)
        texts = make_repetitive_texts(width)
        cleaned = remove_repeated_passages(
            documents(spark, enumerate(texts)), width, crowd, 20_000
        )
        rows = zip(
            sorted(collect_tuples(cleaned)),
            texts,
            find_duplicate_word_positions(texts, width),
            strict=True,
        )
        for (
            (_, cleaned_text, n_words, n_removed, repeats),
            text,
            duplicate_positions,
        ) in rows:
            words = words_of(text)
            assert (n_words, n_removed) == (len(words), len(duplicate_positions))
            assert words_of(cleaned_text) == [
                word for n, word in enumerate(words) if n not in duplicate_positions
            ]
            assert duplicate_positions or cleaned_text == text
            assert {
                n for r in repeats for n in range(r["start"], r["end"])
            } == duplicate_positions
            assert all(repeat["end"] not in duplicate_positions for repeat in repeats)

    side_by_side(check)


def test_preserves_whitespace_extra_columns_and_null_or_duplicate_ids(spark):
    rows = [
        (1, " a\n\nx y z\nb  c\n"),
        (None, "d\tx  y z\n"),
        *[(2, "p q r")] * 2,
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS n_words"
    )
    cleaned = remove_repeated_passages(docs, min_words=3)
    assert cleaned.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_removed",
        "repeats",
    ]
    expected = [(1, " a\n\nb  c\n"), (None, "d\n"), (2, ""), (2, ""), (3, None)]
    assert_rows_equal(
        cleaned.drop(*cleaned.columns[-3:]),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )
