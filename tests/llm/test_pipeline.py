"""Tests that each corpus pipeline stage applies its changes and preserves clean documents."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clicktide.llm import queries
from clicktide.llm.spread import store
from clicktide.llm.tokenizer_files import tokenizer_path
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_jaccard import brute_force_jaccard
from tests.llm.test_substrings import find_duplicate_word_positions


def test_each_stage_transforms_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    docs = docs.selectExpr("*", "'kept' AS n_words", "'kept' AS replaced")
    input_dtypes = docs.dtypes
    snapshots = [dict(collect_tuples(docs.select("doc_id", "text")))]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = store(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        snapshots.append(dict(collect_tuples(docs.select("doc_id", "text"))))
    raw, filtered, doc_deduped, passage_deduped, redacted = snapshots

    labels = collect_tuples(
        queries.read_table(spark, data_dir, "labels").select("doc_id", "quality")
    )
    assert all((doc_id in filtered) == quality for doc_id, quality in labels)
    assert doc_deduped.keys() == {
        root for _, _, root, _ in brute_force_jaccard([*filtered.items()], 5, 80)
    }
    assert doc_deduped.items() < filtered.items() < raw.items()
    for (doc_id, text), duplicate_positions in zip(
        doc_deduped.items(), find_duplicate_word_positions([*doc_deduped.values()], 35)
    ):
        expected_words = [
            word
            for n, word in enumerate(words_of(text))
            if n not in duplicate_positions
        ]
        assert words_of(passage_deduped.get(doc_id)) == expected_words
    assert redacted.keys() == passage_deduped.keys() and redacted != passage_deduped
    assert not any("example.com" in text for text in redacted.values())

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = pack(spark, docs, data_dir).select("doc_id", "piece", "ids")
    ids_by_doc = {doc_id: [] for doc_id in redacted}
    for doc_id, _, ids in sorted(collect_tuples(pieces)):
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == redacted


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_duplicates_and_long_texts(
    side_by_side, data_root, name, stage
):
    def check(spark, name, stage):
        rows = [
            *enumerate([*EDGE_CASE_TEXTS, "long" * 50_000], 1000),
            (1003, "one"),
            (None, "nameless"),
        ]
        docs = with_conflicting_columns(documents(spark, rows))
        docs = docs.selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")
        result = stage(spark, docs, str(data_root / "sf0.001"))
        dropped_ids = {1004, None} if name == "jaccard_join" else set()
        assert {row.doc_id for row in result.collect()} == {
            doc_id for doc_id, _ in rows
        } - dropped_ids

    side_by_side(check)


def test_readme_example_runs(spark):
    readme = (Path(queries.__file__).parent / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    rows = [
        (1, "Free words."),
        (2, "free  words."),
        (3, "Licensed under CC BY-NC 4.0."),
    ]
    namespace = {"docs": documents(spark, rows)}
    exec(example, namespace)
    assert collect_tuples(namespace["sequences"].select("doc_ids")) == [([1],)]
