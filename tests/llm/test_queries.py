"""Tests for the named corpus queries against their reference SQL and on empty tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clicktide.llm import queries
from clicktide.llm.__main__ import COMMANDS, main
from tests.compare import assert_tables_equal
from tests.llm.corpus import run_sql

QUERY_SQL_PAIRS = [
    (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
    (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    (queries.near_duplicate_vectors, queries.NEAR_DUPLICATE_VECTORS_SQL),
]


@pytest.fixture(scope="module")
def empty_corpus(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "embeddings.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / name).empty_table(), data_dir / name
        )
    return data_dir


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(side_by_side, data_root, query, sql):
    def check(spark, query, sql):
        data_dir = data_root / "sf0.01"
        assert_tables_equal(query(spark, str(data_dir)), run_sql(data_dir, sql))

    side_by_side(check)


@pytest.mark.parametrize(
    "query", [*COMMANDS, corpus_pipeline.run], ids=lambda func: func.__name__
)
def test_empty_input_returns_no_rows(side_by_side, empty_corpus, query):
    def check(spark, query):
        assert query(spark, str(empty_corpus)).collect() == []

    side_by_side(check)


def test_cli_lists_queries_and_writes_output(spark, data_root, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near-duplicate-documents" in capsys.readouterr().out
    main(
        f"document-licenses --data-dir {data_root}/sf0.001 --output {tmp_path}/o".split(),
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/o").filter("license = 'MIT'").count() > 0
