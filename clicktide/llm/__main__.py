"""CLI entry point: run a named corpus query and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clicktide.llm import queries
from clicktide.session import build_session

COMMANDS = (
    queries.quality_scores,
    queries.document_languages,
    queries.document_licenses,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.pseudonymized_documents,
    queries.token_round_trips,
    queries.packed_sequences,
    queries.near_duplicate_vectors,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="clicktide.llm", description="Corpus preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        help_text = inspect.getdoc(query).replace("%", "%%")
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=help_text
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = spark or build_session(f"clicktide {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
