"""Helpers for locating and reading the JSON files of public tokenizers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from clicktide.sources.files import SharedPath


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from local disk, or from shared storage if the path has a scheme."""
    if "://" in path:
        return SharedPath(spark, path).read_text()
    with open(path, encoding="utf-8") as file:
        return file.read()
