"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the directory of the corpus tables.
All stages but the last preserve the input columns and keep `n_chars` in sync with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from clicktide.llm import queries
from clicktide.llm.jaccard import drop_near_duplicates
from clicktide.llm.packing import pack_pieces
from clicktide.llm.pieces import tokenize_and_split
from clicktide.llm.pii import replace_personal_data
from clicktide.llm.spread import store
from clicktide.llm.substrings import remove_repeated_passages
from clicktide.llm.tokenizer_files import tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the trusted documents."""
    model = queries.train_quality_model(spark, docs, sf_dir)
    return docs.filter(model.score("text") >= queries.QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words, and drop documents that become empty."""
    cleaned_df = remove_repeated_passages(_wrap_columns(docs), min_words=35)
    return _unwrap_columns(cleaned_df.filter("n_removed = 0 OR n_removed < n_words"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogate values."""
    return _unwrap_columns(
        replace_personal_data(_wrap_columns(docs), queries.get_surrogate_secret(spark))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1024-token sequence."""
    tokenizer_file = tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = tokenize_and_split(
        docs, tokenizer_file, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT_ID
    )
    return pack_pieces(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii_surrogates", pseudonymize),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _wrap_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns an operator adds."""
    columns = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", columns.alias("columns"))


def _unwrap_columns(wrapped_df: DataFrame) -> DataFrame:
    columns = col("columns").withField("text", col("text"))
    docs = wrapped_df.select(columns.alias("columns")).select("columns.*")
    if "n_chars" not in docs.columns:
        return docs
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(text_length, "n_chars"))
