"""Queries that run each operator on its full input table, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    floor,
    greatest,
    inline_outer,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from clicktide.llm.bpe import BytePairCodec
from clicktide.llm.embeddings import embedding_classes
from clicktide.llm.jaccard import jaccard_classes
from clicktide.llm.language import fit_language_model
from clicktide.llm.licenses import find_licenses
from clicktide.llm.packing import pack_pieces
from clicktide.llm.pieces import tokenize_and_split
from clicktide.llm.pii import replace_personal_data
from clicktide.llm.quality import QualityModel, fit_quality_model
from clicktide.llm.search import PivotIndex
from clicktide.llm.substrings import remove_repeated_passages
from clicktide.llm.tokenizer_files import tokenizer_path
from clicktide.llm.vectors import is_finite
from clicktide.llm.words import sanitize_text

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
SURROGATE_SECRET_CONF_KEY = "spark.clicktide.surrogateSecret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 80% Jaccard similarity of 5-word shingles."""
    return jaccard_classes(
        read_table(spark, data_dir, "documents"), width=5, threshold=0.8
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n AS n_shingles, min(member) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(sanitize_text("text"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(docs, min_words=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM places),
repeats AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows),
kept AS (
    SELECT doc_id, place, word FROM repeats
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)),
rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (doc_id)"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every 20th vector, quantized to 1/64 steps."""
    vectors = read_table(spark, data_dir, "embeddings").filter(is_finite("embedding"))
    quantized = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    neighbours = PivotIndex.build(vectors).top_k(
        vectors.filter("vec_id % 20 = 0"), k=20
    )
    return neighbours.withColumn("score", col("score").try_cast("long"))


_FINITE_SQL = "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"

NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings WHERE {_FINITE_SQL}),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20"""


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and link count at 0.98 cosine similarity within its label."""
    return embedding_classes(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


NEAR_DUPLICATE_VECTORS_SQL = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_FINITE_SQL} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98),
reached(vec_id, member) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links ON one = member)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(member) AS component_id, vec_id = min(member) AS kept
FROM reached GROUP BY vec_id"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path("word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents")
    ids = array_join(col("trip.ids").cast("array<string>"), " ")
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs, data_dir).score("text").alias("score")
    scored = docs.select("doc_id", _in_fold(5, 0).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model using the positive labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels")
    return fit_quality_model(
        docs, labels.filter((col("quality") == 1) & ~_in_fold(5, 0))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language and switch count. A third are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_in_fold(3, 1)))
    return docs.select("doc_id", model.label(spark, "text").alias("found")).select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        greatest(size("found.spans") - 1, lit(0)).alias("n_switches"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses with coverage and span, or one row of nulls if it has none."""
    docs = read_table(spark, data_dir, "documents")
    matches = docs.select("doc_id", find_licenses("text").alias("found"))
    return matches.select("doc_id", inline_outer("found"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the number and kinds of replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_secret(spark)).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        array_join(array_sort(array_distinct("replaced.kind")), ",").alias("kinds"),
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. The default is public and only suitable for testing."""
    return spark.conf.get(SURROGATE_SECRET_CONF_KEY, "for trials only")


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
