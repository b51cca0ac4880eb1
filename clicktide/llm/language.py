"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes and inner n-grams, plus its frequency in each language
from a lexicon built over all labelled documents. Each document has only one language label, so
transitions are learned from synthetic sequences of concatenated passages. The forward-backward
algorithm then gives each word's marginal probability for every language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, length, lit, log, substring

from clicktide.llm.batches import (
    SLICE_SIZE,
    bounded_slices,
    lengths_to_offsets,
    make_sliced_udf,
    concat_ranges,
    run_offsets,
)
from clicktide.llm.crf import forward_backward
from clicktide.llm.learning import Adam
from clicktide.llm.spread import hash_partition_id, store
from clicktide.llm.words import split_words, utf8_bytes, sanitize_text

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "struct<lang:string,score:double,spans:array<struct<start:long,end:long,lang:string>>>"
_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_PASSAGE_CHARACTERS = 400
_SPLICED_WORDS, _PASSAGES_PER_CHAIN = (3, 40), 3
_STEPS = 150
_CHAINS_PER_STEP = 64
_RATE = 0.1
_DECAY = 1e-5
# Maximum penalty, in nats, that a single word can apply to a language.
_MAX_EVIDENCE = 30


class _WordIndex(NamedTuple):
    """Words that contain letters, as text index, position in that text and index into `distinct`."""

    texts: np.ndarray
    numbers: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its languages, the lexicon with its features, and the CRF weights."""

    languages: list[str]
    lexicon: pa.Array
    usage: np.ndarray
    gram_weights: np.ndarray
    usage_weights: np.ndarray
    transitions: np.ndarray

    def label(self, spark: SparkSession, text: Column | str) -> Column:
        """Predict a text's `lang`, `score` (expected fraction of words in `lang`) and `spans`.

        Spans are single-language runs, as half-open word index ranges. A text that is null or has
        no letters is ``und`` with score 0, as is every text if the model has no languages.
        """
        broadcast_fields = spark.sparkContext.broadcast(vars(self))
        label_udf = make_sliced_udf(
            lambda: LanguageModel(**broadcast_fields.value).label_texts,
            _PREDICTION_SCHEMA,
        )
        return label_udf(sanitize_text(text))

    def label_texts(self, texts: pa.Array) -> pa.Array:
        """Return the same predictions as `label` for an array of non-null texts."""
        words = _index_words(texts if self.languages else pa.repeat("", len(texts)))
        lengths = np.bincount(words.texts, minlength=len(texts))
        factors = self.factors(*self.features(words.distinct))[words.codes]
        marginals, _ = forward_backward(factors, np.exp(self.transitions), lengths)
        totals = np.stack(
            [np.bincount(words.texts, column, len(texts)) for column in marginals.T], 1
        )
        names = pa.array([*self.languages, UNDETERMINED])
        best = np.where(lengths > 0, totals.argmax(axis=1), len(self.languages))
        scores = np.minimum(totals.max(axis=1) / np.maximum(lengths, 1), 1)

        labels = marginals.argmax(axis=1)
        runs = run_offsets(words.texts * len(names) + labels)
        first, last = runs[:-1], runs[1:] - 1
        spans = pa.StructArray.from_arrays(
            [words.numbers[first], words.numbers[last] + 1, names.take(labels[first])],
            ["start", "end", "lang"],
        )
        offsets = np.searchsorted(words.texts[first], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        columns = [names.take(best), scores, pa.ListArray.from_arrays(offsets, spans)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed n-grams per byte, and each word's start offset and frequency features."""
        lexicon_indices = (
            pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        return *_ngram_features(words), self.usage[lexicon_indices]

    def factors(
        self, ngrams: np.ndarray, starts: np.ndarray, usage: np.ndarray
    ) -> np.ndarray:
        """Return each word's emission potentials by language, scaled so that the largest is 1."""
        byte_scores = sum(
            self.gram_weights.take(feature_ids, axis=0) for feature_ids in ngrams
        )
        scores = np.add.reduceat(byte_scores, starts) + usage @ self.usage_weights
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_EVIDENCE)
        )


def fit_language_model(
    docs: DataFrame, max_passages: int = 20_000, max_entries: int = 500_000
) -> LanguageModel:
    """Train a language identifier on the `text` column, using `lang` as the label.

    The CRF is fitted to at most `max_passages` labelled rows, sampled by hash, with one passage of
    400 characters from each. The lexicon uses a per-language frequency cutoff that limits it to
    `max_entries` words. Both limits are split equally between languages. Rows with a null language
    or no letters are dropped, and other columns are ignored.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    labelled = labelled.filter("lang IS NOT NULL")
    doc_counts = store(labelled.groupBy("lang").agg(count("*").alias("size")))
    n_languages = max(doc_counts.count(), 1)

    word_counts = labelled.mapInArrow(_count_words, "lang string, word string, n long")
    word_counts = store(word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = store(word_counts.groupBy("lang").agg(F.sum("n").alias("total")))
    # Log frequency, scaled from 0 at the lexicon cutoff to 1 for a language's only word.
    usage = 1 + log(col("n") / col("total")) / math.log(
        max(max_entries / n_languages, 2)
    )
    entries = (
        word_counts.join(totals, "lang").withColumn("usage", usage).filter("usage > 0")
    )

    max_start = greatest(length("text") - _PASSAGE_CHARACTERS, lit(1))
    start = (1 + hash_partition_id(max_start, "text")).cast("int")
    passages = labelled.filter(col("text").rlike(r"\p{L}")).join(doc_counts, "lang")
    passages = passages.select(
        (hash_partition_id(2**40, "text") / 2**40 * col("size")).alias("place"),
        "lang",
        substring("text", start, _PASSAGE_CHARACTERS).alias("text"),
    )
    sampled_passages = passages.filter(
        col("place") < max_passages / n_languages
    ).distinct()
    sample = (
        sampled_passages.orderBy(*sampled_passages.columns)
        .limit(max_passages)
        .toArrow()
    )
    languages = sorted(row.lang for row in totals.collect())
    return _train_model(_init_model(languages, entries.toArrow()), sample)


def _index_words(texts: pa.Array | pa.ChunkedArray) -> _WordIndex:
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    distinct = pc.replace_substring_regex(lowercased, r"[^\p{L}\p{M}]+", "")
    has_letter = pc.match_substring_regex(distinct, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    positions = np.flatnonzero(has_letter[words.codes])
    text_indices = words.windows(1)[1][positions]
    return _WordIndex(
        text_indices,
        positions - words.bounds[text_indices],
        words.codes[positions],
        distinct,
    )


def _count_words(batches):
    for batch in batches:
        for language in batch["lang"].unique():
            partial_counts = []
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for words in map(_index_words, bounded_slices(texts, SLICE_SIZE)):
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                partial_counts.append(
                    pa.table({"word": words.distinct, "n": counts}).filter(counts > 0)
                )
            sums = (
                pa.concat_tables(partial_counts)
                .group_by("word", False)
                .aggregate([("n", "sum")])
            )
            columns = [pa.repeat(language, sums.num_rows), sums["word"], sums["n_sum"]]
            yield from pa.table(columns, ["lang", "word", "n"]).to_batches()


def _ngram_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of ``^word$``, indexed by length and start byte. The markers flag affixes.

    Feature 0, whose weight stays 0, is padding for n-grams that would run past the end of the word.
    """
    data, offsets = utf8_bytes(pc.binary_join_element_wise("^", words, "$", ""))
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    padded = np.r_[data, np.zeros(_MAX_NGRAM_LENGTH, np.uint8)].astype(np.uint32)
    ngrams = np.zeros((_MAX_NGRAM_LENGTH, len(data)), np.int32)
    hashes = np.zeros(len(data), np.uint32)
    for i in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[i : i + len(data)]) * np.uint32(0x9E3779B1)
        ngrams[i] = np.where(
            remaining_bytes > i, hashes >> np.uint32(32 - _FEATURE_BITS), 0
        )
    return ngrams, offsets[:-1]


def _init_model(languages: list[str], entries: pa.Table) -> LanguageModel:
    n_languages = max(len(languages), 1)
    words = entries["word"].combine_chunks().dictionary_encode()
    usage = np.zeros((len(words.dictionary) + 1, n_languages), np.float32)
    language_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    usage[words.indices.to_numpy(), language_indices] = entries["usage"].to_numpy()
    shapes = (
        (2**_FEATURE_BITS, n_languages),
        (n_languages, n_languages),
        (n_languages, n_languages),
    )
    weights = (np.zeros(shape, np.float32) for shape in shapes)
    return LanguageModel(languages, words.dictionary, usage, *weights)


def _train_model(model: LanguageModel, passages: pa.Table) -> LanguageModel:
    """Maximize the likelihood of the true labels on synthetic sequences resampled at each step."""
    words = _index_words(passages["text"])
    if not len(words.codes):
        return model
    labels = pc.index_in(passages["lang"], pa.array(model.languages)).to_numpy()[
        words.texts
    ]
    offsets = run_offsets(words.texts)
    rng = np.random.default_rng(0)
    weights = (model.gram_weights, model.usage_weights, model.transitions)
    optimizers = [Adam(param, _RATE) for param in weights]
    for _ in range(_STEPS):
        passage_indices = rng.integers(
            len(offsets) - 1, size=_CHAINS_PER_STEP * _PASSAGES_PER_CHAIN
        )
        passage_lengths = np.diff(offsets)[passage_indices]
        sizes = np.minimum(
            rng.integers(*_SPLICED_WORDS, len(passage_indices)), passage_lengths
        )
        positions = concat_ranges(
            offsets[passage_indices] + rng.integers(passage_lengths - sizes + 1), sizes
        )
        lengths = sizes.reshape(_CHAINS_PER_STEP, -1).sum(axis=1)
        gradients = _compute_gradients(
            model,
            words.distinct.take(words.codes[positions]),
            labels[positions],
            lengths,
        )
        for optimizer, param, gradient in zip(optimizers, weights, gradients):
            optimizer.step(gradient / len(positions) + _DECAY * param)
    return model


def _compute_gradients(
    model: LanguageModel, words: pa.Array, labels: np.ndarray, lengths: np.ndarray
):
    """Return expected minus observed counts of the n-gram, usage and transition features."""
    ngrams, starts, usage = model.features(words)
    factors = model.factors(ngrams, starts, usage)
    errors, transition_gradient = forward_backward(
        factors, np.exp(model.transitions), lengths
    )
    errors[np.arange(len(labels)), labels] -= 1
    non_initial = np.setdiff1d(np.arange(len(labels)), lengths_to_offsets(lengths))
    np.subtract.at(
        transition_gradient, (labels[non_initial - 1], labels[non_initial]), 1
    )
    byte_errors = np.repeat(errors, np.diff(starts, append=ngrams.shape[1]), axis=0)
    ngram_gradient = np.stack(
        [
            np.bincount(ngrams.ravel(), np.tile(e, len(ngrams)), 2**_FEATURE_BITS)
            for e in byte_errors.T
        ],
        1,
    )
    ngram_gradient[0] = 0
    return ngram_gradient, usage.T @ errors, transition_gradient
