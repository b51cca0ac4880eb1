"""Tests for the quality and language models, using held-out data and brute-force enumeration."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import queries
from clicktide.llm.crf import forward_backward
from clicktide.llm.language import fit_language_model
from clicktide.llm.quality import fit_quality_model
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns

# Syllables for three synthetic languages, which have two words in common.
SYLLABLES = {
    "north": ["ka", "lo", "vik", "sen", "ør"],
    "south": ["za", "lo", "ña", "mir", "qui"],
    "east": ["да", "ло", "ник", "ве", "ст"],
}


def generate_words(rng: random.Random, language: str, num_words: int) -> list[str]:
    return [
        (
            rng.choice(["a", "de"])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        generate_words(rng, "north", rng.randint(4, 14)) for _ in range(num_sentences)
    )
    endings = [". ", ". ", ".\n"]
    return "".join(
        " ".join(words).capitalize() + rng.choice(endings) for words in sentences
    )


def test_quality_model_learns_without_negative_labels_and_estimates_prior(spark):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: text[:40] * 20,
    ]
    texts = [generate_prose(rng, rng.randint(8, 40)) for _ in range(1200)]
    texts[900:] = [corruptions[i % 3](text) for i, text in enumerate(texts[900:])]
    rows = [
        *enumerate(texts),
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (None, texts[0]),
        (0, texts[0]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = fit_quality_model(docs, docs.where("doc_id < 400"), max_trusted=300)
    assert model.prior == pytest.approx(0.75, abs=0.04)

    scores = dict(collect_tuples(docs.select("doc_id", model.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[2000] == scores[2001] and scores[None] == scores[0]
    assert np.mean([scores[doc_id] >= 0.3 for doc_id in range(400, 900)]) >= 0.99
    assert np.mean([scores[doc_id] < 0.3 for doc_id in range(900, 1200)]) >= 0.99


def test_quality_score_is_half_without_trusted_documents(spark):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, "long " * 10**6]))
    model = fit_quality_model(docs, docs.limit(0))
    assert_rows_equal(docs.select(model.score("text")).distinct(), [(0.5,)])


def test_predicts_held_out_quality_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions_df = queries.quality_scores(spark, sf_dir).where("held_out")
    eval_pdf = predictions_df.join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    ).toPandas()
    recall_by_class = (
        (eval_pdf["predicted"] == eval_pdf["quality"])
        .groupby(eval_pdf["quality"])
        .mean()
    )
    assert recall_by_class[0] >= 0.9 and recall_by_class[1] >= 0.97


def test_predicts_held_out_languages(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, sf_dir).where("held_out")
    eval_pdf = predictions_df.join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    ).toPandas()
    assert (eval_pdf["lang_pred"] == eval_pdf["lang"]).mean() >= 0.99
    assert eval_pdf["score"].between(0, 1).all()


def test_predicts_language_per_word_in_code_switched_text(spark):
    rng = random.Random(1)
    rows = [
        (" ".join(generate_words(rng, lang, 80)), lang) for lang in [*SYLLABLES] * 30
    ]
    rows += [(None, "north"), ("12", "numbers"), ("kalo", None), rows[0]]
    train_df = table(spark, rows, text=pa.string(), lang=pa.string())
    model = fit_language_model(with_conflicting_columns(train_df))

    lang_orders = [rng.sample([*SYLLABLES], 3) for _ in range(40)]
    true_labels = [
        [lang for lang, n in zip(order, (12, 30, 9)) for _ in range(n)]
        for order in lang_orders
    ]
    true_labels.append(["east"] * 30_000)
    texts = [
        " ".join(generate_words(rng, lang, 1)[0] for lang in labels)
        for labels in true_labels
    ]
    docs = documents(spark, enumerate([*texts, None, "", "12 ... 🦊"]))
    predictions_df = docs.select("doc_id", model.label(spark, "text"))
    predictions = [pred for _, pred in sorted(collect_tuples(predictions_df))]
    assert predictions[len(texts) :] == [{"lang": "und", "score": 0, "spans": []}] * 3
    assert [pred["lang"] for pred in predictions[: len(texts)]] == [
        labels[20] for labels in true_labels
    ]
    num_correct = sum(
        labels[i] == span["lang"]
        for labels, pred in zip(true_labels[:-1], predictions)
        for span in pred["spans"]
        for i in range(span["start"], span["end"])
    )
    assert num_correct >= 0.96 * sum(map(len, true_labels[:-1]))


def test_language_is_undetermined_without_labelled_rows(spark):
    docs = table(spark, [("words", None)], text=pa.string(), lang=pa.string())
    assert_rows_equal(
        docs.select(fit_language_model(docs).label(spark, "text")["lang"]), [("und",)]
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5])
    emissions = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = [
            emissions[positions, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, probability in zip(paths, weights / np.sum(weights)):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual_marginals, actual_counts = forward_backward(emissions, transitions, lengths)
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_counts, transition_counts
    )
