"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the unlabelled corpus mixes positives and negatives. Given
the class prior (the fraction of positives), the loss on negatives is the corpus loss minus the
prior times the loss on trusted documents. Training minimises this unbiased risk with a
non-negativity correction (Kiryo et al., 2017). It alternates with estimating the prior from the
top-scoring part of the corpus (Garg et al., 2021).

Training uses the full corpus: in each round, executors update the weights on each shard, and Spark
averages the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from clicktide.llm.batches import make_sliced_udf, to_python_list
from clicktide.llm.learning import Adam
from clicktide.llm.spread import hash_partition_id, store
from clicktide.llm.text_statistics import N_STATISTICS, make_statistics_extractor
from clicktide.llm.words import sanitize_text

# A feature is zero until its statistic is this many scale units from the trusted documents' median.
_DEVIATION_THRESHOLDS = (2.0, 4.0)
_MIN_SCALE = 0.02
_SHARD_ROWS = 2**15
_STEPS = 200
_STEP_ROWS = 1024
_RATE = 0.03
_DECAY = 3e-4
_MARGIN_BINS = np.linspace(-20, 20, 401)
_INITIAL_BIAS = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on how far a text's statistics deviate from those of trusted documents."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is high quality. Null is scored as empty text."""

        def make_scorer():
            extract_statistics = make_statistics_extractor()
            return lambda texts: pa.array(
                _sigmoid(self.margins(extract_statistics(texts)))
            )

        return make_sliced_udf(make_scorer, "double")(sanitize_text(text))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = (statistics - self.centre) / self.spread
        excess = [
            np.maximum(sign * scaled - threshold, 0)
            for threshold in _DEVIATION_THRESHOLDS
            for sign in (1, -1)
        ]
        return np.c_[np.log1p(np.hstack(excess)), np.ones(len(statistics))]

    def margins(self, statistics: np.ndarray) -> np.ndarray:
        return (self.features(statistics) * self.weights).sum(axis=1)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000, rounds: int = 3
) -> QualityModel:
    """Fit a quality model on the `text` of all `docs`. `trusted` lists the positives by `doc_id`.

    At most `max_trusted` positives are used, sampled by a hash of their id. Duplicate rows each
    count, null texts are treated as empty, and other columns are ignored. With no trusted documents
    there is nothing to learn from, and the model scores every text 0.5.
    """
    doc_stats = store(
        docs.select(
            "doc_id", _compute_statistics(sanitize_text("text")).alias("statistics")
        )
    )
    trusted_stats = doc_stats.join(trusted.select("doc_id"), "doc_id", "left_semi")
    trusted_stats = trusted_stats.orderBy(xxhash64("doc_id"), "statistics").limit(
        max_trusted
    )
    positives = _decode_statistics(trusted_stats.toArrow()["statistics"])
    n_weights = 2 * len(_DEVIATION_THRESHOLDS) * N_STATISTICS + 1
    if not len(positives):
        return QualityModel(
            np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(n_weights), 0.5
        )

    low, median, high = np.quantile(positives, [0.025, 0.5, 0.975], axis=0)
    weights = np.r_[np.full(n_weights - 1, -0.5), _INITIAL_BIAS]
    model = QualityModel(median, np.maximum((high - low) / 4, _MIN_SCALE), weights, 1.0)
    n_shards = math.ceil(doc_stats.count() / _SHARD_ROWS)
    corpus = doc_stats.withColumn(
        "shard", hash_partition_id(n_shards, "doc_id", "statistics")
    )
    positives_bc = docs.sparkSession.sparkContext.broadcast(positives)
    for _ in range(rounds):
        counts = _sum_over_shards(corpus, lambda shard: _margin_histogram(model, shard))
        model = replace(
            model, prior=estimate_prior(_margin_histogram(model, positives), counts)
        )
        weight_sums = _sum_over_shards(
            corpus,
            lambda shard: len(shard)
            * _run_gradient_descent(model, positives_bc.value, shard),
        )
        model = replace(model, weights=weight_sums / counts.sum())
    return model


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives in the corpus from two histograms of ascending scores.

    Above a threshold that no negative exceeds, the prior is the ratio of the unlabelled tail mass to
    the positive tail mass. Uses the threshold whose ratio has the lowest upper confidence bound.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(c[::-1]) / c.sum() for c in (positive_hist, unlabelled_hist)
    )
    error_bound = 1 / math.sqrt(positive_hist.sum()) + 1 / math.sqrt(
        unlabelled_hist.sum()
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    cutoff = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[cutoff] / positive_tail[cutoff], 1))


def _run_gradient_descent(
    model: QualityModel, positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Return the weights after minimising the non-negative PU risk for at least one epoch."""
    rng = np.random.default_rng(0)
    weights = model.weights.copy()
    feature_sets = [
        model.features(rng.permutation(rows)) for rows in (positives, unlabelled)
    ]
    optimizer = Adam(weights, _RATE)
    for step in range(max(_STEPS, math.ceil(len(unlabelled) / _STEP_ROWS))):
        pos_batch, unlabelled_batch = (
            rows.take(
                step * _STEP_ROWS + np.arange(min(len(rows), _STEP_ROWS)),
                0,
                mode="wrap",
            )
            for rows in feature_sets
        )
        _, pos_grad = _logistic_loss(-pos_batch, weights)
        (unlabelled_loss, unlabelled_grad), (pos_as_neg_loss, pos_as_neg_grad) = (
            _logistic_loss(batch, weights) for batch in (unlabelled_batch, pos_batch)
        )
        neg_grad = unlabelled_grad - model.prior * pos_as_neg_grad
        if unlabelled_loss >= model.prior * pos_as_neg_loss:
            optimizer.step(model.prior * pos_grad + neg_grad + _DECAY * weights)
        else:
            optimizer.step(-neg_grad)
        # Clip the feature weights so deviating from the trusted documents never raises a score.
        np.minimum(weights[:-1], 0, out=weights[:-1])
    return weights


def _logistic_loss(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, treating every row as a negative."""
    margins = features @ weights
    return np.logaddexp(0, margins).mean(), _sigmoid(margins) @ features / len(features)


def _margin_histogram(model: QualityModel, statistics: np.ndarray) -> np.ndarray:
    bins = np.digitize(model.margins(statistics), _MARGIN_BINS)
    return np.bincount(bins, minlength=len(_MARGIN_BINS) + 1)


def _sum_over_shards(corpus: DataFrame, shard_fn) -> np.ndarray:
    """Sum the vectors `shard_fn` returns per shard, as decimals so the sum is order-independent."""

    def process_shard(shard):
        values = shard_fn(_decode_statistics(shard.sort_by("statistics")["statistics"]))
        return pa.table(
            {"place": np.arange(len(values)), "value": values.astype(np.float64)}
        )

    values = corpus.groupBy("shard").applyInArrow(
        process_shard, "place long, value double"
    )
    sums = values.groupBy("place").agg(F.sum(col("value").cast("decimal(28,8)")))
    return np.array([float(total) for _, total in sorted(sums.collect())])


def _compute_statistics(text: Column) -> Column:
    def make_encoder():
        extract_statistics = make_statistics_extractor()
        return lambda texts: pa.array(
            [row.tobytes() for row in extract_statistics(texts)], pa.binary()
        )

    return make_sliced_udf(make_encoder, "binary")(text)


def _decode_statistics(statistics: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(to_python_list(statistics)), np.float32).reshape(
        -1, N_STATISTICS
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
