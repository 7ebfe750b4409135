"""Quality scores from a support vector machine on Naive Bayes features.

Each n-gram indicator is scaled by the log ratio of its counts in the two
classes, so a rare but telling n-gram weighs more than a common one. A linear
model with hinge loss is then fitted by dual coordinate descent: one dual
variable per document, updated in closed form while the weights are kept.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.features import class_counts, fit_in_one_task, held_out, labelled_indicators, score_texts
from tallyspark.llm.tables import documents

DIMS = 1 << 18
TERMS = {"pairs": True}
FIT_ROWS = 20_000
ACCEPT = 0.3


@dataclass
class SupportVectors:
    """Weight per feature (count ratio included), intercept, and the slope and shift that turn margins into odds."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Distance from the boundary; each text counts as a vector of length 1 before scaling."""
        sizes = np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))
        return np.bincount(rows, self.weights[features], minlength=n) / sizes + self.intercept

    def scores(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows, features, n) + self.shift, -30, 30)))


def log_count_ratios(held: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each feature's share of the counts of class 1 to its share of those of class 0."""
    counts = held + smoothing
    shares = np.log(counts) - np.log(counts.sum(axis=0))
    return shares[:, 1] - shares[:, 0]


def fit_support_vectors(labels: np.ndarray, offsets: np.ndarray, features: np.ndarray, ratios: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 5) -> SupportVectors:
    """Dual coordinate descent for the hinge loss; row i holds ``features[offsets[i]:offsets[i + 1]]``.

    Every fifth row is left out of the descent and serves to turn margins into
    probabilities.
    """
    y = np.where(labels == 1, 1.0, -1.0)
    weights, bias = np.zeros(len(ratios)), 0.0
    fitted = np.arange(len(y)) % 5 != 4
    if not len(np.unique(y[fitted])) == 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return SupportVectors(weights, 0.0, 0.0, float(np.log(share / (1 - share))))
    rng, dual = np.random.default_rng(seed), np.zeros(len(y))
    scaled = ratios[features] / np.sqrt(np.maximum(np.repeat(np.diff(offsets), np.diff(offsets)), 1))
    squares = np.array([scaled[s:e] @ scaled[s:e] for s, e in zip(offsets, offsets[1:])]) + 1
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(fitted)):
            at, x = features[offsets[i] : offsets[i + 1]], scaled[offsets[i] : offsets[i + 1]]
            gradient = y[i] * (weights[at] @ x + bias) - 1
            updated = min(max(dual[i] - gradient / squares[i], 0.0), cost)
            if updated != dual[i]:
                step = (updated - dual[i]) * y[i]
                weights[at] += step * x
                bias += step
                dual[i] = updated
    model = SupportVectors(weights * ratios, bias)
    rows = np.repeat(np.arange(len(y)), np.diff(offsets))
    model.slope, model.shift = _calibrate(model.margins(rows, features, len(y))[~fitted], labels[~fitted])
    return model


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the labels, by Newton steps with a weak prior."""
    x, theta = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    share = (labels * labels.sum() + 1) / (labels.sum() + 2) * (labels == 1) + (labels == 0) / ((labels == 0).sum() + 2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - share) + 1e-2 * (theta - [1.0, 0.0])
        theta = theta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return max(float(theta[0]), 1e-3), float(theta[1])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_rows: int = FIT_ROWS) -> SupportVectors:
    """Count n-grams over about ``fit_rows`` labelled documents at most, and fit on them."""

    def fit(classes: np.ndarray, offsets: np.ndarray, features: np.ndarray) -> bytes:
        ratios = log_count_ratios(class_counts(classes, offsets, features, DIMS)[0])
        return pickle.dumps(fit_support_vectors(classes, offsets, features, ratios))

    return pickle.loads(fit_in_one_task(labelled_indicators(docs, labels, label, DIMS, fit_rows, **TERMS), fit))


def score_quality(docs: DataFrame, model: SupportVectors) -> DataFrame:
    """``docs`` with ``score``, the probability that its whole text is of good quality.

    Null and empty texts get the score of a text without terms. An existing column of
    that name is replaced.
    """
    return score_texts(docs, model.scores, DIMS, **TERMS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from learning."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
