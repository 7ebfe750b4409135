"""Toxicity scores from a factorization machine over hashed terms.

The score of a text adds a weight per term and an interaction per pair of terms,
the inner product of their factors. So two harmless terms can be toxic together,
such as an insult next to the mention of a group, which a sum of term weights
misses. All pairs cost no more than one pass over the terms:
``sum over f of ((sum v)^2 - sum v^2) / 2``.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.features import class_counts, contrast, fit_in_one_task, held_out, labelled_indicators, score_texts
from tallyspark.llm.tables import documents

DIMS = 1 << 17
TERMS = {"lower": True, "stems": (4, 6)}
FACTORS = 4
FIT_ROWS = 20_000
REJECT = 0.5


@dataclass
class FactorizationMachine:
    """Intercept, weight per feature and factors per feature; at most ``dims`` of each."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of n texts from their (row, feature) pairs, ordered by row."""
        out = np.full(n, self.intercept, np.float64)
        if len(rows):
            first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            v = self.factors[features]
            sums = np.add.reduceat(v, first, axis=0)
            pairs = (sums * sums - np.add.reduceat(v * v, first, axis=0)).sum(axis=1) / 2
            out[rows[first]] += np.add.reduceat(self.weights[features], first) + pairs
        return out

    def scores(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows, features, n), -30, 30)))


def fit_machine(labels: np.ndarray, offsets: np.ndarray, features: np.ndarray, dims: int = DIMS, factors: int = FACTORS, epochs: int = 6, rate: float = 0.1, decay: float = 1e-4, seed: int = 11) -> FactorizationMachine:
    """Logistic loss by adaptive gradient steps over small batches of rows.

    Row i holds ``features[offsets[i]:offsets[i + 1]]``.
    """
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(dims), rng.normal(0, 0.01, (dims, factors)))
    seen_w, seen_v = np.full(dims, 1e-2), np.full((dims, factors), 1e-2)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), 64):
            chosen = order[start : start + 64]
            sizes = offsets[chosen + 1] - offsets[chosen]
            rows = np.repeat(np.arange(len(chosen)), sizes)
            at = features[np.arange(len(rows)) + np.repeat(offsets[chosen] - np.cumsum(sizes) + sizes, sizes)]
            if not len(at):
                continue
            error = model.scores(rows, at, len(chosen)) - labels[chosen]
            v = model.factors[at]
            sums = np.zeros((len(chosen), factors))
            first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            sums[rows[first]] = np.add.reduceat(v, first, axis=0)
            slope = error[rows]
            ranked = np.argsort(at, kind="stable")
            terms = at[ranked]
            first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
            used = terms[first]
            step_w = np.add.reduceat(slope[ranked], first) + decay * model.weights[used]
            step_v = np.add.reduceat((slope[:, None] * (sums[rows] - v))[ranked], first, axis=0) + decay * model.factors[used]
            seen_w[used] += step_w * step_w
            seen_v[used] += step_v * step_v
            model.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.1 * rate * step_v / np.sqrt(seen_v[used])
    return model


def telling_terms(labels: np.ndarray, offsets: np.ndarray, features: np.ndarray, errors: float = 4.0, pair_errors: float = 12.0, common: int = 1000) -> np.ndarray:
    """Which terms can tell the classes apart, alone or in pairs.

    A term takes part if its share differs between the classes by more than ``errors``
    standard errors. Terms that are as frequent in both classes may still matter
    together. So of the ``common`` most frequent terms, those take part as well that
    go together with another one in one class but not in the other.
    """
    held, rows = class_counts(labels, offsets, features, DIMS)
    kept = np.abs(contrast(held, rows)) > errors
    if rows.min() < 2:
        return kept
    often = np.argsort(-held.sum(axis=1), kind="stable")[:common]
    column = np.full(DIMS, -1, np.int32)
    column[often] = np.arange(len(often))
    at = column[features]
    row, at = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(offsets))[at >= 0], at[at >= 0]
    joint, noise = 0.0, 1e-12
    for label in (0, 1):
        own = labels == label
        chosen, place = own[row], np.cumsum(own) - 1
        present = np.zeros((own.sum(), len(often)), np.float32)
        present[place[row[chosen]], at[chosen]] = 1
        present -= present.mean(axis=0)
        joint = present.T @ present / len(present) - joint
        noise = noise + np.outer(present.var(axis=0), present.var(axis=0)) / len(present)
    together = np.abs(joint) / np.sqrt(noise)
    np.fill_diagonal(together, 0)
    kept[often[together.max(axis=0) > pair_errors]] = True
    return kept


def train_machine(docs: DataFrame, labels: DataFrame, label: str = "toxic", fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit the machine to the telling terms of about ``fit_rows`` labelled documents at most.

    Without labelled documents every score is 0.5.
    """

    def fit(classes: np.ndarray, offsets: np.ndarray, features: np.ndarray) -> bytes:
        kept = telling_terms(classes, offsets, features)
        used = kept[features]
        model = fit_machine(classes, np.concatenate([[0], np.cumsum(used)])[offsets], features[used], epochs=20)
        model.weights, model.factors = np.where(kept, model.weights, 0), np.where(kept[:, None], model.factors, 0)
        return pickle.dumps(model)

    return pickle.loads(fit_in_one_task(labelled_indicators(docs, labels, label, DIMS, fit_rows, **TERMS), fit))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with ``score``, the probability that its whole text is toxic.

    Null and empty texts score what the machine gives to a text without terms.
    An existing column of that name is replaced.
    """
    return score_texts(docs, model.scores, DIMS, **TERMS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_toxicity(docs.select("doc_id", "text"), train_machine(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))
