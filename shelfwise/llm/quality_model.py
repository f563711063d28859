"""Scores text quality with a classifier learnt from good texts and unlabelled ones.

No bad example is needed. Unlabelled text is a mixture of good and bad; once the share of
good text in it is estimated, the loss on bad text follows from the unlabelled and the good
sample together. That estimate is kept from falling below zero, which a real loss never is.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import add_columns, unit_hash

GOOD_TEXTS = 10_000  # about as many trusted good texts are learnt from
UNLABELLED_TEXTS = 20_000  # and as many unlabelled ones
BINS = 12
STEPS = 400
RATE = 0.05
DECAY = 1e-3
CAPITALS, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
MARKS = b"#*$%&|<>!@{}[]=_~^\\"


def text_features(text: str | None) -> list[float]:
    """Figures on length, repetition, capitals, marks and lines of the whole text."""
    data = (text or "").encode()
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    return [
        np.log1p(len(words)), len(data) / n, len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        (len(data) - len(data.translate(None, CAPITALS))) / size,
        (len(data) - len(data.translate(None, DIGITS))) / size,
        (len(data) - len(data.translate(None, MARKS))) / size,
        data.count(b"!") / n, data.count(b"|") / n,
        len(set(lines)) / max(len(lines), 1), np.log1p(len(words) / max(len(lines), 1)),
    ]


@dataclass
class QualityModel:
    """An additive model: each feature adds the weight of the bin that its value is in."""

    edges: np.ndarray  # features x (BINS - 1)
    weights: np.ndarray  # features x BINS
    bias: float
    prior: float  # estimated share of good text

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.bias + _sums(self.weights, binned(features, self.edges)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(edge, column, side="right")
                            for edge, column in zip(edges, features.T, strict=True)])


def _sums(weights: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return weights[np.arange(len(weights)), bins].sum(axis=1)


def fit_weights(good: np.ndarray, unlabelled: np.ndarray, prior: float,
                steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Minimises the non-negative risk over binned features; returns weights and bias.

    With prior 0 the unlabelled sample simply counts as bad.
    """
    features = good.shape[1]
    flat = [x + BINS * np.arange(features) for x in (good, unlabelled)]
    weights, mean, square = (np.zeros(features * BINS + 1) for _ in range(3))
    for step in range(1, steps + 1):
        p_good, p_other = (sigmoid(weights[x].sum(axis=1) + weights[-1]) for x in flat)
        # Sigmoid losses: bounded, so single odd texts weigh little.
        slope_good, slope_other = (p * (1 - p) for p in (p_good, p_other))
        bad_risk = p_other.mean() - prior * p_good.mean()
        share = prior or 1.0
        if bad_risk >= 0:
            pull_good, pull_other = -share * slope_good - prior * slope_good, slope_other
        else:
            pull_good, pull_other = prior * slope_good, -slope_other
        gradient = DECAY * weights
        gradient[-1] = 0
        for x, pull in zip(flat, (pull_good / len(good), pull_other / len(unlabelled)), strict=True):
            gradient += np.bincount(x.ravel(), np.repeat(pull, features), len(weights))
            gradient[-1] += pull.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1].reshape(features, BINS), float(weights[-1])


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among the unlabelled, from scores of texts not learnt from.

    Where bad text scores lowest, the unlabelled sample holds only good text above a
    threshold, and there the ratio of both samples' shares above it is the prior. The
    threshold with the smallest ratio is taken, after adding its standard error.
    """
    grid = np.unique(good)
    above_good = 1 - np.searchsorted(np.sort(good), grid) / len(good)
    above_other = 1 - np.searchsorted(np.sort(unlabelled), grid) / len(unlabelled)
    ratio = np.maximum(above_other, 1 / len(unlabelled)) / above_good
    error = np.sqrt((1 / above_good - 1) / len(good)
                    + (1 / np.maximum(above_other, 1 / len(unlabelled)) - 1) / len(unlabelled))
    best = np.argmin(ratio * (1 + error))
    return float(np.clip(above_other[best] / above_good[best], 0.01, 0.99))


def train_quality_model(good: DataFrame, unlabelled: DataFrame, good_texts: int = GOOD_TEXTS,
                        unlabelled_texts: int = UNLABELLED_TEXTS) -> QualityModel | None:
    """Learns from trusted good texts and unlabelled ones, both (doc_id, text).

    Samples of about the given sizes are picked by a hash of doc_id. Returns None when
    either side has fewer than two texts.
    """
    samples = []
    for docs, size in ((good, good_texts), (unlabelled, unlabelled_texts)):
        share = size / max(docs.count(), 1)
        picked = add_features(docs.filter(unit_hash("doc_id", seed=7) < share).select("text"))
        samples.append(np.array([row[0] for row in picked.select("text_features").collect()]))
    if min(map(len, samples)) < 2:
        return None
    edges = np.quantile(np.concatenate(samples), np.arange(1, BINS) / BINS, axis=0).T
    bins = [binned(sample, edges) for sample in samples]
    halves = fit_weights(bins[0][::2], bins[1][::2], prior=0.0)[0]
    prior = estimate_prior(*[_sums(halves, x[1::2]) for x in bins])
    weights, bias = fit_weights(*bins, prior=prior)
    return QualityModel(edges, weights, bias, prior)


def add_features(docs: DataFrame) -> DataFrame:
    def start():
        return lambda columns: [[text_features(text) for text in columns[0].to_pylist()]]

    return add_columns(docs, start, ["text"],
                       {"text_features": ("array<double>", pa.list_(pa.float64()))})


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Adds quality_score, from 0 to 1 and higher for better text.

    Only the text is looked at; NULL counts as empty. Without a model all texts score 0.5.
    """
    def start():
        def score(columns: list[pa.Array]) -> list:
            if model is None or not len(columns[0]):
                return [[0.5] * len(columns[0])]
            features = np.array([text_features(text) for text in columns[0].to_pylist()])
            return [model.score(features)]

        return score

    return add_columns(docs, start, ["text"], {"quality_score": ("double", pa.float64())})
