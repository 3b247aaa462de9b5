"""Sparse multinomial logistic regression: follow the regularised leader with elastic-net penalties."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Penalties:
    """Learning rate and penalties; ``l1`` leaves features that tell little at exactly zero."""

    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    passes: int = 2


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(examples: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int, penalties: Penalties) -> np.ndarray:
    """Weights (size, classes) from examples of (feature numbers, values)."""
    z, n = np.zeros((size, classes)), np.zeros((size, classes))
    order = np.random.default_rng(0)

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - penalties.l1, 0)
        return -shrunk / ((penalties.smoothing + np.sqrt(n[rows])) / penalties.rate + penalties.l2)

    for _ in range(penalties.passes):
        for k in order.permutation(len(examples)):
            features, values = examples[k]
            w = weights(features)
            error = softmax(values @ w)
            error[labels[k]] -= 1
            gradient = values[:, None] * error
            grown = n[features] + gradient**2
            z[features] += gradient - (np.sqrt(grown) - np.sqrt(n[features])) / penalties.rate * w
            n[features] = grown
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` that makes held-back labels likeliest."""
    choices = np.geomspace(0.05, 20, 121)
    rows = np.arange(len(labels))
    losses = [-np.log(softmax(scores / t)[rows, labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])
