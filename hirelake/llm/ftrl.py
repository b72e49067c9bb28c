"""Sparse multinomial logistic regression by follow-the-regularised-leader.

Per-coordinate learning rates with an elastic-net penalty: the L1 part keeps
weights of uninformative features at exactly zero, the L2 part bounds the rest.
Probabilities are calibrated by one temperature fitted on rows held back from
training. Training data is a bounded sample; the model is small enough to ship
with every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Row = tuple[np.ndarray, np.ndarray]


@dataclass
class LinearModel:
    """Class weights (features x classes), intercepts and the temperature."""

    weights: np.ndarray
    intercept: np.ndarray
    temperature: float = 1.0

    def logits(self, row: Row) -> np.ndarray:
        index, value = row
        return value @ self.weights[index] + self.intercept

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit(
    rows: list[Row],
    labels: np.ndarray,
    classes: int,
    features: int,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.01,
    epochs: int = 4,
    seed: int = 7,
) -> LinearModel:
    """Train on ``rows`` (feature indices, values) in a fixed shuffled order.

    Every fifth row is held back to fit the temperature.
    """
    z = np.zeros((features + 1, classes))
    n = np.zeros_like(z)

    def current(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == features, 0, l1)[:, None], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(seed)
    training = np.array([i for i in range(len(rows)) if i % 5], dtype=int)
    held_back = np.arange(0, len(rows), 5)
    for _ in range(epochs):
        for i in order.permutation(training):
            at = np.append(rows[i][0], features)
            value = np.append(rows[i][1], 1.0)
            weight = current(at)
            error = softmax(value @ weight)
            error[labels[i]] -= 1
            gradient = value[:, None] * error
            before = n[at]
            after = before + gradient**2
            z[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / alpha * weight
            n[at] = after
    final = current(np.arange(features + 1))
    model = LinearModel(final[:-1], final[-1])
    if len(held_back):
        logits = np.array([model.logits(rows[i]) for i in held_back])
        model.temperature = fit_temperature(logits, labels[held_back])
    return model


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss over a fine logarithmic grid."""
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    rows = np.arange(len(labels))
    losses = [-np.log(softmax(logits / t)[rows, labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])
