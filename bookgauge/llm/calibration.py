"""Calibrate classifier margins into probabilities and select a decision threshold."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """A logistic mapping from a margin to the probability of the positive class."""

    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(margins, np.float64) + self.intercept)


def fit_calibration(
    margins: np.ndarray, is_positive: np.ndarray, counts: np.ndarray | int = 1
) -> Calibration:
    """Fit Platt scaling on held-out margins, weighting each by `counts`.

    Targets are smoothed towards 0.5 with one pseudo-count per class, so the fit stays finite when
    the classes are separable. With no examples, every probability is 0.5.
    """
    if not len(margins):
        return Calibration()
    num_positive = np.sum(counts * is_positive)
    num_negative = np.sum(counts * ~is_positive)
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    mean = np.mean(margins)
    stddev = np.std(margins) + 1e-9
    inputs = np.column_stack([(margins - mean) / stddev, np.ones(len(margins))])

    def log_loss(weights: np.ndarray) -> float:
        return np.sum(
            counts * (np.logaddexp(0, inputs @ weights) - targets * (inputs @ weights))
        )

    weights = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities) * counts
        ) @ inputs + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, inputs.T @ (counts * (targets - probabilities))
        )
        weights = min(
            (weights + newton_step / 2**halvings for halvings in range(8)), key=log_loss
        )
    slope = weights[0] / stddev
    return Calibration(float(slope), float(weights[1] - slope * mean))


def threshold_for_recall(
    positive_probabilities: np.ndarray, recall: float, counts: np.ndarray | int = 1
) -> float:
    """Return the highest threshold, capped at 0.5, that achieves at least the given `recall`.

    `counts` is the number of positive examples that each probability represents.
    """
    order = np.argsort(positive_probabilities)
    counts = np.broadcast_to(counts, order.shape)[order]
    max_false_negatives = int(counts.sum() * (1 - recall))
    return float(
        min(
            [
                0.5,
                *positive_probabilities[order][counts.cumsum() > max_false_negatives][
                    :1
                ],
            ]
        )
    )
