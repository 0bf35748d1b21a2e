"""Positive-unlabelled (PU) learning of a linear classifier.

Unlabelled examples contain both classes, so the loss on negatives is estimated as the unlabelled
loss minus the class prior times the loss on positives. Overfitting the positives drives this
estimate below zero, which is impossible for a true loss. Following Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017), the estimate is clipped at
zero, and the optimiser takes a gradient ascent step on it whenever it is negative.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Standard Adam decay rates (beta1, beta2) for the first and second moment estimates.
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999


class SparseExamples(NamedTuple):
    """Sparse binary features as (``row``, ``feature``) pairs, with a ``count`` per example."""

    row: np.ndarray
    feature: np.ndarray
    count: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each example's feature weights plus the bias (the last weight)."""
        return (
            np.bincount(self.row, weights[self.feature], len(self.count)) + weights[-1]
        )

    def loss(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating all examples as negative.

        The loss for positive labels is one minus this value.
        """
        scores = sigmoid(self.margins(weights))
        sample_weights = self.count / self.count.sum()
        margin_grad = sample_weights * scores * (1 - scores)
        feature_grad = np.bincount(
            self.feature, margin_grad[self.row], len(weights) - 1
        )
        return sample_weights @ scores, np.append(feature_grad, margin_grad.sum())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def non_negative_risk(
    weights: np.ndarray,
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk estimate and the gradient for the next descent step."""
    positive_loss, positive_grad = positives.loss(weights)
    unlabelled_loss, unlabelled_grad = unlabelled.loss(weights)
    positive_risk = prior * (1 - positive_loss)
    negative_risk = unlabelled_loss - prior * positive_loss
    negative_risk_grad = unlabelled_grad - prior * positive_grad
    if negative_risk < 0:
        return positive_risk, -negative_risk_grad
    return positive_risk + negative_risk, negative_risk_grad - prior * positive_grad


def fit(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    num_features: int,
    num_steps: int = 300,
    learning_rate: float = 0.1,
    l1_penalty: float = 1e-6,
) -> np.ndarray:
    """Train with full-batch Adam and return the feature weights followed by the bias.

    Feature weights stay non-negative, so adding benign text to an example never lowers its score.
    """
    weights = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, num_steps + 1):
        _, gradient = non_negative_risk(weights, positives, unlabelled, prior)
        gradient[:-1] += l1_penalty
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-12
        weights -= learning_rate * first_moment / (1 - _MOMENTUM**step) / scale
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
