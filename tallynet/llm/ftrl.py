"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and temperature scaling."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with learning-rate parameters and elastic-net penalties.

    The state is two matrices of shape (features, classes): the accumulated adjusted gradients ``z`` and the
    accumulated squared gradients ``n``, named as in the paper.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularized weights, which are exactly zero wherever ``abs(z) <= l1``."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, z: np.ndarray, n: np.ndarray, examples: Iterable[tuple]) -> None:
        """Update the state in place, one ``(distinct features, values, label)`` example at a time."""
        for features, values, label in examples:
            old_n = n[features]
            weights = self.weights(z[features], old_n)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            new_n = old_n + gradient**2
            z[features] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
            n[features] = new_n


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes held-out likelihood, or 1 if there are no examples or only one class.

    Label smoothing assumes one error in ``n + 2`` examples, so a perfectly classified sample cannot push the
    probabilities to 0 or 1.
    """
    n_examples, n_classes = logits.shape
    if not n_examples or n_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (n_examples + 2) / (n_classes - 1))
    targets[np.arange(n_examples), labels] = (n_examples + 1) / (n_examples + 2)
    low, high = 0.01, 100.0
    for _ in range(40):
        # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
        mid = np.sqrt(low * high)
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(np.sqrt(low * high))
