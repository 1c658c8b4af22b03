"""Sparse multinomial logistic regression by follow-the-regularised-leader (McMahan, 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelscope.llm.arrays import RaggedArray

_TEMPERATURE_GRID = np.geomspace(1 / 32, 32, 401)


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR layout: per-row indices in `features` and the matching `values`."""

    features: RaggedArray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix product with `weights`, which has one row per feature."""
        terms = (column[self.features.values] * self.values for column in weights.T)
        return np.stack(
            [RaggedArray(term, self.features.offsets).sums() for term in terms], axis=1
        )


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimizer with an elastic-net penalty.

    The state is an array of shape (2, features, classes) holding the adjusted gradient sums (z) and
    the squared gradient sums (n). Weights are derived from it in closed form and are exactly zero
    unless the magnitude of z exceeds `l1`.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        batch: SparseRows,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        """Update `state` in place from one mini-batch of labeled, weighted examples."""
        active_features, local_indices = np.unique(
            batch.features.values, return_inverse=True
        )
        weights = self.weights(state[:, active_features])
        errors = softmax(
            SparseRows(
                RaggedArray(local_indices, batch.features.offsets), batch.values
            ).dot(weights)
        )
        errors[np.arange(len(labels)), labels] -= 1
        terms = (
            np.repeat(error * sample_weights, batch.features.lengths)
            for error in errors.T
        )
        gradient = np.stack(
            [np.bincount(local_indices, term * batch.values) for term in terms], axis=1
        )
        n_old = state[1, active_features]
        n_new = n_old + gradient**2
        state[0, active_features] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
        )
        state[1, active_features] = n_new


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    return np.exp(_log_softmax(logits))


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Return the softmax temperature that maximizes the likelihood of held-out examples.

    Returns 1 if there are no examples or fewer than two classes. As in Platt scaling, targets are
    smoothed by sample size, so a perfectly classified sample does not make the model overconfident.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    targets = (
        (num_examples * np.eye(num_classes)[labels] + 1)
        / (num_examples + num_classes)
        * sample_weights[:, None]
    )
    log_likelihoods = [
        np.sum(targets * _log_softmax(logits / t)) for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmax(log_likelihoods)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
