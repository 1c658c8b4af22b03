"""Multiple-instance logistic regression: a bag is positive if any of its instances is.

An instance is positive with probability sigmoid(logit), and a bag with probability one minus the
product of its instances' complements. Equivalently, each instance adds softplus(logit) to its bag's
hazard, and the bag's probability is 1 - exp(-hazard).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelscope.llm.arrays import RaggedArray

_TRAINING_STEPS = 600
_INITIAL_LEARNING_RATE = 0.3
# Decay rate (1 - beta) of Adam's first and second moment estimates.
_DECAY_RATE = 0.1
_EPSILON = 1e-12


def hazard(logits: np.ndarray | float) -> np.ndarray:
    """Return softplus(logits), each instance's contribution to the hazard of its bag."""
    return np.logaddexp(0, logits)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert instance or bag hazards to probabilities of the positive class."""
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class Bags:
    """Labelled bags of instances with binary features.

    Attributes:
        worth: The sample weight of each bag.
        sizes: The number of instances in each bag, including those without features.
        features: Feature indices, with one row per instance that has at least one feature.
        homes: The bag index of each row in `features`.
    """

    labels: np.ndarray
    worth: np.ndarray
    sizes: np.ndarray
    features: RaggedArray
    homes: np.ndarray

    def gradient(self, bias: float, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gradient of the negative log-likelihood with respect to bias and weights."""
        n_bags = len(self.labels)
        instance_hazards = hazard(
            bias
            + RaggedArray(weights[self.features.values], self.features.offsets).sums()
        )
        n_featureless = self.sizes - np.bincount(self.homes, minlength=n_bags)
        bag_hazards = n_featureless * hazard(bias) + np.bincount(
            self.homes, instance_hazards, n_bags
        )
        grad_hazard = self.worth * (
            1 - self.labels / hazard_to_probability(np.maximum(bag_hazards, _EPSILON))
        )
        grad_logit = grad_hazard[self.homes] * hazard_to_probability(instance_hazards)
        grad_bias = grad_logit.sum() + (
            grad_hazard * n_featureless
        ).sum() * hazard_to_probability(hazard(bias))
        grad_terms = np.repeat(grad_logit, self.features.lengths)
        return grad_bias, np.bincount(self.features.values, grad_terms, len(weights))


def fit_noisy_or(bags: Bags, l1_penalties: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit and return the bias and non-negative weights, with a per-weight L1 penalty.

    The objective is non-convex. Adam starts from zero weights, so all instances initially score the
    same, and its learning rate decays linearly to zero over a fixed number of full-batch steps.
    """
    base_rate = (bags.worth @ bags.labels + 0.5) / (bags.worth @ bags.sizes + 2)
    params = np.append(np.zeros(len(l1_penalties)), np.log(min(base_rate, 0.25)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad_bias, grad_weights = bags.gradient(params[-1], params[:-1])
        gradient = np.append(grad_weights + l1_penalties, grad_bias)
        first_moment += _DECAY_RATE * (gradient - first_moment)
        second_moment += _DECAY_RATE * (gradient**2 - second_moment)
        params -= (
            _INITIAL_LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + _EPSILON)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return float(params[-1]), params[:-1]
