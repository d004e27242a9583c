"""A second-order factorisation machine binary classifier (Rendle, "Factorization machines", 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log, tanh
from typing import NamedTuple

import numpy as np


class Features(NamedTuple):
    """A sparse feature vector with unique indices."""

    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """Row i of ``weights`` holds the linear weight of feature i, followed by its latent factors.

    The interaction weight of two features is the inner product of their factors.
    """

    bias: float
    weights: np.ndarray

    def margin(self, features: Features) -> float:
        """Return the log-odds of the positive class."""
        return self._forward(features)[0]

    def probability(self, features: Features) -> float:
        return _sigmoid(self.margin(features))

    def _forward(self, features: Features) -> tuple[float, np.ndarray, np.ndarray]:
        # Compute pairwise interactions in linear time as (square of sum - sum of squares) / 2.
        scaled = self.weights[features.indices] * features.values[:, None].astype(
            np.float64
        )
        sums = scaled.sum(axis=0)
        interactions = (sums[1:] @ sums[1:] - np.square(scaled[:, 1:]).sum()) / 2
        return self.bias + sums[0] + interactions, scaled, sums

    @classmethod
    def fit(
        cls,
        examples: Sequence[Features],
        labels: Sequence[int],
        n_features: int,
        rank: int = 8,
        epochs: int = 6,
        learning_rate: float = 0.1,
        weight_decay: float = 1e-3,
        seed: int = 0,
    ) -> FactorisationMachine:
        """Minimise log loss with AdaGrad. Features unseen in training keep zero weights."""
        rng = np.random.default_rng(seed)
        weights = np.zeros((n_features, 1 + rank), np.float32)
        seen_mask = np.zeros(n_features, bool)
        for example in examples:
            seen_mask[example.indices] = True
        weights[seen_mask, 1:] = rng.normal(0, 0.02, (seen_mask.sum(), rank))
        model = cls(log((sum(labels) + 1) / (len(labels) - sum(labels) + 1)), weights)

        # A nonzero initial accumulator keeps a rare word's first steps proportional to its small value.
        grad_sq_sums = np.full_like(weights, 0.1)
        for _ in range(epochs):
            for example_idx in rng.permutation(len(examples)):
                indices, values = example = examples[example_idx]
                margin, scaled, sums = model._forward(example)
                partials = sums - scaled
                partials[:, 0] = 1
                error = _sigmoid(margin) - labels[example_idx]
                gradient = (
                    error * values[:, None] * partials + weight_decay * weights[indices]
                )
                grad_sq_sums[indices] = updated_sq_sums = grad_sq_sums[
                    indices
                ] + np.square(gradient)
                weights[indices] -= learning_rate * gradient / np.sqrt(updated_sq_sums)
        return model


def _sigmoid(margin: float) -> float:
    return (1 + tanh(margin / 2)) / 2
