"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al. 2013) and elastic-net regularization.

The optimizer keeps two accumulators per feature and class: ``z`` for adjusted gradients and ``n`` for squared
gradients. Weights are derived from them in closed form and are exactly zero while ``z`` is within the L1 penalty. In
each epoch, every shard trains independently from the shared state, and the per-shard deltas are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vouchline.llm.totals import sum_over_groups

# Deltas are summed as fixed-point integers at this resolution, so the result does not depend on summation order.
RESOLUTION = 2.0**-32


@dataclass(frozen=True)
class Ftrl:
    """An FTRL optimizer with learning rate ``alpha`` / (``beta`` + sqrt(n)) and penalties ``l1`` and ``l2``."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.002
    epochs: int = 3

    def fit(
        self, examples: DataFrame, shards: int, features: int, classes: int
    ) -> np.ndarray:
        """Fit feature-by-class weights on rows of ``shard``, ``lot``, ``label``, ``features`` and ``values``."""
        state = np.zeros((2, features, classes), np.float32)
        for _ in range(self.epochs):
            deltas = sum_over_groups(
                examples, "shard", state.shape, partial(self._changes, state)
            )
            state = (state + deltas * (RESOLUTION / shards)).astype(np.float32)
        return self.weights(*state)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def _changes(self, initial_state: np.ndarray, shard: pa.Table) -> np.ndarray:
        state = initial_state.copy()
        for label, features, values in iter_examples(shard):
            z, n = state.take(features, axis=1)
            weights = self.weights(z, n)
            errors = np.exp(log_softmax(logits(values, weights)))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_n = n + gradient**2
            state[:, features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
                new_n,
            )
        return np.rint((state - initial_state) / RESOLUTION).astype(np.int64)


def iter_examples(shard: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each row's label, features and values in a deterministic order that mixes the classes."""
    ordered = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
    for label, features, values in zip(
        ordered["label"], ordered["features"], ordered["values"], strict=True
    ):
        yield label.as_py(), features.values.to_numpy(), values.values.to_numpy()


def logits(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("f,fc", values, weights)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    return scores - np.logaddexp.reduce(scores, axis=-1, keepdims=True)
