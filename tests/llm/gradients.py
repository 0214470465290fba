"""Helpers for checking model gradients against finite differences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def make_random_model(
    model_cls: type, num_embeddings: int, embedding_dim: int
) -> tuple:
    """Create a model with random double-precision embeddings, weights and bias."""
    rng = np.random.default_rng(1)
    return model_cls(
        rng.normal(0, 3, (num_embeddings, embedding_dim)),
        rng.normal(size=(embedding_dim, 2)),
        rng.normal(size=2),
    )


def reference_probabilities(model: tuple, feature_ids: list[int]) -> np.ndarray:
    """Mean-pool a text's feature embeddings, then apply the linear layer and softmax."""
    exp_logits = np.exp(
        model.embeddings[feature_ids].sum(axis=0)
        / max(len(feature_ids), 1)
        @ model.weights
        + model.bias
    )
    return exp_logits / exp_logits.sum()


def assert_gradients_match(
    model: tuple,
    embedding_rows: np.ndarray,
    gradients: tuple,
    loss_fn: Callable[[], float],
) -> None:
    """Assert that the gradients for ``embedding_rows``, the weights and the bias match central differences of ``loss_fn``."""
    for params, gradient in zip(model, gradients):
        for index, derivative in np.ndenumerate(gradient):
            index = (
                (embedding_rows[index[0]], index[1])
                if params is model.embeddings
                else index
            )
            original, losses = params[index], []
            for step in (1e-5, -1e-5):
                params[index] = original + step
                losses.append(loss_fn())
            params[index] = original
            assert abs(derivative - (losses[0] - losses[1]) / 2e-5) < 1e-5
