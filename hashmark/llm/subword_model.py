"""A NumPy bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams and classified by a linear softmax
layer. A misspelt word shares most n-grams with the correct spelling, so their embeddings are similar. N-grams are
hashed into a single embedding table, and each training step updates only the rows used by its batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hashmark.llm.subwords import NgramBags, SubwordBuckets
from hashmark.llm.words import split_normalised_words

BUCKET_BITS = 20
NGRAM_SIZES = range(3, 8)
DIMENSIONS = 8

_BATCH_SIZE = 64
_EPOCHS = 4
_MIN_TRAINING_STEPS = 100
# An n-gram makes up about 1/1000 of a text, so embeddings must learn correspondingly faster than the softmax weights.
_VECTOR_RATE, _SOFTMAX_RATE = 1000.0, 0.1
_BIAS_LEARNING_RATE = 0.2
_MAX_DROPOUT = 0.5
# G statistic at which an embedding row gets half the full learning rate.
_EVIDENCE_HALF_SATURATION = 40
# Pseudocounts for the clean and toxic classes. They determine the prediction when there is no training data.
_PRIOR_COUNTS = (2, 1)
_EPSILON = 1e-18
_TABLE_PARTITIONS = 16


class SubwordModel(NamedTuple):
    """An embedding per hash bucket, and a softmax layer that classifies the mean embedding as clean or toxic."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def gradients(
        self, bags: NgramBags, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the summed cross-entropy with respect to the bags' embeddings, the weights and the bias."""
        # Both layers are linear and only the difference between the two logits matters, so take it before averaging.
        embeddings = self.embeddings.take(bags.buckets, axis=0)
        signs = np.array([-1, 1], self.weights.dtype)
        weight_diff = self.weights @ signs
        errors = (
            logistic(bags.times(embeddings @ weight_diff) + self.bias @ signs) - labels
        )
        bucket_errors = bags.transposed_times(errors).astype(embeddings.dtype)
        return (
            np.outer(bucket_errors, weight_diff),
            np.outer(bucket_errors @ embeddings, signs),
            errors.sum() * signs,
        )

    def scorer(self) -> Scorer:
        """Collapse the two layers into one coefficient per bucket for inference."""
        return Scorer(
            self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]),
            float(self.bias[1] - self.bias[0]),
        )


class Scorer(NamedTuple):
    """An inference-only linear model: a log-odds coefficient per bucket, plus a bias."""

    effects: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = split_normalised_words(texts)
        subwords = SubwordBuckets.of(words, NGRAM_SIZES, BUCKET_BITS)
        means = subwords.text_sums(words, self.effects) / np.maximum(
            subwords.text_counts(words), 1
        )
        return logistic(means + self.bias)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function, which is equivalent to a two-class softmax."""
    return (1 + np.tanh(log_odds / 2)) / 2


def build_ngram_bags(texts: pa.Array) -> NgramBags:
    """Build a bag of hashed character n-grams from the normalised words of each text."""
    words = split_normalised_words(texts)
    return NgramBags.of(
        *SubwordBuckets.of(words, NGRAM_SIZES, BUCKET_BITS).in_texts(words), len(texts)
    )


def train(texts: pa.Array, labels: np.ndarray) -> SubwordModel:
    """Jointly fit the embeddings and the softmax layer with AdaGrad, minimising cross-entropy on 0/1 labels."""
    rng = np.random.default_rng(0)
    weights = np.linalg.qr(rng.normal(size=(DIMENSIONS, 2)))[0].astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + _PRIOR_COUNTS).astype(np.float32)
    model = SubwordModel(
        np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32), weights, bias
    )
    batches = [
        (
            build_ngram_bags(texts.slice(start, _BATCH_SIZE)).compressed(),
            labels[start : start + _BATCH_SIZE],
        )
        for start in range(0, len(labels), _BATCH_SIZE)
    ]
    if not batches:
        return model

    learning_rates = _VECTOR_RATE * _learning_rate_scales(batches)
    num_steps = max(_EPOCHS * len(batches), _MIN_TRAINING_STEPS)
    embedding_accum = np.full(2**BUCKET_BITS, _EPSILON, np.float32)
    weight_accum = _EPSILON
    bias_accum = _EPSILON
    for step in range(num_steps):
        (decompress, batch_labels), decay = (
            batches[step % len(batches)],
            1 - step / num_steps,
        )
        bags = decompress()
        embedding_grad, weight_grad, bias_grad = model.gradients(
            _apply_ngram_dropout(bags, rng), batch_labels
        )
        rows = bags.buckets
        embedding_accum[rows] += np.einsum("ij,ij->i", embedding_grad, embedding_grad)
        weight_accum = weight_accum + np.sum(weight_grad**2)
        bias_accum = bias_accum + np.sum(bias_grad**2)
        embedding_grad *= (
            decay * learning_rates[rows] / np.sqrt(embedding_accum[rows])
        )[:, None]
        model.embeddings[rows] = model.embeddings.take(rows, axis=0) - embedding_grad
        weights -= decay * _SOFTMAX_RATE * weight_grad / np.sqrt(weight_accum)
        bias -= decay * _BIAS_LEARNING_RATE * bias_grad / np.sqrt(bias_accum)
    return model


def _learning_rate_scales(
    batches: list[tuple[Callable[[], NgramBags], np.ndarray]],
) -> np.ndarray:
    """Return a learning rate multiplier per embedding row that rises smoothly with its n-gram's class association (G-test).

    Toxic words are a small part of a text. With a uniform rate, the model would overfit on the thousands of other n-grams.
    """
    doc_freqs = np.zeros((2, 2**BUCKET_BITS), np.float32)
    for decompress, labels in batches:
        bags = decompress()
        flat_indices = (
            np.repeat(labels, np.diff(bags.offsets)) * len(bags.buckets) + bags.columns
        )
        doc_freqs[:, bags.buckets] += np.bincount(
            flat_indices, minlength=2 * len(bags.buckets)
        ).reshape(2, -1)
    class_counts = sum(np.bincount(labels, minlength=2) for _, labels in batches)

    def compute_scales(observed: np.ndarray) -> np.ndarray:
        expected = (
            observed.sum(axis=0)
            * (class_counts / class_counts.sum()).astype(np.float32)[:, None]
        )
        evidence = 1 + 2 * np.sum(
            observed * np.log((observed + _EPSILON) / (expected + _EPSILON)), axis=0
        )
        return evidence**3 / (evidence**3 + _EVIDENCE_HALF_SATURATION**3)

    return np.concatenate(
        [compute_scales(chunk) for chunk in np.hsplit(doc_freqs, _TABLE_PARTITIONS)]
    )


def _apply_ngram_dropout(bags: NgramBags, rng: np.random.Generator) -> NgramBags:
    """Zero out a random fraction of each bag's n-grams to simulate misspellings."""
    dropout_rates = np.repeat(
        rng.uniform(0, _MAX_DROPOUT, len(bags.offsets) - 1), np.diff(bags.offsets)
    )
    return replace(
        bags,
        shares=bags.shares
        * (rng.random(len(dropout_rates), np.float32) >= dropout_rates),
    )
