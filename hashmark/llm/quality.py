"""A fastText-style quality classifier with supervised subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed words, word bigrams and character n-grams. A softmax
layer classifies that mean, and both layers are trained with stochastic gradient descent. Case and punctuation are
preserved because they are the strongest signals of low-quality text. A word that repeats the previous word is
replaced with a marker token, so that all such repetitions share the same embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hashmark.llm.documents import score_texts
from hashmark.llm.examples import MAX_EXAMPLES, fit_in_shards
from hashmark.llm.subwords import NgramBags, SubwordBuckets
from hashmark.llm.vectors import sizes_to_segment_ids
from hashmark.llm.words import TokenizedTexts, split_words

BUCKET_BITS = 18
NGRAM_SIZES = range(2, 5)
DIMENSIONS = 16

_EPOCHS = 5
_MIN_STEPS = 5000
_VECTOR_RATE, _SOFTMAX_RATE = 0.5, 0.005
_TEXTS_PER_CHUNK = 128
_REPEAT_MARKER = "〃"


class QualityModel(NamedTuple):
    """One embedding per hash bucket, and a softmax layer that classifies their mean as low or high quality."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def gradients(
        self, buckets: np.ndarray, frequencies: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one text's cross-entropy gradients for the embeddings of its ``buckets``, the weights and the bias."""
        mean_embedding = frequencies @ self.embeddings.take(buckets, axis=0)
        errors = _softmax(mean_embedding @ self.weights + self.bias)
        errors[label] -= 1
        return (
            np.outer(frequencies, self.weights @ errors),
            np.outer(mean_embedding, errors),
            errors,
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train the classifier on the full text of the documents whose ``quality`` label is 0 or 1.

    Null ids and labels are skipped. Each id contributes one text, and texts are deduplicated per label.
    Other columns are ignored. Without training examples, every text scores 0.5.

    Args:
        max_examples: the maximum number of labelled documents to train on, sampled by a hash of their ids.
    """
    return fit_in_shards(docs, labels, "quality", train, max_examples)


def quality_score(model: QualityModel, column: str = "text") -> Column:
    """Return the probability that the full text is high quality.

    No other column is read or modified, so identical texts get the same score. Null, empty and blank texts have a
    zero mean embedding and are scored by the bias alone. A very long text is scored in a single task, in linear time.
    """
    # Both layers are linear, so precompute their product instead of multiplying for every text.
    return score_texts(
        partial(
            _predict_probabilities, model.weights.T @ model.embeddings.T, model.bias
        ),
        column,
    )


def extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk_start in range(0, len(texts), _TEXTS_PER_CHUNK):
        words, subwords, bigrams = _tokenize_and_hash(
            chunk := texts.slice(chunk_start, _TEXTS_PER_CHUNK)
        )
        bags = NgramBags.of(*np.hstack([subwords.in_texts(words), bigrams]), len(chunk))
        buckets = bags.buckets[bags.columns]
        yield from (
            (buckets[start:end], bags.shares[start:end])
            for start, end in pairwise(bags.offsets)
        )


def train(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Minimize cross-entropy with SGD over shuffled examples, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    features = list(extract_features(texts))
    weights = np.linalg.qr(rng.normal(size=(DIMENSIONS, 2)))[0].astype(np.float32)
    bias = np.zeros(2, np.float32)
    model = QualityModel(
        np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32), weights, bias
    )
    if not features:
        return model
    order = np.concatenate(
        [
            rng.permutation(len(labels))
            for _ in range(max(_EPOCHS, _MIN_STEPS // len(labels)))
        ]
    )
    for step, example_index in enumerate(order):
        (buckets, frequencies), decay = features[example_index], 1 - step / len(order)
        embedding_grad, weight_grad, bias_grad = model.gradients(
            buckets, frequencies, labels[example_index]
        )
        # Normalize the update so that the mean embedding moves the same distance regardless of the feature count.
        embedding_grad *= decay * _VECTOR_RATE / (frequencies @ frequencies or 1)
        model.embeddings[buckets] = (
            model.embeddings.take(buckets, axis=0) - embedding_grad
        )
        weights -= decay * _SOFTMAX_RATE * weight_grad
        bias -= decay * _SOFTMAX_RATE * bias_grad
    return model


def _tokenize_and_hash(
    texts: pa.Array,
) -> tuple[TokenizedTexts, SubwordBuckets, np.ndarray]:
    """Return the tokenized words, their subword buckets, and the text index and bucket of each word bigram."""
    words = split_words(texts)
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(sizes_to_segment_ids(words.counts()), prepend=-1) == 0
    )
    codes = np.where(is_repeat, len(words.vocabulary), words.codes)
    words = TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([_REPEAT_MARKER])]),
        codes,
        words.offsets,
    )
    text_indices, hashes = words.shingles(2)
    bigrams = np.stack(
        [text_indices, (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)]
    )
    return (
        words,
        SubwordBuckets.of(words, NGRAM_SIZES, BUCKET_BITS, whole_words=True),
        bigrams,
    )


def _predict_probabilities(
    effects: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> np.ndarray:
    words, subwords, (text_indices, bigram_buckets) = _tokenize_and_hash(texts)
    logit_sums = [
        subwords.text_sums(words, coefs)
        + np.bincount(text_indices, coefs.take(bigram_buckets), len(texts))
        for coefs in effects
    ]
    feature_counts = subwords.text_counts(words) + np.bincount(
        text_indices, minlength=len(texts)
    )
    return _softmax((logit_sums / np.maximum(feature_counts, 1)).T + bias)[:, 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
