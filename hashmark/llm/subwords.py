"""Sparse bag-of-subwords features built from the hashed character n-grams of each word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.llm.vectors import (
    GOLDEN_GAMMA,
    code_points,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    run_starts,
)
from hashmark.llm.words import TokenizedTexts


@dataclass(frozen=True)
class SubwordBuckets:
    """The subword hash buckets of a vocabulary. Word ``i`` maps to ``buckets[offsets[i]:offsets[i + 1]]``."""

    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        words: TokenizedTexts,
        ngram_sizes: range,
        hash_bits: int,
        whole_words: bool = False,
    ) -> SubwordBuckets:
        """Hash the n-grams of each ``<word>`` to ``hash_bits`` bits. If ``whole_words`` is set, also hash the word itself."""
        padded_words = pc.binary_join_element_wise(
            "<", words.vocabulary.cast(pa.string()), ">", ""
        )
        characters = code_points(padded_words)
        lengths = pc.utf8_length(padded_words).to_numpy()
        word_offsets = sizes_to_offsets(lengths)
        shift = np.uint64(64 - hash_bits)
        remaining_chars = np.repeat(word_offsets[1:], lengths) - np.arange(
            len(characters)
        )
        valid = np.zeros((len(characters), len(ngram_sizes) + 1), bool)
        buckets = np.zeros(valid.shape, np.int32)
        hashes = np.zeros(len(characters), np.uint64)
        for size in range(1, min(ngram_sizes.stop, len(characters) + 1)):
            hashes = (
                hashes[: len(characters) - size + 1] * GOLDEN_GAMMA
                + characters[size - 1 :]
            )
            if size in ngram_sizes:
                column = size - ngram_sizes.start
                valid[:, column], buckets[: len(hashes), column] = (
                    remaining_chars >= size,
                    mix64(hashes) >> shift,
                )
        if whole_words:
            valid[word_offsets[:-1], -1], buckets[word_offsets[:-1], -1] = (
                True,
                words.vocabulary_hashes() >> shift,
            )
        return cls(
            buckets[valid],
            sizes_to_offsets(
                sum(np.maximum(lengths - size + 1, 0) for size in ngram_sizes)
                + whole_words
            ),
        )

    def in_texts(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of every subword occurrence."""
        sizes = np.diff(self.offsets)[words.codes]
        return (
            np.repeat(sizes_to_segment_ids(words.counts()), sizes),
            self.buckets[ranges(self.offsets[words.codes], sizes)],
        )

    def text_sums(self, words: TokenizedTexts, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over each text's subwords, computing each distinct word's subtotal only once."""
        return _segment_sums(
            _segment_sums(values.take(self.buckets), self.offsets).take(words.codes),
            words.offsets,
        )

    def text_counts(self, words: TokenizedTexts) -> np.ndarray:
        """Return the number of subwords in each text."""
        return _segment_sums(np.diff(self.offsets).take(words.codes), words.offsets)


@dataclass(frozen=True)
class NgramBags:
    """A sparse (CSR) matrix of relative subword frequencies, with a row per text and a column per entry in ``buckets``."""

    buckets: np.ndarray
    columns: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, text_ids: np.ndarray, buckets: np.ndarray, num_texts: int) -> NgramBags:
        """Build the matrix for ``num_texts`` texts from the text index and bucket of each subword occurrence."""
        keys = np.sort(text_ids << 32 | buckets)
        totals = np.bincount(text_ids)
        starts = run_starts(keys)
        text_ids = keys[starts] >> 32
        buckets = pa.array(keys[starts].astype(np.int32)).dictionary_encode()
        frequencies = np.diff(starts, append=len(keys)) / totals[text_ids]
        offsets = np.searchsorted(text_ids, np.arange(num_texts + 1))
        return cls(
            buckets.dictionary.to_numpy(),
            buckets.indices.to_numpy(),
            frequencies.astype(np.float32),
            offsets,
        )

    def compressed(self) -> Callable[[], NgramBags]:
        """Compress the bags to about half their size in memory, and return a function that decompresses them."""
        buffers = [
            (pa.compress(array, "zstd", asbytes=True), array.nbytes, array.dtype)
            for array in vars(self).values()
        ]
        return lambda: NgramBags(
            *(
                np.frombuffer(pa.decompress(data, size, "zstd"), dtype)
                for data, size, dtype in buffers
            )
        )

    def times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per bucket."""
        return _segment_sums(self.shares * values.take(self.columns), self.offsets)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per text."""
        return np.bincount(
            self.columns,
            self.shares * np.repeat(values, np.diff(self.offsets)),
            len(self.buckets),
        )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=float)
    return sums
