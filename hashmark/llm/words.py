"""Split a batch of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hashmark.llm.vectors import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_segment_ids,
    ranges,
    rolling_hashes,
)

_NON_ASCII_SEPARATOR = r"[^\pL\pM\pN\x00-\x7f]"
_ASCII_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch of texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in text order."""
        return self.vocabulary_hashes()[self.codes]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of ``width`` consecutive words within a text."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return (
            sizes_to_segment_ids(counts),
            rolling_hashes(self.hashes(), width)[ranges(self.offsets[:-1], counts)],
        )

    def joined(self) -> pa.Array:
        """Return each text's words joined by single spaces."""
        return pc.binary_join(
            list_array(self.vocabulary.take(self.codes), self.offsets), " "
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_empty = codes == pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        encoded.dictionary,
        codes[~is_empty],
        offsets - np.searchsorted(np.flatnonzero(is_empty), offsets),
    )


def split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of letters, marks and digits."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    )
    normalised = np.frombuffer(
        data.tobytes().translate(_ASCII_NORMALISATION_TABLE), np.uint8
    )
    words = split_words(binary_array(normalised, offsets).view(pa.string()))
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return TokenizedTexts(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.codes], words.offsets
    )
