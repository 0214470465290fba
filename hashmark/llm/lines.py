"""Normalised text lines stored as a flat array of Unicode code points."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hashmark.llm.vectors import (
    flatten_bytes,
    sizes_to_offsets,
    split_batches_by_bytes,
    sorted_distinct,
)

SPACE = ord(" ")

_ASCII_LIMIT = 128
_NORMALISE_BATCH_BYTES = 128 * 1024


@dataclass(frozen=True)
class Lines:
    """Normalised lines, where line ``i`` is ``points[offsets[i]:offsets[i + 1]]``.

    Each line consists of its lowercased words, each followed by a space. A word is a run of letters, marks and digits.
    """

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        """Split the texts into normalised lines, preserving order.

        A text with ``n`` line feeds yields ``n + 1`` lines. Invalid UTF-8 is treated as a word separator.
        """
        data, _ = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        code_points = np.frombuffer(
            str(data, "utf-8", "replace").encode("utf-32-le"), "<u4"
        )
        alphabet = np.append(
            np.arange(_ASCII_LIMIT),
            sorted_distinct(code_points.compress(code_points >= _ASCII_LIMIT)),
        )
        lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
        lookup_table[alphabet] = [
            ord(c.lower()[0]) if category(c)[0] in "LMN" else SPACE
            for c in map(chr, alphabet)
        ]
        normalised = lookup_table.take(code_points, mode="wrap")
        line_offsets = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
        is_extra_space = normalised == SPACE
        is_extra_space[1:] &= is_extra_space[:-1].copy()
        return cls(
            normalised[~is_extra_space],
            line_offsets
            - np.searchsorted(np.flatnonzero(is_extra_space), line_offsets),
        )

    def sizes(self) -> np.ndarray:
        """Return the length of each line, excluding the trailing space."""
        return np.maximum(np.diff(self.offsets) - 1, 0)

    def with_words(self) -> Lines:
        """Return only the non-empty lines."""
        return Lines(self.points, sorted_distinct(self.offsets))

    def slice(self, start: int, end: int) -> Lines:
        """Return the lines in the range ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return Lines(self.points[offsets[0] : offsets[-1]], offsets - offsets[0])

    def split(self) -> list[np.ndarray]:
        """Return the code points of each line, excluding the trailing space."""
        return [
            self.points[start:end][:-1]
            for start, end in pairwise(self.offsets.tolist())
        ]

    def digests(self) -> pa.Array:
        """Return a 128-bit hash of each line."""
        code_points = memoryview(self.points)
        starts = self.offsets[:-1]
        bounds = zip(starts.tolist(), (starts + self.sizes()).tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(code_points[start:end]) for start, end in bounds],
            pa.binary(),
        )


def normalise_lines(lines: pa.Array) -> Lines:
    """Return ``Lines.of(lines)`` with the code points downcast to the smallest dtype that fits.

    Runs in small batches because the intermediate arrays are much larger than the result.
    """
    code_points, sizes = [], []
    for batch in split_batches_by_bytes(
        [pa.record_batch({"text": lines})], max_bytes=_NORMALISE_BATCH_BYTES
    ):
        batch_lines = Lines.of(batch["text"])
        code_points.append(
            batch_lines.points.astype(
                np.min_scalar_type(batch_lines.points.max(initial=0))
            )
        )
        sizes.append(np.diff(batch_lines.offsets))
    return Lines(np.concatenate(code_points), sizes_to_offsets(np.concatenate(sizes)))
