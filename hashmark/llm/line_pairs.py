"""Batched edit-similarity checks for pairs drawn from one set of lines, with cheap, lossless pruning.

The common prefix and suffix of a pair need no edits and are trimmed. In the remainder, each character of the longer
line outside a longest common subsequence (LCS) costs one edit, which gives a lower bound on the edit distance. The
LCS is computed with a bit-parallel algorithm (Crochemore et al., 2001), restricted to the diagonal band that contains
every alignment within the edit limit. Each approximation here can only overestimate the LCS, so the bound stays
valid. The remaining pairs are verified by ``edit_distance``.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hashmark.llm.edit_distance import within_distance
from hashmark.llm.lines import Lines
from hashmark.llm.vectors import sizes_to_offsets, run_starts

_WORD_BITS = 64
# Characters are compared on this many low bits only. One extra sentinel symbol matches nothing.
_SYMBOL_BITS = 5
_NO_SYMBOL = 2**_SYMBOL_BITS
_WORDS_PER_CHUNK = 2**14
# Skip the LCS filter outside these limits: exact alignment is cheaper when there are few machine words to
# vectorise over, and it tries narrow bands before a very wide one.
_FEWEST_WORDS, _WIDEST_BAND = 64, 64


class LinePairs:
    """Checks pairs of lines for edit similarity, indexing the lines once for all pairs."""

    def __init__(self, lines: Lines, percent: int) -> None:
        self._points = np.pad(
            lines.points, (_WORD_BITS, 2 * _WORD_BITS - len(lines.points) % _WORD_BITS)
        )
        self._starts = lines.offsets[:-1] + _WORD_BITS
        self._sizes = lines.sizes()
        self._percent = percent
        self._stretches, self._places = sliding_window_view(
            self._points, _WORD_BITS
        ), _build_symbol_bitmasks(self._points)

    def similar(self, pairs: np.ndarray) -> np.ndarray:
        """Return the equivalent of ``are_similar`` for a 2 x N array of line indices."""
        pairs = np.where(np.less_equal(*self._sizes[pairs]), pairs, pairs[::-1])
        starts = self._starts[pairs]
        sizes = self._sizes[pairs]
        max_edits = sizes[1] * (100 - self._percent) // 100
        prefix_lengths = self._shared(starts, sizes[0], 1)
        starts = starts + prefix_lengths
        sizes = sizes - prefix_lengths
        sizes -= self._shared(starts + sizes - _WORD_BITS, sizes[0], -1)

        is_similar = sizes[1] <= max_edits
        candidates = np.flatnonzero(~is_similar & (sizes[1] - sizes[0] <= max_edits))
        candidates = candidates[
            self._possible(
                starts[:, candidates], sizes[:, candidates], max_edits[candidates]
            )
        ]
        if len(candidates):
            bounds = zip(
                starts[:, candidates].tolist(), (starts + sizes)[:, candidates].tolist()
            )
            sides = (
                [self._points[start:end] for start, end in zip(*side)]
                for side in bounds
            )
            is_similar[candidates] = within_distance(*sides, max_edits[candidates])
        return is_similar

    def _shared(
        self, starts: np.ndarray, max_lengths: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each pair's common prefix (``direction`` 1) or suffix (-1) length, from the windows at ``starts``."""
        lengths = np.zeros_like(max_lengths)
        active = np.arange(len(max_lengths))
        while len(active):
            mismatches = np.not_equal(
                *self._stretches[starts[:, active] + direction * lengths[active]]
            )[:, ::direction]
            match_lengths = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), _WORD_BITS
            )
            lengths[active] += match_lengths
            active = active[
                (match_lengths == _WORD_BITS) & (lengths[active] < max_lengths[active])
            ]
        return np.minimum(lengths, max_lengths)

    def _possible(
        self, starts: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (shorter, longer) substring pairs that the LCS bound does not rule out."""
        length_diffs = sizes[1] - sizes[0]
        is_candidate = np.ones(len(max_edits), bool)
        margins = (max_edits - length_diffs) // 2
        band_starts = (starts[1] - margins) // _WORD_BITS
        band_widths = (
            (starts[1] + length_diffs + margins + _WORD_BITS - 1) // _WORD_BITS
            - band_starts
            + 1
        )
        order = np.lexsort((band_starts, band_widths))
        order = order[band_widths[order] <= _WIDEST_BAND]
        chunk_starts = run_starts(
            np.log2(band_widths[order]).astype(int),
            np.cumsum(band_widths[order]) // _WORDS_PER_CHUNK,
        )
        for chunk in np.split(order, chunk_starts)[1:]:
            word_indices = (
                band_starts[chunk] + np.arange(band_widths[chunk[-1]])[:, None]
            )
            is_candidate[chunk] = self._within(
                starts[:, chunk], sizes[:, chunk], max_edits[chunk], word_indices
            )
        return is_candidate

    def _within(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        max_edits: np.ndarray,
        word_indices: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair may be within its edit limit, using a banded bit-parallel LCS.

        Each column of ``word_indices`` is one pair's band over the longer substring. A set bit in ``unmatched``
        marks a character with no match so far. The number of these above the diagonal that ends at the last cell
        of the DP table never decreases, so a pair is rejected as soon as that number exceeds its limit.
        """
        is_candidate = np.ones(len(max_edits), bool)
        active = np.arange(len(max_edits))
        ends = starts + sizes
        unmatched = ~_prefix_mask(starts[1], word_indices)
        remaining = sizes[0]
        while word_indices.size >= _FEWEST_WORDS:
            symbols = self._stretches[ends[0, active] - remaining] & _NO_SYMBOL - 1
            partial_rows = np.flatnonzero(remaining < _WORD_BITS)
            symbols[partial_rows] = np.where(
                np.arange(_WORD_BITS) < remaining[partial_rows, None],
                symbols[partial_rows],
                _NO_SYMBOL,
            )
            self._advance(unmatched, symbols, word_indices)
            remaining = np.maximum(remaining - _WORD_BITS, 0)
            edits = np.bitwise_count(
                unmatched & _prefix_mask(ends[1, active] - remaining, word_indices)
            )
            slack = max_edits - edits.sum(axis=0, dtype=np.int64)
            is_candidate[active], undecided = slack >= 0, (slack >= 0) & (
                slack < remaining
            )
            active = active[undecided]
            remaining = remaining[undecided]
            max_edits = (max_edits - edits[0])[undecided]
            word_indices = word_indices.compress(undecided, axis=1) + 1
            unmatched = unmatched.compress(undecided, axis=1)
            unmatched[:-1], unmatched[-1] = unmatched[1:], ~np.uint64(0)
        return is_candidate

    def _advance(
        self, unmatched: np.ndarray, symbols: np.ndarray, word_indices: np.ndarray
    ) -> None:
        """Update ``unmatched`` in place with one block of symbols from each pair's shorter substring.

        Carries propagate only as far as the next word.
        """
        (matches, sums), flat_indices = np.empty(
            (2, *word_indices.shape), np.uint64
        ), np.empty_like(word_indices)
        upper_matches = matches[:-1]
        upper_sums = sums[:-1]
        lower_sums = sums[1:]
        for row_offsets in np.multiply(
            symbols.T, self._places.shape[1], dtype=np.intp, order="C"
        ):
            self._places.take(
                np.add(row_offsets, word_indices, flat_indices),
                out=matches,
                mode="clip",
            )
            matches &= unmatched
            np.add(unmatched, matches, sums)
            lower_sums += upper_sums < upper_matches
            unmatched ^= matches
            unmatched |= sums


def _build_symbol_bitmasks(code_points: np.ndarray) -> np.ndarray:
    """Build one bitmask per symbol, with a bit set at each position where the symbol occurs."""
    bitmasks = np.zeros((_NO_SYMBOL + 1, len(code_points) // _WORD_BITS), np.uint64)
    bitmasks[0] = ~np.uint64(0)
    for bit in (2**power for power in range(_SYMBOL_BITS)):
        has_bit = np.packbits(
            code_points.astype(np.uint8, copy=False) & bit, bitorder="little"
        ).view("<u8")
        np.bitwise_and(bitmasks[:bit], has_bit, out=bitmasks[bit : 2 * bit])
        bitmasks[:bit] ^= bitmasks[bit : 2 * bit]
    return bitmasks


def _prefix_mask(positions: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
    return ~(
        ~np.uint64(0)
        << np.clip(positions - word_indices * _WORD_BITS, 0, _WORD_BITS).astype(
            np.uint64
        )
    )
