"""Batched edit similarity of line pairs, using bit-parallel banded alignment (Myers, 1999; Hyyrö, 2003)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hashmark.llm.vectors import sizes_to_offsets, run_starts

_INITIAL_MARGIN = 8
_BAND_GROWTH_FACTOR = 16
# A narrow band is worth trying only if the full one is this many times wider.
_MIN_SAVING_FACTOR = 3
_BITS_PER_CHUNK = 2**15
_COLUMNS_PER_CHUNK = 128
_COUNTERS_PER_CHUNK = 2**16
_MAX_TRIGRAM_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sentinels that match no character, used as padding before and after a line.
_BEFORE, _AFTER = -2, -1


def is_similar(left: str, right: str, percent: int) -> bool:
    """Return whether the Levenshtein distance is at most ``100 - percent`` percent of the longer line's length."""
    sides = ([np.frombuffer(line.encode("utf-32-le"), "<u4")] for line in (left, right))
    return bool(are_similar(*sides, percent)[0])


def are_similar(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], percent: int
) -> np.ndarray:
    """Vectorised ``is_similar`` for pairs of lines given as arrays of code points."""
    max_lengths = np.array([max(len(a), len(b)) for a, b in zip(left, right)], np.int64)
    return within_distance(left, right, max_lengths * (100 - percent) // 100)


def within_distance(
    left: Sequence[np.ndarray],
    right: Sequence[np.ndarray],
    limits: np.ndarray,
    margin: int = _INITIAL_MARGIN,
) -> np.ndarray:
    """Return whether the edit distance of each pair is at most its limit.

    A trigram count filter first rejects pairs that must exceed the limit. The rest are aligned in a band within
    ``margin`` of the diagonal path through the DP matrix, which resolves most similar pairs in linear time. The
    band then widens until it contains every possible alignment within the limit.
    """
    pairs = [sorted(pair, key=len) for pair in zip(left, right)]
    sizes = np.array([list(map(len, pair)) for pair in pairs], np.int64).reshape(-1, 2)
    gaps = sizes[:, 1] - sizes[:, 0]
    within_limit = np.zeros(len(pairs), bool)
    # One edit changes at most three of the longer line's trigrams.
    is_candidate = (gaps <= limits) & (
        _shared_trigram_bound(pairs, sizes) >= sizes[:, 1] - 2 - 3 * limits
    )
    pending = np.flatnonzero(is_candidate)
    full_margins = (limits - gaps) // 2
    while len(pending):
        margins = np.where(
            (gaps + 2 * margin) * _MIN_SAVING_FACTOR <= limits, margin, full_margins
        )
        # Batch pairs of similar band width, sorted by length so that long pairs are aligned together.
        widths = gaps + 2 * margins + 8
        width_buckets = np.log2(widths[pending]).astype(int)
        order = np.lexsort((sizes[pending, 0], width_buckets))
        pending = pending[order]
        starts = run_starts(
            width_buckets[order], np.cumsum(widths[pending]) // _BITS_PER_CHUNK
        )
        for start, end in pairwise([*starts, len(pending)]):
            chunk = pending[start:end]
            within_limit[chunk] = _within_band(
                [pairs[i] for i in chunk], gaps[chunk], margins[chunk], limits[chunk]
            )
        pending = pending[(~within_limit & (margins < full_margins))[pending]]
        margin *= _BAND_GROWTH_FACTOR
    return within_limit


def _shared_trigram_bound(pairs: list[list], sizes: np.ndarray) -> np.ndarray:
    """Return an upper bound on the number of trigrams each pair shares.

    Hash collisions and trigrams that span line boundaries can only increase the count.
    """
    order = np.argsort(sizes[:, 1])
    shared_counts = np.empty(len(pairs), np.int64)
    hash_bits = np.minimum(
        np.log2(sizes[order, 1] + 1).astype(int) + 3, _MAX_TRIGRAM_BITS
    )
    for start, end in pairwise(
        [
            *run_starts(hash_bits, np.cumsum(1 << hash_bits) // _COUNTERS_PER_CHUNK),
            len(pairs),
        ]
    ):
        chunk, width, histograms = order[start:end], int(hash_bits[start]), []
        for side, side_sizes in zip(zip(*(pairs[i] for i in chunk)), sizes[chunk].T):
            characters = np.concatenate([*side, np.zeros(2, np.uint32)])
            hashes = (
                (characters[:-2] * _HASH_MULTIPLIER + characters[1:-1])
                * _HASH_MULTIPLIER
                + characters[2:]
            ) * _HASH_MULTIPLIER >> 32 - width
            bins = np.repeat(np.arange(len(chunk)) << width, side_sizes) + hashes
            histograms.append(
                np.bincount(bins, minlength=len(chunk) << width).reshape(len(chunk), -1)
            )
        shared_counts[chunk] = np.minimum(*histograms).sum(axis=1)
    return shared_counts


def _within_band(
    pairs: list[list], gaps: np.ndarray, margins: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair has an alignment within its limit, inside a band that covers its margins.

    Each pair gets a bit lane, with one bit on the diagonal that ends at the DP matrix's last cell. The distance along
    it never decreases and grows by at most 1 per column, so a pair exits early once its outcome is certain.
    """
    diagonal_bits = gaps + margins
    shorter_lengths = np.array([len(shorter) for shorter, _ in pairs])
    # Matches on the diagonal are counted in place, so each lane has a byte of headroom above that bit.
    bit_positions = np.arange(
        (int((diagonal_bits + np.maximum(margins, 8)).max()) + 9) // 8 * 8
    )
    # The last bit of each lane is a guard bit that stays clear to stop carries into the next lane.
    band = bit_positions < bit_positions[-1]
    top_margin = bit_positions < margins[:, None]
    masks = np.broadcast_arrays(
        band, bit_positions == diagonal_bits[:, None], band & ~top_margin, top_margin
    )
    state = np.packbits(masks, axis=2, bitorder="little")

    # Padding both lines of a pair with the same characters does not change their distance.
    prefix = np.full(margins.max(), _BEFORE)
    suffix = np.full(len(bit_positions) + _COLUMNS_PER_CHUNK, _AFTER)
    parts = [
        part
        for (a, b), margin in zip(pairs, margins.tolist())
        for part in (prefix[:margin], b, suffix, a, suffix)
    ]
    characters = np.concatenate(parts, dtype=np.int32, casting="unsafe")
    characters = sliding_window_view(
        characters.astype(np.min_scalar_type(characters.max() + 2)), len(suffix)
    )
    row_offsets, column_offsets = (
        sizes_to_offsets(list(map(len, parts)))[:-1].reshape(len(pairs), -1).T[[0, 3]]
    )

    distances = gaps.copy()
    active = np.arange(len(pairs))
    columns_done = 0
    while True:
        undecided = (distances[active] <= limits[active]) & (
            (distances + shorter_lengths)[active] - columns_done > limits[active]
        )
        active = active[undecided]
        state = state[:, undecided]
        if not len(active):
            return distances <= limits
        row_chars = sliding_window_view(
            characters[row_offsets[active] + columns_done, :-1],
            len(bit_positions),
            axis=1,
        ).swapaxes(0, 1)
        column_chars = characters[
            column_offsets[active] + columns_done, :_COLUMNS_PER_CHUNK
        ].T[:, :, None]
        counters = _advance(
            state,
            np.packbits(
                np.equal(row_chars, column_chars, order="C"), bitorder="little"
            ),
        )
        low, high = np.take_along_axis(
            counters, diagonal_bits[active, None] // 8 + [0, 1], axis=1
        ).T.astype(int)
        distances[active] += _COLUMNS_PER_CHUNK - (
            (high << 8 | low) >> diagonal_bits[active] % 8
        )
        columns_done += _COLUMNS_PER_CHUNK


def _advance(state: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Advance all lanes, packed into one big integer, by a chunk of columns and count the matches on their diagonals.

    A DP matrix column is encoded as two bit vectors, ``vp`` and ``vn``, marking its positive and negative vertical
    deltas. ``hp`` marks positive horizontal deltas and ``d0`` zero diagonal deltas.
    """
    band, diagonal, vp, vn = (
        int.from_bytes(bits.tobytes(), "little") for bits in state
    )
    columns, size, matches = match_masks.tobytes(), state[0].size, 0
    for start in range(0, len(columns), size):
        eq = int.from_bytes(columns[start : start + size], "little") | vn
        d0 = (((eq & vp) + vp ^ vp) | eq) & band
        hp = vn | band ^ (d0 | vp)
        d0_shifted = d0 >> 1 & band
        vp, vn = d0 & vp | band ^ (d0_shifted | hp), d0_shifted & hp
        matches += d0 & diagonal
    packed = b"".join(bits.to_bytes(size, "little") for bits in (vp, vn, matches))
    state[2], state[3], counters = np.frombuffer(packed, np.uint8).reshape(
        3, *state.shape[1:]
    )
    return counters
