"""Suffix array and longest common prefix (LCP) construction for the Burrows-Wheeler index of one text shard."""

from __future__ import annotations

import numpy as np

from hashmark.llm.vectors import ranges

SYMBOL_BITS = 9


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by at least their first ``depth`` symbols, using prefix doubling."""
    ranks = symbols.astype(np.uint64)
    bits = SYMBOL_BITS
    prefix_length = 1
    while True:
        keys = ranks << np.uint64(bits)
        keys[:-prefix_length] |= ranks[prefix_length:]
        bits, prefix_length = 2 * bits, 2 * prefix_length
        if prefix_length == 2 < depth:
            ranks = keys
            continue
        order, sorted_keys = _stable_sort(keys, bits)
        dense_ranks = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        if (
            prefix_length >= depth
            or not len(dense_ranks)
            or dense_ranks[-1] == len(dense_ranks)
        ):
            return order
        ranks[order[0]], ranks[order[1:]] = 0, dense_ranks.view(np.uint64)
        bits = int(dense_ranks[-1]).bit_length()


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Suffixes that start with a given string form an interval, and backward search on the BWT gives the
    interval of that string with any symbol prepended. Intervals are extended breadth-first, so the first one
    to end at a boundary determines the LCP there. An interval that ends at a visited boundary is pruned,
    since neither it nor its extensions add information. Boundaries not reached in ``limit`` steps lie inside
    a repeated substring. The algorithm is from Beller, Gog, Ohlebusch and Schnattinger (2013).

    The text must end with a sentinel symbol smaller than all others. The result has a trailing 0 for
    the boundary after the last suffix.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.append(
        -1, np.where(same_symbol, symbol_order[:-1], -1)
    )
    next_occurrence[symbol_order] = np.append(
        np.where(same_symbol, symbol_order[1:], size), size
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = ranges(starts, widths)
        # A symbol's first and last occurrences in an interval give the bounds of its extended interval.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = lcp[ends] == limit
        starts, ends = starts[unvisited], ends[unvisited]
        if not len(starts):
            break
        lcp[ends] = length
    return lcp


def _stable_sort(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of the keys, and the sorted keys."""
    index_bits = np.uint64(len(keys).bit_length())
    if bits + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (np.uint64(1) << index_bits) - np.uint64(1)).view(
        np.int64
    ), packed >> index_bits
