"""Greedy string tiling of two token sequences, with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hashmark.llm.vectors import sizes_to_offsets, find_true_runs, rolling_hashes

INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A run of tokens shared by a test item and a document, given by its start positions and length."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until no match of at least ``min_match`` tokens remains.

    Ties are broken by earliest position in the item, then in the document. The search length is halved whenever
    no matches remain, so short matches are only searched for among the tokens that longer ones left unmarked.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles, search_length = [], max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = [
            (-length, i, j)
            for i, j, length in _find_maximal_matches(
                item, doc, item_unmarked, doc_unmarked, search_length
            )
        ]
        heapq.heapify(heap)
        while heap:
            neg_length, i, j = heapq.heappop(heap)
            item_slice = slice(i, i - neg_length)
            doc_slice = slice(j, j - neg_length)
            unmarked = item_unmarked[item_slice] & doc_unmarked[doc_slice]
            if unmarked.all():
                item_unmarked[item_slice] = doc_unmarked[doc_slice] = False
                tiles.append(Tile(i, j, -neg_length))
                continue
            for start, end in zip(
                *(bounds.tolist() for bounds in find_true_runs(unmarked))
            ):
                if end - start >= search_length:
                    heapq.heappush(heap, (start - end, i + start, j + start))
        if search_length == min_match or item_unmarked.sum() < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` unmarked tokens that cannot be extended at either end."""
    doc_starts, doc_hashes = _hash_unmarked_windows(doc, doc_unmarked, search_length)
    order = np.argsort(doc_hashes)
    item_starts, item_hashes = _hash_unmarked_windows(
        item, item_unmarked, search_length
    )
    lows, highs = (
        np.searchsorted(doc_hashes, item_hashes, side, order)
        for side in ("left", "right")
    )
    for i, low, high in zip(
        *(values[highs > lows].tolist() for values in (item_starts, lows, highs))
    ):
        candidates = doc_starts[order[low:high]]
        if i and item_unmarked[i - 1]:
            candidates = candidates[
                (candidates == 0)
                | ~doc_unmarked[candidates - 1]
                | (doc[candidates - 1] != item[i - 1])
            ]
        for j in candidates.tolist():
            max_len = min(len(item) - i, len(doc) - j)
            is_match = (
                (item[i : i + max_len] == doc[j : j + max_len])
                & item_unmarked[i : i + max_len]
                & doc_unmarked[j : j + max_len]
            )
            length = max_len if is_match.all() else int(is_match.argmin())
            if length >= search_length:
                yield Tile(i, j, length)


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = rolling_hashes(tokens, width)
    unmarked_prefix_sums = sizes_to_offsets(unmarked)
    starts = np.flatnonzero(
        unmarked_prefix_sums[width:] - unmarked_prefix_sums[: len(hashes)] == width
    )
    return starts, hashes[starts]
