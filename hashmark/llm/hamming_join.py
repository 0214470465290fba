"""Hamming-distance self-join on SimHash signatures that generates candidate pairs for text comparison.

Each signature is split into 64 blocks. By the pigeonhole principle, two signatures that differ in few bits must share
many blocks, so they collide when lines are grouped by permuted blocks (Manku, Jain and Das Sarma, 2007). Only the
signatures are shuffled, as packed binary payloads:

1. Each hash table partitions the lines into buckets by approximate length and the leading bits of one permutation.
   Buckets that are too large for one task are split on additional bits.
2. Each task sorts its bucket by many more permutations. Sorting subdivides the bucket block by block, going deeper
   where lines are denser. Each line is then checked by Hamming distance against its next few neighbours and against
   all lines with the same key prefix, however many there are, unless both are already in the same cluster.
3. Lines that sorting cannot separate, and lines with many mutual matches (such as variants of a template), form a
   dense cluster with everything they match. Only the nearest pairs in a cluster are emitted. The cluster itself is
   also returned, so that ``crowds`` can compare any of its pairs that those leave unconnected.

The numbers of tables and permutations are derived from the similarity threshold and the line count, so a pair's
collision probability is independent of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.components import minimum_spanning_forest, spanning_edges
from hashmark.llm.scratch import ScratchSpace
from hashmark.llm.simhash import SIMHASH_BITS, bit_match_probability
from hashmark.llm.vectors import (
    GOLDEN_GAMMA,
    binary_array,
    covered,
    flatten_bytes,
    mix64,
    ranges,
    release_memory,
    run_starts,
    sorted_distinct,
)
from hashmark.numerics import roots_of
from hashmark.operators.joins import broadcast_if_small, left_join_lookup

MAX_BUCKET_LINES = 2**20
# Lines within this many positions in a sort order are compared in one pass. The rest of a longer run is compared pairwise.
NEIGHBOUR_WINDOW = 8

# Packed line layout, in 64-bit words: signature, id, size.
_SIGNATURE_WORDS = SIMHASH_BITS // 64
_ID = _SIGNATURE_WORDS
_SIZE = _SIGNATURE_WORDS + 1
_BLOCKS_PER_WORD = 8
_SIGNATURE_BLOCKS = _SIGNATURE_WORDS * _BLOCKS_PER_WORD
_KEY_BLOCKS = 4

# Expected collisions for a pair at the similarity threshold: shared buckets, then shared sort orders within a bucket.
_SHARED_BUCKETS = 4
_SHARED_ORDERS = 2
# Tolerance above such a pair's expected Hamming distance, in standard deviations, for the prefilter and the full check.
_SCREEN_ALLOWANCE, _ALLOWANCE = 1.6, 2.5

_MIN_BUCKET_BITS = 2
_TABLES_PER_PASS = 4
_BATCHES_PER_PAYLOAD = 8
_PAIRS_PER_CHUNK = 2**18
_DISTANCES_PER_CHUNK = 2**11
_CACHE_LINE_WORDS = 8
_INDEX_BITS = 14
_LINES_PER_CHUNK = 2**_INDEX_BITS
_PAYLOAD_SCHEMA = "bucket long, lines long, packed binary"


class Candidates(NamedTuple):
    """Candidate ``pairs`` and each cluster's spanning edges (``ties``), both as line ids with ``left`` < ``right``."""

    pairs: DataFrame
    ties: DataFrame


def find_candidate_pairs(
    scratch: ScratchSpace,
    lines: DataFrame,
    percent: int,
    bucket_lines: int = MAX_BUCKET_LINES,
) -> DataFrame:
    """Return only the pairs from ``find_candidates``. Within a dense cluster, only the nearest pairs are included."""
    return find_candidates(scratch, lines, percent, bucket_lines).pairs


def find_candidates(
    scratch: ScratchSpace,
    lines: DataFrame,
    percent: int,
    bucket_lines: int = MAX_BUCKET_LINES,
) -> Candidates:
    """Find distinct line pairs that may be ``percent`` similar, and dense clusters in which any pair is a candidate.

    Args:
        lines: a materialised DataFrame of distinct lines with ``line_id``, ``size`` and ``signature`` columns.
        bucket_lines: the maximum number of lines per task.
    """
    search = HammingSearch.over(lines.count(), percent, bucket_lines)
    pass_results = []
    lines = lines.select("line_id", "size", "signature")
    counts = lines.mapInArrow(
        partial(_bucket_lines, search, range(search.tables()), _count_by_bucket),
        "bucket long, lines long",
    )
    oversized = _find_oversized_buckets(scratch, counts, bucket_lines)
    # Process a few hash tables per pass to cap the shuffle files at a fixed multiple of the signature data.
    for tables in batched(range(search.tables()), _TABLES_PER_PASS):
        payloads = lines.mapInArrow(
            partial(_bucket_lines, search, tables, _pack_payloads), _PAYLOAD_SCHEMA
        )
        buckets = _split_buckets(scratch, payloads, oversized, bucket_lines).groupBy(
            "bucket"
        )
        pairs = buckets.applyInArrow(
            lambda bucket: _find_bucket_pairs(search, bucket),
            "left long, right long, tie boolean",
        )
        pass_results.append(scratch.store(pairs))
    combined = reduce(DataFrame.union, pass_results)
    return Candidates(
        *(
            combined.filter(condition).drop("tie").distinct()
            for condition in ("NOT tie", "tie")
        )
    )


@dataclass(frozen=True)
class HammingSearch:
    """Hash tables and distance checks for a ``percent`` similarity threshold. Bucket keys use ``bits`` signature bits."""

    percent: int
    bits: int

    @classmethod
    def over(
        cls, num_lines: int, percent: int, bucket_lines: int = MAX_BUCKET_LINES
    ) -> HammingSearch:
        """Create a search that spreads ``num_lines`` unrelated lines over buckets of at most ``bucket_lines``."""
        return cls(
            percent, max(_MIN_BUCKET_BITS, (num_lines // bucket_lines).bit_length())
        )

    def tables(self) -> int:
        """Return the number of hash tables, each of which buckets every line once."""
        return math.ceil(
            _SHARED_BUCKETS / bit_match_probability(self.percent) ** self.bits
        )

    def buckets(self, table: int, packed: np.ndarray) -> np.ndarray:
        """Return each line's bucket id in the given hash table. Length bands are offset differently in each table."""
        band_width = 4 * math.log(100 / min(self.percent, 99))
        bands = (np.log(packed[:, _SIZE]) / band_width + table / self.tables()).astype(
            np.uint64
        )
        blocks = np.random.default_rng(table // _SIGNATURE_BLOCKS).permutation(
            _SIGNATURE_BLOCKS
        )
        prefixes = (
            packed.view(np.uint8)
            .take(np.roll(blocks, -table)[:_KEY_BLOCKS], axis=1)
            .view("<u4")[:, 0]
        )
        return mix64(
            mix64(bands + np.uint64(table << 32)) + (prefixes >> 32 - self.bits)
        )

    def pairs(self, packed: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one bucket's candidate pairs and cluster edges, each as a (2, n) array of line indices."""
        match_prob = bit_match_probability(self.percent)
        rng = np.random.default_rng(seed)
        threshold = _distance_threshold(64, match_prob**2, _SCREEN_ALLOWANCE)
        accumulator = _PairAccumulator(packed, self.percent)
        depth = math.log2(len(packed) / (2 * NEIGHBOUR_WINDOW) + 1)
        words = packed.T.copy()
        for _ in range(
            math.ceil(_SHARED_ORDERS / match_prob**depth / _BLOCKS_PER_WORD)
        ):
            (outer, *inner), rotation = rng.permutation(_SIGNATURE_WORDS)[:4], int(
                rng.integers(64)
            )
            # Several sort orders share a key prefix so that each chunk of the bucket stays in the CPU cache.
            for chunk in _split_into_chunks(
                *_sort_by_rotated_key(words[outer], rotation)
            ):
                sort_word, *prefilter_words = (
                    words[word_index].take(chunk) for word_index in inner
                )
                orders = _sort_rotations(sort_word, rotation)
                accumulator.test(
                    chunk.take(
                        _find_neighbour_pairs(orders, prefilter_words, threshold)
                    )
                )
                lines, keys, run_lengths = _find_long_runs(orders)
                if not len(lines):
                    continue
                lines = chunk.take(lines)
                accumulator.tie(_chain_long_runs(lines, keys))
                for pairs in _iter_cross_cluster_pairs(
                    lines, run_lengths, accumulator.crowds(run_lengths @ run_lengths)
                ):
                    first_xor, second_xor = (
                        np.bitwise_xor(*words[word_index].take(pairs))
                        for word_index in inner[1:]
                    )
                    accumulator.test(
                        pairs.compress(
                            np.bitwise_count(first_xor | second_xor) <= threshold,
                            axis=1,
                        )
                    )
        return accumulator.result()


class _PairAccumulator:
    """Accumulates one bucket's candidate pairs and cluster edges, keeping memory proportional to its line count."""

    def __init__(self, packed: np.ndarray, percent: int) -> None:
        self._signatures = _empty_aligned(len(packed), _SIGNATURE_WORDS)
        self._signatures[:], self._sizes, self._percent = (
            packed[:, :_SIGNATURE_WORDS],
            packed[:, _SIZE].copy(),
            percent,
        )
        self._met = [np.empty((2, 0), np.int64)]
        self._tied = [np.empty((2, 0), np.int64)]
        self._crowded = np.zeros(len(packed), bool)
        self._roots = np.arange(len(packed))
        self._fresh = 0

    def test(self, candidates: np.ndarray) -> None:
        """Add the prefiltered pairs that pass the length-ratio and Hamming-distance checks."""
        # Process in chunks, because every neighbour in a dense cluster passes the prefilter.
        for pairs in np.array_split(
            candidates, candidates.shape[1] // _PAIRS_PER_CHUNK + 1, axis=1
        ):
            sizes = self._sizes.take(pairs)
            pairs = pairs.compress(
                100 * sizes.min(axis=0) >= self._percent * sizes.max(axis=0), axis=1
            )
            within_radius = _hamming_distances(
                self._signatures, pairs
            ) <= hamming_radius(self._percent)
            self._add(self._met, pairs.compress(within_radius, axis=1))

    def tie(self, edges: np.ndarray) -> None:
        """Merge the two lines of each edge into the same cluster."""
        self._add(self._tied, edges)

    def crowds(self, num_pending_pairs: int) -> np.ndarray:
        """Return each line's last known cluster id, refreshing the ids first if that could skip many comparisons."""
        if num_pending_pairs > len(self._sizes):
            self.result()
        return self._roots

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Compact the buffers and return the candidate pairs and the clusters' spanning edges."""
        pairs = _prune_pairs(self._signatures, np.hstack(self._met), self._crowded)
        edges = _reduce_to_spanning_edges(
            [*self._tied, pairs[:, self._crowded[pairs].any(axis=0)]]
        )
        self._met, self._tied, self._roots, self._fresh = (
            [pairs],
            [edges],
            roots_of(edges, len(self._sizes)),
            0,
        )
        return pairs, edges

    def _add(self, buffer: list[np.ndarray], pairs: np.ndarray) -> None:
        buffer.append(pairs)
        self._fresh += pairs.shape[1]
        if self._fresh > _PAIRS_PER_CHUNK + len(self._sizes):
            self.result()


def hamming_radius(percent: int) -> int:
    """Return the maximum Hamming distance between the signatures of a candidate pair."""
    return _distance_threshold(SIMHASH_BITS, bit_match_probability(percent), _ALLOWANCE)


def _sort_by_rotated_key(
    word: np.ndarray, rotation: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort lines by the low bits of ``word`` rotated by ``rotation``, and return the sort indices and sorted keys."""
    order = _sort_with_indices(_rotate_right(word, rotation).astype(np.uint32))
    return _places(order), order >> _index_bits(order)


def _sort_rotations(word: np.ndarray, rotation: int) -> np.ndarray:
    """Return one row of sorted keys, with embedded indices, for each rotation by ``rotation`` bits plus whole blocks."""
    halves = _rotate_right(word, rotation).view("<u4").reshape(-1, 2).T.copy()
    keys = np.empty((2, _KEY_BLOCKS, len(word)), np.uint32)
    keys[:, 0] = halves
    for block in range(1, _KEY_BLOCKS):
        np.bitwise_or(
            halves >> 8 * block, halves[::-1] << 32 - 8 * block, out=keys[:, block]
        )
    return _sort_with_indices(keys.reshape(_BLOCKS_PER_WORD, -1))


def _rotate_right(word: np.ndarray, rotation: int) -> np.ndarray:
    return word >> np.uint64(rotation) | word << np.uint64(64 - rotation)


def _sort_with_indices(keys: np.ndarray) -> np.ndarray:
    """Sort keys with their original indices packed into the low bits, which is several times faster than argsort."""
    keys = keys if keys.shape[-1] <= _LINES_PER_CHUNK else keys.astype(np.uint64)
    keys <<= _index_bits(keys)
    keys |= np.arange(keys.shape[-1], dtype=keys.dtype)
    keys.sort()
    return keys


def _index_bits(order: np.ndarray) -> int:
    return _INDEX_BITS if order.itemsize == 4 else 32


def _places(order: np.ndarray) -> np.ndarray:
    return (order & 2 ** _index_bits(order) - 1).astype(np.intp)


def _empty_aligned(num_rows: int, num_words: int) -> np.ndarray:
    """Allocate uninitialised rows of 64-bit words, each aligned to a cache line for faster reads and writes."""
    width = num_words + -num_words % _CACHE_LINE_WORDS
    buffer = np.empty(num_rows * width + _CACHE_LINE_WORDS, np.uint64)
    start = -buffer.ctypes.data // buffer.itemsize % _CACHE_LINE_WORDS
    return buffer[start : start + num_rows * width].reshape(num_rows, width)[
        :, :num_words
    ]


def _split_into_chunks(order: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Split a sort order into roughly equal, CPU-cache-sized chunks without separating equal keys."""
    boundary_keys = [
        chunk[0]
        for chunk in np.array_split(
            keys, 2 ** (len(keys) // _LINES_PER_CHUNK).bit_length()
        )
    ]
    return np.split(order, sorted_distinct(np.searchsorted(keys, boundary_keys))[1:])


def _distance_threshold(bits: int, match_prob: float, num_stddevs: float) -> int:
    return int(
        bits * (1 - match_prob)
        + num_stddevs * math.sqrt(bits * match_prob * (1 - match_prob))
    )


def _find_neighbour_pairs(
    orders: np.ndarray, words: list[np.ndarray], threshold: int
) -> np.ndarray:
    """Find neighbours in any sort order with at most ``threshold`` bit positions that differ in either of two words."""
    num_lines, matches = orders.shape[1], []
    (first, second, *buffers), distances = _empty_aligned(4, num_lines), np.full(
        (NEIGHBOUR_WINDOW, num_lines), 64, np.uint8
    )
    shifted_views = [
        (
            (first[lag:], first[:-lag]),
            (second[lag:], second[:-lag]),
            *(out[:-lag] for out in (*buffers, row)),
        )
        for lag, row in enumerate(distances, 1)
    ]
    for order_index, order in enumerate(map(_places, orders)):
        for word, ordered in zip(words, (first, second)):
            word.take(order, out=ordered, mode="wrap")
        for first_views, second_views, first_xor, second_xor, row in shifted_views:
            np.bitwise_or(
                np.bitwise_xor(*first_views, first_xor),
                np.bitwise_xor(*second_views, second_xor),
                first_xor,
            )
            np.bitwise_count(first_xor, row)
        # Few lines have a matching neighbour, so scan the individual lags only for those that do.
        (positions,) = (distances.min(axis=0) <= threshold).nonzero()
        (flat_indices,) = (
            distances.take(positions, axis=1).ravel() <= threshold
        ).nonzero()
        lag_indices = flat_indices // max(len(positions), 1)
        matches.append(
            (
                positions.take(flat_indices - lag_indices * len(positions))
                + order_index * num_lines,
                lag_indices,
            )
        )
    positions, lag_indices = map(np.concatenate, zip(*matches))
    return _places(orders.take(np.stack([positions, positions + lag_indices + 1])))


def _chain_long_runs(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return edges between consecutive lines in each equal-key run too long for ``_find_neighbour_pairs`` to cover."""
    starts = np.flatnonzero(
        keys[NEIGHBOUR_WINDOW + 1 :] == keys[: -NEIGHBOUR_WINDOW - 1]
    )
    positions = (
        np.flatnonzero(covered(starts, starts + NEIGHBOUR_WINDOW + 1, len(keys)))
        if len(starts)
        else starts
    )
    return order.take(np.stack([positions, positions + 1]))


def _find_long_runs(orders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line indices, keys and lengths of equal-prefix runs too long for ``_find_neighbour_pairs`` to cover.

    Each row is one sort order. The prefix length is chosen so that unrelated lines form runs of one or two on average.
    """
    num_lines, flat = orders.shape[1], orders.ravel()
    suffix_mask = 2 ** (8 * orders.itemsize - (num_lines // 2).bit_length()) - 1
    window_starts = np.flatnonzero(
        flat[NEIGHBOUR_WINDOW + 1 :] ^ flat[: -NEIGHBOUR_WINDOW - 1] <= suffix_mask
    )
    window_starts = window_starts[
        window_starts % num_lines < num_lines - NEIGHBOUR_WINDOW - 1
    ]
    run_offsets = run_starts(window_starts - np.arange(len(window_starts)))
    run_lengths = np.diff(run_offsets, append=len(window_starts)) + NEIGHBOUR_WINDOW + 1
    members = flat.take(ranges(window_starts[run_offsets], run_lengths))
    return _places(members), members >> _index_bits(members), run_lengths


def _iter_cross_cluster_pairs(
    lines: np.ndarray, run_lengths: np.ndarray, cluster_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each run's pairs in bounded chunks, skipping same-cluster pairs because clusters are compared as a whole."""
    ends = np.repeat(np.cumsum(run_lengths), run_lengths)
    # A cluster id is an index into the whole bucket, so it can exceed len(lines).
    group_keys = ends << 32 | cluster_ids.take(lines)
    order = np.argsort(group_keys, kind="stable")
    lines = lines.take(order)
    group_keys = group_keys.take(order)
    starts = np.searchsorted(group_keys, group_keys, "right")
    counts = ends - starts
    for chunk in np.split(
        np.arange(len(lines)), run_starts(np.cumsum(counts) // _PAIRS_PER_CHUNK)[1:]
    ):
        yield np.stack(
            [
                np.repeat(lines[chunk], counts[chunk]),
                lines.take(ranges(starts[chunk], counts[chunk])),
            ]
        )


def _reduce_to_spanning_edges(edges: list[np.ndarray]) -> np.ndarray:
    return np.stack(spanning_edges(*np.hstack(edges)).columns)


def _hamming_distances(signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    distances = np.empty(pairs.shape[1], np.uint16)
    for start in range(0, len(distances), _DISTANCES_PER_CHUNK):
        left, right = signatures.take(
            pairs[:, start : start + _DISTANCES_PER_CHUNK], axis=0
        )
        left ^= right
        distances[start : start + _DISTANCES_PER_CHUNK] = np.bitwise_count(
            left
        ) @ np.ones(_SIGNATURE_WORDS, np.float32)
    return distances


def _prune_pairs(
    signatures: np.ndarray, pairs: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Deduplicate pairs, keeping only a minimum spanning forest among high-degree lines. Updates ``is_dense`` in place."""
    pair_keys = sorted_distinct(pairs.min(axis=0) << 32 | pairs.max(axis=0))
    pairs = np.stack([pair_keys >> 32, pair_keys & 2**32 - 1])
    is_dense |= np.bincount(pairs.ravel(), minlength=len(is_dense)) > NEIGHBOUR_WINDOW
    both_dense = is_dense[pairs].all(axis=0)
    dense_pairs = pairs[:, both_dense]
    dense_pairs = dense_pairs[
        :, np.argsort(_hamming_distances(signatures, dense_pairs), kind="stable")
    ]
    return np.hstack(
        [pairs[:, ~both_dense], dense_pairs[:, minimum_spanning_forest(dense_pairs)]]
    )


def _bucket_lines(
    search: HammingSearch,
    tables: Sequence[int],
    by_bucket: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_PAYLOAD):
        lines = pa.concat_batches(batch_group)
        signatures = (
            flatten_bytes(lines["signature"])[0]
            .view(np.int64)
            .reshape(-1, _SIGNATURE_WORDS)
        )
        packed = np.column_stack([signatures, lines["line_id"], lines["size"]]).view(
            np.uint64
        )
        for table in tables:
            yield by_bucket(packed, search.buckets(table, packed))


def _count_by_bucket(packed: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        pa.array(buckets.view(np.int64)).value_counts().flatten(), ["bucket", "lines"]
    )


def _pack_payloads(packed: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets)
    starts = run_starts(buckets[order])
    bounds = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].view(np.int64),
            "lines": np.diff(bounds),
            "packed": binary_array(
                packed.take(order, axis=0).ravel(), bounds * packed.shape[1]
            ),
        }
    )


def _unpack_payloads(payloads: pa.Array) -> np.ndarray:
    return flatten_bytes(payloads)[0].view(np.uint64).reshape(-1, _SIZE + 1)


def _find_oversized_buckets(
    scratch: ScratchSpace, counts: DataFrame, bucket_lines: int
) -> DataFrame | None:
    """Return each oversized ``bucket`` with the number of ``parts`` to split it into, or None if all buckets fit."""
    part_counts = counts.groupBy("bucket").agg(
        F.ceil(F.sum("lines") / bucket_lines).alias("parts")
    )
    oversized = scratch.store(part_counts.filter("parts > 1"))
    return None if oversized.isEmpty() else broadcast_if_small(oversized)


def _split_buckets(
    scratch: ScratchSpace,
    payloads: DataFrame,
    oversized: DataFrame | None,
    bucket_lines: int,
) -> DataFrame:
    depth = 0
    while oversized is not None:
        payloads = left_join_lookup(payloads, oversized, ["bucket"]).mapInArrow(
            partial(_split_payloads, depth), _PAYLOAD_SCHEMA
        )
        oversized = _find_oversized_buckets(scratch, payloads, bucket_lines)
        depth = depth + 1
    return payloads


def _split_payloads(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the payloads of oversized buckets on signature bits, or on the line id once the signature is exhausted.

    The number of bits doubles at each depth, because the lines of a dense cluster share most of their bits.
    """
    for batch in batches:
        yield batch.filter(batch["parts"].is_null()).drop_columns("parts")
        oversized = batch.drop_null()
        for i, (bucket, num_parts) in enumerate(
            zip(oversized["bucket"].to_pylist(), oversized["parts"].to_pylist())
        ):
            packed = _unpack_payloads(oversized["packed"].slice(i, 1))
            bits = (num_parts - 1).bit_length()
            word = (
                packed[:, depth]
                if depth < _SIGNATURE_WORDS
                else mix64(packed[:, _ID] ^ np.uint64(bucket % 2**64))
            )
            part_ids = (word >> np.uint64(max(64 - (bits << depth), 0))) % np.uint64(
                2**bits + 1
            )
            yield _pack_payloads(
                packed, mix64(np.uint64(bucket % 2**64) + GOLDEN_GAMMA * part_ids)
            )


def _find_bucket_pairs(search: HammingSearch, bucket: pa.Table) -> pa.Table:
    packed = _unpack_payloads(bucket["packed"].combine_chunks())
    # Sort by content so the result does not depend on how the input was partitioned.
    packed = packed.take(np.argsort(packed[:, :_SIGNATURE_WORDS].sum(axis=1)), axis=0)
    release_memory()
    pairs, cluster_edges = search.pairs(packed, bucket["bucket"][0].as_py() % 2**64)
    ids = packed[:, _ID].view(np.int64)[np.hstack([pairs, cluster_edges])]
    is_cluster_edge = np.arange(ids.shape[1]) >= pairs.shape[1]
    release_memory()
    return pa.table(
        {"left": ids.min(axis=0), "right": ids.max(axis=0), "tie": is_cluster_edge}
    )
