"""Tests that the bounded search misses no matching pairs in dense clusters of synthetic lines."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from hashmark.llm import crowds
from hashmark.llm.components import roots_of
from hashmark.llm.edit_distance import are_similar
from hashmark.llm.fuzzy_lines import remove_repeated_lines
from hashmark.llm.hamming_join import (
    NEIGHBOUR_WINDOW,
    HammingSearch,
    _iter_cross_cluster_pairs,
    _chain_long_runs,
    _split_into_chunks,
    hamming_radius,
)
from hashmark.llm.lines import Lines
from hashmark.llm.simhash import compute_simhashes
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    generate_text,
)


def make_templated_rows() -> list[tuple]:
    """Build lines with a common prefix, some of which just meet the similarity threshold by chance."""
    rng = Random(41)
    prefix = generate_text(rng, 12)
    return [(doc_id, f"{prefix} {generate_text(rng, 6)}") for doc_id in range(300)]


def brute_force_deduplicate(rows: list[tuple]) -> set[int]:
    """Return the indices of the lines kept after checking all pairs by Hamming distance and edit distance."""
    lines = Lines.of(pa.array([text for _, text in rows]))
    signatures = compute_simhashes(lines)
    code_points = lines.split()
    pairs = combinations(range(len(rows)), 2)
    candidates = [
        (i, j)
        for i, j in pairs
        if np.bitwise_count(signatures[i] ^ signatures[j]).sum() <= hamming_radius(80)
    ]
    similar_mask = are_similar(
        [code_points[i] for i, _ in candidates],
        [code_points[j] for _, j in candidates],
        80,
    )
    edges = {
        frozenset(pair)
        for pair, is_similar in zip(candidates, similar_mask)
        if is_similar
    }
    return set(find_connected_components(len(rows), lambda i, j: {i, j} in edges))


def test_templated_lines_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_WEIGHT", 60_000)
    rows = make_templated_rows()
    deduplicated_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert {
        row.doc_id for row in deduplicated_df.collect() if row.text
    } == brute_force_deduplicate(rows)


def test_equal_key_run_fits_neighbour_window_or_forms_one_cluster():
    keys = np.repeat([1, 2, 3], [NEIGHBOUR_WINDOW + 1, NEIGHBOUR_WINDOW + 2, 40])
    roots = roots_of(_chain_long_runs(np.arange(len(keys)), keys), len(keys))
    assert roots.tolist() == [
        *range(NEIGHBOUR_WINDOW + 1),
        *[NEIGHBOUR_WINDOW + 1] * (NEIGHBOUR_WINDOW + 2),
        *[2 * NEIGHBOUR_WINDOW + 3] * 40,
    ]


def test_finds_near_duplicates_when_unrelated_lines_share_leading_bits():
    # Reproduce the signature word this seed sorts by, and mask the bits of each byte that are never leading bits in its sort orders.
    rng = np.random.default_rng(1)
    word_index = rng.permutation(8)[1]
    trailing_mask = (0x1C1C << int(rng.integers(64)) % 8 >> 8) % 256
    signatures = np.repeat(rng.integers(0, 256, (30, 8, 8), np.uint8), 2, axis=0)
    signatures[:, word_index] = rng.integers(0, 256, (60, 8), np.uint8) & trailing_mask
    packed = np.column_stack(
        [signatures.reshape(60, 64).view(np.uint64), np.full((60, 2), 40, np.uint64)]
    )
    pairs, _ = HammingSearch.over(60, 80).pairs(packed, seed=1)
    assert pairs.T.tolist() == [[line, line + 1] for line in range(0, 60, 2)]


def test_long_run_yields_all_cross_cluster_pairs():
    lines = np.array([4, 0, 5, 1, 2, 3, 6])
    cluster_ids = np.array([0, 0, 2, 3, 0, 5, 6])
    pairs = np.sort(
        np.hstack(
            list(_iter_cross_cluster_pairs(lines, np.array([5, 2]), cluster_ids))
        ),
        axis=0,
    )
    assert sorted(pairs.T.tolist()) == [
        [0, 2],
        [0, 5],
        [1, 2],
        [1, 5],
        [2, 4],
        [2, 5],
        [3, 6],
        [4, 5],
    ]


def test_chunking_large_bucket_never_splits_equal_key_run():
    keys = np.arange(40_001) // 7
    chunks = _split_into_chunks(np.arange(len(keys)), keys)
    assert len(chunks) == 4 and np.concatenate(chunks).tolist() == list(
        range(len(keys))
    )
    assert all(chunk[0] % 7 == 0 for chunk in chunks)


def test_runs_stay_separate_when_cluster_ids_come_from_another_chunk():
    lines = np.arange(6)
    cluster_ids = np.array([30_000, 7, 30_000, 2, 19_000, 40])
    pairs = np.sort(
        np.hstack(
            list(_iter_cross_cluster_pairs(lines, np.array([3, 3]), cluster_ids))
        ),
        axis=0,
    )
    assert sorted(pairs.T.tolist()) == [[0, 1], [1, 2], [3, 4], [3, 5], [4, 5]]


def test_finds_duplicates_in_multi_chunk_bucket_with_dense_runs():
    rng, num_lines = np.random.default_rng(5), 140_000
    signatures = rng.integers(0, 2**64, (num_lines // 2, 8), np.uint64)
    # Make some unrelated lines share a signature word, so every sort order has several long runs.
    for word_index in range(8):
        signatures[rng.choice(len(signatures), 500), word_index] = np.repeat(
            rng.integers(0, 2**64, 100, np.uint64), 5
        )
    packed = np.column_stack(
        [np.repeat(signatures, 2, axis=0), np.full((num_lines, 2), 40, np.uint64)]
    )
    pairs, _ = HammingSearch.over(num_lines, 80).pairs(packed, seed=1)
    assert pairs.T.tolist() == [[line, line + 1] for line in range(0, num_lines, 2)]
