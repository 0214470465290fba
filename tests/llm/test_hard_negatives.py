from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hashmark.llm.hard_negatives import mine_hard_negatives
from hashmark.llm.residues import inner_products, select_primes
from tests.llm.corpora import id_order


def embeddings(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        dict.fromkeys(["row", "is_anchor", "score", "windows", "a.b"], F.lit("extra"))
    )


def make_edge_case_vectors() -> list[tuple]:
    """Build rows with many ties, nulls, non-finite values, duplicate rows and IDs, and mixed dimensions.

    A third of the rows share the same vector.
    """
    rng = Random(20)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 7 for _ in range(4)], vec_id % 3)
        for vec_id in range(-50, 1150)
    ]
    rows += [(vec_id, [0.3, 0.3, 0.1, 0.0], vec_id % 2) for vec_id in range(2000, 2600)]
    rows += [
        (3000, None, 1),
        (3100, [1.0] * 4, None),
        (None, [0.9] * 4, 0),
        (None, [0.85] * 4, 1),
        (None, None, None),
    ]
    rows += [
        (3200, [9.0, invalid, 9.0, 9.0], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [
        rows[50],
        rows[50],
        (0, [0.5] * 4, 2),
        (3300, [], 0),
        (3400, [0.4], 1),
        (3500, [0.2] * 3000, 2),
    ]
    return rows + [
        (3600, [-0.5] * 4, 77),
        (3700, [1.0, 0.0], 78),
        (3701, [-1.0, 0.0], 78),
        (3800, [4e5], 0),
    ]


def brute_force_hard_negatives(
    rows: list[tuple],
    num_positives: int = 5,
    num_negatives: int = 5,
    window: tuple = (80, 100),
) -> Counter:
    rows = [
        row
        for row in rows
        if None not in row[1:]
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    vectors = [[math.floor(256 * x) for x in row[1]] for row in rows]
    triplets = Counter()
    for anchor_index, (anchor_id, _, label) in enumerate(rows):
        if anchor_id is None or anchor_id % 100:
            continue
        scores = [
            sum(a * b for a, b in zip(vectors[anchor_index], vector))
            for vector in vectors
        ]
        ranked = sorted(
            set(range(len(rows))) - {anchor_index},
            key=lambda i: (-scores[i], id_order(rows[i][0])),
        )
        for i in [i for i in ranked if rows[i][2] == label][:num_positives]:
            low, high = (percent * scores[i] for percent in window)
            hard_negatives = [
                j
                for j in ranked
                if rows[j][2] != label and low <= 100 * scores[j] <= high
            ][:num_negatives]
            for rank, j in enumerate(hard_negatives, 1):
                triplets[
                    anchor_id, rows[i][0], rank, rows[j][0], scores[i], scores[j]
                ] += 1
    return triplets


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 25), st.sampled_from([0, 1, 64, 1024, 2500]), st.integers(0, 2**32)
)
def test_residue_inner_products_are_exact(bits, dim, seed):
    left, right = np.random.default_rng(seed).integers(
        -(2**bits), 2**bits, (2, 4, dim), endpoint=True
    )
    assert (
        inner_products(left, right).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


@pytest.mark.parametrize("value", [120, 125, 126, 2**25])
def test_inner_products_preserve_sign_at_bound(value):
    left = np.full((1, 3000), value)
    assert inner_products(left, np.vstack([left, -left])).tolist() == [
        [3000 * value**2, -3000 * value**2]
    ]


def test_selects_minimum_number_of_primes():
    assert [len(select_primes(bound)) for bound in (0, 125, 126, 70_000, 4e18)] == [
        1,
        1,
        2,
        3,
        8,
    ]
    with pytest.raises(OverflowError):
        select_primes(5e18)


@pytest.mark.parametrize("block_components", [2**20, 1500])
def test_edge_cases_match_brute_force(spark, block_components):
    rows = make_edge_case_vectors()
    result_df = mine_hard_negatives(
        embeddings(spark, rows),
        F.col("vec_id") % 100 == 0,
        block_components=block_components,
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_hard_negatives(rows)


def test_custom_counts_and_score_window(spark):
    rows = make_edge_case_vectors()[::4]
    result_df = mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") % 100 == 0, 2, 9, (35, 110)
    )
    assert (
        Counter(map(tuple, result_df.collect()))
        == brute_force_hard_negatives(rows, 2, 9, (35, 110))
        != Counter()
    )


def test_score_window_is_inclusive_with_fewer_rows_than_blocks(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], int(vec_id > 1)) for vec_id, score in scores.items()),
    ]
    result_df = mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") == 0, block_components=1
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
    ]


def test_anchors_and_rows_exceeding_matmul_batch_size(spark):
    rng = Random(32)
    rows = [
        (50 * i, [rng.randint(0, 5) / 9 for _ in range(3)], i % 7) for i in range(1300)
    ]
    result_df = mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") % 100 == 0)
    assert Counter(map(tuple, result_df.collect())) == brute_force_hard_negatives(rows)


def test_empty_input_or_no_anchors(spark):
    assert mine_hard_negatives(embeddings(spark, []), F.lit(True)).count() == 0
    assert (
        mine_hard_negatives(
            embeddings(spark, make_edge_case_vectors()[:9]), F.lit(False)
        ).count()
        == 0
    )
