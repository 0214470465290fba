"""Tests for the generic operators against pandas and NumPy, covering skewed groups, missing values and ties."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hashmark.operators.asof import join_as_of
from hashmark.operators.folds import shuffled_folds, stratified_folds
from hashmark.operators.long_series import lagged_ewma
from hashmark.operators.ordering import (
    SEGMENT_COLUMN,
    rank_within,
    running_total,
    with_segments,
)
from hashmark.operators.pairwise import pairwise_ratings
from hashmark.operators.smoothing import dynamic_ewma, ewma, recursive_ewma
from hashmark.operators.summaries import correlate, describe_columns
from tests import by_hand
from tests.by_hand import assert_column_matches

SERIES_ROW_STRATEGY = st.tuples(
    st.sampled_from("abc"),
    st.none() | st.floats(-9, 9),
    st.sampled_from([10, 10, 11, 3]),
)


@pytest.fixture
def rng():
    return np.random.default_rng(3)


def to_spark(spark, pdf: pd.DataFrame, num_partitions: int = 5):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(num_partitions)


def random_values_with_nans(rng, size: int) -> np.ndarray:
    return np.where(rng.random(size) < 0.2, np.nan, rng.normal(size=size))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(SERIES_ROW_STRATEGY, min_size=8))
def test_dynamic_ewma_applies_per_row_span_to_full_history(spark, rows):
    rows = (
        pd.DataFrame(rows, columns=["team", "x", "span"])
        .astype({"x": float})
        .reset_index(names="t")
    )
    rows["expected"] = [
        rows.x[(rows.team == row.team) & (rows.t <= row.t)]
        .ewm(span=row.span)
        .mean()
        .iloc[-1]
        for row in rows.itertuples()
    ]
    result = dynamic_ewma(
        to_spark(spark, rows), "x", ["team"], ["t"], {"form": F.col("span")}
    )
    assert_column_matches(result.toPandas(), "form", rows, key=["t"], tolerance=1e-12)


def test_ewma_does_not_overflow_on_long_series(spark, rng):
    pdf = pd.DataFrame(
        {
            "team": np.repeat(["long", "longest summable"], [1500, 455]),
            "x": random_values_with_nans(rng, 1955),
        }
    )
    pdf = pdf.reset_index(names="t").assign(
        expected=pdf.groupby("team").x.transform(lambda x: x.ewm(span=2).mean())
    )
    result = ewma(to_spark(spark, pdf), "x", ["team"], ["t"], 2, "level").toPandas()
    assert_column_matches(result, "level", pdf, key=["t"], tolerance=1e-11)


def test_recursive_ewma_ignores_nulls(spark):
    scores = [("a", t, x) for t, x in enumerate([None, 20, 30, None, 10])]
    df = spark.createDataFrame(scores, "team string, t int, x int")
    levels = (
        recursive_ewma(df, "x", ["team"], ["t"], 0.4, "level").orderBy("t").collect()
    )
    assert [row.level for row in levels] == pytest.approx([None, 20, 24, 24, 18.4])


@pytest.mark.parametrize(
    ("span", "fan_bits", "id_gap"), [(100, 4, 1), (2, 11, 1), (100, 11, 2**40)]
)
def test_lagged_ewma_is_exact_across_chunks_and_long_gaps(
    spark, rng, span, fan_bits, id_gap
):
    num_rows = 6000
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(np.arange(-num_rows, num_rows))[:num_rows] * id_gap,
            "team": rng.choice(["hot", "cold"], num_rows, p=[0.95, 0.05]),
            "day": rng.choice([1, 2, 3], num_rows, p=[0.1, 0.8, 0.1]),
        }
    ).sort_values(["day", "id"])
    pdf["x"] = np.concatenate(
        [
            np.full(40, np.nan),
            random_values_with_nans(rng, 2000),
            np.full(2000, np.nan),
            random_values_with_nans(rng, 1960),
        ]
    )
    pdf["expected"] = pdf.groupby("team").x.transform(
        lambda x: x.ewm(span=span).mean().shift()
    )
    events_df = to_spark(spark, pd.concat([pdf, pdf.iloc[::7]]))
    result = lagged_ewma(
        events_df, "x", ["team"], "day", "id", span, "form", fan_bits
    ).toPandas()
    assert_column_matches(result, "form", pdf, key=["id"], tolerance=1e-11)


def test_ranks_and_running_totals_with_skewed_group(spark, rng, configure):
    # AQE would otherwise coalesce these tiny segments.
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pdf = pd.DataFrame(
        {"group": rng.choice(["hot", "cold", None], 3000, p=[0.8, 0.1, 0.1])}
    )
    pdf = pdf.assign(x=rng.integers(0, 200, 3000)).reset_index(names="id")
    groups = pdf.groupby("group", dropna=False).x
    df = to_spark(spark, pdf)
    ranked = rank_within(df, ["group"], [F.desc("x")]).toPandas()
    expected_ranks = groups.rank(method="min", ascending=False)
    assert_column_matches(
        ranked, "rank", pdf.assign(expected=expected_ranks), key=["id"], tolerance=0
    )
    assert_column_matches(
        ranked,
        "group_total",
        pdf.assign(expected=groups.transform("size")),
        key=["id"],
        tolerance=0,
    )
    totals = running_total(df, ["group"], ["id"], "x").toPandas()
    assert_column_matches(
        totals,
        "running_total",
        pdf.assign(expected=groups.cumsum()),
        key=["id"],
        tolerance=0,
    )
    assert (
        with_segments(df, ["group"], ["x"])
        .toPandas()[SEGMENT_COLUMN]
        .value_counts()
        .max()
        < len(pdf) / 4
    )


def test_as_of_join_returns_latest_state_including_nulls(spark):
    state_rows = [("a", 2, 1, 10), ("a", 5, 2, None), ("b", 1, 3, 30)]
    states_df = spark.createDataFrame(state_rows, "team string, t int, u int, v int")
    events_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 4), ("a", 4), ("a", 9), ("c", 9)],
        "team string, t int",
    )
    actual = [
        (row.u, row.v)
        for row in join_as_of(events_df, states_df, ["team"], ["t"])
        .orderBy("team", "t")
        .collect()
    ]
    assert actual == [(None, None), (1, 10), (1, 10), (1, 10), (2, None), (None, None)]


def test_describe_columns_interpolates_quartiles_and_handles_nulls(spark):
    rows = [
        (1, None, None),
        (2, 5, None),
        (3, None, None),
        (10, None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "many int, one int, none int")
    stats = {
        row[0]: row[1:] for row in describe_columns(df, df.columns, "column").collect()
    }
    assert stats["many"] == pytest.approx(
        (4, 4, np.std([1, 2, 3, 10], ddof=1), 1, 1.75, 2.5, 4.75, 10)
    )
    assert stats["one"] == (1, 5, None, 5, 5, 5, 5, 5)
    assert stats["none"] == (0, *[None] * 7)


def test_correlation_is_null_for_constant_column(spark):
    df = spark.createDataFrame(
        [(0.1, -x, x) for x in range(50)] + [(9.0, 1, None)],
        "flat double, falling int, y int",
    )
    actual = {
        row.feature: (row.n, row.correlation)
        for row in correlate(df, ["flat", "falling"], ["y"]).collect()
    }
    assert actual == {"flat": (50, None), "falling": (50, pytest.approx(-1))}


def test_stratified_folds_match_worked_example(spark):
    df = spark.createDataFrame(list(enumerate([1, 1, 1, 1, 0, 0, 0])), "t int, won int")
    assert [
        row.fold for row in stratified_folds(df, "won", ["t"], 3).orderBy("t").collect()
    ] == [0, 0, 1, 2, 0, 1, 2]


def test_shuffled_folds_are_balanced_randomized_and_independent_of_partitioning(spark):
    def assign_folds(num_partitions, seed):
        df = spark.range(2003).repartition(num_partitions)
        return shuffled_folds(df, ["id"], seed=seed).orderBy("id").toPandas().fold

    folds = assign_folds(1, seed=1)
    assert np.bincount(folds).tolist() == [201] * 3 + [200] * 7
    assert np.abs(np.bincount(folds[:400]) - 40).max() < 20
    assert folds.equals(assign_folds(7, seed=1))
    assert not folds.equals(assign_folds(1, seed=2))


def test_single_task_and_distributed_ratings_match_ridge_reference(spark, rng):
    teams_by_season = {"large": ["hub"] * 4 + list("abcdefgh"), "small": list("abc")}
    games = pd.concat(
        pd.DataFrame(
            {
                "season": season,
                "first": rng.choice(teams, 60),
                "second": rng.choice(teams, 60),
            }
        )
        for season, teams in teams_by_season.items()
    ).assign(weight=1, difference=rng.normal(0, 10, 120))
    ratings = pairwise_ratings(
        to_spark(spark, games), ["season"], penalty=2.0, max_task_links=9
    ).toPandas()
    for season, season_games in games.groupby("season"):
        expected = by_hand.fit_ridge_ratings(
            season_games["first"],
            season_games["second"],
            -1,
            season_games.difference,
            2.0,
        )
        assert ratings[ratings.season == season].set_index(
            "node"
        ).rating.to_dict() == pytest.approx(expected, abs=1e-6)
