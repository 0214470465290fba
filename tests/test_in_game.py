"""Tests for in-game win probability, using reference SQL for game states and a dense fit for each quarter."""

from __future__ import annotations

import numpy as np
import pytest

from hashmark.dataset import Dataset
from hashmark.jobs.plays import in_game_win_probability
from hashmark.models import in_game
from tests.by_hand import logistic
from tests.comparing import assert_same_rows, run_reference_query

FEATURES = ["home_lead", "home_team_spread", "side", "field"]


@pytest.mark.parametrize(
    "tables, season", [("odd_dir", 2022), ("odd_dir", 2000), ("sample_dir", 2015)]
)
def test_win_probability_matches_dense_fit_per_quarter(spark, request, tables, season):
    folder = request.getfixturevalue(tables)
    actual = in_game_win_probability(spark, folder, season).toArrow().sort_by("play_id")
    expected_states = run_reference_query(folder, "game_states").sort_by("play_id")
    assert_same_rows(actual.select(range(7)), expected_states.select(range(7)))
    expected = np.full(expected_states.num_rows, np.nan)
    for _, plays in expected_states.to_pandas().dropna(subset=FEATURES).groupby("qtr"):
        train = plays[(plays.season < season) & plays.won.notna()]
        x_train, x_score = (rows[FEATURES].to_numpy(float) for rows in (train, plays))
        expected[plays.index] = logistic(x_train, train.won.to_numpy(float), x_score)
    assert np.isnan(expected).all() == (season == 2000)
    np.testing.assert_allclose(
        actual["home_win_probability"].to_numpy(), expected, atol=1e-4
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert in_game_win_probability(spark, empty_dir).count() == 0


def test_partition_count_scales_with_play_count(
    spark, sample_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    dataset = Dataset(spark, sample_dir)
    monkeypatch.setattr(
        in_game, "_PLAYS_PER_TASK", dataset.plays.count() // 20, raising=False
    )
    assert (
        in_game.game_states(dataset.plays, dataset.covers).rdd.getNumPartitions() >= 20
    )
