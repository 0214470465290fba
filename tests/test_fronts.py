"""Tests that teams confined to one chunk are eliminated locally without changing the fitted optimum."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hashmark.models import chunks, fitting
from hashmark.models.fitting import fit_models
from hashmark.models.fronts import MAX_FRONT_SIZE, NO_FRONT, find_fronts
from hashmark.models.indicators import distinct_indicators
from hashmark.models.scoring import coefficient_table, predict
from tests.comparing import assert_same_rows
from tests.test_fitting import (
    CLASSIFIER_SPEC,
    REGRESSION_SPEC,
    assert_optimal,
    make_fits,
    generate_games,
    to_encoded_df,
)


def generate_league_games(num_games: int, num_leagues: int) -> pd.DataFrame:
    """Generate games in leagues that share one away team, including a few cross-league games."""
    games = generate_games(num_games)
    games["team_home_id"] += (games.id % num_leagues).astype(str)
    away_ids = games.team_away_id + (
        (games.id + (games.id % 997 == 0)) % num_leagues
    ).astype(str)
    return games.assign(team_away_id=away_ids.where(games.team_away_id != "E", "guest"))


def spy_on_block_sizes(monkeypatch) -> list[float]:
    """Patch `solve_steps` and return a list recording the number of teams in the block solve, per iteration and fit."""
    original_solve_steps = fitting.solve_steps
    sizes = []

    def solve_steps_spy(*args):
        teams, dense, steps = original_solve_steps(*args)
        sizes.extend(step.teams for step in steps.values())
        return teams, dense, steps

    monkeypatch.setattr(fitting, "solve_steps", solve_steps_spy)
    return sizes


@pytest.mark.parametrize(
    "block_numbers", [10**7, 1500], ids=["one block", "several blocks"]
)
def test_most_teams_are_eliminated_locally_and_fit_is_optimal(
    spark, monkeypatch, block_numbers
):
    monkeypatch.setattr(chunks, "CHUNK_GAMES", 700)
    games = generate_league_games(3000, 20)
    sizes = spy_on_block_sizes(monkeypatch)
    df = to_encoded_df(spark, games)
    fits = make_fits(CLASSIFIER_SPEC, REGRESSION_SPEC)
    assert_optimal(
        predict(df, fit_models(df, fits, block_numbers), fits).toPandas(), games, 1e-5
    )
    assert (
        max(sizes) < (games.team_home_id.nunique() + games.team_away_id.nunique()) / 3
    )


def test_fit_handles_chunk_with_only_baseline_teams(spark, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_GAMES", 20)
    games = generate_games(50).assign(team_home_id="A", team_away_id="B")
    df = to_encoded_df(spark, games)
    fits = make_fits(CLASSIFIER_SPEC, REGRESSION_SPEC)
    assert_optimal(predict(df, fit_models(df, fits), fits).toPandas(), games, 1e-5)


def test_find_fronts_rejects_oversized_fronts_and_excessive_fill_in():
    teams = np.arange(MAX_FRONT_SIZE + 1)
    chain = np.stack([teams[:-1], teams[1:]])
    star = np.stack([0 * teams[1:100], teams[1:100]])
    assert set(find_fronts(chain, teams >= 0, 5)[0]) == {NO_FRONT}
    assert set(find_fronts(star, teams == 0, 5)[0]) == {NO_FRONT}
    fronts, remaining = find_fronts(star, teams >= 0, 5)
    assert NO_FRONT not in fronts and remaining == 0


def test_coefficient_table_is_independent_of_fronts(spark, monkeypatch):
    df = to_encoded_df(spark, generate_league_games(3000, 20))
    fits = make_fits(CLASSIFIER_SPEC)
    sizes = spy_on_block_sizes(monkeypatch)
    expected_df = coefficient_table(fit_models(df, fits), fits, distinct_indicators(df))
    monkeypatch.setattr(chunks, "CHUNK_GAMES", 700)
    assert_same_rows(
        coefficient_table(fit_models(df, fits), fits, distinct_indicators(df)),
        expected_df,
        tolerance=1e-6,
    )
    assert sizes[-1] < sizes[0] / 3
