"""Every way of fitting a model reaches the same optimum, on awkward data too."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hashmark.dataset import Dataset
from hashmark.models.blocks import plan_blocks
from hashmark.models.fitting import fit_models, fit_models_by
from hashmark.models.indicators import one_hot_drop_first
from hashmark.models.scoring import load_models, pick_winner, predict
from hashmark.models.specs import MODELS, Fit, ModelSpec
from tests import by_hand
from tests.by_hand import assert_column_matches
from tests.comparing import assert_same_rows

FEATURES = ("season", "home", "away", "gap", "tiny")
CLASSIFIER_SPEC = ModelSpec("win", "won", FEATURES, "probability", c=1.0)
REGRESSION_SPEC = ModelSpec("margin", "margin", FEATURES, "predicted_margin")


def generate_games(size: int, noise: float = 10.0) -> pd.DataFrame:
    """Games with a constant feature, collinear ones, very different scales and one very busy visitor."""
    rng = np.random.default_rng(size)
    games = pd.DataFrame(
        {
            "id": range(size),
            "league": rng.choice([1, 2], size, p=[0.8, 0.2]),
            "team_home_id": rng.choice(list("ABCDEF"), size),
            "team_away_id": rng.choice(list("ABCDEGGG"), size),
            "season": 2022,
            "home": rng.normal(1500, 100, size),
            "away": rng.normal(1500, 100, size),
            "tiny": rng.normal(0, 0.02, size),
        }
    ).eval("gap = home - away")
    margin = (
        games.gap / 25
        + 50 * games.tiny
        + 3 * (games.team_away_id == "G")
        + rng.normal(0, noise, size)
    )
    return games.assign(margin=margin, won=(margin > 0).astype(int))


def to_encoded_df(spark, games: pd.DataFrame, within: str | None = None):
    return one_hot_drop_first(
        spark.createDataFrame(pa.Table.from_pandas(games, preserve_index=False)), within
    )


def make_fits(*specs: ModelSpec) -> list[Fit]:
    return [Fit(spec, F.lit(True), F.lit(True)) for spec in specs]


def assert_optimal(found: pd.DataFrame, games: pd.DataFrame, tolerance: float) -> None:
    for spec in (CLASSIFIER_SPEC, REGRESSION_SPEC):
        rows = games.assign(
            model=spec.name,
            label=games[spec.label],
            features=list(games[list(FEATURES)].to_numpy()),
        )
        expected = by_hand.compute_expected_predictions(rows.dropna(), rows, rows)
        assert_column_matches(
            found[found.model == spec.name],
            "prediction",
            expected,
            key=["id"],
            tolerance=tolerance,
        )


@pytest.mark.parametrize(
    "games",
    [
        pytest.param(generate_games(600), id="ordinary"),
        pytest.param(generate_games(200, noise=0), id="separable"),
        pytest.param(generate_games(6), id="fewer games than terms"),
        pytest.param(generate_games(1), id="one game"),
        pytest.param(
            generate_games(50).assign(won=1, margin=3.0), id="constant labels"
        ),
        pytest.param(generate_games(50).assign(tiny=np.nan), id="no complete game"),
        pytest.param(
            generate_games(50).assign(team_home_id="A", team_away_id="B"),
            id="only baseline teams",
        ),
    ],
)
def test_fit_reaches_the_optimum(spark, games):
    df = to_encoded_df(spark, games)
    fits = make_fits(CLASSIFIER_SPEC, REGRESSION_SPEC)
    assert_optimal(predict(df, fit_models(df, fits), fits).toPandas(), games, 1e-5)


def test_teams_in_many_blocks_give_the_dense_solution_and_the_same_coefficients(
    spark, sample_dir
):
    games = Dataset(spark, sample_dir).model_games
    fits = make_fits(*MODELS)
    assert plan_blocks(games, games.count(), 46, block_numbers=2500).count > 2
    whole = fit_models(games, fits)
    divided = fit_models(games, fits, block_numbers=2500)
    found = predict(games, divided, fits).toPandas()
    for spec in MODELS:
        rows = by_hand.inputs(sample_dir, spec.name)
        training = rows[rows.complete & rows.label.notna()]
        expected = by_hand.compute_expected_predictions(
            training, rows, by_hand.table(sample_dir, "game_features")
        )
        assert_column_matches(
            found[found.model == spec.name], "prediction", expected, tolerance=1e-5
        )
    assert_same_rows(
        *(models.terms.drop("intercept") for models in (whole, divided)), tolerance=1e-3
    )
    # Only the penalised effects are unique. Least squares may trade a league's home effects against its away ones.
    assert_same_rows(
        *(models.effects.where("fit = 'win'") for models in (whole, divided)),
        tolerance=1e-4,
    )


def test_blocks_that_cut_through_one_league_reach_the_optimum(spark):
    games = generate_games(600)
    df = to_encoded_df(spark, games)
    fits = make_fits(CLASSIFIER_SPEC, REGRESSION_SPEC)
    assert_optimal(
        predict(df, fit_models(df, fits, block_numbers=120), fits).toPandas(),
        games,
        1e-5,
    )


@pytest.mark.parametrize("limit", ["newton.MAX_PASSES", "blocks.MAX_SWEEPS"])
def test_a_fit_that_does_not_converge_raises(spark, monkeypatch, limit):
    monkeypatch.setattr(f"hashmark.models.{limit}", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_models(
            to_encoded_df(spark, generate_games(600)),
            make_fits(CLASSIFIER_SPEC),
            block_numbers=120,
        )


def test_a_group_too_large_for_a_task_gets_the_same_model(spark):
    games = generate_games(600)
    df = to_encoded_df(spark, games, within="league")
    fits = make_fits(CLASSIFIER_SPEC, REGRESSION_SPEC)
    found = predict(
        df, fit_models_by(df, "league", fits, max_task_games=300), fits, by=["league"]
    ).toPandas()
    for league, rows in games.groupby("league"):
        assert_optimal(found[found.league == league], rows, 1e-5)


def test_saved_models_are_refused_for_other_features(spark, tmp_path):
    fit_models(
        to_encoded_df(spark, generate_games(50)), make_fits(REGRESSION_SPEC)
    ).rows().write.parquet(str(tmp_path / "models"))
    for spec in (replace(REGRESSION_SPEC, features=FEATURES[::-1]), CLASSIFIER_SPEC):
        with pytest.raises(ValueError, match="do not match"):
            load_models(spark, str(tmp_path / "models"), make_fits(spec))


def test_an_even_game_goes_to_the_visitor(spark):
    schema = (
        "team_home_id string, team_away_id string, home_team_win_probability double"
    )
    picks = pick_winner(
        spark.createDataFrame([("H", "A", p) for p in (0.7, 0.3, 0.5, None)], schema)
    ).collect()
    assert [row.predicted_winner for row in picks] == ["H", "A", "A", None]
    assert [row.win_probability for row in picks] == [0.7, 0.7, 0.5, None]
