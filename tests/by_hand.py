"""Slow, dense, single-machine reference implementations of the models and ratings, for validating the Spark jobs."""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd

from tests.comparing import run_reference_query

GAME_KEY = [
    "schedule_date",
    "schedule_season",
    "schedule_week",
    "team_home_id",
    "team_away_id",
]
PREDICTION_COLUMNS = {
    "win": "home_team_win_probability",
    "spread": "predicted_home_spread",
    "total": "predicted_over_under_line",
}

# Marks a prediction that is underdetermined by the training data, so any finite value is accepted.
ANY_NUMBER_SENTINEL = np.inf


@cache
def table(folder: str, name: str) -> pd.DataFrame:
    """Return the result of a SQL definition as a pandas DataFrame."""
    return run_reference_query(folder, name).to_pandas()


@cache
def inputs(folder: str, model: str) -> pd.DataFrame:
    """Return the model frame joined with one model's role, label and features."""
    model_inputs = table(folder, "model_inputs")
    return model_inputs[model_inputs.model == model].merge(
        table(folder, "model_frame"), on=GAME_KEY
    )


def load_training_games(folder: str, model: str) -> pd.DataFrame:
    """Return the training games for a model's weekly fit."""
    return inputs(folder, model).query("role == 'train'")


def build_design_matrix(
    games: pd.DataFrame, encoding_games: pd.DataFrame | None, width: int | None = None
) -> np.ndarray:
    """Stack the first ``width`` features with a drop-first one-hot encoding of each side's teams in ``encoding_games``."""
    columns = [np.stack(games.features.to_list())[:, :width]]
    for side in ("team_home_id", "team_away_id") if encoding_games is not None else ():
        columns.append(
            games[side].to_numpy()[:, None]
            == np.array(sorted(set(encoding_games[side]))[1:], dtype=object)
        )
    return np.hstack(columns).astype(float)


def logistic(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return probabilities for ``x_test``."""
    if len(set(y)) < 2:
        return np.full(len(x_test), np.nan)
    x, x_test = (
        np.insert(matrix - x.mean(axis=0), 0, 1, axis=1) for matrix in (x, x_test)
    )
    penalty = np.insert(np.full(x.shape[1] - 1, 1 / c), 0, 0)
    weights = np.zeros(x.shape[1])
    for _ in range(500):
        p = _sigmoid(x @ weights)
        step = np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + np.diag(penalty),
            x.T @ (y - p) - penalty * weights,
        )
        max_logit_change = np.abs(x @ step).max()
        weights += step / max(1, max_logit_change / 3)
        if max_logit_change < 1e-8:
            break
    return _sigmoid(x_test @ weights)


def predict_ols(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares with an intercept and return predictions for ``x_test``."""
    scale = np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1)
    x, x_test = ((matrix - x.mean(axis=0)) / scale for matrix in (x, x_test))
    pseudoinverse = np.linalg.pinv(x, rcond=1e-9)
    is_underdetermined = (
        np.abs(x_test @ (pseudoinverse @ x) - x_test).max(axis=1) > 1e-6
    )
    return np.where(
        is_underdetermined,
        ANY_NUMBER_SENTINEL,
        y.mean() + x_test @ (pseudoinverse @ (y - y.mean())),
    )


def compute_expected_predictions(
    train: pd.DataFrame,
    test: pd.DataFrame,
    encoding_games: pd.DataFrame | None,
    c: float = 1.0,
    width: int | None = None,
) -> pd.DataFrame:
    """Fit the model on ``train`` and return ``test`` with its predictions in an ``expected`` column."""
    if train.empty or test.empty:
        return test.assign(expected=np.nan)
    x = build_design_matrix(train, encoding_games, width)
    y = train.label.to_numpy()
    x_test = build_design_matrix(test, encoding_games, width)
    return test.assign(
        expected=(
            logistic(x, y, x_test, c)
            if test.model.iloc[0] == "win"
            else predict_ols(x, y, x_test)
        )
    )


def log_loss(probability: pd.Series, label: pd.Series) -> float:
    """Return the mean negative log-likelihood of the observed labels."""
    return -np.log(probability.where(label == 1, 1 - probability)).mean()


def fit_ridge_ratings(
    teams: pd.Series, opponents: pd.Series, sign: int, target: pd.Series, penalty: float
) -> dict[str, float]:
    """Fit ratings by ridge regression so that ``rating[teams] + sign * rating[opponents]`` approximates the target."""
    codes, names = pd.factorize(pd.concat([teams, opponents]))
    identity = np.eye(len(names))
    x = identity[codes[: len(teams)]] + sign * identity[codes[len(teams) :]]
    return dict(
        zip(
            names,
            np.linalg.solve(x.T @ x + penalty * identity, x.T @ target.to_numpy()),
        )
    )


def elo(results: pd.DataFrame) -> pd.DataFrame:
    """Compute pre-game Elo ratings sequentially, week by week."""
    ratings = defaultdict(lambda: 1500.0)
    last_season = {}
    rows = []
    for (season, _), games in results.dropna(subset=GAME_KEY).groupby(
        ["schedule_season", "schedule_week"]
    ):
        for team in {*games.team_home_id, *games.team_away_id}:
            if last_season.get(team) != season:
                ratings[team], last_season[team] = (
                    ratings[team] + (1500 - ratings[team]) / 3,
                    season,
                )
        residuals = defaultdict(list)
        for game in games.itertuples():
            home_rating = ratings[game.team_home_id]
            away_rating = ratings[game.team_away_id]
            expected = 1 / (
                1
                + 10
                ** (
                    (away_rating - home_rating - (0 if game.neutral == 1 else 65)) / 400
                )
            )
            rows.append(
                [
                    *(getattr(game, name) for name in GAME_KEY),
                    home_rating,
                    away_rating,
                    expected,
                ]
            )
            if pd.notna(game.total):
                residual = (
                    np.sign(game.score_home - game.score_away) + 1
                ) / 2 - expected
                residuals[game.team_home_id].append(residual)
                residuals[game.team_away_id].append(-residual)
        for team, team_residuals in residuals.items():
            ratings[team] += 20 * np.mean(team_residuals)
    return pd.DataFrame(
        rows, columns=[*GAME_KEY, "home_rating", "away_rating", "home_expected"]
    )


def assert_column_matches(
    actual: pd.DataFrame,
    column: str,
    expected: pd.DataFrame,
    expected_column: str = "expected",
    key: list[str] = GAME_KEY,
    tolerance: float = 2e-4,
) -> None:
    """Assert that both frames have the same keys, and that the columns match within ``tolerance``, including nulls."""
    assert len(actual) == len(expected)
    if expected.empty:
        return
    joined = (
        actual[key]
        .assign(got=actual[column])
        .merge(expected[key].assign(want=expected[expected_column]), validate="1:1")
    )
    assert len(joined) == len(expected)
    is_underdetermined = joined.want == ANY_NUMBER_SENTINEL
    assert np.isfinite(joined.got[is_underdetermined].astype(float)).all()
    actual_values, expected_values = (
        joined.loc[~is_underdetermined, name].astype(float) for name in ("got", "want")
    )
    np.testing.assert_allclose(
        actual_values, expected_values, rtol=tolerance, atol=tolerance, err_msg=column
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
