"""Forecasts beyond the weekly board: points per half, and next season's wins."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.models.fitting import fit_models
from hashmark.models.scoring import predict, pivot_predictions
from hashmark.models.specs import TOTAL, Fit, ModelSpec, split_by_period
from hashmark.operators.sides import join_both_sides
from hashmark.plans.games import GAME_KEY
from hashmark.runtime import materialize

HALF_MODELS = [
    replace(
        TOTAL.without_teams(),
        name=half,
        label=f"{half}_points",
        output=f"predicted_{half}",
    )
    for half in ("first_half", "second_half")
]

SEASON_GAMES = 17
SEASON_WINS = ModelSpec(
    "season_wins",
    "next_wins",
    ("win_share", "scored", "allowed"),
    "predicted_wins",
    team_indicators=False,
)


def forecast_halves(games: DataFrame, halves: DataFrame, target_week: str) -> DataFrame:
    """Predict both teams' combined points in each half of the target week's games.

    The models are trained on the over/under model's training games. The play feed uses its own game IDs, so its
    points are joined on team and date. Multiple games for one team on the same date cannot be matched.
    """
    labels = [spec.label for spec in HALF_MODELS]
    daily_points_df = (
        halves.groupBy("team", "game_date")
        .agg(
            F.count("*").alias("games"),
            *(F.sum(label).alias(label) for label in labels),
        )
        .filter(F.col("games") == 1)
    )
    join_keys = {"team": "team_{side}_id", "game_date": "schedule_date"}
    joined_df = join_both_sides(
        games,
        daily_points_df,
        join_keys,
        {label: "{side}_" + label for label in labels},
    )
    labelled_df = materialize(
        joined_df.withColumns(
            {name: F.col(f"home_{name}") + F.col(f"away_{name}") for name in labels}
        )
    )
    fits = [
        replace(fit, train=fit.train & TOTAL.is_trainable())
        for fit in split_by_period(target_week, HALF_MODELS)
    ]
    return pivot_predictions(
        predict(labelled_df, fit_models(labelled_df, fits), fits),
        [*GAME_KEY, "train_rows"],
        HALF_MODELS,
    )


def forecast_season_wins(standings: DataFrame) -> DataFrame:
    """Predict next season's wins for each league team in the latest season, from its record and points per game."""
    season = F.col("season")
    games_played = F.col("wins") + F.col("losses") + F.col("ties")
    next_season_window = (
        Window.partitionBy("team_id").orderBy("season").rangeBetween(1, 1)
    )
    seasons_df = materialize(
        standings.filter(F.col("league_id").isNotNull()).select(
            "team_id",
            "season",
            "win_share",
            (F.col("points_for") / games_played).alias("scored"),
            (F.col("points_against") / games_played).alias("allowed"),
            F.max(SEASON_GAMES * F.col("wins") / games_played)
            .over(next_season_window)
            .alias("next_wins"),
        )
    )
    (latest_season,) = seasons_df.agg(F.max(season)).first()
    fits = [Fit(SEASON_WINS, train=F.lit(True), test=season == latest_season)]
    return predict(seasons_df, fit_models(seasons_df, fits), fits).select(
        "team_id",
        (season + 1).alias("forecast_season"),
        "train_rows",
        F.col("prediction").alias(SEASON_WINS.output),
    )
