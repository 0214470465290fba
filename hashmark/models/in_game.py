"""Predict the home team's win probability before each play from the score, field position and spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.teams import team_id_of
from hashmark.functions.values import to_indicator
from hashmark.models.fitting import fit_models_by
from hashmark.models.scoring import predict
from hashmark.models.specs import WIN, Fit, ModelSpec
from hashmark.operators.joins import broadcast_if_small
from hashmark.plans.games import GAME_JOIN_KEY, TEAM_ID_COLUMNS
from hashmark.runtime import estimate_num_tasks

IN_GAME = ModelSpec(
    "in_game",
    "home_team_win",
    ("home_lead", "home_team_spread", "possession", "signed_yardline"),
    "home_win_probability",
    c=WIN.c,
    team_indicators=False,
)

_MATCHUP_KEY = ["day", "first_team", "second_team"]
_PLAYS_PER_TASK = 250_000


def game_states(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return each distinct play that matches exactly one game, with the game's result and the pre-play state."""
    num_partitions = estimate_num_tasks(
        plays.sparkSession, plays.count(), _PLAYS_PER_TASK
    )
    game_struct = F.struct(
        *GAME_JOIN_KEY,
        "home_team_spread",
        to_indicator(F.expr("score_home > score_away")).alias(IN_GAME.label),
    )
    matchups = games.filter("team_home_id != team_away_id").groupBy(
        *_build_matchup_key("schedule_date", *TEAM_ID_COLUMNS)
    )
    matchups = matchups.agg(
        F.first(game_struct).alias("game"), F.count("*").alias("games")
    ).filter("games = 1")

    plays = plays.withColumns(
        {name: team_id_of(F.col(name)) for name in ("posteam", "defteam")}
    )
    play_columns = ["play_id", "season", "qtr", "posteam", "yardline_100", "points"]
    plays = plays.filter("posteam != defteam").select(
        *play_columns, *_build_matchup_key("game_date", "posteam", "defteam")
    )
    # Deduplication, the join and the running score share one shuffle by game. The partition count is based on rows,
    # which use many times more memory in these steps than the compressed size Spark would otherwise rely on.
    joined_df = (
        plays.repartition(num_partitions, *_MATCHUP_KEY)
        .distinct()
        .join(matchups, _MATCHUP_KEY)
        .select(*_MATCHUP_KEY, *play_columns, "game.*")
    )
    possession = (
        F.when(F.col("posteam") == F.col("team_home_id"), 1).otherwise(-1).cast("long")
    )
    prior_plays_window = (
        Window.partitionBy(*_MATCHUP_KEY)
        .orderBy("play_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state_columns = {
        "home_lead": F.zeroifnull(
            F.sum(possession * F.col("points")).over(prior_plays_window)
        ),
        "possession": possession,
        "signed_yardline": possession * F.col("yardline_100"),
    }
    return joined_df.withColumns(state_columns).select(
        "play_id", "season", "qtr", *GAME_JOIN_KEY, *IN_GAME.features, IN_GAME.label
    )


def predict_win_probabilities(
    states_df: DataFrame, first_holdout_season: int
) -> DataFrame:
    """Score each materialized game state with its quarter's model, trained on seasons before ``first_holdout_season``.

    The probability is null if the quarter or a feature is missing, or if the quarter's training plays do not
    include both outcomes.
    """
    fits = [
        Fit(IN_GAME, train=F.col("season") < first_holdout_season, test=F.lit(True))
    ]
    with_quarter_df = states_df.filter("qtr IS NOT NULL")
    output_columns = ["play_id", "season", "qtr", *GAME_JOIN_KEY, "home_lead"]
    models = fit_models_by(with_quarter_df, "qtr", fits)
    scored_df = predict(
        with_quarter_df,
        models._replace(terms=broadcast_if_small(models.terms)),
        fits,
        by=["qtr"],
    )
    scored_df = scored_df.select(
        *output_columns, F.col("prediction").alias(IN_GAME.output)
    )
    return scored_df.unionByName(
        states_df.filter("qtr IS NULL").select(*output_columns),
        allowMissingColumns=True,
    )


def _build_matchup_key(day: str, *teams: str) -> list[Column]:
    """Build a join key from a date and two teams, independent of which team is at home."""
    return [
        column.alias(name)
        for column, name in zip(
            (F.col(day), F.least(*teams), F.greatest(*teams)), _MATCHUP_KEY
        )
    ]
