"""Jobs that build the game feature table from the schedule, results, ratings and odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.dataset import Dataset
from hashmark.outputs import Outputs
from hashmark.plans import crosswalk, features, lines, ratings, scores
from hashmark.plans.games import GAME_KEY, PERIOD_COLUMNS
from hashmark.runtime import materialize
from hashmark.sources.schemas import ELO_GAMES, LINE_UPDATES, PLAYS


def schedule_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per scheduled game, with a numeric week and team ids; quarantine invalid week labels."""
    data = Dataset(spark, data_dir)
    Outputs(spark, output_dir).quarantine_schedule(data)
    return data.games


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled game with its scores, outcome, Elo ratings and quarterback values."""
    return Dataset(spark, data_dir).results


def game_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a crosswalk that links games across the schedule, results and plays, and flags whether their scores match.

    Schedule rows that do not resolve to two distinct known teams are quarantined.
    """
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    schedule = data.schedule.filter(F.col("schedule_season") >= data.seasons.start)
    games_df = materialize(crosswalk.resolve_teams_fuzzy(schedule, data.names))
    outputs.write(
        "quarantine/unresolved_games", games_df.filter("NOT resolved").drop("resolved")
    )
    crosswalk_df = crosswalk.link_sources(
        games_df.filter("resolved"), data.source(ELO_GAMES), data.source(PLAYS)
    )
    return outputs.write("game_crosswalk", crosswalk_df)


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game and team, from that team's perspective."""
    return Dataset(spark, data_dir).game_log


def team_week_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's points per week, sorted by season, week and team."""
    return Dataset(spark, data_dir).weekly_scores.orderBy(*PERIOD_COLUMNS, "team_id")


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's weekly points from a double-smoothed five-game moving average."""
    forecasts = Dataset(spark, data_dir).score_forecasts
    return forecasts.select(
        *scores.TEAM_WEEK_KEY, "score", "sma", "smooth1", "smooth2", "forecast"
    )


def score_forecast_pregame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both teams' points from prior weeks only, and flag data leakage in the standard forecast."""
    data = Dataset(spark, data_dir)
    return scores.get_pregame_forecasts(data.games, data.score_forecasts)


def score_recursive_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fully recursive EWMA of each team's points, using the last level as the forecast."""
    return scores.compute_recursive_forecasts(Dataset(spark, data_dir).weekly_scores)


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weekly record into wins, losses and ties, or flag it as malformed."""
    return Dataset(spark, data_dir).ratings.select(
        *PERIOD_COLUMNS, "team", *ratings.RECORD_COLUMNS, "malformed"
    )


def game_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to both teams' records, efficiency ratings and ranks for the same week."""
    data = Dataset(spark, data_dir)
    return ratings.attach_team_ratings(data.games, data.ratings)


def ratings_as_of_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest ratings as of each game, forward-filling weeks missing from the ratings table."""
    data = Dataset(spark, data_dir)
    return ratings.get_latest_ratings(data.games, data.ratings)


def game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's betting lines relative to the home team, filling missing ones from the latest updates."""
    return Dataset(spark, data_dir).lines


def game_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for each game whether the home team covered the spread and whether the total went under."""
    columns = [
        "season_week",
        "score_home",
        "score_away",
        "total",
        *lines.LINE_COLUMN_BY_TYPE.values(),
        "under_cover",
        "home_cover",
    ]
    return Dataset(spark, data_dir).covers.select(*GAME_KEY, *columns)


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's opening and closing lines, and the number of line moves."""
    return lines.summarize_line_movements(Dataset(spark, data_dir).source(LINE_UPDATES))


def game_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the game feature table from the six game sources and export it as CSV, sorted by date."""
    return Outputs(spark, output_dir).export_features(Dataset(spark, data_dir))


def refresh_game_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored game feature table from the sources, and report how each game changed."""
    return Outputs(spark, output_dir).refresh_features(
        Dataset(spark, data_dir).features
    )


def model_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the input table for all models: export the game features, read them back and join both teams' play form."""
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    return features.filter_games_with_form(
        data.with_play_form(lambda: outputs.export_features(data))
    )
