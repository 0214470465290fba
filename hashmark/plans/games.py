"""The schedule enriched with team ids and results, at game and team level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.betting import label_comparison
from hashmark.functions.calendar import FIRST_SEASON, normalize_week
from hashmark.functions.values import all_not_null, finite, to_indicator
from hashmark.operators.sides import join_both_sides, stack_sides

GAME_KEY = [
    "schedule_date",
    "schedule_season",
    "schedule_week",
    "team_home_id",
    "team_away_id",
]

# Results and betting lines identify a game only by its date and teams.
GAME_JOIN_KEY = ["schedule_date", "team_home_id", "team_away_id"]

# Sort order for exporting games and assigning them to unshuffled folds.
GAME_SORT_COLUMNS = [*GAME_JOIN_KEY, "schedule_season", "schedule_week"]

PERIOD_COLUMNS = ["season", "week"]
TEAM_ID_COLUMNS = ("team_home_id", "team_away_id")
SCORE_COLUMNS = ("score_home", "score_away")

# Maps the Elo table's pre-game strength columns to their names in a game row.
STRENGTH_COLUMNS = {
    "elo1_pre": "elo_home_pre",
    "elo2_pre": "elo_away_pre",
    "qb1_value_pre": "home_qb_value_pre",
    "qb2_value_pre": "away_qb_value_pre",
    "qb1_adj": "home_qb_adj",
    "qb2_adj": "away_qb_adj",
}


def resolve_team_ids(df: DataFrame, team_names: DataFrame) -> DataFrame:
    """Add ``team_home_id`` and ``team_away_id`` by exact name match; unknown names give null.

    Deduplicate or aggregate the input first. Duplicate rows compress so well that Spark does not detect the skew.
    """
    return join_both_sides(
        df, team_names, {"team_name": "team_{side}"}, {"team_id": "team_{side}_id"}
    )


def attach_weekly_team_values(
    games: DataFrame,
    team_weeks: DataFrame,
    team_column: str,
    column_templates: dict[str, str],
) -> DataFrame:
    """Add both teams' values for the game's week, from a table keyed by ``team_column``, season and week."""
    join_keys = {
        team_column: "team_{side}_id",
        "season": "schedule_season",
        "week": "schedule_week",
    }
    return join_both_sides(games, team_weeks, join_keys, column_templates)


def parse_week_number() -> Column:
    """Parse a schedule row's week label into a number, or null if the label is invalid."""
    return normalize_week(F.col("schedule_week"), F.col("schedule_season"))


def normalize_schedule(
    schedule: DataFrame, team_names: DataFrame, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Return one row per game from ``first_season`` onward, with a numeric week and team ids.

    Games are deduplicated, including those listed under a team alias. Rows with an invalid
    week label are excluded; see ``get_invalid_schedule_rows``.
    """
    valid_rows = (
        schedule.filter(F.col("schedule_season") >= first_season)
        .withColumn("schedule_week", parse_week_number())
        .filter(F.col("schedule_week").isNotNull())
    )
    return (
        resolve_team_ids(valid_rows.distinct(), team_names).select(*GAME_KEY).distinct()
    )


def get_invalid_schedule_rows(
    schedule: DataFrame, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Return the raw rows that ``normalize_schedule`` rejects for an invalid week label, with a ``reason`` column."""
    invalid_rows = schedule.filter(
        (F.col("schedule_season") >= first_season) & parse_week_number().isNull()
    )
    return invalid_rows.withColumn("reason", F.lit("bad_week"))


def normalize_elo_results(elo: DataFrame) -> DataFrame:
    """Rename the Elo table's columns to match the schedule and set missing ratings to null. Duplicates are kept."""
    return elo.select(
        F.col("game_date").alias("schedule_date"),
        F.col("team1").alias("team_home_id"),
        F.col("team2").alias("team_away_id"),
        F.col("score1").alias("score_home"),
        F.col("score2").alias("score_away"),
        "neutral",
        "playoff",
        *(
            finite(old_name).alias(new_name)
            for old_name, new_name in STRENGTH_COLUMNS.items()
        ),
    )


def add_game_outcomes(games: DataFrame) -> DataFrame:
    """Add the total, winner and margin, which are null unless both scores are known. A tie is not a home win."""
    home_score = F.col("score_home")
    away_score = F.col("score_away")
    return games.withColumns(
        {
            "total": home_score + away_score,
            "home_team_win": to_indicator(home_score > away_score),
            "winning_team_id": label_comparison(
                home_score,
                away_score,
                F.col("team_home_id"),
                F.col("team_away_id"),
                "tie",
            ),
            "winning_team_margin": F.abs(home_score - away_score),
        }
    )


def attach_results(games: DataFrame, elo: DataFrame) -> DataFrame:
    """Add scores, outcomes, Elo ratings and quarterback values, joining on date, home team and away team."""
    joined = games.join(
        normalize_elo_results(elo).dropDuplicates(GAME_JOIN_KEY), GAME_JOIN_KEY, "left"
    )
    return add_game_outcomes(joined).select(
        *GAME_KEY,
        "score_home",
        "score_away",
        "total",
        "home_team_win",
        "winning_team_id",
        "winning_team_margin",
        "neutral",
        "playoff",
        *STRENGTH_COLUMNS.values(),
    )


def attach_home_league(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the home team's ``league_id``, dropping games whose home team has no league."""
    league_teams = teams.filter(F.col("league_id").isNotNull()).withColumnRenamed(
        "team_id", "team_home_id"
    )
    return games.join(league_teams, "team_home_id")


def filter_completed_games(results: DataFrame) -> DataFrame:
    """Return the games where both scores are non-null."""
    return results.filter(all_not_null(SCORE_COLUMNS))


def game_log(results: DataFrame) -> DataFrame:
    """Return one row per game and known team, with the opponent, points for and against, and ``W``, ``L`` or ``T``."""
    side_columns = {
        "team_id": ("team_home_id", "team_away_id"),
        "opponent_id": ("team_away_id", "team_home_id"),
        "points_for": ("score_home", "score_away"),
        "points_against": ("score_away", "score_home"),
    }
    return (
        stack_sides(results, side_columns, keep=GAME_KEY)
        .filter(F.col("team_id").isNotNull())
        .withColumn(
            "result",
            label_comparison(
                F.col("points_for"), F.col("points_against"), "W", "L", "T"
            ),
        )
    )


def game_period_columns() -> list[Column]:
    """Return a game's season and week columns, aliased to the names used in team tables."""
    return [
        F.col("schedule_season").alias("season"),
        F.col("schedule_week").alias("week"),
    ]
