"""Join weekly win-loss records and efficiency ratings to games.

Each weekly row is assumed to describe the team before that week's game;
``hashmark.plans.audits.classify_record_timing`` checks this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.teams import is_malformed_record, parse_record
from hashmark.functions.values import all_not_null, finite
from hashmark.operators.asof import join_as_of
from hashmark.operators.sides import SIDES, stack_sides
from hashmark.plans.games import (
    GAME_KEY,
    PERIOD_COLUMNS,
    TEAM_ID_COLUMNS,
    attach_weekly_team_values,
    game_period_columns,
)
from hashmark.sources.schemas import RATING_COLUMNS, RATING_METRICS

RECORD_COLUMNS = ["wins", "losses", "ties"]
WEIGHTED_METRICS = [
    "weighted_dvoa",
    "off_weighted_dvoa",
    "def_weighted_dvoa",
    "st_weighted_dvoa",
]


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by team and week, parse win-loss records or flag them ``malformed``, and set non-finite ratings to null."""
    parsed_record = parse_record(F.col("w_l"))
    return ratings.select(
        *PERIOD_COLUMNS,
        "team",
        *(parsed_record[field].alias(field) for field in RECORD_COLUMNS),
        is_malformed_record(F.col("w_l")).alias("malformed"),
        *(
            finite(name).alias(name) if name in RATING_METRICS else name
            for name in RATING_COLUMNS
        ),
    ).dropDuplicates(["team", *PERIOD_COLUMNS])


def attach_team_ratings(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add both teams' record, ratings and ranks for the week of the game, prefixed ``home_`` and ``away_``."""
    value_columns = [*RECORD_COLUMNS, *RATING_COLUMNS]
    joined = attach_weekly_team_values(
        games, ratings, "team", {name: "{side}_" + name for name in value_columns}
    )
    return joined.select(
        *games.columns, *(f"{side}_{name}" for side in SIDES for name in value_columns)
    )


def get_latest_ratings(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the latest complete set of weighted ratings as of the game's week, for each known team in each game."""
    team_games = stack_sides(
        games, {"team_id": TEAM_ID_COLUMNS}, keep=[*GAME_KEY, *game_period_columns()]
    )
    complete_ratings = ratings.filter(all_not_null(WEIGHTED_METRICS)).select(
        F.col("team").alias("team_id"),
        *PERIOD_COLUMNS,
        F.col("season").alias("rating_season"),
        F.col("week").alias("rating_week"),
        *WEIGHTED_METRICS,
    )
    return join_as_of(
        team_games.filter(F.col("team_id").isNotNull()),
        complete_ratings,
        ["team_id"],
        PERIOD_COLUMNS,
    ).drop(*PERIOD_COLUMNS)
