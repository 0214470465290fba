"""Schema definitions for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Weekly efficiency ratings: total, offense, defense and special teams, both unweighted and recency-weighted.
RATING_METRICS = (
    "total_dvoa",
    "weighted_dvoa",
    "off_dvoa",
    "off_weighted_dvoa",
    "def_dvoa",
    "def_weighted_dvoa",
    "st_dvoa",
    "st_weighted_dvoa",
)
RATING_COLUMNS = {
    name: data_type
    for metric in RATING_METRICS
    for name, data_type in ((metric, "double"), (f"{metric}_rank", "int"))
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


@dataclass(frozen=True)
class SourceTable:
    """A source table's name, column types and key. Rows that share a key must be exact duplicates."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def doubles(self) -> list[str]:
        """The names of the double columns, where NaN may represent a missing value."""
        return [
            name for name, data_type in self.columns.items() if data_type == "double"
        ]


TEAMS = SourceTable(
    "teams", {"team_id": "string", "league_id": "bigint"}, key=("team_id",)
)

TEAM_NAMES = SourceTable(
    "team_names", {"team_name": "string", "team_id": "string"}, key=("team_name",)
)

GAME_SCHEDULE = SourceTable(
    "game_schedule",
    {
        "schedule_date": "date",
        "schedule_season": "int",
        "schedule_week": "string",
        "team_home": "string",
        "team_away": "string",
    },
    key=("schedule_date", "team_home", "team_away"),
)

ELO_GAMES = SourceTable(
    "elo_games",
    {
        "game_date": "date",
        "team1": "string",
        "team2": "string",
        "score1": "int",
        "score2": "int",
        "neutral": "int",
        "playoff": "string",
        "elo1_pre": "double",
        "elo2_pre": "double",
        "qb1_value_pre": "double",
        "qb2_value_pre": "double",
        "qb1_adj": "double",
        "qb2_adj": "double",
    },
    key=("game_date", "team1", "team2"),
)

TEAM_RATINGS = SourceTable(
    "team_ratings",
    {
        "season": "int",
        "week": "int",
        "team": "string",
        "w_l": "string",
        **RATING_COLUMNS,
    },
    key=("season", "week", "team"),
)

GAME_ODDS = SourceTable(
    "game_odds",
    {
        **GAME_SCHEDULE.columns,
        "team_favorite_id": "string",
        "spread_favorite": "double",
        "over_under_line": "double",
        "weather_wind_mph": "int",
        "weather_detail": "string",
    },
    key=GAME_SCHEDULE.key,
)

LINE_UPDATES = SourceTable(
    "line_updates",
    {
        "update_id": "bigint",
        "posted_at": "timestamp_ntz",
        "schedule_date": "date",
        "team_home": "string",
        "team_away": "string",
        "home_team_spread": "double",
        "over_under_line": "double",
    },
    key=("update_id",),
)

PLAYS = SourceTable(
    "plays",
    {
        "play_id": "bigint",
        "game_id": "bigint",
        "game_date": "date",
        "season": "int",
        "week": "int",
        "posteam": "string",
        "defteam": "string",
        "qtr": "int",
        "drive": "int",
        "down": "int",
        "ydstogo": "int",
        "yardline_100": "int",
        "rush_attempt": "int",
        "pass_attempt": "int",
        "yards_gained": "int",
        "touchdown": "int",
        "interception": "int",
        "fumble_lost": "int",
        "points": "int",
        "epa": "double",
        "play_text": "string",
        "loaded_at": "timestamp_ntz",
    },
    key=("play_id",),
)

PLAY_FILE_LINES = SourceTable(
    "play_file_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    key=("file_name", "line_no"),
)

# The six source tables used to build the game features.
GAME_SOURCES = (
    GAME_SCHEDULE,
    TEAM_NAMES,
    ELO_GAMES,
    TEAM_RATINGS,
    GAME_ODDS,
    LINE_UPDATES,
)
