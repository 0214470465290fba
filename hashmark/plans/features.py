"""The game feature table, and the model frame that extends it with play form."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.values import all_not_null
from hashmark.operators.sides import SIDES, matchup_deltas
from hashmark.plans.games import GAME_KEY, attach_weekly_team_values
from hashmark.plans.play_form import FORM_COLUMNS
from hashmark.plans.scores import attach_score_form


class MatchupColumns(NamedTuple):
    """Column names for one metric: the home value, the away value, and home minus away."""

    home: str
    away: str
    delta: str


def _build_matchup(home: str, away: str, metric: str) -> MatchupColumns:
    return MatchupColumns(home, away, f"matchup_h_a_delta_{metric}")


def _matchup_column_types(
    matchups: Iterable[MatchupColumns], data_type: str
) -> dict[str, str]:
    return {column: data_type for matchup in matchups for column in matchup}


STRENGTH_MATCHUPS = [
    _build_matchup("elo_home_pre", "elo_away_pre", "elo_pre"),
    _build_matchup("home_qb_value_pre", "away_qb_value_pre", "qb_value_pre"),
    _build_matchup("home_qb_adj", "away_qb_adj", "qb_adj"),
]
RECORD_MATCHUPS = {
    metric: _build_matchup(f"home_{metric}", f"away_{metric}", metric)
    for metric in ("wins", "losses")
}

# Abbreviations used in feature column names for the weighted ratings and the EPA series.
_RATING_ABBREVIATIONS = {
    "weighted_dvoa": "tot",
    "off_weighted_dvoa": "off",
    "def_weighted_dvoa": "def",
    "st_weighted_dvoa": "st",
}
_FORM_ABBREVIATIONS = {
    "rushing_offense": "rush_off",
    "passing_offense": "pass_off",
    "rushing_defense": "rush_def",
    "passing_defense": "pass_def",
}
RATING_MATCHUPS = {
    metric: _build_matchup(
        f"h_{unit}_wght_dvoa", f"a_{unit}_wght_dvoa", f"{unit}_wght_dvoa"
    )
    for metric, unit in _RATING_ABBREVIATIONS.items()
}
FORM_MATCHUPS = {
    series: _build_matchup(
        f"{FORM_COLUMNS[series]}_home", f"{FORM_COLUMNS[series]}_away", unit
    )
    for series, unit in _FORM_ABBREVIATIONS.items()
}

GAME_MATCHUPS = [
    *STRENGTH_MATCHUPS,
    *RECORD_MATCHUPS.values(),
    *RATING_MATCHUPS.values(),
]
MATCHUPS = [*GAME_MATCHUPS, *FORM_MATCHUPS.values()]

FEATURE_COLUMNS = {
    "schedule_date": "date",
    "schedule_season": "int",
    "schedule_week": "int",
    "season_week": "string",
    "team_home_id": "string",
    "team_away_id": "string",
    "score_home": "int",
    "score_away": "int",
    "total": "int",
    "home_team_win": "int",
    **_matchup_column_types(STRENGTH_MATCHUPS, "double"),
    "score_home_ewma": "double",
    "score_away_ewma": "double",
    **_matchup_column_types(RECORD_MATCHUPS.values(), "int"),
    **_matchup_column_types(RATING_MATCHUPS.values(), "double"),
    "over_under_line": "double",
    "under_cover": "int",
    "home_team_spread": "double",
    "home_cover": "int",
}
LABELS = ["home_team_win", "home_team_spread", "over_under_line"]

# Columns that must be non-null for a game to enter the feature table and the model frame, respectively.
REQUIRED_FEATURES = [
    "h_tot_wght_dvoa",
    "elo_home_pre",
    "score_home_ewma",
    "score_away_ewma",
]
REQUIRED_FORM_COLUMN = FORM_MATCHUPS["passing_defense"].home

# A refresh treats numeric differences within this tolerance as unchanged.
CHANGE_TOLERANCE = 1e-9


def candidate_features(
    covers: DataFrame, forecasts: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build the ``FEATURE_COLUMNS`` for every game in ``covers``, which holds game results and betting lines."""
    weekly_matchups = {**RECORD_MATCHUPS, **RATING_MATCHUPS}
    games = attach_weekly_team_values(
        attach_score_form(covers, forecasts),
        ratings,
        "team",
        {m: "{side}_" + m for m in weekly_matchups},
    )
    renames = {
        f"{side}_{metric}": getattr(matchup, side)
        for metric, matchup in weekly_matchups.items()
        for side in SIDES
    }
    return _add_matchup_deltas(games.withColumnsRenamed(renames), GAME_MATCHUPS).select(
        *FEATURE_COLUMNS
    )


def drop_incomplete_games(candidates: DataFrame) -> DataFrame:
    """Return the game feature table: the candidates whose ``REQUIRED_FEATURES`` are all non-null.

    This filter runs last, so dropped games still count as history in the score forecasts. Other columns
    may be null, so an upcoming game gets a row with null scores.
    """
    return candidates.filter(all_not_null(REQUIRED_FEATURES))


def attach_play_form(features: DataFrame, form: DataFrame) -> DataFrame:
    """Add both teams' four EPA form values for the game's week, and their deltas. No games are dropped."""
    column_templates = {name: name + "_{side}" for name in FORM_COLUMNS.values()}
    games = _add_matchup_deltas(
        attach_weekly_team_values(features, form, "team", column_templates),
        FORM_MATCHUPS.values(),
    )
    home_columns, away_columns, delta_columns = zip(*FORM_MATCHUPS.values())
    return games.select(*features.columns, *home_columns, *away_columns, *delta_columns)


def filter_games_with_form(games: DataFrame) -> DataFrame:
    """Return the model frame: the games from ``attach_play_form`` that have play form for the home team."""
    return games.filter(F.col(REQUIRED_FORM_COLUMN).isNotNull())


def detect_feature_changes(
    stored_features: DataFrame, new_features: DataFrame
) -> DataFrame:
    """Diff two feature tables, returning every game in either with its new values, ``stored`` row and ``change_type``.

    The change type is ``inserted``, ``updated``, ``unchanged`` or ``deleted``.
    """
    numeric_columns = [
        name for name in FEATURE_COLUMNS if name not in (*GAME_KEY, "season_week")
    ]
    within_tolerance = F.zip_with(
        F.array(*numeric_columns),
        F.array(*(f"stored.{name}" for name in numeric_columns)),
        lambda new, old: F.coalesce(
            F.abs(new - old) <= CHANGE_TOLERANCE, new.eqNullSafe(old)
        ),
    )
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("_fresh").isNull(), "deleted")
        .when(
            F.array_min(within_tolerance)
            & F.col("season_week").eqNullSafe(F.col("stored.season_week")),
            "unchanged",
        )
        .otherwise("updated")
    )
    stored_rows = stored_features.select(
        *GAME_KEY, F.struct(*stored_features.drop(*GAME_KEY).columns).alias("stored")
    )
    joined = new_features.withColumn("_fresh", F.lit(True)).join(
        stored_rows, GAME_KEY, "full"
    )
    return joined.select(*FEATURE_COLUMNS, change_type.alias("change_type"), "stored")


def _add_matchup_deltas(
    games: DataFrame, matchups: Iterable[MatchupColumns]
) -> DataFrame:
    return matchup_deltas(
        games, {matchup.delta: (matchup.home, matchup.away) for matchup in matchups}
    )
