"""Game crosswalk linking the schedule, results and play feed despite name variants, swapped teams and date offsets."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.teams import team_id_of
from hashmark.operators.joins import left_join_lookup
from hashmark.plans.games import (
    GAME_JOIN_KEY,
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    resolve_team_ids,
)

PLAY_POINTS = ("play_points_home", "play_points_away")

# Allowed offsets from the scheduled date to the result date, most likely first.
_DATE_OFFSETS_DAYS = (0, -1, 1)


def resolve_teams_fuzzy(schedule: DataFrame, team_names: DataFrame) -> DataFrame:
    """Deduplicate the schedule, add team ids, and flag rows as ``resolved`` if they map to two different teams.

    A name without an exact match is compared after normalising Unicode form, case and surrounding spaces.
    That fallback applies only if it matches exactly one team id.
    """
    normalized_name = _normalise_name(F.col("team_name")).alias("plain")
    fallback_ids = team_names.select(normalized_name, "team_id").groupBy("plain")
    fallback_ids = fallback_ids.agg(
        F.when(F.min("team_id") == F.max("team_id"), F.min("team_id")).alias("sole_id")
    )
    schedule_names = schedule.select(
        F.explode(F.array("team_home", "team_away")).alias("team_name")
    ).distinct()
    id_lookup = left_join_lookup(
        left_join_lookup(
            schedule_names.select("*", normalized_name), team_names, ["team_name"]
        ),
        fallback_ids,
        ["plain"],
    )
    id_lookup = id_lookup.select(
        "team_name", F.coalesce("team_id", "sole_id").alias("team_id")
    )
    teams_differ = F.col("team_home_id") != F.col("team_away_id")
    return resolve_team_ids(schedule.distinct(), id_lookup).withColumn(
        "resolved", F.coalesce(teams_differ, F.lit(False))
    )


def link_sources(games: DataFrame, elo: DataFrame, plays: DataFrame) -> DataFrame:
    """Join each distinct date and team pair to its result and play feed game, and flag whether their scores agree."""
    linked = games.select(*GAME_JOIN_KEY).distinct()
    for source in (_best_matching_results(elo), _summarize_play_feed_games(plays)):
        linked = linked.join(source, GAME_JOIN_KEY, "left")
    score_diff = sum(
        F.abs(F.col(points) - F.col(score))
        for points, score in zip(PLAY_POINTS, SCORE_COLUMNS)
    )
    return linked.withColumn("scores_agree", score_diff == 0)


def _normalise_name(name: Column) -> Column:
    # Spark has no built-in Unicode normalisation. The UDF runs once per distinct name.
    def normalize_nfkc(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                name and unicodedata.normalize("NFKC", name)
                for name in names.to_pylist()
            ],
            pa.string(),
        )

    return F.trim(F.lower(F.arrow_udf(normalize_nfkc, "string")(name)))


def _with_swapped_sides(df: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each row twice: once with ``first`` as the home team, and once with the teams ``swapped``."""
    df = df.withColumn("swapped", F.explode(F.lit([False, True])))
    return df.withColumns(dict(zip(TEAM_ID_COLUMNS, _order_by_side(first, second))))


def _order_by_side(first: str | Column, second: str | Column) -> list[Column]:
    sides = F.when(F.col("swapped"), F.array(second, first)).otherwise(
        F.array(first, second)
    )
    return [sides[0], sides[1]]


def _best_matching_results(elo: DataFrame) -> DataFrame:
    """Return the best-matching result for each candidate schedule date and team pair."""
    candidates = _with_swapped_sides(elo, "team1", "team2").select(
        "*", F.posexplode(F.lit(list(_DATE_OFFSETS_DAYS))).alias("doubt", "late")
    )
    scores = (
        score.alias(name)
        for score, name in zip(_order_by_side("score1", "score2"), SCORE_COLUMNS)
    )
    ranked_match = F.struct(
        "doubt", F.col("game_date").alias("result_date"), "swapped", *scores
    )
    grouped = candidates.withColumn(
        "schedule_date", F.date_sub("game_date", "late")
    ).groupBy(*GAME_JOIN_KEY)
    return (
        grouped.agg(F.min(ranked_match).alias("best"))
        .select(*GAME_JOIN_KEY, "best.*")
        .drop("doubt")
    )


def _summarize_play_feed_games(plays: DataFrame) -> DataFrame:
    """Return the lowest ``game_id`` for each date and team pair, with both teams' point totals."""
    team_ids = [team_id_of(F.col(name)).alias(name) for name in ("posteam", "defteam")]
    valid_plays = plays.select(
        "play_id", "game_id", "game_date", *team_ids, "points"
    ).dropna(subset=["posteam", "defteam"])
    # Non-scoring plays only show that a game exists, so nulling their id deduplicates most of them before the shuffle.
    valid_plays = valid_plays.withColumn(
        "play_id", F.when(F.col("points") != 0, F.col("play_id"))
    ).distinct()
    offenses = valid_plays.groupBy(
        F.col("game_date").alias("schedule_date"), "game_id", "posteam", "defteam"
    )
    offenses = _with_swapped_sides(
        offenses.agg(F.zeroifnull(F.sum("points")).alias("points")),
        "posteam",
        "defteam",
    )
    totals = (
        F.sum(points).alias(name)
        for points, name in zip(_order_by_side("points", F.lit(0)), PLAY_POINTS)
    )
    grouped = (
        offenses.groupBy(*GAME_JOIN_KEY, "game_id").agg(*totals).groupBy(*GAME_JOIN_KEY)
    )
    return grouped.agg(
        *(F.min_by(name, "game_id").alias(name) for name in ("game_id", *PLAY_POINTS))
    )
