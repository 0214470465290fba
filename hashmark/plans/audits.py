"""Data quality checks that report which data is dropped or unreliable in the feature jobs, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.functions.betting import is_unknown_favorite
from hashmark.functions.teams import is_malformed_record, team_id_of
from hashmark.functions.values import all_of
from hashmark.operators.sides import SIDES
from hashmark.plans.features import REQUIRED_FORM_COLUMN
from hashmark.plans.games import (
    GAME_KEY,
    GAME_JOIN_KEY,
    PERIOD_COLUMNS,
    game_period_columns,
    resolve_team_ids,
    parse_week_number,
)
from hashmark.plans.play_form import SERIES_NAMES
from hashmark.plans.scores import TEAM_WEEK_KEY


def count_invalid_values(
    schedule: DataFrame,
    odds: DataFrame,
    line_updates: DataFrame,
    ratings: DataFrame,
    team_names: DataFrame,
) -> DataFrame:
    """Count occurrences of each invalid team name, week label, win-loss record and favourite, by source table."""
    home = F.col("team_home_id")
    away = F.col("team_away_id")
    favorite = F.col("team_favorite_id")

    def build_check(problem: str, column: str, is_invalid: Column) -> Column:
        return make_struct(problem=problem, bad_value=F.when(is_invalid, F.col(column)))

    def count_by_teams(df: DataFrame, *columns: str) -> DataFrame:
        return resolve_team_ids(
            df.groupBy("team_home", "team_away", *columns).count(), team_names
        )

    def apply_checks(table_name: str, counts: DataFrame, *checks: Column) -> DataFrame:
        return counts.select(
            F.lit(table_name).alias("source_table"), F.inline(F.array(*checks)), "count"
        )

    team_checks = [
        build_check("unknown_team", f"team_{side}", F.col(f"team_{side}_id").isNull())
        for side in SIDES
    ]
    week_check = build_check("bad_week", "schedule_week", parse_week_number().isNull())
    favorite_check = build_check(
        "unknown_favorite",
        "team_favorite_id",
        is_unknown_favorite(favorite, home, away),
    )
    record_check = build_check("bad_record", "w_l", is_malformed_record(F.col("w_l")))
    check_results = [
        apply_checks(
            "game_schedule",
            count_by_teams(schedule, "schedule_season", "schedule_week"),
            *team_checks,
            week_check,
        ),
        apply_checks(
            "game_odds",
            count_by_teams(odds, "team_favorite_id"),
            *team_checks,
            favorite_check,
        ),
        apply_checks("line_updates", count_by_teams(line_updates), *team_checks),
        apply_checks("team_ratings", ratings.groupBy("w_l").count(), record_check),
    ]
    return (
        reduce(DataFrame.unionByName, check_results)
        .filter(F.col("bad_value").isNotNull())
        .groupBy("source_table", "problem", "bad_value")
        .agg(F.sum("count").alias("occurrences"))
    )


def diagnose_missing_elo(results: DataFrame, elo: DataFrame) -> DataFrame:
    """Return the games without a home Elo rating, each with the most likely ``reason``.

    Each of these games is expanded into a few candidate join keys, so the lookup is an equi-join
    on only the games with a missing rating.
    """
    date, home, away = map(F.col, GAME_JOIN_KEY)
    candidate_keys = [
        ("null_rating", date, home, away),
        ("swapped", date, away, home),
        ("date_off", F.date_sub(date, 1), home, away),
        ("date_off", F.date_add(date, 1), home, away),
    ]
    probes = [
        make_struct(probe=i, game_date=day, team1=team1, team2=team2)
        for i, (_, day, team1, team2) in enumerate(candidate_keys)
    ]
    elo_key = ["game_date", "team1", "team2"]
    first_match_index = F.min(F.when(F.col("filed"), F.col("probe")))
    reason = F.coalesce(
        F.when(home.isNull() | away.isNull(), "unknown_team"),
        F.get(F.lit([reason for reason, *_ in candidate_keys]), first_match_index),
        F.lit("absent"),
    )
    return (
        results.filter(F.col("elo_home_pre").isNull())
        .select(*GAME_KEY, F.inline(F.array(*probes)))
        .join(
            elo.select(*elo_key).distinct().withColumn("filed", F.lit(True)),
            elo_key,
            "left",
        )
        .groupBy(*GAME_KEY)
        .agg(reason.alias("reason"))
    )


def assign_drop_reasons(candidates: DataFrame, complete: Column) -> DataFrame:
    """Label each game with the first filter that drops it or, if none does, with whether it is ``complete``.

    ``candidates`` holds all scheduled games with their features and play form, before any filtering.
    """
    status = (
        F.when(F.col("elo_home_pre").isNull(), "no_elo")
        .when(F.col("h_tot_wght_dvoa").isNull(), "no_home_rating")
        .when(
            F.col("score_home_ewma").isNull() | F.col("score_away_ewma").isNull(),
            "no_score_forecast",
        )
        .when(F.col(REQUIRED_FORM_COLUMN).isNull(), "no_home_play_form")
        .when(complete, "complete")
        .otherwise("incomplete")
    )
    return candidates.select(*GAME_KEY, status.alias("status"))


def classify_record_timing(ratings: DataFrame, team_games: DataFrame) -> DataFrame:
    """Classify each weekly win-loss record as ``pregame``, ``postgame`` or ``mismatch`` against the game results."""
    team_week_key = [*PERIOD_COLUMNS, "team"]
    records = ratings.filter(F.col("wins").isNotNull()).select(
        *team_week_key, "wins", "losses"
    )
    weekly_results = team_games.groupBy(
        *game_period_columns(), F.col("team_id").alias("team")
    ).agg(
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "L").alias("lost"),
    )
    season_window = Window.partitionBy("team", "season").orderBy("week")
    wins_after = F.sum("won").over(season_window)
    losses_after = F.sum("lost").over(season_window)

    def matches_record(wins: Column, losses: Column) -> Column:
        return (F.col("wins") == wins) & (F.col("losses") == losses)

    wins_before = wins_after - F.col("won")
    losses_before = losses_after - F.col("lost")
    timing = (
        F.when(matches_record(wins_before, losses_before), "pregame")
        .when(matches_record(wins_after, losses_after), "postgame")
        .otherwise("mismatch")
    )
    return (
        records.join(weekly_results, team_week_key, "full")
        .fillna(0, ["won", "lost"])
        .withColumns(
            {
                "wins_before": wins_before,
                "losses_before": losses_before,
                "verdict": timing,
            }
        )
        .filter(F.col("wins").isNotNull())
        .drop("won", "lost")
    )


def find_epa_coverage_gaps(scores: DataFrame, weekly_epa: DataFrame) -> DataFrame:
    """Return the played team-weeks that lack any of the four EPA series in the play feed, listing the missing series."""
    coverage = weekly_epa.groupBy(
        team_id_of(F.col("team")).alias("team_id"), *PERIOD_COLUMNS
    ).agg(
        *(F.bool_or(F.col("series") == series).alias(series) for series in SERIES_NAMES)
    )
    missing = F.array_compact(
        F.array(*(F.when(~F.col(series), series) for series in sorted(SERIES_NAMES)))
    )
    return (
        scores.filter(F.col("score").isNotNull())
        .join(coverage, TEAM_WEEK_KEY, "left")
        .fillna(False)
        .filter(~all_of(F.col(series) for series in SERIES_NAMES))
        .select(
            *TEAM_WEEK_KEY,
            F.size(missing).alias("missing_count"),
            F.array_join(missing, ",").alias("missing_series"),
        )
    )
