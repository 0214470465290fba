"""Weekly efficiency ratings computed from play-by-play data, adjusted for situation and opponent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.teams import team_id_of
from hashmark.functions.values import any_of, to_indicator
from hashmark.operators.joins import broadcast_if_small, left_join_lookup
from hashmark.plans.play_form import PLAY_TYPE_FLAGS
from hashmark.runtime import materialize, estimate_num_tasks

WEEKLY_DECAY = 0.9

# Percentage of the yards to go that a successful play must gain, by down. Later downs require 100%.
SUCCESS_PERCENT = {1: 45, 2: 60}

_SITUATION_KEY = ["down", "ydstogo"]
_AS_OF_KEY = ["season", "last_week"]
# Maps each unit to its (team, opponent) columns in the play feed.
_UNITS = {"offense": ("posteam", "defteam"), "defense": ("defteam", "posteam")}
_MATCHUP_KEY = ["season", "week", *_UNITS["offense"]]
_SITUATION_COUNT_COLUMNS = [*_SITUATION_KEY, "plays", "successes"]
_PLAYS_PER_TASK = 500_000


def efficiency_ratings(plays: DataFrame, decay: float = WEEKLY_DECAY) -> DataFrame:
    """Rate each team's ``offense`` and ``defense`` before every week, using that season's earlier rushes and passes.

    A play's value is its success indicator minus the success rate for its down and distance. A rating is the weighted
    mean of those values, each reduced by the opposing unit's mean. Weights shrink by a factor of ``decay`` per week
    of age. Lower is better for a defense.
    """
    num_partitions = estimate_num_tasks(
        plays.sparkSession, plays.count(), _PLAYS_PER_TASK
    )
    matchups = materialize(_success_counts(plays, num_partitions))
    rates = materialize(_success_rates(matchups))
    # Small enough to broadcast: one row per season, each with a few dozen weeks.
    season_weeks = F.broadcast(
        rates.groupBy("season").agg(F.collect_set("last_week").alias("weeks"))
    )
    rates = broadcast_if_small(rates)

    # A matchup contributes to every later week, so repartition by team before exploding to keep the shuffle small.
    totals, unit_ratings = {}, []
    for team_column, _ in _UNITS.values():
        as_of_counts = _expand_to_as_of_weeks(
            _explode_situation_counts(
                matchups.repartition(num_partitions, "season", team_column)
            ),
            season_weeks,
        )
        totals[team_column] = materialize(
            _aggregate_unit_totals(
                left_join_lookup(as_of_counts, rates, [*_AS_OF_KEY, *_SITUATION_KEY]),
                team_column,
                decay,
            )
        )
    for unit, (unit_column, opponent_column) in _UNITS.items():
        opponent_means = totals[opponent_column].groupBy("season", opponent_column)
        opponent_means = opponent_means.agg(
            F.collect_list(F.struct("last_week", "raw")).alias("raws")
        )
        opponents = left_join_lookup(
            matchups.select(*_MATCHUP_KEY, "all_plays"),
            opponent_means,
            ["season", opponent_column],
        )
        opponents = opponents.withColumn(
            "raws",
            F.map_from_entries(
                F.filter("raws", lambda entry: entry.last_week >= F.col("week"))
            ),
        )
        opponents = opponents.repartition(num_partitions, "season", unit_column).select(
            "*", F.explode("raws").alias("last_week", "raw")
        )
        adjustments = opponents.groupBy(*_AS_OF_KEY, unit_column).agg(
            F.sum(_recency_weight(decay) * F.col("all_plays") * F.col("raw")).alias(
                "faced"
            )
        )
        rating = F.try_divide(
            F.col("weighted_value") - F.col("faced"), F.col("weight")
        ).alias(unit)
        team_week_columns = [
            "season",
            (F.col("last_week") + 1).alias("week"),
            F.col(unit_column).alias("team"),
        ]
        team_totals = adjustments.join(totals[unit_column], [*_AS_OF_KEY, unit_column])
        unit_ratings.append(
            team_totals.select(
                *team_week_columns, F.col("plays").alias(f"{unit}_plays"), rating
            )
        )
    join_key = ["season", "week", "team"]
    count_columns = [f"{unit}_plays" for unit in _UNITS]
    return (
        unit_ratings[0]
        .join(unit_ratings[1], join_key, "full")
        .fillna(0, count_columns)
        .select(*join_key, *count_columns, *_UNITS)
    )


def _is_success() -> Column:
    required_percent = F.lit(100)
    for down, percent in SUCCESS_PERCENT.items():
        required_percent = F.when(F.col("down") == down, percent).otherwise(
            required_percent
        )
    return (
        F.col("yards_gained").cast("long") * 100
        >= F.col("ydstogo").cast("long") * required_percent
    )


def _success_counts(plays: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row per week and team pair, with ``all_plays`` and parallel arrays of situations and their counts."""
    team_ids = [team_id_of(F.col(name)).alias(name) for name in _UNITS["offense"]]
    scrimmage_plays = plays.filter(
        any_of(F.col(name) == 1 for name in PLAY_TYPE_FLAGS.values())
    )
    labeled_plays = scrimmage_plays.select(
        "play_id",
        "season",
        "week",
        *team_ids,
        *_SITUATION_KEY,
        to_indicator(_is_success()).alias("success"),
    )
    counts = (
        labeled_plays.dropna()
        .repartition(num_partitions, *_MATCHUP_KEY)
        .distinct()
        .groupBy(*_MATCHUP_KEY, *_SITUATION_KEY)
    )
    counts = counts.agg(
        F.count("*").alias("plays"), F.sum("success").alias("successes")
    )
    counts_array = F.collect_list(F.struct(*_SITUATION_COUNT_COLUMNS)).alias("cells")
    matchups = counts.groupBy(*_MATCHUP_KEY).agg(
        F.sum("plays").alias("all_plays"), counts_array
    )
    return matchups.select(
        *_MATCHUP_KEY,
        "all_plays",
        *(F.col("cells")[name].alias(name) for name in _SITUATION_COUNT_COLUMNS),
    )


def _explode_situation_counts(matchups: DataFrame) -> DataFrame:
    return matchups.select(
        *_MATCHUP_KEY, F.inline(F.arrays_zip(*_SITUATION_COUNT_COLUMNS))
    )


def _expand_to_as_of_weeks(counts: DataFrame, season_weeks: DataFrame) -> DataFrame:
    return (
        counts.join(season_weeks, "season")
        .withColumn("last_week", F.explode("weeks"))
        .filter("week <= last_week")
    )


def _success_rates(matchups: DataFrame) -> DataFrame:
    """Compute each situation's season-to-date success ``rate`` across all teams, as of each ``last_week``."""
    weekly_counts = _explode_situation_counts(matchups).groupBy(
        "season", "week", *_SITUATION_KEY
    )
    weekly_counts = weekly_counts.agg(
        *(F.sum(name).alias(name) for name in ("plays", "successes"))
    )
    season_weeks = F.broadcast(
        matchups.groupBy("season").agg(F.collect_set("week").alias("weeks"))
    )
    as_of_counts = _expand_to_as_of_weeks(weekly_counts, season_weeks).groupBy(
        *_AS_OF_KEY, *_SITUATION_KEY
    )
    return as_of_counts.agg((F.sum("successes") / F.sum("plays")).alias("rate"))


def _recency_weight(decay: float) -> Column:
    return F.pow(F.lit(decay), F.col("last_week") - F.col("week"))


def _aggregate_unit_totals(
    counts_with_rates: DataFrame, team_column: str, decay: float
) -> DataFrame:
    """Aggregate one unit's plays and play values per team as of each ``last_week``, unweighted and recency-weighted."""
    weekly_totals = counts_with_rates.groupBy(*_AS_OF_KEY, team_column, "week").agg(
        F.sum("plays").alias("plays"),
        F.sum(F.col("successes") - F.col("plays") * F.col("rate")).alias("value"),
    )
    return weekly_totals.groupBy(*_AS_OF_KEY, team_column).agg(
        F.sum("plays").alias("plays"),
        (F.sum("value") / F.sum("plays")).alias("raw"),
        F.sum(_recency_weight(decay) * F.col("plays")).alias("weight"),
        F.sum(_recency_weight(decay) * F.col("value")).alias("weighted_value"),
    )
