"""Season ratings adjusted for opponent strength.

Only season-level means are broadcast here, so broadcast size is bounded by the number of seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.pairwise import pairwise_ratings
from hashmark.plans.games import filter_completed_games
from hashmark.plans.play_form import UNIT_TEAM_COLUMNS, explode_play_types
from hashmark.runtime import materialize

# Regularization that shrinks ratings toward zero, equivalent to one extra average game or ten extra average plays.
MARGIN_PENALTY = 1.0
EPA_PENALTY = 10.0


def compute_power_ratings(
    results: DataFrame, penalty: float = MARGIN_PENALTY
) -> DataFrame:
    """Compute each team's season ``rating`` in points, and its opponents' mean rating as ``schedule_strength``.

    The season's mean home advantage is subtracted from each margin, except at neutral sites.
    """
    games = materialize(
        filter_completed_games(results).select(
            F.col("schedule_season").alias("season"),
            F.col("team_home_id").alias("first"),
            F.col("team_away_id").alias("second"),
            (F.col("score_home") - F.col("score_away")).alias("margin"),
            (~F.col("neutral").eqNullSafe(1)).alias("at_home"),
        )
    )
    home_advantage = (
        games.filter("at_home")
        .groupBy("season")
        .agg(F.avg("margin").alias("advantage"))
    )
    net_margin = F.col("margin") - F.when(
        F.col("at_home"), F.col("advantage")
    ).otherwise(0.0)
    comparisons = games.join(F.broadcast(home_advantage), "season", "left").withColumns(
        {"weight": F.lit(1), "difference": net_margin}
    )
    return pairwise_ratings(comparisons, ["season"], penalty).select(
        "season",
        F.col("node").alias("team_id"),
        F.col("weight").cast("long").alias("games"),
        "rating",
        F.col("rival_rating").alias("schedule_strength"),
    )


def compute_adjusted_epa(plays: DataFrame, penalty: float = EPA_PENALTY) -> DataFrame:
    """Compute opponent-adjusted EPA per play above average, gained on offense and allowed on defense, by season and play type."""
    group_key = ["season", "play_type"]
    matchups = materialize(
        explode_play_types(plays)
        .filter(
            F.col("epa").isNotNull()
            & F.col("posteam").isNotNull()
            & F.col("defteam").isNotNull()
        )
        .groupBy(*group_key, "posteam", "defteam")
        .agg(F.count("*").alias("weight"), F.sum("epa").alias("epa"))
    )
    group_means = matchups.groupBy(*group_key).agg(
        (F.sum("epa") / F.sum("weight")).alias("mean_epa")
    )
    comparisons = matchups.join(F.broadcast(group_means), group_key).withColumns(
        {
            "first": F.concat(F.lit("offense:"), "posteam"),
            "second": F.concat(F.lit("defense:"), "defteam"),
            "difference": F.col("epa") - F.col("weight") * F.col("mean_epa"),
        }
    )
    unit, team = (F.split("node", ":", 2)[index] for index in (0, 1))

    def sum_for_unit(unit_name: str, value: Column) -> Column:
        return F.sum(F.when(unit == unit_name, value).otherwise(0))

    # A defense with a high pairwise rating allows less EPA, so negate the rating to report EPA allowed.
    return (
        pairwise_ratings(comparisons, group_key, penalty)
        .groupBy(*group_key, team.alias("team"))
        .agg(
            *(
                sum_for_unit(unit_name, F.col("weight").cast("long")).alias(
                    f"{unit_name}_plays"
                )
                for unit_name in UNIT_TEAM_COLUMNS
            ),
            sum_for_unit("offense", F.col("rating")).alias("offense_rating"),
            sum_for_unit("defense", -F.col("rating")).alias("defense_rating"),
        )
    )
