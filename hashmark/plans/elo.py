"""Elo ratings computed from game results.

Elo is sequential, and visiting teams connect all leagues, so the history cannot be partitioned by time or
by league. Processing it in order would take one Spark job for each of hundreds of weeks. Instead, all weeks
are solved together by fixed-point iteration: each iteration computes every game's expected score from the
current ratings, then recomputes each team's rating history. A week depends only on earlier weeks, so each
iteration makes at least one more week exact, and the only fixed point is the true ratings. Errors also
decay over time, and in practice two decades of games converge in about fifteen iterations.
"""

from __future__ import annotations

import math
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.betting import label_comparison
from hashmark.functions.teams import ELO_SCALE, elo_expected_score
from hashmark.functions.values import all_not_null
from hashmark.operators.sides import stack_sides
from hashmark.plans.games import (
    GAME_KEY,
    PERIOD_COLUMNS,
    TEAM_ID_COLUMNS,
    attach_weekly_team_values,
    game_period_columns,
)
from hashmark.plans.scores import TEAM_WEEK_KEY
from hashmark.runtime import materialize, ensure_shared_dir
from hashmark.sources.files import Location, UniqueDirectory

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 65.0
K_FACTOR = 20.0

# Fraction of a team's offset from the initial rating that carries over to the next season.
CARRY_OVER = 2 / 3

# Convergence threshold: stop when an iteration changes no rating by more than this.
TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000

# Feeding a team's updated rating back into its own residuals quickly corrects individual teams. Omitting the
# feedback conserves total rating points, which corrects league-wide drift. Mixing both halves the iteration count.
_FEEDBACK_SCHEDULE = (True, True, False)

_RATING_COLUMNS = ("home_rating", "away_rating")


def replay_elo(results: DataFrame) -> DataFrame:
    """Return both start-of-week ratings and the home team's expected score for each game between known teams.

    After each week, a team's rating changes by ``K_FACTOR`` times its mean residual (actual minus expected score).
    """
    spark = results.sparkSession
    games = materialize(
        results.filter(all_not_null(TEAM_ID_COLUMNS)).select(
            *GAME_KEY,
            F.when(F.col("neutral") == 1, 0.0)
            .otherwise(HOME_ADVANTAGE)
            .alias("advantage"),
            label_comparison(
                F.col("score_home"),
                F.col("score_away"),
                F.lit(1.0),
                F.lit(0.0),
                F.lit(0.5),
            ).alias("outcome"),
        )
    )
    rated_games = games.withColumns(
        dict.fromkeys(_RATING_COLUMNS, F.lit(INITIAL_RATING))
    )
    temp_dir = UniqueDirectory(Location(spark, ensure_shared_dir(spark)))
    try:
        for iteration, use_feedback in zip(
            range(_MAX_ITERATIONS), cycle(_FEEDBACK_SCHEDULE)
        ):
            # Unlike a checkpoint, a written table gives Spark accurate size statistics. Alternate between two paths.
            path = f"{temp_dir.path}/{iteration % 2}"
            ratings = _refine_ratings(_with_expected_score(rated_games), use_feedback)
            ratings.write.mode("overwrite").parquet(path)
            ratings = spark.read.schema(ratings.schema).parquet(path)
            rated_games = attach_weekly_team_values(
                games, ratings, "team_id", {"rating": "{side}_rating"}
            )
            if ratings.filter(F.col("moved") > TOLERANCE).isEmpty():
                return materialize(
                    _with_expected_score(rated_games).select(
                        *GAME_KEY, *_RATING_COLUMNS, "home_expected"
                    )
                )
    finally:
        temp_dir.remove()
    raise ArithmeticError(f"the ratings did not settle in {_MAX_ITERATIONS} sweeps")


def _with_expected_score(rated_games: DataFrame) -> DataFrame:
    rating_diff = F.col("home_rating") + F.col("advantage") - F.col("away_rating")
    return rated_games.withColumn("home_expected", elo_expected_score(rating_diff))


def _refine_ratings(rated_games: DataFrame, use_feedback: bool) -> DataFrame:
    """Run one iteration, returning each team's start-of-week ``rating`` and its absolute change as ``moved``."""
    expected = F.col("home_expected")
    residual = F.col("outcome") - expected
    slope = (
        expected * (1 - expected) * (math.log(10) / ELO_SCALE if use_feedback else 0.0)
    )
    side_columns = {
        "team_id": TEAM_ID_COLUMNS,
        "rating": _RATING_COLUMNS,
        "surprise": (residual, -residual),
    }
    team_weeks = (
        stack_sides(
            rated_games,
            side_columns,
            keep=[
                *game_period_columns(),
                F.when(residual.isNotNull(), slope).alias("slope"),
            ],
        )
        .groupBy(*TEAM_WEEK_KEY)
        .agg(
            (F.max("rating") - INITIAL_RATING).alias("old_lead"),
            F.coalesce(K_FACTOR * F.avg("surprise"), F.lit(0.0)).alias("gain"),
            F.coalesce(K_FACTOR * F.avg("slope"), F.lit(0.0)).alias("damping"),
        )
    )

    # Each week maps the offset from INITIAL_RATING to (1 - damping) * offset + increment, and a new season scales it
    # by CARRY_OVER. With ``decay`` as the cumulative product of those factors, the recurrence is a running sum.
    team_window = Window.partitionBy("team_id").orderBy(*PERIOD_COLUMNS)
    prior_weeks = team_window.rowsBetween(Window.unboundedPreceding, -1)
    season_rank = F.dense_rank().over(Window.partitionBy("team_id").orderBy("season"))
    damping = F.col("damping")
    decay = F.col("faded")
    old_offset = F.col("old_lead")
    log_decay = F.coalesce(
        F.sum(F.log1p(-damping)).over(prior_weeks), F.lit(0.0)
    ) + season_rank * math.log(CARRY_OVER)
    increment = F.col("gain") + damping * old_offset
    offset = decay * F.coalesce(
        F.sum(increment / (decay * (1 - damping))).over(prior_weeks), F.lit(0.0)
    )
    return team_weeks.withColumn("faded", F.exp(log_decay)).select(
        *TEAM_WEEK_KEY,
        (INITIAL_RATING + offset).alias("rating"),
        F.abs(offset - old_offset).alias("moved"),
    )
