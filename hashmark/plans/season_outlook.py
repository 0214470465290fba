"""Monte Carlo simulation of the rest of a regular season, holding the teams' current Elo ratings fixed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.functions.teams import elo_expected_score
from hashmark.operators.joins import left_join_lookup
from hashmark.operators.sides import stack_sides
from hashmark.plans.games import GAME_KEY, SCORE_COLUMNS, TEAM_ID_COLUMNS
from hashmark.runtime import materialize, estimate_num_tasks

DEFAULT_ELO_RATING = 1500.0

# Keeps the standard error of a simulated probability at or below 0.005.
NUM_SIMULATIONS = 10_000

_RANDOM_DRAW_RANGE = 2**53
_SIMULATED_ROWS_PER_TASK = 2_000_000
# Maximum number of final win counts (teams x simulations) compared in one batch.
_WINS_PER_BATCH = 1_000_000


def simulate_season(
    results: DataFrame,
    teams: DataFrame,
    first_simulated_week: int,
    num_simulations: int = NUM_SIMULATIONS,
) -> DataFrame:
    """Return each league team's record before ``first_simulated_week``, expected wins and first-place probability.

    ``results`` must hold one regular season. Scores from simulated weeks are ignored. Teams tied for the most wins in
    their league share first place. Each random draw is a hash of the game key and simulation id, so both teams get the
    same outcome without being in the same partition, and results are deterministic.
    """
    side_columns = {
        "team_id": TEAM_ID_COLUMNS,
        "opponent": TEAM_ID_COLUMNS[::-1],
        "scored": SCORE_COLUMNS,
        "allowed": SCORE_COLUMNS[::-1],
        "elo": ("elo_home_pre", "elo_away_pre"),
    }
    team_games = materialize(
        stack_sides(
            results.filter(F.col(TEAM_ID_COLUMNS[0]) != F.col(TEAM_ID_COLUMNS[1])),
            side_columns,
            keep=GAME_KEY,
        )
    )
    week = F.col("schedule_week")
    elo_snapshot = F.when(
        (week <= first_simulated_week) & F.isnotnull("elo"),
        F.struct(week, "schedule_date", "elo"),
    )
    standings = team_games.groupBy("team_id").agg(
        F.count_if(
            (week < first_simulated_week) & (F.col("scored") > F.col("allowed"))
        ).alias("wins"),
        F.count_if(week >= first_simulated_week).alias("remaining_games"),
        F.coalesce(F.max(elo_snapshot).elo, F.lit(DEFAULT_ELO_RATING)).alias("rating"),
    )
    league_teams = teams.filter(F.isnotnull("league_id")).join(standings, "team_id")

    opponent_ratings = standings.select(
        F.col("team_id").alias("opponent"), F.col("rating").alias("rival_rating")
    )
    fixture = make_struct(
        game=F.xxhash64(*GAME_KEY),
        at_home=F.col("side") == "home",
        rival_rating=F.col("rival_rating"),
    )
    remaining_games = left_join_lookup(
        team_games.filter(week >= first_simulated_week).join(
            league_teams, "team_id", "semi"
        ),
        opponent_ratings,
        ["opponent"],
    )
    schedules = remaining_games.groupBy("team_id").agg(
        F.sort_array(F.collect_list(fixture)).alias("fixtures")
    )
    outlook = league_teams.join(schedules, "team_id", "left")
    outlook = materialize(
        outlook.withColumn(
            "fixtures", F.transform("fixtures", _add_home_win_probability)
        )
    )

    expected_remaining_wins = _sum_over_fixtures(
        lambda game: F.when(game.at_home, game.home_chance).otherwise(
            1 - game.home_chance
        )
    )
    return outlook.join(
        _count_first_place_finishes(outlook, num_simulations), "team_id", "left"
    ).select(
        *league_teams.columns,
        (F.col("wins") + expected_remaining_wins).alias("expected_wins"),
        (F.zeroifnull("first_places") / num_simulations).alias(
            "first_place_probability"
        ),
    )


def _add_home_win_probability(game: Column) -> Column:
    rating_diff = F.col("rating") - game.rival_rating
    return game.withField(
        "home_chance",
        elo_expected_score(F.when(game.at_home, rating_diff).otherwise(-rating_diff)),
    )


def _sum_over_fixtures(value: Callable[[Column], Column]) -> Column:
    return F.zeroifnull(
        F.aggregate("fixtures", F.lit(0.0), lambda acc, game: acc + value(game))
    )


def _count_first_place_finishes(outlook: DataFrame, num_simulations: int) -> DataFrame:
    """Count the simulations in which each team has the most wins in its league, weighting a k-way tie as 1/k.

    Only fixtures and counts are shuffled. Each batch of a league's simulations is run and ranked in the same partition.
    """

    def simulate_game(simulation_id: Column, game: Column) -> Column:
        home_won = (
            F.pmod(F.xxhash64(game.game, simulation_id), F.lit(_RANDOM_DRAW_RANGE))
            < game.home_chance * _RANDOM_DRAW_RANGE
        )
        return (home_won == game.at_home).cast("int")

    def simulate_final_wins(simulation_id: Column) -> Column:
        return (
            F.col("wins") + _sum_over_fixtures(partial(simulate_game, simulation_id))
        ).cast("int")

    def count_first_places(league_batch: pa.Table) -> pa.Table:
        wins = (
            pc.list_flatten(league_batch["final_wins"])
            .to_numpy()
            .reshape(len(league_batch), -1)
        )
        is_leader = wins == wins.max(axis=0)
        team_indices, simulation_indices = np.nonzero(is_leader)
        leaders = pa.table(
            {
                "team_id": league_batch["team_id"].take(team_indices),
                "tied": is_leader.sum(axis=0)[simulation_indices],
            }
        )
        return leaders.group_by(leaders.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )

    num_teams, max_league_size = (
        outlook.groupBy("league_id").count().agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = estimate_num_tasks(
        outlook.sparkSession,
        (num_teams or 0) * num_simulations,
        _SIMULATED_ROWS_PER_TASK,
    )
    batch_size = max(1, _WINS_PER_BATCH // (max_league_size or 1))
    batch_key = ["league_id", "start"]
    batches = outlook.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), F.lit(num_simulations), F.lit(batch_size))),
    )
    batches = batches.repartition(num_partitions, *batch_key).sortWithinPartitions(
        *batch_key
    )
    simulation_ids = F.sequence(
        "start", F.least(F.col("start") + batch_size - 1, F.lit(num_simulations))
    )
    simulated_seasons = batches.select(
        *batch_key,
        "team_id",
        F.transform(simulation_ids, simulate_final_wins).alias("final_wins"),
    )
    first_place_counts = simulated_seasons.groupBy(*batch_key).applyInArrow(
        count_first_places, "team_id string, tied long, count_all long"
    )
    # Use decimals so that the sum does not depend on aggregation order.
    weighted_counts = (1 / F.col("tied")).cast("decimal(20,18)") * F.col(
        "count_all"
    ).cast("int")
    return first_place_counts.groupBy("team_id").agg(
        F.sum(weighted_counts).cast("double").alias("first_places")
    )
