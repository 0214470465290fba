"""Expected points per game state and expected points added (EPA) per play, estimated from play outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.joins import left_join_lookup

STATE_COLUMNS = ["down", "ydstogo", "yardline_100"]

_HALF_KEY = ["game_id", "second_half"]


def label_next_scores(plays: DataFrame) -> DataFrame:
    """Label each distinct play that has a known offense and state with the half's ``next_score``, signed for that offense."""
    valid_plays = plays.dropna(subset=["posteam", "qtr", *STATE_COLUMNS])
    play_states = valid_plays.select(
        "play_id",
        "game_id",
        (F.col("qtr") > 2).alias("second_half"),
        "posteam",
        *STATE_COLUMNS,
        "points",
    )
    # A running frame in descending order takes one pass, whereas an unbounded following frame takes one per play.
    reverse_window = (
        Window.partitionBy(*_HALF_KEY)
        .orderBy(F.desc("play_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_scoring_play = F.last(
        F.when(F.col("points") > 0, F.struct("posteam", "points")), ignorenulls=True
    ).over(reverse_window)
    labeled_plays = play_states.distinct().withColumn("score", next_scoring_play)
    return labeled_plays.withColumn(
        "next_score", _from_offense_perspective("score", "points")
    ).drop("score")


def compute_expected_points(plays: DataFrame) -> DataFrame:
    """Compute the mean next score for each down, distance and field position."""
    return plays.groupBy(*STATE_COLUMNS).agg(
        F.count("*").alias("state_plays"), F.avg("next_score").alias("expected_points")
    )


def compute_epa(plays: DataFrame, state_values: DataFrame) -> DataFrame:
    """Compute each play's EPA: its points if it scored, else the next state's value, minus its starting state's value."""
    next_play = F.lead(F.struct("posteam", "expected_points")).over(
        Window.partitionBy(*_HALF_KEY).orderBy("play_id")
    )
    end_value = F.when(F.col("points") > 0, F.col("points")).otherwise(
        _from_offense_perspective("following", "expected_points")
    )
    return (
        left_join_lookup(plays, state_values, STATE_COLUMNS)
        .withColumn("following", next_play)
        .withColumn("points_added", end_value - F.col("expected_points"))
        .select(
            "play_id",
            "game_id",
            "posteam",
            "next_score",
            "state_plays",
            "expected_points",
            "points_added",
        )
    )


def _from_offense_perspective(play_column: str, field: str) -> Column:
    """Return a field of another play's struct, negated if the opponent had possession, or 0 if there is no such play."""
    other_play = F.col(play_column)
    return F.zeroifnull(
        F.when(other_play.posteam == F.col("posteam"), other_play[field]).otherwise(
            0 - other_play[field]
        )
    )
