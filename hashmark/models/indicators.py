"""Team indicators: a one-hot feature per team and side, with each side's first team as the baseline.

A game has at most two active indicators, so the encoding is sparse: each row stores only their names, never a
column per team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.joins import left_join_lookup
from hashmark.operators.ordering import rank_within
from hashmark.operators.sides import SIDES, join_both_sides, stack_sides

INDICATOR_COLUMNS = ("home_indicator", "away_indicator")


def indicator_name(side: str) -> Column:
    """Return the indicator name for the team on the given side, e.g. ``home_KC``."""
    return F.concat(F.lit(f"{side}_"), f"team_{side}_id")


def one_hot_drop_first(
    games: DataFrame, within: str | None = None, among: DataFrame | None = None
) -> DataFrame:
    """Add ``home_indicator`` and ``away_indicator``, which are null for the side's alphabetically first team.

    Baselines are computed separately for each value of the ``within`` column. They come from the ``among``
    DataFrame if given, otherwise from a second scan of ``games``.
    """
    among = games if among is None else among
    baseline_aggs = [
        F.min(f"team_{side}_id").alias(f"{side}_baseline") for side in SIDES
    ]
    if within:
        with_baselines_df = left_join_lookup(
            games, among.groupBy(within).agg(*baseline_aggs), [within]
        )
    else:
        baselines = among.agg(*baseline_aggs).first().asDict()
        with_baselines_df = games.withColumns(
            {name: F.lit(team) for name, team in baselines.items()}
        )
    indicators = [
        F.when(
            F.col(f"team_{side}_id") != F.col(f"{side}_baseline"), indicator_name(side)
        ).alias(f"{side}_indicator")
        for side in SIDES
    ]
    return with_baselines_df.select(*games.columns, *indicators)


def distinct_indicators(games: DataFrame) -> DataFrame:
    """Return each distinct non-null ``indicator`` in the games, with its ``side``."""
    return (
        stack_sides(games, {"indicator": INDICATOR_COLUMNS})
        .filter(F.col("indicator").isNotNull())
        .distinct()
    )


def with_indicator_positions(games: DataFrame) -> DataFrame:
    """Add ``home_position`` and ``away_position``: each indicator's zero-based index within its side."""
    ranked_df = rank_within(distinct_indicators(games), ["side"], ["indicator"])
    positions_df = ranked_df.withColumn("position", (F.col("rank") - 1).cast("int"))
    return join_both_sides(
        games,
        positions_df,
        {"indicator": "{side}_indicator"},
        {"position": "{side}_position"},
    )
