"""Operators for tables in which every row has a home side and an away side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.functions.values import as_column
from hashmark.operators.joins import left_join_lookup

SIDES = ("home", "away")


def stack_sides(
    games: DataFrame,
    columns: Mapping[str, tuple[Column | str, Column | str]],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot games to one row per game and ``side`` in a single pass.

    ``columns`` maps each output column to its (home, away) values. The ``keep`` columns are copied to both rows.
    """
    side_structs = [
        make_struct(
            side=side,
            **{name: as_column(pair[index]) for name, pair in columns.items()},
        )
        for index, side in enumerate(SIDES)
    ]
    return games.select(*keep, F.inline(F.array(*side_structs)))


def join_both_sides(
    games: DataFrame,
    lookup_df: DataFrame,
    key_mapping: Mapping[str, str],
    value_mapping: Mapping[str, str],
) -> DataFrame:
    """Left-join ``lookup_df`` for the home side and then the away side; unmatched games get nulls.

    ``key_mapping`` and ``value_mapping`` map lookup columns to game columns, with ``{side}`` as a placeholder
    for ``home`` or ``away``. The lookup table must have at most one row per key. Both joins read the same
    columns, so Spark computes the lookup table only once.
    """
    for side in SIDES:
        renamed_df = lookup_df.select(
            *(
                F.col(old).alias(new.format(side=side))
                for old, new in {**key_mapping, **value_mapping}.items()
            )
        )
        games = left_join_lookup(
            games, renamed_df, [key.format(side=side) for key in key_mapping.values()]
        )
    return games


def matchup_deltas(
    games: DataFrame, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a home-minus-away column for each (home, away) pair, named by its key in ``column_pairs``."""
    return games.withColumns(
        {name: F.col(home) - F.col(away) for name, (home, away) in column_pairs.items()}
    )
