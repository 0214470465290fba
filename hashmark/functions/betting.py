"""Column expressions for betting lines and their outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.values import to_indicator

# Sentinel that the odds source uses instead of a team id when neither team is favoured.
NO_FAVORITE = "PICK"


def home_spread(favorite: Column, spread: Column, home: Column, away: Column) -> Column:
    """Convert the favourite's spread to the home team's spread, or null if the favourite is not recognised.

    The favourite's id is trimmed and matched case-sensitively.
    """
    favorite = F.trim(favorite)
    return (
        F.when(favorite == home, spread)
        .when(favorite == away, -spread)
        .when(favorite == NO_FAVORITE, 0.0)
    )


def is_unknown_favorite(favorite: Column, home: Column, away: Column) -> Column:
    """Return whether the favourite is non-null but matches neither team nor ``NO_FAVORITE``."""
    return favorite.isNotNull() & home_spread(favorite, F.lit(0.0), home, away).isNull()


def home_cover(home: Column, away: Column, spread: Column) -> Column:
    """Return 1 if the home score plus the spread exceeds the away score, else 0. A push counts as 0."""
    return to_indicator(home + spread > away)


def under_cover(total: Column, line: Column) -> Column:
    """Return 1 if the total is below the line, else 0. A push counts as 0."""
    return to_indicator(total < line)


def label_comparison(
    left: Column,
    right: Column,
    if_greater: Column | str,
    if_less: Column | str,
    if_equal: Column | str,
) -> Column:
    """Label the result of a three-way comparison, or return null if either operand is null."""
    return (
        F.when(left > right, if_greater)
        .when(left < right, if_less)
        .when(left == right, if_equal)
    )
