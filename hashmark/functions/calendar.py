"""Column expressions for seasons, week labels and period keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default season range for jobs.
FIRST_SEASON = 2000
LAST_SEASON = 2022

# The regular season has 17 weeks, and 18 from 2021 on.
REGULAR_WEEKS = 17
FIRST_LONG_SEASON = 2021

# Maps each playoff label used in schedules to its week offset from the end of the regular season.
PLAYOFF_WEEKS = {
    "Wildcard": 1,
    "WildCard": 1,
    "Division": 2,
    "Conference": 3,
    "Superbowl": 4,
    "SuperBowl": 4,
}


def in_seasons(season: Column, seasons: range) -> Column:
    """Return whether the season is in the range, as a filter that supports predicate pushdown."""
    return season.between(seasons[0], seasons[-1])


def last_regular_week(season: Column, cutover: int = FIRST_LONG_SEASON) -> Column:
    """Return the number of the last regular-season week."""
    return F.when(season >= cutover, REGULAR_WEEKS + 1).otherwise(REGULAR_WEEKS)


def normalize_week(
    label: Column, season: Column, cutover: int = FIRST_LONG_SEASON
) -> Column:
    """Convert a week label to a week number, numbering playoff weeks after the regular season.

    A valid label is either a playoff name, or one or two digits optionally padded with spaces. Anything
    else returns null, so the caller can quarantine the row and continue.
    """
    playoff_offsets = F.create_map(
        *(F.lit(item) for entry in PLAYOFF_WEEKS.items() for item in entry)
    )
    playoff_week = last_regular_week(season, cutover) + F.try_element_at(
        playoff_offsets, label
    )
    return F.when(label.rlike(r"\A *[0-9]{1,2} *\z"), label.try_cast("int")).otherwise(
        playoff_week
    )


def period_key(season: Column, label: Column) -> Column:
    """Name a week by its season and raw label, as in ``2022_Conference``; a null label is left out."""
    return F.concat_ws("_", season, label)
