"""Column expressions for team codes, win-loss records and Elo expected scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps play feed team codes to the ids used by all other tables, where they differ.
FEED_TEAM_CODES = {"LA": "LAR"}

# Elo rating difference that corresponds to odds of ten to one.
ELO_SCALE = 400.0

_RECORD_PATTERN = r"\A *([0-9]{1,3})-([0-9]{1,3})(?:-([0-9]{1,3}))? *\z"


def recode_values(code: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping`` and leave the rest unchanged."""
    recoded = code
    for old, new in mapping.items():
        recoded = F.when(code == old, new).otherwise(recoded)
    return recoded


def team_id_of(feed_code: Column) -> Column:
    """Map a play feed team code to its canonical team id."""
    return recode_values(feed_code, FEED_TEAM_CODES)


def is_malformed_record(text: Column) -> Column:
    """Return whether the text is non-null but matches neither ``W-L`` nor ``W-L-T``."""
    return text.isNotNull() & ~text.rlike(_RECORD_PATTERN)


def parse_record(text: Column) -> Column:
    """Parse ``W-L`` or ``W-L-T`` into a struct of ``wins``, ``losses`` and ``ties``.

    ``ties`` is null if the text has no third part. All three fields are null for malformed text.
    """
    groups = enumerate(("wins", "losses", "ties"), start=1)
    return F.struct(
        *(
            F.regexp_extract(text, _RECORD_PATTERN, group).try_cast("int").alias(name)
            for group, name in groups
        )
    )


def elo_expected_score(rating_diff: Column) -> Column:
    """Return the expected score, from 0 to 1, of a team rated ``rating_diff`` Elo points above its opponent."""
    return 1.0 / (1.0 + F.pow(10.0, -rating_diff / ELO_SCALE))
