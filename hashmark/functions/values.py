"""Column helpers for null handling, indicators and rates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def finite(number: Column | str) -> Column:
    """Replace NaN and infinities with null, the library's only representation of a missing number."""
    number = as_column(number)
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(number) < float("inf"), number)


def normalize_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0 and leave all other values unchanged."""
    return number + 0.0


def to_indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows that meet the condition, ignoring rows where it is null."""
    return F.avg(to_indicator(condition))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    # Parsing one SQL expression is much faster than chaining dozens of Column operations.
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def error_metrics(error: Column) -> list[Column]:
    """Return the ``n``, ``mae`` and ``rmse`` aggregates over the non-null errors."""
    return [
        F.count(error).alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]
