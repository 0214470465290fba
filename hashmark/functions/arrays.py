"""Column expressions for arrays and structs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: Column | float | str | None) -> Column:
    """Build a struct from the given fields, converting plain Python values to literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def array_scan(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold over ``items`` and return every accumulator state: ``initial``, then the state after each item.

    This evaluates a recurrence in the JVM, which a window function cannot do because it cannot read its own output.
    """
    return F.aggregate(
        items,
        F.array(initial),
        lambda states, item: F.concat(
            states, F.array(merge(F.element_at(states, -1), item))
        ),
    )


def count_trailing_nulls(values: Column) -> Column:
    """Count the nulls after the last non-null element; return the array length if all elements are null."""
    null_count = F.aggregate(
        values, F.lit(0), lambda acc, x: F.when(x.isNull(), acc + 1).otherwise(0)
    )
    return F.when(F.try_element_at(values, F.lit(-1)).isNotNull(), 0).otherwise(
        null_count
    )


def decayed_sum(values: Column, decay: Column | float) -> tuple[Column, Column]:
    """Return the exponentially weighted sum of the values and the sum of their weights.

    The last non-null value has weight 1. Each earlier position, null or not, multiplies the weight by ``decay``.
    """
    values = F.slice(values, 1, F.size(values) - count_trailing_nulls(values))
    weighted_sum = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc * decay + F.coalesce(x, F.lit(0.0))
    )
    total_weight = F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc * decay + F.when(x.isNull(), 0.0).otherwise(1.0),
    )
    return weighted_sum, total_weight


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays, or null if any element is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
