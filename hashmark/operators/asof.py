"""As-of join that matches each event to the latest state at or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.joins import left_join_lookup


def join_as_of(
    events: DataFrame, states: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Join each event to the value columns of its key's latest state at or before it in ``order_by``.

    Events are deduplicated to distinct periods before the forward fill, and the results are joined back.
    A hot key therefore contributes at most one row per period to its window partition. States with
    the same ``keys`` and ``order_by`` values must be exact duplicates.
    """
    join_keys = [*keys, *order_by]
    value_cols = [name for name in states.columns if name not in join_keys]
    timeline = (
        states.select(*join_keys, F.struct(*value_cols).alias("_state"))
        .unionByName(events.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.first("_state", ignorenulls=True).alias("_state"))
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_states = timeline.withColumn(
        "_state", F.last("_state", ignorenulls=True).over(cumulative_window)
    )
    return left_join_lookup(events, latest_states, join_keys).select(
        *events.columns, "_state.*"
    )
