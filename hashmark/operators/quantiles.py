"""Exact and approximate quantiles of a column, by group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.ordering import running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per quantile, interpolated linearly between adjacent values.

    Spark's ``percentile`` collects a group's distinct values in one task. This keeps them distributed
    by using a running count to find the sorted positions that each value occupies.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    end_position = F.col("running_total")

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (end_position - F.col("_rows") <= position) & (position < end_position),
                F.col(value_col),
            )
        )

    def quantile(q: float) -> Column:
        position = (F.col("group_total") - 1) * q
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    cumulative_counts = running_total(value_counts, keys, [value_col], "_rows")
    return cumulative_counts.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with exact ``n``, ``minimum`` and ``maximum`` and a column per approximate quantile."""
    stats_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.min(value_col).alias("minimum"),
            F.percentile_approx(
                value_col, list(quantiles.values()), SKETCH_ACCURACY
            ).alias("_quantiles"),
            F.max(value_col).alias("maximum"),
        )
    )
    quantile_cols = [
        F.col("_quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return stats_df.select(*keys, "n", "minimum", *quantile_cols, "maximum")
