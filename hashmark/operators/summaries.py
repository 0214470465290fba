"""Summary statistics of numeric columns. Every requested column or pair gets a row, even if the input is empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.quantiles import QUARTILES, exact_quantiles
from hashmark.runtime import materialize


def describe_columns(
    df: DataFrame, columns: Sequence[str], name_column: str
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column, ignoring nulls."""
    unpivoted = materialize(_as_doubles(df, columns)).unpivot(
        [], list(columns), name_column, "value"
    )
    stats = unpivoted.groupBy(name_column).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    summary = stats.join(
        exact_quantiles(unpivoted, [name_column], "value", QUARTILES),
        name_column,
        "left",
    )
    return summary.select(
        name_column, "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def correlate(
    df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each feature with each label, over the ``n`` rows where both are non-null.

    The correlation is null if either column is constant over those rows.
    """
    x, y = F.col("x"), F.col("y")
    pairs = (
        _as_doubles(df, [*features, *labels])
        .unpivot(list(labels), list(features), "feature", "x")
        .unpivot(["feature", "x"], list(labels), "label", "y")
        .withColumns({"x": F.when(y.isNotNull(), x), "y": F.when(x.isNotNull(), y)})
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
    clamped_correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return pairs.groupBy("feature", "label").agg(
        F.count(x).alias("n"),
        F.when(both_vary, clamped_correlation).alias("correlation"),
    )


def _as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and append an all-null row, so every group exists without affecting any statistic."""
    doubles = df.select(*(F.col(name).cast("double") for name in columns))
    return doubles.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
