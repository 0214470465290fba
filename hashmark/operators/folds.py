"""Deterministic cross-validation fold assignment, independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.ordering import with_row_number

NUM_FOLDS = 10


def stratified_folds(
    df: DataFrame, label_col: str, order_by: Sequence[str], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a ``fold`` column stratified by a 0/1 label, without shuffling the row order.

    Fold sizes match a round-robin assignment of the rows, one class at a time in order of first
    appearance. Each class then fills its folds with consecutive rows. ``df`` is read several times.
    """
    class_stats = df.groupBy(label_col).agg(
        F.count("*").alias("rows"), F.min(F.struct(*order_by)).alias("first_row")
    )
    class_counts = class_stats.orderBy("first_row").select(label_col, "rows").take(2)
    class_bounds = [0, *accumulate(count for _, count in class_counts)]
    fold_sizes = [
        len(range(start + (fold - start) % num_folds, end, num_folds))
        for start, end in zip(class_bounds, class_bounds[1:])
        for fold in range(num_folds)
    ]
    class_order = (
        F.desc(label_col)
        if class_counts and class_counts[0][label_col] == 1
        else F.asc(label_col)
    )
    bucket_index = F.size(
        F.filter(
            F.lit(list(accumulate(fold_sizes))), lambda end: end <= F.col("row_no")
        )
    )
    return with_row_number(df, [class_order, *order_by]).select(
        *df.columns, (bucket_index % num_folds).alias("fold")
    )


def shuffled_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int = NUM_FOLDS, seed: int = 1
) -> DataFrame:
    """Add a pseudorandom ``fold`` column, assigned round-robin in order of a seeded hash of each row's unique key.

    Fold sizes differ by at most one, with the larger folds first.
    """
    shuffled_df = with_row_number(df, [F.xxhash64(F.lit(seed), *keys), *keys])
    return shuffled_df.select(
        *df.columns, (F.col("row_no") % num_folds).cast("int").alias("fold")
    )
