"""Distributed ranks and running totals for groups of any size.

A standard window processes each group in a single task. These operators range-partition the rows into
segments of similar size, apply the window within each segment, and add an offset from the group's earlier
segments. A group has at most one segment per shuffle partition, so computing the offsets is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hashmark.runtime import materialize

SEGMENT_COLUMN = "_segment"


def with_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``SEGMENT_COLUMN``, a range partition ID that is non-decreasing within a group and equal for tied rows.

    Spark samples the data to choose partition boundaries, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SEGMENT_COLUMN, F.spark_partition_id()
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global zero-based ``row_no``. The ordering must have no ties. The result is materialized."""
    sorted_df = with_segments(df, [], order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    # IDs are consecutive within a segment, so one offset per segment converts them to row numbers.
    segment_stats = sorted(
        indexed_df.groupBy(SEGMENT_COLUMN).agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (segment_stats[-1][SEGMENT_COLUMN] + 1 if segment_stats else 1)
    rows_before = 0
    for segment, first_id, row_count in segment_stats:
        offsets[segment] = rows_before - first_id
        rows_before += row_count
    return indexed_df.select(
        *df.columns,
        (F.col("_id") + F.lit(offsets)[F.col(SEGMENT_COLUMN)]).alias("row_no"),
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's one-based ``rank`` in its group, with gaps after ties, and the group size as ``group_total``."""
    offset_df = _with_offsets(df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"])
    rank = F.col("_row_offset") + F.rank().over(_segment_window(order_by))
    return offset_df.select(
        *df.columns, rank.alias("rank"), F.col("_row_total").alias("group_total")
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add the inclusive ``running_total`` of ``value_col`` within each group, and its ``group_total``."""
    return running_totals(df, keys, order_by, [value_col]).toDF(
        *df.columns, "running_total", "group_total"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute ``running_total`` for several columns in one sort, adding ``<col>_running`` and ``<col>_total``."""
    window = _segment_window(order_by)
    running_cols = [
        (F.col(f"{name}_offset") + F.sum(name).over(window)).alias(f"{name}_running")
        for name in value_cols
    ]
    return _with_offsets(df, keys, order_by, value_cols).select(
        *df.columns, *running_cols, *(f"{name}_total" for name in value_cols)
    )


def _segment_window(order_by: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy("_group", SEGMENT_COLUMN).orderBy(*order_by)


def _with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the segment ID, ``<col>_offset`` (sum over the group's earlier segments) and ``<col>_total`` (group sum)."""
    # Wrap the keys in a struct to make the join null-safe.
    segmented_df = materialize(
        with_segments(df, keys, order_by).withColumn("_group", F.struct(*keys))
    )
    cumulative_window = Window.partitionBy("_group").orderBy(SEGMENT_COLUMN)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_totals = segmented_df.groupBy("_group", SEGMENT_COLUMN).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = segment_totals.select(
        "_group",
        SEGMENT_COLUMN,
        *(
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"{name}_offset")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    return segmented_df.join(offsets, ["_group", SEGMENT_COLUMN])
