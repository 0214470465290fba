"""Simple and exponentially weighted moving averages (EWMA) over weekly series.

A series is the rows that share ``keys``, sorted by ``order_by``. Time is measured in rows, so bye weeks
and off-seasons do not count as gaps. Each series is processed in a single task, so aggregate to one row per
period first. Its length is then bounded by the number of periods, however many games a team plays. For
event-level series, use ``hashmark.operators.long_series``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hashmark.functions.arrays import array_scan

# Weights are capped at exp(MAX_LOG_WEIGHT), which leaves ample headroom in a double for the weighted values.
MAX_LOG_WEIGHT = 500


def previous(
    value: Column | str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the value from the previous row of the series, even if it is null."""
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))


def trailing_mean(
    value_col: str, keys: Sequence[str], order_by: Sequence[str], window_size: int
) -> Column:
    """Return the mean of the non-null values in the last ``window_size`` rows, including the current row."""
    return F.avg(value_col).over(
        Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(1 - window_size, 0)
    )


def smooth_step(value: Column, level: Column, alpha: float) -> Column:
    """Apply one exponential smoothing step, moving ``level`` toward ``value`` by the fraction ``alpha``."""
    return alpha * value + (1 - alpha) * level


def decay_from_span(span: Column | int) -> Column | float:
    """Return the per-row decay factor for a span greater than 1."""
    return (span - 1) / (span + 1)


def max_rows_without_overflow(span: int) -> int:
    """Return how many rows can use exponentially growing weights, instead of decaying older ones, without overflow."""
    return int(MAX_LOG_WEIGHT / -math.log(decay_from_span(span)))


def ewma(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    span: int,
    output_col: str,
) -> DataFrame:
    """Add the EWMA of all values up to and including each row.

    A null value has zero weight but still decays the earlier values. The result is null until the first non-null value.
    """
    return dynamic_ewma(df, value_col, keys, order_by, {output_col: F.lit(span)})


def dynamic_ewma(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    spans: Mapping[str, Column],
) -> DataFrame:
    """Add an ``ewma`` column for each entry of ``spans``, applying each row's span to its entire history.

    A single recurrence cannot express this. Instead, a running sum with growing weights is computed per distinct
    span and each row selects the matching one, which takes linear time. The distinct periods and spans are
    collected first, so ``df`` is read twice.
    """
    period_spans = (
        df.select(*order_by, F.explode(F.array(*spans.values())).alias("_span"))
        .distinct()
        .collect()
    )
    distinct_spans = sorted({row[-1] for row in period_spans} - {None})
    if not distinct_spans:
        return df.withColumns({name: F.lit(None).cast("double") for name in spans})
    max_length = len({row[:-1] for row in period_spans})
    indexed_df = df.withColumn(
        "_row", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    )
    indexed_df = indexed_df.withColumn(
        "_means",
        F.array(
            *(
                _running_weighted_mean(value_col, keys, order_by, span, max_length)
                for span in distinct_spans
            )
        ),
    )

    def mean_for_span(span: Column) -> Column:
        return F.element_at(
            "_means", F.array_position(F.lit(distinct_spans), span).cast("int")
        )

    return indexed_df.select(
        *df.columns, *(mean_for_span(span).alias(name) for name, span in spans.items())
    )


def _running_weighted_mean(
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    span: int,
    max_length: int,
) -> Column:
    """Return the EWMA for one span, for series of up to ``max_length`` rows indexed from 0 by ``_row``."""
    x = F.col(value_col)
    row_index = F.col("_row")
    block_size = max_rows_without_overflow(span)
    growth_rate = -math.log(decay_from_span(span))
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def mean_over(window: WindowSpec, offset: Column) -> Column:
        weight = F.when(x.isNotNull(), F.exp(offset * growth_rate))
        return F.sum(weight * x).over(window) / F.sum(weight).over(window)

    if max_length <= block_size:
        return mean_over(cumulative_window, row_index)

    # Reset the sums at each block boundary, before the weights overflow. Two sets of blocks are staggered by half
    # a block, so one of them always covers all history with non-negligible weight.
    def blockwise_mean(position: Column) -> Column:
        return mean_over(
            cumulative_window.partitionBy(*keys, F.floor(position / block_size)),
            position % block_size,
        )

    half_block = block_size // 2
    mean = F.when(
        row_index % block_size >= half_block, blockwise_mean(row_index)
    ).otherwise(blockwise_mean(row_index + half_block))
    return F.last(F.when(x.isNotNull(), mean), ignorenulls=True).over(cumulative_window)


def recursive_ewma(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Add an exponentially smoothed level with smoothing factor ``alpha``, initialized to the first non-null value.

    A null value leaves the level unchanged.
    """

    def update_level(level: Column, x: Column) -> Column:
        return F.coalesce(smooth_step(x, level, alpha), level, x)

    row_struct = F.struct(*order_by, *df.drop(*keys, *order_by).columns)
    series_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(row_struct)).alias("_rows")
    )
    levels = array_scan(
        F.col("_rows")[value_col], F.lit(None).cast("double"), update_level
    )
    return (
        series_df.withColumn(output_col, F.slice(levels, 2, F.size("_rows")))
        .select(*keys, F.inline(F.arrays_zip("_rows", output_col)))
        .select(*keys, "_rows.*", output_col)
        .select(*df.columns, output_col)
    )
