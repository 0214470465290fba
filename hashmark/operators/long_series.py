"""Distributed exponentially weighted moving average (EWMA) over event-level series of any length.

No task has to hold an entire series. Events are grouped into chunks of adjacent IDs, and each chunk
is reduced to a four-field summary. Summaries of consecutive ranges merge exactly, which allows a parallel
prefix scan: they are aggregated up a tree, and each chunk's prefix summary is propagated back down. The tree
depth grows with the longest series, so the fan-out of each node stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.arrays import (
    decayed_sum,
    make_struct,
    array_scan,
    count_trailing_nulls,
)
from hashmark.functions.values import all_not_null
from hashmark.operators.ordering import rank_within
from hashmark.operators.smoothing import decay_from_span, max_rows_without_overflow
from hashmark.runtime import materialize

# 2 ** FANOUT_BITS caps both the events per chunk and the children per tree node.
FANOUT_BITS = 11


def lagged_ewma(
    events: DataFrame,
    value_col: str,
    keys: Sequence[str],
    date_col: str,
    event_id_col: str,
    span: int,
    output_col: str,
    fanout_bits: int = FANOUT_BITS,
) -> DataFrame:
    """Compute, for each event, the EWMA of all earlier events in its series.

    Events are deduplicated and ordered by ``date_col``, then by the integer ``event_id_col``. Events with a
    null key, date or ID are dropped. A null value has zero weight but still decays the earlier values.
    """
    decay = decay_from_span(span)
    bits = min(fanout_bits, max_rows_without_overflow(span).bit_length() - 1)
    chunk_key = [*keys, "_chunk"]
    chunks = materialize(
        events.filter(all_not_null([*keys, date_col, event_id_col]))
        .groupBy(*keys, date_col, F.shiftright(event_id_col, bits).alias("_ids"))
        .agg(
            F.sort_array(F.collect_set(F.struct(event_id_col, value_col))).alias(
                "_events"
            )
        )
        .select(*keys, F.struct(date_col, "_ids").alias("_chunk"), "_events")
        .withColumn("_summary", _summarize(F.col("_events")[value_col], decay))
    )
    leaves, ancestor_cols = _with_ancestors(
        materialize(chunks.drop("_events")), keys, bits
    )
    prefixes = _prefix_summaries(
        leaves, [*keys, *ancestor_cols, "_chunk"], len(keys), decay
    )
    # A sort-merge join partitions whole chunks by the window's key, which avoids shuffling individual events.
    exploded_df = (
        chunks.join(prefixes.hint("merge"), chunk_key)
        .select(*chunk_key, "_before", F.posexplode("_events").alias("_row", "_event"))
        .select(*chunk_key, "_before", "_row", "_event.*")
    )

    # Within a chunk, weights grow from 1 at the first row, and the prefix summary is decayed to that row.
    prefix, x = F.col("_before"), F.col(value_col)
    preceding_window = (
        Window.partitionBy(*chunk_key)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = F.when(x.isNotNull(), F.exp(F.col("_row") * -math.log(decay)))
    prefix_decay = F.pow(decay, prefix.idle + 1)
    weighted_sum = prefix.total * prefix_decay + F.sum(weight * x).over(
        preceding_window
    )
    total_weight = prefix.weight * prefix_decay + F.sum(weight).over(preceding_window)
    # Fall back to the prefix mean until the chunk has a preceding non-null value.
    mean = F.coalesce(
        weighted_sum / total_weight, F.try_divide(prefix.total, prefix.weight)
    )
    return exploded_df.select(
        event_id_col,
        *keys,
        F.col("_chunk")[date_col].alias(date_col),
        value_col,
        mean.alias(output_col),
    )


def _with_ancestors(
    chunks: DataFrame, keys: Sequence[str], bits: int
) -> tuple[DataFrame, list[str]]:
    """Add a node ID column per intermediate tree level, and also return the column names in top-down order."""
    (max_chunks,) = chunks.groupBy(*keys).count().agg(F.max("count")).first()
    shifts = range(bits, ((max_chunks or 1) - 1).bit_length(), bits)
    if not shifts:
        return chunks, []
    ancestor_cols = {
        f"_node{shift}": F.shiftright(F.col("rank") - 1, shift)
        for shift in reversed(shifts)
    }
    return rank_within(chunks, keys, ["_chunk"]).withColumns(ancestor_cols), list(
        ancestor_cols
    )


def _summarize(values: Column, decay: float) -> Column:
    """Summarize values as a row count, a decayed sum and weight at the last non-null, and a trailing null count."""
    total, weight = decayed_sum(values, decay)
    row_count = F.size(values).cast("long")
    trailing_nulls = count_trailing_nulls(values).cast("long")
    return make_struct(rows=row_count, idle=trailing_nulls, total=total, weight=weight)


def _merge_summaries(left: Column, right: Column, decay: float) -> Column:
    """Merge the summaries of two consecutive ranges."""
    has_value = right.weight > 0
    left_decay = F.when(
        has_value, F.pow(decay, left.idle + right.rows - right.idle)
    ).otherwise(1.0)
    return make_struct(
        rows=left.rows + right.rows,
        idle=F.when(has_value, right.idle).otherwise(left.idle + right.rows),
        total=left.total * left_decay + right.total,
        weight=left.weight * left_decay + right.weight,
    )


def _prefix_summaries(
    nodes: DataFrame, path: list[str], key_count: int, decay: float
) -> DataFrame:
    """Compute ``_before``, the exclusive prefix scan of ``_summary``, for each node at one tree level.

    The ``path`` columns identify a node, and the first ``key_count`` of them identify its series.
    """
    parent_key, position_col = path[:-1], path[-1]
    empty_summary = make_struct(
        rows=F.lit(0).cast("long"), idle=F.lit(0).cast("long"), total=0.0, weight=0.0
    )

    def merge(left: Column, right: Column) -> Column:
        return _merge_summaries(left, right, decay)

    siblings = nodes.groupBy(*parent_key).agg(
        F.sort_array(F.collect_list(F.struct(position_col, "_summary"))).alias("_parts")
    )
    summaries = F.col("_parts._summary")
    initial = empty_summary
    if len(parent_key) > key_count:
        parent_summary = F.aggregate(
            F.slice(summaries, 2, F.size(summaries)), summaries[0], merge
        )
        parent_prefixes = _prefix_summaries(
            siblings.select(*parent_key, parent_summary.alias("_summary")),
            parent_key,
            key_count,
            decay,
        )
        siblings = siblings.join(parent_prefixes, parent_key)
        initial = F.col("_before")
    prefixes = array_scan(F.slice(summaries, 1, F.size(summaries) - 1), initial, merge)
    node_prefixes = F.arrays_zip(F.col("_parts")[position_col], prefixes)
    return siblings.select(
        *parent_key, F.inline(node_prefixes).alias(position_col, "_before")
    )
