"""Feature drift detection that compares each period's distribution with a baseline of all earlier periods."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.ordering import running_total
from hashmark.runtime import (
    materialize,
    create_empty_df,
    register_pickle_by_value,
    estimate_num_tasks,
)

register_pickle_by_value(__name__)

NUM_BINS = 10
PSI_DRIFT_THRESHOLD = 0.25

# Round so that values differing only by floating-point summation error compare equal.
_DECIMALS = 9
_REPORT_SCHEMA = (
    "feature string, period int, n long, baseline_n long, missing_share double, baseline_missing_share double, "
    "psi double, drifted boolean"
)
_VALUES_PER_TASK = 1_000_000
# A sorted run of one feature's values, their period indices, and the run's baseline count for each period.
_RUNS_SCHEMA = (
    "feature long, values array<double>, periods array<int>, baselines array<long>"
)


def population_drift(
    df: DataFrame,
    features: Sequence[str],
    period_col: str,
    threshold: float = PSI_DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the null rate and population stability index (PSI) per feature for each integer period after the first.

    Bins are the baseline's exact deciles, with a pseudocount of 0.5 added to each. All periods share one sort:
    per-run counts locate the sorted run containing each decile, so no feature is collected into a single task.
    ``df`` is read twice, so materialize it first. It should have at most a few hundred periods.
    """
    periods = sorted(
        value for (value,) in df.select(period_col).dropna().distinct().collect()
    )
    if len(periods) < 2:
        return create_empty_df(df.sparkSession, _REPORT_SCHEMA)
    period_index = (
        (F.array_position(F.lit(periods), F.col(period_col)) - 1)
        .cast("int")
        .alias("period")
    )
    rounded = F.array(
        *(F.round(F.col(name).cast("double"), _DECIMALS) for name in features)
    ).alias("values")
    indexed_df = materialize(
        df.filter(F.isnotnull(period_col)).select(period_index, rounded)
    )
    values_df = indexed_df.select(
        "period", F.posexplode("values").alias("feature", "value")
    )
    num_tasks = estimate_num_tasks(
        df.sparkSession, indexed_df.count() * len(features), _VALUES_PER_TASK
    )
    non_null_df = values_df.filter("value IS NOT NULL").repartitionByRange(
        num_tasks, "feature", "value", "period"
    )
    runs = non_null_df.sortWithinPartitions("feature", "value").mapInArrow(
        partial(_build_runs, len(periods)), _RUNS_SCHEMA
    )
    runs = materialize(runs.withColumn("run", F.monotonically_increasing_id()))
    bins_schema = "feature long, period long, bin long, own long, baseline long"
    bins = runs.mapInArrow(
        partial(_count_bins, _compute_bin_edges(runs, len(features), len(periods))),
        bins_schema,
    )

    # Missing values get a null bin. They count toward their own period and the baseline of every later period.
    null_counts = (
        values_df.filter("value IS NULL")
        .groupBy("feature", F.col("period").alias("origin"))
        .count()
    )
    null_counts = null_counts.withColumn(
        "period", F.explode(F.sequence("origin", F.lit(len(periods) - 1)))
    )
    current_count = F.when(
        F.col("period") == F.col("origin"), F.col("count")
    ).otherwise(0)
    null_counts = null_counts.select(
        "feature",
        "period",
        current_count.alias("own"),
        (F.col("count") - current_count).alias("baseline"),
    )
    bins = (
        bins.unionByName(null_counts, allowMissingColumns=True)
        .filter("period > 0")
        .groupBy("feature", "period", "bin")
    )
    bins = bins.agg(F.sum("own").alias("own"), F.sum("baseline").alias("baseline"))
    labels_by_col = {"feature": list(features), "period": periods}
    bins = bins.withColumns(
        {
            column: F.lit(labels)[F.col(column)]
            for column, labels in labels_by_col.items()
        }
    )

    def sum_where(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    n, baseline_n = (
        sum_where(count_col, F.isnotnull("bin")) for count_col in ("own", "baseline")
    )

    def psi_term(bin_index: int) -> Column:
        current_share = (sum_where("own", F.col("bin") == bin_index) + 0.5) / (
            n + NUM_BINS / 2
        )
        baseline_share = (sum_where("baseline", F.col("bin") == bin_index) + 0.5) / (
            baseline_n + NUM_BINS / 2
        )
        return (current_share - baseline_share) * F.log(current_share / baseline_share)

    report = bins.groupBy("feature", "period").agg(
        n.alias("n"),
        baseline_n.alias("baseline_n"),
        (sum_where("own", F.isnull("bin")) / F.sum("own")).alias("missing_share"),
        (sum_where("baseline", F.isnull("bin")) / F.sum("baseline")).alias(
            "baseline_missing_share"
        ),
        F.when((n > 0) & (baseline_n > 0), sum(map(psi_term, range(NUM_BINS)))).alias(
            "psi"
        ),
    )
    return report.withColumn("drifted", F.col("psi") > threshold)


def _build_runs(
    period_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for feature, start, size in zip(
            *np.unique(batch["feature"], return_index=True, return_counts=True)
        ):
            values, periods = (
                batch[name].slice(start, size).to_numpy()
                for name in ("value", "period")
            )
            counts = np.bincount(periods, minlength=period_count)
            run = {
                "feature": int(feature),
                "values": values,
                "periods": periods,
                "baselines": counts.cumsum() - counts,
            }
            yield pa.record_batch({name: [value] for name, value in run.items()})


def _iter_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for run_id, feature, values, periods in zip(
            *batch.select(["run", "feature", "values", "periods"]).columns
        ):
            yield run_id.as_py(), feature.as_py(), values.values.to_numpy(), periods.values.to_numpy()


def _compute_bin_edges(
    runs: DataFrame, feature_count: int, period_count: int
) -> np.ndarray:
    """Compute the exact baseline deciles per feature and period, or zeros where the baseline is empty."""
    counts = runs.select(
        "run", "feature", F.posexplode("baselines").alias("period", "size")
    ).filter("size > 0")
    counts = running_total(counts, ["feature", "period"], ["run"], "size")
    counts = counts.withColumn(
        "edge", F.explode(F.sequence(F.lit(0), F.lit(NUM_BINS - 2)))
    )
    index_in_run = F.expr(
        f"((edge + 1) * group_total - 1) div {NUM_BINS} - (running_total - size)"
    )
    edge_runs = counts.withColumn("index", index_in_run).filter(
        "index >= 0 AND index < size"
    )
    positions_by_run = {}
    for run_id, *position in edge_runs.select(
        "run", "period", "edge", "index"
    ).collect():
        positions_by_run.setdefault(run_id, []).append(position)

    edges = np.zeros((feature_count, period_count, NUM_BINS - 1))
    for row in runs.mapInArrow(
        partial(_select_edge_values, positions_by_run),
        "feature long, period long, edge long, value double",
    ).collect():
        edges[row.feature, row.period, row.edge] = row.value
    return edges


def _select_edge_values(
    wanted: Mapping[int, list], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run_id, feature, values, periods in _iter_runs(batches):
        if edge_rows := [
            {
                "feature": feature,
                "period": period,
                "edge": edge,
                "value": values[periods < period][index],
            }
            for period, edge, index in wanted.get(run_id, [])
        ]:
            yield pa.RecordBatch.from_pylist(edge_rows)


def _count_bins(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current, baseline = np.zeros((2, *edges.shape[:2], NUM_BINS), np.int64)
    for _, feature, values, periods in _iter_runs(batches):
        for period, period_edges in enumerate(edges[feature]):
            for counts, subset in (
                (current, values[periods == period]),
                (baseline, values[periods < period]),
            ):
                counts[feature, period] += np.diff(
                    np.searchsorted(subset, period_edges, "right"),
                    prepend=0,
                    append=len(subset),
                )
    indices = np.nonzero(current + baseline)
    yield pa.record_batch(
        [*indices, current[indices], baseline[indices]],
        ["feature", "period", "bin", "own", "baseline"],
    )
