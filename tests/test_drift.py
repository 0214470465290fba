"""Tests for the population stability index (PSI) over many sorted batches, against a NumPy reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from hashmark.operators.drift import population_drift
from tests.costs import measure_shuffle_bytes


def test_deciles_are_exact_across_batches_and_shuffle_size_is_bounded(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    rng, size = np.random.default_rng(3), 40_000
    periods = rng.integers(20, size=size)
    columns = {
        "smooth": rng.normal(periods / 20).round(6),
        "tied": rng.integers(3, size=size).astype(float),
    }
    df = spark.createDataFrame(
        pa.table({"period": periods.astype(np.int32), **columns})
    )
    report, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: population_drift(df, list(columns), "period").collect()
    )
    assert len(report) == 2 * 19
    for row in report:
        current, baseline = columns[row.feature][periods == row.period], np.sort(
            columns[row.feature][periods < row.period]
        )
        edges = baseline[-(-np.arange(1, 10) * len(baseline) // 10) - 1]
        p, q = (
            (np.bincount(np.searchsorted(edges, x), minlength=10) + 0.5) / (len(x) + 5)
            for x in (current, baseline)
        )
        assert (row.n, row.baseline_n, row.psi) == (
            len(current),
            len(baseline),
            pytest.approx((p - q) @ np.log(p / q)),
        )
    assert shuffle_bytes < 35 * size
