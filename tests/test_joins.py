"""Tests for splitting rows by a key set that is too large to broadcast."""

from __future__ import annotations

from collections import Counter

from hashmark.operators import joins
from tests.costs import measure_shuffle_bytes


def test_split_by_large_key_set_is_exact_without_full_shuffle(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(100_000).selectExpr(
        "nullif(id div 2, 7) AS key", "xxhash64(id) AS value"
    )
    keys_df = spark.range(-300, 30_000, 100).selectExpr("int(nullif(id, 200)) AS key")
    splits, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: [split_df.toArrow() for split_df in joins.split_by_keys(df, keys_df)],
    )
    for actual, join_type in zip(splits, ("semi", "anti")):
        expected = df.join(keys_df, "key", join_type).toArrow()
        assert Counter(actual["value"].to_pylist()) == Counter(
            expected["value"].to_pylist()
        )
    assert shuffle_bytes < 300_000
