"""Tests for efficiency ratings, with expected values computed by hand from a few plays."""

from __future__ import annotations

import pytest

from hashmark.jobs.reports import weekly_efficiency_ratings
from hashmark.plans.efficiency import efficiency_ratings
from tests.costs import measure_shuffle_bytes
from tests.invented import write_tables

PLAY_COLUMNS = (
    "play_id",
    "week",
    "posteam",
    "defteam",
    "down",
    "ydstogo",
    "yards_gained",
)


def test_ratings_adjust_for_situation_opponent_and_recency(spark, tmp_path):
    # Gaining 9 of 20 yards just meets the first-down success threshold; 5 of 10 misses the second-down threshold.
    plays = [
        (1, 1, "LA", "BBB", 1, 20, 9),
        (1, 1, "LA", "BBB", 1, 20, 9),
        (2, 1, "CCC", "BBB", 1, 20, 8),
    ]
    plays += [
        (3, 3, "LAR", "CCC", 2, 10, 5),
        (4, 4, "CCC", "BBB", None, 10, 5),
        (5, 4, "CCC", None, 1, 10, 5),
    ]
    rows = [
        dict(zip(PLAY_COLUMNS, play), season=2020, pass_attempt=1) for play in plays
    ]
    input_dir = write_tables(tmp_path / "in", {"plays": rows})
    expected = [
        (2020, 2, "BBB", 0, 2, None, 0),
        (2020, 2, "CCC", 1, 0, -0.5, None),
        (2020, 2, "LAR", 1, 0, 0.5, None),
        (2020, 4, "BBB", 0, 2, None, (0.5 - 0.25) / 2),
        (2020, 4, "CCC", 1, 1, -0.5, -0.25),
        (2020, 4, "LAR", 2, 0, 0.81 * 0.5 / 1.81, None),
    ]
    for _ in ("first run", "rerun"):
        actual = (
            weekly_efficiency_ratings(spark, input_dir, f"{tmp_path}/out")
            .orderBy("week", "team")
            .collect()
        )
        assert list(map(tuple, actual)) == list(map(pytest.approx, expected))


def test_plays_are_not_reshuffled_for_each_later_week(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plays_df = spark.range(60_000).selectExpr(
        "id AS play_id",
        "2020 AS season",
        "int(id % 30) AS week",
        "concat('T', id div 30 % 8) AS posteam",
        "concat('T', (id div 30 + 1 + id % 30 % 7) % 8) AS defteam",
        "1 + pmod(hash(id), 4) AS down",
        "pmod(hash(id, 1), 90) AS ydstogo",
        "pmod(hash(id, 2), 60) AS yards_gained",
        "1 AS rush_attempt",
        "0 AS pass_attempt",
    )
    ratings, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: efficiency_ratings(plays_df).collect()
    )
    assert len(ratings) == 30 * 8
    assert shuffle_bytes < 130 * 60_000
