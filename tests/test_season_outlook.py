"""Test that season simulations are aggregated within each task rather than shuffled."""

from __future__ import annotations

import pytest

from hashmark.plans import season_outlook
from tests.costs import measure_shuffle_bytes


def test_simulations_are_not_shuffled_and_are_independent_of_batch_size(
    spark, monkeypatch
):
    teams_df = spark.range(12).selectExpr(
        "concat('T', id) AS team_id", "id % 2 AS league_id"
    )
    results_df = spark.range(36).selectExpr(
        "date'2022-09-01' AS schedule_date",
        "2022 AS schedule_season",
        "int(id div 12) AS schedule_week",
        "concat('T', id % 12) AS team_home_id",
        "concat('T', (id + 1 + id div 12) % 12) AS team_away_id",
        "id % 3 AS score_home",
        "1 AS score_away",
        "1400D + 5 * id AS elo_home_pre",
        "1500D AS elo_away_pre",
    )

    def collect_outlook() -> list:
        return sorted(season_outlook.simulate_season(results_df, teams_df, 1).collect())

    baseline, shuffle_bytes = measure_shuffle_bytes(spark, collect_outlook)
    assert shuffle_bytes < 100_000
    assert sum(row.first_place_probability for row in baseline) == pytest.approx(2)
    monkeypatch.setattr(season_outlook, "_WINS_PER_BATCH", 20_000)
    assert collect_outlook() == baseline
