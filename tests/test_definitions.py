"""Tests that each job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import pytest

from hashmark.jobs import audits, evaluation, forecasts, games, loading, plays, reports
from tests.comparing import assert_same_rows, run_reference_query

JOBS_WITH_REFERENCE_SQL = [
    games.schedule_games,
    games.game_results,
    games.game_crosswalk,
    games.team_game_log,
    games.team_week_scores,
    games.score_forecast,
    games.score_forecast_pregame,
    games.score_recursive_ewma,
    games.team_records,
    games.game_team_ratings,
    games.ratings_as_of_game,
    games.game_lines,
    games.game_covers,
    games.line_movement,
    games.game_features,
    games.model_frame,
    plays.team_week_epa,
    plays.epa_forecast_rows,
    plays.epa_dynamic_form,
    plays.epa_fixed_span_form,
    plays.play_form_features,
    plays.red_zone_turnover_form,
    plays.half_points,
    loading.source_tables_load,
    loading.play_files_load,
    loading.play_file_rejects,
    loading.plays_upsert,
    loading.archive_plays,
    forecasts.team_indicators,
    forecasts.model_inputs,
    evaluation.stratified_folds,
    evaluation.score_smoothing_search,
    evaluation.epa_span_search,
    audits.source_value_problems,
    audits.elo_join_misses,
    audits.game_drop_reasons,
    audits.record_timing_audit,
    audits.play_coverage_gaps,
    reports.season_standings,
    reports.team_cover_rates,
    reports.baseline_accuracy_by_season,
    reports.win_rate_by_spread,
    reports.weekly_form_leaders,
    reports.label_summary,
    reports.feature_label_correlations,
    reports.feature_drift_report,
]


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_cases(spark, odd_dir, job):
    expected = run_reference_query(odd_dir, job.__name__)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        games.model_frame,
        games.line_movement,
        plays.play_expected_points,
        loading.plays_upsert,
        audits.game_drop_reasons,
        games.game_crosswalk,
        reports.feature_drift_report,
        reports.weekly_efficiency_ratings,
    ],
)
def test_job_matches_reference_sql_on_sample_tables(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir), run_reference_query(sample_dir, job.__name__)
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.source_tables_load,
        loading.plays_upsert,
        evaluation.score_smoothing_search,
        reports.label_summary,
        reports.feature_label_correlations,
        games.game_crosswalk,
        reports.feature_drift_report,
        reports.weekly_efficiency_ratings,
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, job):
    assert_same_rows(
        job(spark, empty_dir), run_reference_query(empty_dir, job.__name__)
    )
