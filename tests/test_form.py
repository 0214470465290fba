"""Tests for score forecasts and play form: worked examples and checks for look-ahead leakage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hashmark.dataset import Dataset
from hashmark.plans import play_form, scores
from tests.comparing import assert_same_rows


def compute_form_with_forecast(weekly_df):
    return play_form.add_dynamic_form(
        play_form.append_forecast_rows(
            weekly_df, play_form.build_forecast_rows(weekly_df)
        )
    )


def test_score_forecast_matches_worked_example(spark):
    example = [
        (2021, 14, 20, None),
        (2021, 15, 30, 24),
        (2021, 16, 10, 19),
        (2021, 17, 27, 18.4),
        (2021, 18, 13, 22.2),
        (2021, 19, 35, 18.88),
        (2022, 1, 17, 24.95),
        (2022, 3, None, 22.4),
        (2022, 4, 24, 19.8),
        (2022, 5, 31, 24.7),
        (2022, 6, 14, 24.28),
        (2022, 7, None, 20.42),
        (2022, 8, None, None),
    ]
    rows = [("A", *row[:3]) for row in example]
    weekly_df = spark.createDataFrame(
        rows, "team_id string, season int, week int, score long"
    )
    forecasts = scores.forecast_scores(weekly_df).orderBy("season", "week").collect()
    assert [row.forecast for row in forecasts] == [row[3] for row in example]
    assert [row.week for row in forecasts if row.leaks] == [15, 16, 4, 5]


def test_dynamic_form_matches_worked_example(spark):
    weeks = [
        (2021, 17, 0.1),
        (2021, 18, -0.2),
        (2022, 1, 0.3),
        (2022, 10, None),
        (2022, 11, 0.05),
        (2022, 12, 0.4),
    ]
    rows = [("s", "A", *week) for week in weeks] + [
        ("s", "ahead", 2022, 13, 0.0),
        ("s", "folded", 2021, 20, 0.0),
    ]
    form_df = compute_form_with_forecast(
        spark.createDataFrame(
            rows, "series string, team string, season int, week int, epa double"
        )
    )
    actual = form_df.orderBy("season", "week").collect()
    expected = [None, 0.1, -0.065, 0.081728, 0.080220, 0.068758, 0.160942]
    assert [row.form for row in actual if row.team == "A"] == pytest.approx(
        expected, abs=1e-6
    )
    assert {(row.team, row.week) for row in actual if row.is_forecast} == {
        ("A", 14),
        ("ahead", 14),
    }


def test_week_beyond_calendar_uses_own_span_without_collect_list(spark, capsys):
    rows = [
        ("s", "A", 2022, 1, 1.0),
        ("s", "A", 2022, 2, 0.0),
        ("s", "late", 2022, 23, 0.5),
    ]
    form_df = compute_form_with_forecast(
        spark.createDataFrame(
            rows, "series string, team string, season int, week int, epa double"
        )
    )
    forecast_by_team = {
        row.team: (row.span, row.form) for row in form_df.collect() if row.is_forecast
    }
    assert forecast_by_team == {
        "A": (24, pytest.approx(23 / 48)),
        "late": (24, pytest.approx(0.5)),
    }
    form_df.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_outcome_change_affects_only_later_weeks(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    is_changed_week = (F.col("season") == 2019) & (F.col("week") == 3)
    up_to_changed_week = (F.col("season") == 2019) & (F.col("week") <= 3)

    def assert_no_leakage(df, outcome_col, transform):
        before_df = transform(df)
        after_df = transform(
            df.withColumn(outcome_col, F.col(outcome_col) + is_changed_week.cast("int"))
        )
        assert_same_rows(
            before_df.filter(up_to_changed_week), after_df.filter(up_to_changed_week)
        )
        with pytest.raises(AssertionError):
            assert_same_rows(before_df, after_df)

    def compute_pregame_forecast(weekly_df):
        return scores.forecast_scores(weekly_df).select(
            *scores.TEAM_WEEK_KEY, "pregame_forecast"
        )

    assert_no_leakage(dataset.weekly_scores, "score", compute_pregame_forecast)
    assert_no_leakage(
        dataset.weekly_epa,
        "epa",
        lambda weekly_df: compute_form_with_forecast(weekly_df).drop("epa"),
    )
