"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hashmark.dataset import Dataset
from hashmark.jobs import audits, games, plays, reports
from hashmark.operators.joins import broadcast_if_small, left_join_lookup
from hashmark.outputs import Outputs
from hashmark.plans import play_form
from hashmark.runtime import materialize
from hashmark.sources.play_files import parse_file_headers, parse_lines


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that runs a query with automatic broadcast joins disabled and returns its final AQE plan."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")

    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def test_weekly_epa_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, odd_dir, final_plan
):
    plan = final_plan(plays.team_week_epa(spark, odd_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 7
    assert "GreaterThanOrEqual(season,2000)" in plan
    assert "EqualTo(rush_attempt,1)" in plan
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan


@pytest.mark.parametrize(
    "job",
    [
        plays.red_zone_turnover_form,
        plays.half_points,
        reports.epa_quantiles_approx,
        audits.play_feed_profile_approx,
    ],
)
def test_plays_are_scanned_once_with_play_text_pruned(spark, odd_dir, final_plan, job):
    plan = final_plan(job(spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert "play_text" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [plays.play_level_form, plays.epa_dynamic_form])
def test_form_is_computed_from_checkpointed_plays(spark, odd_dir, final_plan, job):
    assert not re.search(
        "FileScan|SinglePartition|Python", final_plan(job(spark, odd_dir))
    )


def test_game_features_avoid_broadcast_python_udfs_and_single_partition(
    spark, odd_dir, final_plan
):
    dataset = Dataset(spark, odd_dir)
    plan = final_plan(dataset.results) + final_plan(dataset.features)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|weather_detail", plan
    )
    for table in (
        "game_schedule",
        "elo_games",
        "team_ratings",
        "game_odds",
        "line_updates",
    ):
        assert plan.count(f"{table}.parquet") == 1
    assert plan.count("AS sma") == 1


def test_score_windows_share_one_shuffle_and_one_sort(spark, odd_dir, final_plan):
    final_stage_plan = final_plan(games.score_forecast(spark, odd_dir)).split(
        "Exchange"
    )[0]
    assert final_stage_plan.count("Window [") == 4
    assert final_stage_plan.count("Sort [") == 1


def test_aggregate_lookup_uses_skew_join_for_hot_key(spark, final_plan):
    skewed_key = F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(1)
    df = spark.range(20_000, numPartitions=8).withColumn("key", skewed_key)
    assert "skew=true" in final_plan(
        left_join_lookup(df, df.groupBy("key").count(), ["key"])
    )


def test_large_file_is_parsed_by_multiple_tasks(spark, final_plan):
    line_text = F.when(F.col("id") == 0, "play_id,season,week").otherwise(
        F.concat("id", F.lit(",2020,1"))
    )
    file_name = F.when(F.col("id") % 500 == 1, F.col("id").cast("string")).otherwise(
        "huge.csv"
    )
    lines_df = (
        spark.range(20_000, numPartitions=8)
        .select(file_name, "id", line_text)
        .toDF("file_name", "line_no", "line_text")
    )
    assert "skew=true" in final_plan(
        parse_lines(lines_df, parse_file_headers(lines_df))
    )


def test_small_batch_joins_large_stored_table_without_shuffle(
    spark, tmp_path, final_plan
):
    df = spark.range(20_000).withColumn("season", (F.col("id") % 10).cast("int"))
    table = Outputs(spark, str(tmp_path)).table("large", df.schema, ["id"], "season")
    table.append_new(df)
    matched_df = table.read_matching(df.filter("id IN (3, 19993)"), ["id"])
    plan = final_plan(matched_df)
    assert (
        "hashpartitioning" not in plan
        and "LeftSemi" in plan
        and "GreaterThanOrEqual(id,3)" in plan
    )
    assert all("season=3" in path for path in matched_df.inputFiles())


def test_forecast_form_filters_out_other_teams_before_shuffle(
    spark, odd_dir, final_plan
):
    weekly_df = materialize(Dataset(spark, odd_dir).weekly_epa)
    forecast_df = materialize(
        play_form.build_forecast_rows(weekly_df).filter("team = 'ASH'")
    )
    plan = final_plan(play_form.add_forecast_form(weekly_df, forecast_df))
    assert re.search(r"partial_collect_list.*\n.*BroadcastHashJoin.*LeftSemi", plan)


def test_keys_are_broadcast_only_within_size_limit(spark, final_plan):
    def get_join_plan(max_bytes):
        return final_plan(
            spark.range(1000).join(
                broadcast_if_small(spark.range(100), max_bytes), "id"
            )
        )

    assert "Broadcast" in get_join_plan(10_000)
    assert "Broadcast" not in get_join_plan(1000)
