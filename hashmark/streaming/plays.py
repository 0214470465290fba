"""Structured Streaming jobs over the play-by-play feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.calendar import in_seasons
from hashmark.functions.values import finite
from hashmark.outputs import Outputs
from hashmark.plans import play_form
from hashmark.plans.games import PERIOD_COLUMNS
from hashmark.plans.play_form import SERIES_KEY
from hashmark.plans.plays import summarize_daily_arrivals
from hashmark.runtime import materialize, get_configured_seasons
from hashmark.sources.schemas import PLAYS
from hashmark.sources.tables import read_table_stream
from hashmark.streaming.running import AVAILABLE_NOW, Pace, run_stream

INGESTED_COLUMNS = [
    "play_id",
    "game_id",
    "game_date",
    *PERIOD_COLUMNS,
    "posteam",
    "defteam",
    "rush_attempt",
    "pass_attempt",
    "epa",
    "loaded_at",
]


def stream_plays_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming plays exactly once to a table partitioned by season."""
    outputs = Outputs(spark, output_dir)
    name = "ingested_plays"
    plays = (
        _read_play_stream(spark, data_dir, pace)
        .withColumn("epa", finite("epa"))
        .select(*INGESTED_COLUMNS)
    )
    table = outputs.table(name, plays.schema, key=["play_id"], partition="season")
    run_stream(plays, table.append_new, outputs, name, pace)
    return table.read()


def stream_team_week_epa(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert weekly mean EPA as plays arrive; a late play updates the week it belongs to."""
    outputs = Outputs(spark, output_dir)
    name = "team_week_epa"
    weekly_epa = play_form.weekly_epa(_read_play_stream(spark, data_dir, pace))
    table = outputs.table(
        name, weekly_epa.schema, key=[*SERIES_KEY, *PERIOD_COLUMNS], partition="season"
    )
    run_stream(weekly_epa, table.merge, outputs, name, pace, mode="update")
    return table.read()


def stream_current_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each team's form for the upcoming week as plays arrive.

    Form is recomputed only if the team has new plays or the upcoming week has advanced.
    """
    outputs = Outputs(spark, output_dir)
    name = "current_form"
    weekly_epa = play_form.weekly_epa(_read_play_stream(spark, data_dir, pace))
    history_table = outputs.table(
        f"{name}_history",
        weekly_epa.schema,
        key=[*SERIES_KEY, *PERIOD_COLUMNS],
        partition="season",
    )
    empty_history = history_table.read([])
    form_table = outputs.table(
        name,
        play_form.add_forecast_form(
            empty_history, play_form.build_forecast_rows(empty_history)
        ).schema,
    )

    def write_batch(changed_weeks: DataFrame) -> None:
        history_table.merge(changed_weeks)
        # Each series' latest season comes from the stored form rows, unless this batch starts a later one.
        seasons = (
            form_table.read()
            .select("series", "season")
            .union(changed_weeks.select("series", "season"))
        )
        latest_seasons = {
            season
            for _, season in seasons.groupBy("series").agg(F.max("season")).collect()
        }
        forecast_rows = materialize(
            play_form.build_forecast_rows(history_table.read(latest_seasons))
        )
        unchanged_rows = (
            form_table.read()
            .join(forecast_rows, forecast_rows.columns, "semi")
            .join(changed_weeks, SERIES_KEY, "anti")
        )
        stale_rows = materialize(forecast_rows.join(unchanged_rows, SERIES_KEY, "anti"))
        form_table.replace(
            play_form.add_forecast_form(history_table.read(), stale_rows).unionByName(
                unchanged_rows
            )
        )

    run_stream(weekly_epa, write_batch, outputs, name, pace, mode="update")
    return form_table.read()


def stream_late_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track daily play counts and arrival delays."""
    outputs = Outputs(spark, output_dir)
    name = "play_arrivals"
    daily_arrivals = summarize_daily_arrivals(
        read_table_stream(spark, data_dir, PLAYS, pace.files_per_batch)
    )
    table = outputs.table(name, daily_arrivals.schema)
    # With one row per calendar day, the table is small enough to overwrite on every batch.
    run_stream(daily_arrivals, table.replace, outputs, name, pace, mode="complete")
    return table.read()


def _read_play_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    plays = read_table_stream(spark, data_dir, PLAYS, pace.files_per_batch)
    return plays.filter(in_seasons(F.col("season"), get_configured_seasons(spark)))
