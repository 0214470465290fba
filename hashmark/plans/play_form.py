"""Aggregate plays into each team's weekly form, measured in expected points added (EPA).

A team has four series: rushing and passing, on offense and on defense. Each is averaged by week and
smoothed independently, keyed by the feed's team codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import decayed_sum, make_struct
from hashmark.functions.teams import team_id_of
from hashmark.functions.values import any_of, error_metrics, finite
from hashmark.operators.joins import broadcast_if_small
from hashmark.operators.smoothing import decay_from_span, dynamic_ewma, ewma, previous
from hashmark.plans.games import PERIOD_COLUMNS

# Map each play type to its flag column, and each unit to its team column.
PLAY_TYPE_FLAGS = {"rushing": "rush_attempt", "passing": "pass_attempt"}
UNIT_TEAM_COLUMNS = {"offense": "posteam", "defense": "defteam"}

SERIES_NAMES = [
    f"{play_type}_{unit}" for unit in UNIT_TEAM_COLUMNS for play_type in PLAY_TYPE_FLAGS
]
FORM_COLUMNS = {series: f"ewma_dynamic_window_{series}" for series in SERIES_NAMES}
SERIES_KEY = ["series", "team"]

# SERIES_KEY reordered for window partitioning: sorting is faster with the higher-cardinality column first.
_WINDOW_KEY = ["team", "series"]

# EWMA span through week 10; later weeks use the week number as the span.
BASE_SPAN = 10


def filter_scrimmage_plays(plays: DataFrame) -> DataFrame:
    """Keep plays flagged as a rush, a pass or both."""
    return plays.filter(
        any_of(F.col(flag_column) == 1 for flag_column in PLAY_TYPE_FLAGS.values())
    )


def explode_play_types(plays: DataFrame) -> DataFrame:
    """Explode plays into one row per flagged ``play_type``, setting non-finite EPA to null."""
    play_types = F.array(
        *(
            F.when(F.col(flag_column) == 1, play_type)
            for play_type, flag_column in PLAY_TYPE_FLAGS.items()
        )
    )
    exploded = (
        filter_scrimmage_plays(plays)
        .withColumn("epa", finite("epa"))
        .withColumn("play_type", F.explode(play_types))
    )
    return exploded.filter(F.col("play_type").isNotNull())


def weekly_epa(plays: DataFrame) -> DataFrame:
    """Compute the play count and mean EPA per series, team and week.

    All four series come from one scan and one aggregation, so this also works on streaming DataFrames.
    """

    def aggregate_play_type(play_type: str) -> Column:
        is_play_type = F.col(PLAY_TYPE_FLAGS[play_type]) == 1
        return make_struct(
            series=F.lit([f"{play_type}_{unit}" for unit in UNIT_TEAM_COLUMNS])[
                F.col("unit")
            ],
            plays=F.count_if(is_play_type),
            epa=F.avg(F.when(is_play_type, finite("epa"))),
        )

    return (
        filter_scrimmage_plays(plays)
        .select(
            "*",
            F.posexplode(F.array(*UNIT_TEAM_COLUMNS.values())).alias("unit", "team"),
        )
        .filter(F.col("team").isNotNull())
        .groupBy("unit", "team", *PERIOD_COLUMNS)
        .agg(F.array(*map(aggregate_play_type, PLAY_TYPE_FLAGS)).alias("by_type"))
        .select("team", *PERIOD_COLUMNS, F.inline("by_type"))
        .filter(F.col("plays") > 0)
        .select(*SERIES_KEY, *PERIOD_COLUMNS, "plays", "epa")
    )


def get_next_period(weekly_stats: DataFrame) -> DataFrame:
    """Return, per series, the week after the latest one played by any team. Never rolls over to a new season."""
    next_weeks = weekly_stats.groupBy("series", "season").agg(
        (F.max("week") + 1).alias("week")
    )
    return next_weeks.groupBy("series").agg(
        F.max("season").alias("season"), F.max_by("week", "season").alias("week")
    )


def build_forecast_rows(weekly_stats: DataFrame) -> DataFrame:
    """Build a next-week row for every team in each series' latest season, with the team's ``last_played_week``."""
    # Safe to broadcast: there is one row for each of the four series.
    return (
        weekly_stats.select(*SERIES_KEY, "season", F.col("week").alias("played_week"))
        .join(F.broadcast(get_next_period(weekly_stats)), ["series", "season"])
        .groupBy(*SERIES_KEY, *PERIOD_COLUMNS)
        .agg(F.max("played_week").alias("last_played_week"))
    )


def append_forecast_rows(
    weekly_stats: DataFrame, forecast_rows: DataFrame
) -> DataFrame:
    """Append forecast rows with null EPA, so that smoothing produces a form value for the upcoming week."""
    history = weekly_stats.select(
        *SERIES_KEY, *PERIOD_COLUMNS, F.lit(False).alias("is_forecast"), "epa"
    )
    future = forecast_rows.select(
        *SERIES_KEY, *PERIOD_COLUMNS, F.lit(True).alias("is_forecast")
    )
    return history.unionByName(future, allowMissingColumns=True)


def dynamic_span() -> Column:
    """Return the per-row EWMA span, which grows late in the season to lengthen the lookback."""
    return F.greatest("week", F.lit(BASE_SPAN))


def add_dynamic_form(weekly_stats: DataFrame) -> DataFrame:
    """Add each team's ``form`` going into each week: the dynamic-span EWMA of its prior weekly EPA."""
    lagged = _add_lagged_epa(weekly_stats).withColumn("span", dynamic_span())
    return dynamic_ewma(
        lagged, "epa_shifted", _WINDOW_KEY, PERIOD_COLUMNS, {"form": F.col("span")}
    )


def add_forecast_form(weekly_stats: DataFrame, forecast_rows: DataFrame) -> DataFrame:
    """Add ``form`` to the materialized output of ``build_forecast_rows``, without computing it for played weeks."""
    matched_stats = weekly_stats.join(
        broadcast_if_small(forecast_rows.select(*SERIES_KEY)), SERIES_KEY, "semi"
    )
    history = matched_stats.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*PERIOD_COLUMNS, "epa"))).alias("history")
    )
    form = F.try_divide(
        *decayed_sum(F.col("history.epa"), decay_from_span(dynamic_span()))
    )
    return forecast_rows.join(history, SERIES_KEY).select(
        *forecast_rows.columns, form.alias("form")
    )


def compute_fixed_span_ewma(
    weekly_stats: DataFrame, span: int = BASE_SPAN
) -> DataFrame:
    """Compute ``level``, the fixed-span EWMA of each team's weekly EPA, including the current week."""
    return ewma(
        weekly_stats.select(*SERIES_KEY, *PERIOD_COLUMNS, "epa"),
        "epa",
        _WINDOW_KEY,
        PERIOD_COLUMNS,
        span,
        "level",
    )


def pivot_form(form: DataFrame) -> DataFrame:
    """Pivot to one row per team id and week with a form column per series, keeping rows that have all four.

    Feed codes are mapped to team ids only at this step, so the histories of two codes are never mixed. If both
    have a row for the same week, the code that equals the team id takes precedence.
    """
    series_columns = FORM_COLUMNS.items()
    pivot_exprs = [
        F.max(F.when(F.col("series") == series, F.col("form"))).alias(name)
        for series, name in series_columns
    ]
    team_code = F.col("team")
    return (
        form.groupBy("team", *PERIOD_COLUMNS)
        .agg(F.count("*").alias("series_found"), *pivot_exprs)
        .filter(F.col("series_found") == len(SERIES_NAMES))
        .withColumns(
            {
                "own_code": team_id_of(team_code) == team_code,
                "team": team_id_of(team_code),
            }
        )
        .groupBy("team", *PERIOD_COLUMNS)
        .agg(
            *(F.max_by(name, "own_code").alias(name) for name in FORM_COLUMNS.values())
        )
    )


def compare_spans(weekly_stats: DataFrame, fixed_spans: Sequence[int]) -> DataFrame:
    """Compute per-series error metrics for form as a predictor of weekly EPA, for the dynamic and each fixed span."""
    span_rules = {
        "dynamic": dynamic_span(),
        **{str(span): F.lit(span) for span in fixed_spans},
    }
    return (
        dynamic_ewma(
            _add_lagged_epa(weekly_stats),
            "epa_shifted",
            _WINDOW_KEY,
            PERIOD_COLUMNS,
            span_rules,
        )
        .unpivot(["series", "epa"], list(span_rules), "span_rule", "form")
        .groupBy("series", "span_rule")
        .agg(*error_metrics(F.col("epa") - F.col("form")))
    )


def _add_lagged_epa(weekly_stats: DataFrame) -> DataFrame:
    return weekly_stats.withColumn(
        "epa_shifted", previous("epa", _WINDOW_KEY, PERIOD_COLUMNS)
    )
