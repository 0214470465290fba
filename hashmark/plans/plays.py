"""Play-level tables and features beyond the weekly EPA series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.teams import team_id_of
from hashmark.functions.values import finite
from hashmark.operators.joins import split_by_keys
from hashmark.operators.long_series import lagged_ewma
from hashmark.operators.quantiles import approximate_quantiles
from hashmark.plans.games import PERIOD_COLUMNS
from hashmark.plans.play_form import explode_play_types, filter_scrimmage_plays
from hashmark.runtime import materialize, estimate_num_tasks
from hashmark.sources.play_files import LINE_KEY, LOADED_COLUMNS

RED_ZONE_YARDS = 20
PLAY_EWMA_SPAN = 100
LATE_ARRIVAL_DAYS = 2
EPA_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Distinct counts use HyperLogLog sketches with 2 ** 14 buckets, for a standard error under 1%.
_SKETCH_BITS = 14
_STORED_PLAYS_PER_TASK = 500_000


def compute_red_zone_and_turnover_stats(plays: DataFrame) -> DataFrame:
    """Count each offense's weekly plays, giveaways and red-zone trips, and add its rates over the season's prior weeks."""
    team_week_key = ["team", *PERIOD_COLUMNS]
    drive_key = [*team_week_key, "game_id", "drive"]
    # Each play sets one bit in a bitmap covering 64 play ids. Duplicates set the same bit, so plays are
    # deduplicated without shuffling individual rows.
    play_bit = F.expr("shiftleft(1L, int(play_id & 63))")
    is_giveaway = (F.col("interception") == 1) | (F.col("fumble_lost") == 1)
    drive_stats = (
        _select_offense_plays(plays)
        .groupBy(*drive_key, F.shiftright("play_id", 6))
        .agg(
            F.bit_or(play_bit).alias("plays"),
            F.bit_or(F.when(is_giveaway, play_bit).otherwise(0)).alias("giveaways"),
            F.bool_or(
                F.col("drive").isNotNull() & (F.col("yardline_100") <= RED_ZONE_YARDS)
            ).alias("trip"),
            F.bool_or(F.col("touchdown") == 1).alias("touchdown"),
        )
        # Collapse rows with no red-zone trip or touchdown under a null drive id to shrink the next shuffle.
        .withColumn("drive", F.when(F.col("trip") | F.col("touchdown"), F.col("drive")))
        .groupBy(*drive_key)
        .agg(
            *(F.sum(F.bit_count(name)).alias(name) for name in ("plays", "giveaways")),
            *(F.bool_or(name).alias(name) for name in ("trip", "touchdown")),
        )
    )
    weekly_stats = drive_stats.groupBy(*team_week_key).agg(
        F.sum("plays").alias("plays"),
        F.sum("giveaways").alias("giveaways"),
        F.count_if("trip").alias("red_zone_trips"),
        F.count_if(F.col("trip") & F.col("touchdown")).alias("red_zone_touchdowns"),
    )
    preceding_window = (
        Window.partitionBy("team", "season")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_prior_rate(numerator: str, denominator: str) -> Column:
        return F.try_divide(
            F.sum(numerator).over(preceding_window),
            F.sum(denominator).over(preceding_window),
        )

    return weekly_stats.withColumns(
        {
            "prior_red_zone_rate": compute_prior_rate(
                "red_zone_touchdowns", "red_zone_trips"
            ),
            "prior_giveaway_rate": compute_prior_rate("giveaways", "plays"),
        }
    )


def aggregate_points_by_half(plays: DataFrame) -> DataFrame:
    """Sum each offense's first-half and second-half points per game; overtime counts as the second half."""
    is_scoring_play = F.col("points") != 0
    # Only scoring plays need deduplicating by play id. Nulling these columns collapses the rest before the shuffle.
    scoring_columns = [
        F.when(is_scoring_play, F.col(name)).alias(name)
        for name in ("play_id", "qtr", "points")
    ]
    deduplicated = (
        _select_offense_plays(plays)
        .select("game_id", "team", "game_date", *scoring_columns)
        .distinct()
    )

    def sum_points(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("points")).otherwise(0))

    return deduplicated.groupBy("game_id", "team").agg(
        F.min("game_date").alias("game_date"),
        sum_points(F.col("qtr").isin(1, 2)).alias("first_half_points"),
        sum_points(F.col("qtr") >= 3).alias("second_half_points"),
    )


def compute_pre_play_form(plays: DataFrame, span: int = PLAY_EWMA_SPAN) -> DataFrame:
    """Compute the EWMA of the offense's EPA before each rush or pass, over its full history."""
    scrimmage_plays = filter_scrimmage_plays(plays).withColumn("epa", finite("epa"))
    return lagged_ewma(
        scrimmage_plays, "epa", ["posteam"], "game_date", "play_id", span, "form"
    )


def compute_epa_quantiles(plays: DataFrame) -> DataFrame:
    """Compute approximate EPA quantiles per offense and play type."""
    plays_by_type = explode_play_types(plays.filter(F.col("posteam").isNotNull()))
    return approximate_quantiles(
        plays_by_type, ["posteam", "play_type"], "epa", EPA_QUANTILES
    ).drop("minimum", "maximum")


def profile_play_feed(plays: DataFrame) -> DataFrame:
    """Profile each season: exact row and missing-value counts, and approximate distinct plays, games and offenses."""

    def estimate_distinct_count(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    return plays.groupBy("season").agg(
        F.count("*").alias("row_count"),
        F.count_if(finite("epa").isNull()).alias("rows_without_epa"),
        F.count_if(F.col("posteam").isNull() | F.col("defteam").isNull()).alias(
            "rows_without_team"
        ),
        estimate_distinct_count("play_id").alias("distinct_plays"),
        estimate_distinct_count("game_id").alias("distinct_games"),
        # The HLL sketch ignores empty strings, so prefix every team code.
        estimate_distinct_count(F.concat(F.lit("team "), "posteam")).alias(
            "distinct_teams"
        ),
    )


def summarize_daily_arrivals(plays: DataFrame) -> DataFrame:
    """Count total, late-arriving and missing-EPA rows per load date, and report the maximum delay."""
    delay_days = F.datediff("load_date", "game_date")
    return (
        plays.withColumn("load_date", F.col("loaded_at").cast("date"))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(delay_days > LATE_ARRIVAL_DAYS).alias("late_rows"),
            F.count_if(finite("epa").isNull()).alias("rows_without_epa"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def build_initial_play_table(plays: DataFrame) -> DataFrame:
    """Build the initial load of the play table: one row per play, with ``origin`` set to ``kept``.

    A single shuffle both co-locates duplicates and range-partitions the rows evenly by season for writing.
    """
    cleaned = plays.withColumn("epa", finite("epa")).select(*LOADED_COLUMNS)
    num_partitions = estimate_num_tasks(
        plays.sparkSession, plays.count(), _STORED_PLAYS_PER_TASK
    )
    return (
        cleaned.repartitionByRange(num_partitions, "season", "play_id")
        .distinct()
        .withColumn("origin", F.lit("kept"))
    )


def compute_play_upserts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into the play table for a batch of updates.

    Only the last record for each play is used, and its non-null values overwrite the stored ones. ``origin``
    becomes ``added`` or ``revised``, and replaying a batch returns no rows. A play that moves to another
    season also produces a tombstone row for its old season, flagged ``moved_away``.
    """
    value_columns = [name for name in LOADED_COLUMNS if name != "play_id"]
    latest_updates = materialize(
        updates.groupBy("play_id").agg(
            F.max(F.struct(*LINE_KEY, *value_columns)).alias("new")
        )
    )
    matched, _ = split_by_keys(target, latest_updates.select("play_id"))
    existing = matched.select(
        "play_id", F.struct(*value_columns, "origin").alias("old")
    )
    new, old = F.col("new"), F.col("old")
    origin = F.when(old.origin != "added", "revised").otherwise("added").alias("origin")
    merged = F.struct(
        *(F.coalesce(new[name], old[name]).alias(name) for name in value_columns),
        origin,
    )
    changed = (
        latest_updates.join(existing, "play_id", "left")
        .withColumn("merged", merged)
        .filter("NOT merged <=> old")
    )
    upserts = changed.select(
        "play_id",
        "merged.*",
        F.explode(
            F.array_distinct(F.array(new.season, F.coalesce(old.season, new.season)))
        ).alias("stored_season"),
    )
    stored_season = F.col("stored_season")
    return upserts.withColumns(
        {"moved_away": stored_season != F.col("season"), "season": stored_season}
    ).drop("stored_season")


def _select_offense_plays(plays: DataFrame) -> DataFrame:
    return plays.filter(F.col("posteam").isNotNull()).withColumn(
        "team", team_id_of(F.col("posteam"))
    )
