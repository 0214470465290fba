"""Betting lines: normalize to the home team's perspective, fill from updates, and settle against final scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.functions.betting import home_cover, home_spread, under_cover
from hashmark.functions.calendar import FIRST_SEASON, period_key
from hashmark.functions.values import (
    all_not_null,
    any_of,
    finite,
    normalize_negative_zero,
)
from hashmark.operators.ordering import SEGMENT_COLUMN, with_segments
from hashmark.plans.games import (
    GAME_JOIN_KEY,
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    resolve_team_ids,
)
from hashmark.sources.schemas import GAME_SCHEDULE

# Join key for odds and updates, which identify a game by date and team names.
LISTING_KEY = ["schedule_date", "team_home", "team_away"]

# Maps each line type to the column that stores it.
LINE_COLUMN_BY_TYPE = {"spread": "home_team_spread", "total": "over_under_line"}

LINE_COLUMNS = [*GAME_JOIN_KEY, "season_week", *LINE_COLUMN_BY_TYPE.values()]
UPDATE_ORDER_COLUMNS = ["posted_at", "update_id"]


def listed_lines(
    odds: DataFrame, team_names: DataFrame, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Return the lines from the odds table, one row per game between known teams.

    Duplicate listings are resolved by keeping the one whose team names sort first. The names are
    retained because they are part of the join key for updates.
    """
    home_id = F.col("team_home_id")
    away_id = F.col("team_away_id")
    listing = make_struct(
        team_home=F.col("team_home"),
        team_away=F.col("team_away"),
        schedule_season=F.col("schedule_season"),
        season_week=period_key(F.col("schedule_season"), F.col("schedule_week")),
        home_team_spread=normalize_negative_zero(
            home_spread(
                F.col("team_favorite_id"), finite("spread_favorite"), home_id, away_id
            )
        ),
        over_under_line=normalize_negative_zero(finite("over_under_line")),
    )
    required_columns = [
        *GAME_SCHEDULE.columns,
        "team_favorite_id",
        "spread_favorite",
        "over_under_line",
    ]
    return (
        resolve_team_ids(
            odds.filter(F.col("schedule_season") >= first_season)
            .select(*required_columns)
            .distinct(),
            team_names,
        )
        .filter(home_id.isNotNull() & away_id.isNotNull())
        .groupBy(*GAME_JOIN_KEY)
        .agg(F.min(listing).alias("listing"))
        .select(*GAME_JOIN_KEY, "listing.*")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid ``spread_update`` and ``total_update`` for each listing.

    Both are structs of ``posted_at``, ``update_id`` and ``line``, so comparing them orders updates by recency.
    """

    def get_latest_update(column: str) -> Column:
        line = normalize_negative_zero(finite(column))
        return F.max(
            F.when(
                line.isNotNull(), F.struct(*UPDATE_ORDER_COLUMNS, line.alias("line"))
            )
        )

    agg_exprs = [
        get_latest_update(column).alias(f"{line_type}_update")
        for line_type, column in LINE_COLUMN_BY_TYPE.items()
    ]
    return updates.groupBy(*LISTING_KEY).agg(*agg_exprs)


def fill_missing_lines(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Fill each missing line from its latest update. Updates never overwrite a listed line or add a game."""
    filled_columns = {
        column: F.coalesce(column, f"{line_type}_update.line")
        for line_type, column in LINE_COLUMN_BY_TYPE.items()
    }
    return (
        listings.join(get_latest_updates(updates), LISTING_KEY, "left")
        .withColumns(filled_columns)
        .select(*LINE_COLUMNS)
    )


def init_line_state(listings: DataFrame) -> DataFrame:
    """Build the initial state for ``get_revised_lines`` by adding a null source-update column for each line."""
    null_update = F.lit(None).cast(
        "struct<posted_at: timestamp_ntz, update_id: bigint, line: double>"
    )
    return listings.withColumns(
        {f"{line_type}_update": null_update for line_type in LINE_COLUMN_BY_TYPE}
    )


def get_revised_lines(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to the line state and return the changed rows.

    This is the incremental version of ``fill_missing_lines`` and handles out-of-order updates.
    """
    incoming = get_latest_updates(updates).select(
        *LISTING_KEY,
        F.struct(*(f"{line_type}_update" for line_type in LINE_COLUMN_BY_TYPE)).alias(
            "new"
        ),
    )
    revised_columns, change_conditions = {}, []
    for line_type, column in LINE_COLUMN_BY_TYPE.items():
        current_update = F.col(f"{line_type}_update")
        new_update = F.col(f"new.{line_type}_update")
        should_update = new_update.isNotNull() & (
            F.col(column).isNull() | (new_update > current_update)
        )
        revised_columns[f"{line_type}_update"] = F.when(
            should_update, new_update
        ).otherwise(current_update)
        revised_columns[column] = F.when(should_update, new_update.line).otherwise(
            F.col(column)
        )
        change_conditions.append(should_update)
    return (
        state.join(incoming, LISTING_KEY)
        .filter(any_of(change_conditions))
        .withColumns(revised_columns)
        .select(*state.columns)
    )


def add_cover_flags(games: DataFrame) -> DataFrame:
    """Add ``under_cover`` and ``home_cover``, computed from the score and line columns."""
    home_score = F.col("score_home")
    away_score = F.col("score_away")
    return games.withColumns(
        {
            "under_cover": under_cover(
                home_score + away_score, F.col("over_under_line")
            ),
            "home_cover": home_cover(home_score, away_score, F.col("home_team_spread")),
        }
    )


def attach_lines(results: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each game's ``season_week``, spread and total lines, and cover flags."""
    return add_cover_flags(results.join(lines, GAME_JOIN_KEY, "left"))


def normalize_line_updates(updates: DataFrame, team_names: DataFrame) -> DataFrame:
    """Deduplicate updates, resolve team ids, drop rows with unknown teams and set non-finite lines to null."""
    resolved_updates = resolve_team_ids(updates.distinct(), team_names).filter(
        all_not_null(TEAM_ID_COLUMNS)
    )
    return resolved_updates.select(
        "update_id",
        *GAME_JOIN_KEY,
        "posted_at",
        *(finite(column).alias(column) for column in LINE_COLUMN_BY_TYPE.values()),
    )


def settle_line_updates(updates: DataFrame, final_scores: DataFrame) -> DataFrame:
    """Inner join the output of ``normalize_line_updates`` to final scores and settle each update at its own lines."""
    settled = add_cover_flags(updates.join(final_scores, GAME_JOIN_KEY))
    return settled.select(
        "update_id",
        *GAME_JOIN_KEY,
        *LINE_COLUMN_BY_TYPE.values(),
        *SCORE_COLUMNS,
        "home_cover",
        "under_cover",
    )


def summarize_line_movements(updates: DataFrame) -> DataFrame:
    """Return each listing's update count and each line's first value, last value and number of moves.

    Each update starts as a run of length one. Adjacent runs are merged within each segment and then
    across segments, which avoids skew by spreading a heavily traded game over many tasks.
    """
    run_columns = [F.lit(1).alias("updates")]
    for line_type, column in LINE_COLUMN_BY_TYPE.items():
        line = finite(column)
        run_columns += [
            line.alias(f"first_{line_type}"),
            line.alias(f"last_{line_type}"),
            F.lit(0).alias(f"{line_type}_moves"),
        ]
    deduplicated = updates.select(
        *LISTING_KEY, *UPDATE_ORDER_COLUMNS, *LINE_COLUMN_BY_TYPE.values()
    ).distinct()
    runs = with_segments(deduplicated, LISTING_KEY, UPDATE_ORDER_COLUMNS).select(
        *LISTING_KEY, SEGMENT_COLUMN, *UPDATE_ORDER_COLUMNS, *run_columns
    )
    return _merge_update_runs(
        _merge_update_runs(runs, [*LISTING_KEY, SEGMENT_COLUMN], UPDATE_ORDER_COLUMNS),
        LISTING_KEY,
        [SEGMENT_COLUMN],
    )


def _merge_update_runs(
    runs: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Merge consecutive update runs into one row per key, counting line moves at run boundaries."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_flags = {}
    agg_exprs = [F.sum("updates").alias("updates")]
    for line_type in LINE_COLUMN_BY_TYPE:
        first_column = f"first_{line_type}"
        last_column = f"last_{line_type}"
        moves_column = f"{line_type}_moves"
        sort_key = F.when(F.col(first_column).isNotNull(), F.struct(*order_by))
        boundary_flags[f"_{line_type}_moved"] = F.col(first_column) != F.last(
            last_column, ignorenulls=True
        ).over(preceding_window)
        agg_exprs += [
            F.min_by(first_column, sort_key).alias(first_column),
            F.max_by(last_column, sort_key).alias(last_column),
            (F.sum(moves_column) + F.count_if(f"_{line_type}_moved")).alias(
                moves_column
            ),
        ]
    return runs.withColumns(boundary_flags).groupBy(*keys).agg(*agg_exprs)
