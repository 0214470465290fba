"""Pack training games into bounded-size chunks, each with as few distinct teams as possible.

A chunk produces one partial equation per team and fit, and needs one effect for each. With unordered games, that
is nearly one per game. Co-locating teams that play each other reduces it to about one per team,
and lets ``fronts`` eliminate most teams without shuffling their equations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hashmark.models.blocks import propagate_indicator_labels
from hashmark.models.equations import equation_size, find_indicator_positions
from hashmark.models.fronts import NO_FRONT, find_fronts
from hashmark.models.indicators import INDICATOR_COLUMNS
from hashmark.operators.joins import broadcast_if_small, left_join_lookup
from hashmark.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# About 7 MB of features.
CHUNK_GAMES = 20_000


class GameChunks(NamedTuple):
    """Each ``chunk``'s packed ``games``, the ``front`` of each ``indicator``, and the equation size after elimination."""

    games: DataFrame
    rosters: DataFrame
    team_numbers: int

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        teams: DataFrame,
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``func`` to each chunk's games and its roster of indicators, left-joined with ``teams``."""
        states = self.rosters.join(teams, "indicator", "left")
        cogrouped = self.games.groupBy("chunk").cogroup(states.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda chunk, state: func(unpack_games(chunk), state),
            from_arrow_schema(schema),
        )


@contextmanager
def in_chunks(
    games: DataFrame, game_count: int, tasks: int, width: int
) -> Iterator[GameChunks]:
    """Yield the games as ``GameChunks``, planned for fits with about ``width`` dense terms."""
    packed = pack_games(games, game_count, tasks)
    games = packed.select("chunk", "games")
    rosters = packed.select("chunk", F.explode("indicators")).toDF("chunk", "indicator")
    if game_count <= CHUNK_GAMES:
        entry_count = equation_size(rosters.count(), game_count, width)
        yield GameChunks(
            games, rosters.withColumn("front", F.lit(NO_FRONT)), entry_count
        )
        return
    # Spark loses a checkpoint's partitioning but preserves a cache's, so persist to shuffle only the teams on each pass.
    games = games.repartition(tasks, "chunk").sortWithinPartitions("chunk").persist()
    try:
        games.count()
        yield _plan_fronts(games, materialize(rosters), width)
    finally:
        games.unpersist()


def pack_games(games: DataFrame, game_count: int, tasks: int) -> DataFrame:
    """Return one materialized row per ``chunk``, with its serialized ``games`` and their active ``indicators``."""
    if game_count > CHUNK_GAMES:
        home = INDICATOR_COLUMNS[0]
        sort_keys = ["_label", *INDICATOR_COLUMNS]
        labels = propagate_indicator_labels(
            materialize(games.select(*INDICATOR_COLUMNS).distinct())
        )[home]
        labels = broadcast_if_small(
            materialize(labels.select(home, F.col("label").alias("_label")))
        )
        games = (
            left_join_lookup(games, labels, [home])
            .repartitionByRange(tasks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
    chunks = games.drop("_label").mapInArrow(
        partial(_pack_batches, CHUNK_GAMES), "games binary, indicators array<string>"
    )
    return materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()))


def unpack_games(chunk: pa.Table) -> pa.Table:
    """Deserialize the games from one row of ``pack_games`` output."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(chunk["games"][0].as_buffer(), options=options).read_all()


def rebatch_to_tables(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_GAMES
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows. The last table may be smaller."""
    buffered = None
    for batch in batches:
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        while len(buffered) >= size:
            yield buffered.slice(0, size).combine_chunks()
            buffered = buffered.slice(size)
    if buffered:
        yield buffered.combine_chunks()


def _plan_fronts(games: DataFrame, rosters: DataFrame, width: int) -> GameChunks:
    schema = pa.schema(
        {
            "chunk": pa.int64(),
            "indicator": pa.string(),
            "front": pa.int64(),
            "numbers": pa.int64(),
        }
    )

    def plan_chunk(chunk_games: pa.Table, roster: pa.Table) -> pa.Table:
        if not len(roster):
            return schema.empty_table()
        roster = roster.sort_by("indicator")
        matchups = np.stack(
            [
                find_indicator_positions(chunk_games[side], roster["indicator"])
                for side in INDICATOR_COLUMNS
            ]
        )
        fronts, entry_count = find_fronts(
            matchups, roster["count"].to_numpy() == 1, width
        )
        padded_entry_count = np.pad([entry_count], (0, len(roster) - 1))
        return pa.table(
            [roster["chunk"], roster["indicator"], fronts, padded_entry_count],
            schema=schema,
        )

    planned = materialize(
        GameChunks(games, rosters, 0).apply(
            plan_chunk, rosters.groupBy("indicator").count(), schema
        )
    )
    return GameChunks(
        games, planned.drop("numbers"), planned.agg(F.sum("numbers")).first()[0] or 0
    )


def _pack_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for games in rebatch_to_tables(batches, size):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, games.schema, options=options) as writer:
            writer.write_table(games)
        names = [
            name
            for side in INDICATOR_COLUMNS
            for name in pc.unique(games[side]).drop_null().to_pylist()
        ]
        indicators = pa.array([names], pa.list_(pa.string()))
        yield pa.record_batch(
            {"games": [sink.getvalue().to_pybytes()], "indicators": indicators}
        )
