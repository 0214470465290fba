"""Hard negative mining: find rows with a different label that score almost as high against an anchor as its positives.

Scores are exact integers, so ranks and ties are reproducible across machines. Anchors and rows are hash-partitioned
into bounded-size blocks, independent of label or value. Each task scores one anchor block against one row block
and emits only the top k rows per score window. The search runs once for positives and once for negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.llm.residues import inner_products
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.llm.vectors import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    run_starts,
)
from hashmark.runtime import estimate_num_tasks

QUANTISATION_SCALE = 256
NUM_POSITIVES = 5
NUM_NEGATIVES = 5
WINDOW_PERCENT = (80, 100)
BLOCK_COMPONENTS = 2**20

_ANCHORS_PER_CHUNK = 256
_ROWS_PER_CHUNK = 512
_WINDOW_TYPE = "struct<number: int, vec_id: long, score: long, low: long, high: long>"
_MATCH_SCHEMA = (
    f"anchor long, anchor_id long, window {_WINDOW_TYPE}, vec_id long, score long"
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    scale: float = QUANTISATION_SCALE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Each ``embedding`` component x is quantised to ``floor(scale * x)``, and a row's score is its inner product with
    the anchor. Rows are ranked by score descending, then ``vec_id`` ascending. An anchor's positives are the top other
    rows with the same integer ``label``. Each positive is paired with the top rows that have a different label and
    a score within its window.

    Rows with a null label or vector, or a null or non-finite component, are dropped. Null ids are kept and rank last
    in ties. Duplicate rows are treated as separate rows. Shorter vectors are zero-padded, so one very long vector
    widens the few hundred in its chunk. Scores that could exceed 4e18 raise an error. Other columns are ignored, and
    empty input produces empty output.

    Args:
        is_anchor: a predicate on the columns of ``embeddings`` that selects the anchors.
        window_percent: the minimum and maximum score of a negative, as a percentage of the positive's score. The
            window is empty if the positive scores below zero.
        block_components: the approximate number of vector components per block. Does not affect the result.
    """
    if num_positives < 1 or num_negatives < 1 or window_percent[0] >= window_percent[1]:
        raise ValueError(
            "positives and negatives must be at least 1, and the window must end after it starts"
        )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_rows = embeddings.filter(F.isnotnull("label") & is_finite)
    valid_rows = valid_rows.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        "embedding",
        is_anchor.alias("is_anchor"),
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        rows = scratch.store(
            valid_rows.withColumn("row", F.monotonically_increasing_id())
        )
        anchors = rows.filter("is_anchor")
        search = _BlockSearch.over(rows, scale, block_components)
        unbounded_window = make_struct(
            number=0, vec_id=None, score=None, low=-(2**63), high=2**63 - 1
        ).cast(_WINDOW_TYPE)
        positives = search.first_rows(
            anchors.withColumn("windows", F.array(unbounded_window)),
            True,
            num_positives,
        )

        low, high = (
            F.col("score").cast("decimal(20)") * percent / 100
            for percent in window_percent
        )
        window = F.struct("rank", "vec_id", "score", F.ceil(low), F.floor(high)).cast(
            _WINDOW_TYPE
        )
        windows = positives.groupBy(F.col("anchor").alias("row")).agg(
            F.collect_list(window).alias("windows")
        )
        triplets = search.first_rows(
            anchors.join(windows, "row"), False, num_negatives
        ).select(
            "anchor_id",
            F.col("window.vec_id").alias("positive_id"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            F.col("window.score").alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
        return store(triplets)


@dataclass(frozen=True)
class _BlockSearch:
    """Exhaustive top-k search that scores every anchor block against every block of the materialised ``rows``."""

    rows: DataFrame
    scale: float
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def over(cls, rows: DataFrame, scale: float, block_components: int) -> _BlockSearch:
        size = F.size("embedding") + 1
        totals = (F.sum(F.when(F.col("is_anchor"), size)), F.sum(size))
        anchor_components, total_components = rows.agg(
            *map(F.zeroifnull, totals)
        ).first()
        row_blocks = estimate_num_tasks(
            rows.sparkSession, total_components, block_components
        )
        return cls(rows, scale, anchor_components // block_components + 1, row_blocks)

    def first_rows(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` rows in each of an anchor's score ``windows``, with their ``rank`` in that window."""
        block_counts = {
            "anchor_block": self.anchor_blocks,
            "row_block": self.row_blocks,
        }
        scale = self.scale

        def assign_blocks(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
            df = df.withColumn(
                hash_col, F.pmod(F.hash("row"), F.lit(block_counts[hash_col]))
            )
            return df.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(block_counts[replica_col] - 1))),
            )

        grouped = assign_blocks(anchors, "anchor_block", "row_block").groupBy(
            *block_counts
        )
        # Rows and anchors come from the same DataFrame, so create new column references to avoid self-join ambiguity.
        grouped = grouped.cogroup(
            assign_blocks(
                self.rows.toDF(*self.rows.columns), "row_block", "anchor_block"
            ).groupBy(*block_counts)
        )
        matches = grouped.applyInArrow(
            lambda left, right: _search_block(left, right, scale, same_label, k),
            _MATCH_SCHEMA,
        )
        rank_window = Window.partitionBy("anchor", "window.number").orderBy(
            F.desc("score"), F.asc_nulls_last("vec_id")
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def _search_block(
    anchors: pa.Table, rows: pa.Table, scale: float, same_label: bool, k: int
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    matches = [np.empty((3, 0), np.int64)]
    window_offset = 0
    for batch in anchors.to_batches(_ANCHORS_PER_CHUNK) if anchors.num_rows else []:
        matches.append(
            _select_top_k(batch, rows, scale, same_label, k)
            + [[window_offset], [0], [0]]
        )
        window_offset += len(batch["windows"].flatten())
    window_indices, scores, row_indices = np.concatenate(matches, axis=1)
    windows = anchors["windows"].combine_chunks()
    anchor_indices = sizes_to_segment_ids(windows.value_lengths().to_numpy())[
        window_indices
    ]
    return pa.table(
        {
            "anchor": anchors["row"].take(anchor_indices),
            "anchor_id": anchors["vec_id"].take(anchor_indices),
            "window": windows.flatten().take(window_indices),
            "vec_id": rows["vec_id"].take(row_indices),
            "score": scores,
        }
    )


def _select_top_k(
    anchors: pa.RecordBatch, rows: pa.Table, scale: float, same_label: bool, k: int
) -> np.ndarray:
    """Return the top ``k`` rows per window as a (3, n) array of window indices, scores and row indices."""
    sizes = anchors["windows"].value_lengths().to_numpy()
    windows = anchors["windows"].flatten()
    offsets = sizes_to_offsets(sizes)[:-1]
    lows = np.array(windows.field("low"))
    highs = np.array(windows.field("high"))
    queries = _quantise(anchors["embedding"], scale)
    top_k = np.empty((3, 0), np.int64)
    row_offset = 0
    for batch in rows.to_batches(_ROWS_PER_CHUNK):
        vectors = _quantise(batch["embedding"], scale)
        scores = inner_products(
            queries[:, : vectors.shape[1]], vectors[:, : queries.shape[1]]
        )
        is_candidate = np.equal.outer(anchors["label"], batch["label"]) == same_label
        is_candidate &= np.not_equal.outer(anchors["row"], batch["row"])
        is_candidate &= scores >= np.minimum.reduceat(lows, offsets)[:, None]
        is_candidate &= scores <= np.maximum.reduceat(highs, offsets)[:, None]

        anchor_indices, row_indices = np.nonzero(is_candidate)
        window_indices = ranges(offsets[anchor_indices], sizes[anchor_indices])
        hits = np.vstack(
            [
                window_indices,
                np.repeat(
                    [scores[is_candidate], row_offset + row_indices],
                    sizes[anchor_indices],
                    axis=1,
                ),
            ]
        )
        top_k = np.hstack(
            [
                top_k,
                hits[
                    :,
                    (lows[window_indices] <= hits[1])
                    & (hits[1] <= highs[window_indices]),
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[2], -top_k[1], top_k[0]))]
        starts = run_starts(top_k[0])
        ranks = ranges(np.ones_like(starts), np.diff(starts, append=top_k.shape[1]))
        # Ties go to earlier rows, so once a window has k rows, raise its lower bound above the k-th score.
        lows[top_k[0, ranks == k]] = top_k[1, ranks == k] + 1
        top_k = top_k[:, ranks <= k]
        row_offset = row_offset + batch.num_rows
    return top_k


def _quantise(vectors: pa.Array, scale: float) -> np.ndarray:
    """Quantise the vectors into a zero-padded integer matrix with one row per vector."""
    sizes = vectors.value_lengths().to_numpy()
    components = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    if np.abs(components).max(initial=0) >= 2**63:
        raise OverflowError("a scaled component does not fit a 64-bit integer")
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = components
    return matrix
