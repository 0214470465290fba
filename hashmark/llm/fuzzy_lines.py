"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised and deduplicated, and each distinct line is stored as one SimHash. ``hamming_join`` finds
candidate pairs of nearby signatures. Only those lines are re-read and verified by edit similarity, and pairs that
pass become edges. In dense clusters of signatures, ``crowds`` then compares all pairs not yet connected.
One occurrence is kept per connected component.

A line is removed only after a verified match, but the hash-based search can miss matches. At any line length,
recall is about 90% for pairs right at the threshold, and higher for more similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edges,
    spanning_edges,
    with_component,
)
from hashmark.llm.crowds import find_dense_cluster_edges
from hashmark.llm.documents import (
    DOC_KEY_FIELD,
    join_doc_results,
    doc_key,
    let,
    restore_doc_columns,
    text_or_empty,
)
from hashmark.llm.hamming_join import MAX_BUCKET_LINES, find_candidates
from hashmark.llm.line_pairs import LinePairs
from hashmark.llm.lines import Lines, normalise_lines
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.llm.simhash import compute_simhashes
from hashmark.llm.vectors import (
    binary_array,
    flatten_bytes,
    sizes_to_segment_ids,
    ranges,
    split_batches_by_bytes,
)
from hashmark.operators.joins import broadcast_if_small, left_join_lookup

MIN_SIMILARITY_PERCENT = 80

# Below this threshold, signatures of similar lines can differ as much as those of unrelated lines.
_LOWEST_SUPPORTED_PERCENT = 70
_SIGNATURE_BATCH_BYTES = 512 * 1024
_VERIFY_BATCH_BYTES = 6 * 1024**2


def remove_repeated_lines(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    bucket_lines: int = MAX_BUCKET_LINES,
) -> DataFrame:
    """Keep only the first occurrence, by id and line number, in each connected component of similar lines.

    Returns all rows and columns, with ``text`` rewritten and the zero-based line numbers in ``removed_lines``.
    Lines are split on line feeds. Lines without a letter or digit are always kept.

    Null text stays null, and null ids sort last. Rows with the same id and text are one document and get the same
    result. A very long line is hashed and compared in full; rejecting a pair of such lines takes time quadratic in
    their length. An existing ``removed_lines`` column is replaced, and empty input returns no rows.

    Args:
        percent: minimum edit similarity of two normalised lines, as a percentage of the longer one (70 to 100).
            Searching n distinct lines costs about n^1.47 at 80, n^1.32 at 90 and n^1.22 at 95.
        bucket_lines: maximum number of signatures held by one task.
    """
    joined = join_doc_results(docs, _find_duplicate_lines(docs, percent, bucket_lines))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return restore_doc_columns(joined, text=_deduplicated_text(), removed_lines=removed)


def drop_repeated_lines(
    docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no column and drop rows that lose all their words."""
    joined = join_doc_results(
        docs, _find_duplicate_lines(docs, percent, MAX_BUCKET_LINES)
    ).withColumn("rest", _deduplicated_text())
    has_words = F.col("rest").rlike(r"[\p{L}\p{M}\p{N}]")
    return restore_doc_columns(
        joined.filter(F.isnull("removed") | has_words), text=F.col("rest")
    )


def _find_duplicate_lines(
    docs: DataFrame, percent: int, bucket_lines: int
) -> DataFrame:
    """Return the ``removed`` line numbers for each ``doc`` that has any."""
    if not _LOWEST_SUPPORTED_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be between {_LOWEST_SUPPORTED_PERCENT} and 100")
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        schema = (
            f"{DOC_KEY_FIELD}, line_no int, digest binary, size long, signature binary"
        )
        position = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc", "line_no")
        occurrences = scratch.store(
            texts.mapInArrow(_compute_signatures, schema)
        ).withColumn("place", position)
        distinct_lines = occurrences.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.min("place").alias("first"),
            *(F.first(name).alias(name) for name in ("size", "signature")),
        )
        lines = scratch.store(
            distinct_lines.withColumn("line_id", F.monotonically_increasing_id())
        )
        pairs, cluster_edges = map(
            scratch.store, find_candidates(scratch, lines, percent, bucket_lines)
        )

        # Only lines that have a candidate match can be connected by an edge.
        candidate_ids = (
            pairs.union(cluster_edges)
            .select(F.explode(F.array("left", "right")).alias("line_id"))
            .distinct()
        )
        candidates = scratch.store(
            lines.drop("digest", "copies").join(
                broadcast_if_small(candidate_ids), "line_id", "semi"
            )
        )
        line_texts = scratch.store(_fetch_line_texts(scratch, texts, candidates))
        text_pairs = pairs.join(line_texts.toDF("left", "left_line"), "left")
        text_pairs = text_pairs.join(line_texts.toDF("right", "right_line"), "right")
        components = connected_components(
            scratch, text_pairs.mapInArrow(partial(_verify_pairs, percent), EDGE_SCHEMA)
        )

        grouped = with_component(candidates, components, "line_id")
        if not cluster_edges.isEmpty():
            grouped = scratch.store(grouped)
            grouped = with_component(
                grouped,
                _merge_dense_cluster_components(
                    scratch, grouped, line_texts, cluster_edges, percent
                ),
                "component",
            )
        representatives = grouped.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        near_duplicates = (
            left_join_lookup(grouped, representatives, ["component"])
            .filter("first != keeper")
            .select("first")
        )
        repeated_lines = broadcast_if_small(
            lines.filter("copies > 1").select("digest", "first")
        )
        exact_duplicates = (
            occurrences.join(repeated_lines, "digest")
            .filter("place != first")
            .select("place")
        )
        removed = F.sort_array(F.collect_set("line_no")).alias("removed")
        return store(
            _aggregate_by_doc(
                exact_duplicates.union(near_duplicates).select("place.*"), removed
            )
        )


def _aggregate_by_doc(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate by the fields of ``doc``, which Spark sorts faster than the struct."""
    aggregated = df.groupBy("doc.text_hash", "doc.doc_id").agg(agg_expr)
    return aggregated.select(
        F.struct("doc_id", "text_hash").alias("doc"), aggregated.columns[-1]
    )


def _merge_dense_cluster_components(
    scratch: ScratchSpace,
    lines: DataFrame,
    line_texts: DataFrame,
    cluster_edges: DataFrame,
    percent: int,
) -> DataFrame:
    """Compare the remaining pairs in each dense cluster and map existing components to their merged components."""
    # Each hash table emits its own edges for a cluster, so most edges are redundant.
    cluster_components = connected_components(scratch, contract_edges(cluster_edges))
    clusters = cluster_components.union(
        cluster_components.select("component")
        .distinct()
        .select("component", "component")
    ).toDF("line_id", "crowd")
    members = lines.select("line_id", "component", "size", "signature").join(
        clusters, "line_id"
    )
    members = scratch.store(members.join(line_texts, "line_id"))
    return connected_components(
        scratch, find_dense_cluster_edges(scratch, members, percent)
    )


def _compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the position, digest, size and SimHash signature of every line that contains words."""
    for batch in split_batches_by_bytes(batches, max_bytes=_SIGNATURE_BATCH_BYTES):
        (data, offsets), lines = flatten_bytes(batch["text"]), Lines.of(batch["text"])
        line_counts = (
            np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), offsets)) + 1
        )
        has_words = lines.sizes() > 0
        lines = lines.with_words()
        signatures = compute_simhashes(lines)
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(sizes_to_segment_ids(line_counts)[has_words]),
                "line_no": ranges(np.zeros_like(line_counts), line_counts)[
                    has_words
                ].astype(np.int32),
                "digest": lines.digests(),
                "size": lines.sizes(),
                "signature": binary_array(
                    signatures.ravel(),
                    np.arange(len(signatures) + 1) * signatures.shape[1],
                ),
            }
        )


def _fetch_line_texts(
    scratch: ScratchSpace, texts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each ``line_id`` with the original ``line`` text from its first occurrence."""
    first_occurrences = lines.select("line_id", "first.*")
    requested_lines = _aggregate_by_doc(
        first_occurrences,
        F.collect_list(F.struct("line_id", "line_no")).alias("wanted"),
    )

    def extract_lines(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: make_struct(
                line_id=line.line_id, line=doc_lines[line.line_no]
            ),
        )

    source_docs = texts.join(broadcast_if_small(scratch.store(requested_lines)), "doc")
    doc_lines = F.split(F.make_valid_utf8(F.col("text").cast("string")), "\n")
    return source_docs.select(F.inline(let(doc_lines, extract_lines))).dropDuplicates(
        ["line_id"]
    )


def _verify_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "left_line", _VERIFY_BATCH_BYTES):
        lines = pa.concat_arrays(
            [batch["left_line"], batch["right_line"]]
        ).dictionary_encode()
        similar = LinePairs(normalise_lines(lines.dictionary), percent).similar(
            lines.indices.to_numpy().reshape(2, -1)
        )
        yield spanning_edges(
            batch["left"].to_numpy()[similar], batch["right"].to_numpy()[similar]
        )


def _deduplicated_text() -> Column:
    def drop_removed_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.transform(kept_indices, lambda index: lines[index])

    text = F.col("row.text")
    return F.when(F.isnull("removed"), text).otherwise(
        F.array_join(let(F.split(text, "\n"), drop_removed_lines), "\n")
    )
