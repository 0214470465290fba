"""Exact substring deduplication of a corpus, using a sharded Burrows-Wheeler index.

A window is a substring of the minimum repeat length. The corpus is too large for a single index, so
windows are partitioned such that identical windows are co-located:

1. Texts are split into pieces by content-defined chunking, and the pieces are counted across the corpus.
   A window that contains a unique piece cannot be a duplicate.
2. Each remaining window is keyed by its minimizer (``anchor``). Consecutive windows with the same anchor
   form a segment. Segments are deduplicated and then sharded by anchor.
3. Each shard is indexed, and ``bounded_lcp`` finds its repeated windows.
4. A skewed anchor with too many distinct segments is salted across several shards. Duplicates across
   those shards are found by comparing 128-bit digests of their distinct windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.llm.bwt import bounded_lcp, build_suffix_array
from hashmark.llm.counting import map_with_counts
from hashmark.llm.documents import DOC_KEY_FIELD, doc_key, text_or_empty
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.llm.vectors import (
    GOLDEN_GAMMA,
    binary_array,
    covered,
    flatten_bytes,
    list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    run_starts,
    split_batches_by_bytes,
    find_true_runs,
)
from hashmark.operators.joins import broadcast_if_small, left_join_lookup

MIN_REPEAT_LENGTH = 400
SHARD_BYTES = 256 * 1024

_NGRAM_BYTES = 8
_PIECE_BYTES = 32
_ANCHOR_BYTES = 32
_SEGMENT_WINDOWS = 1024
_END, _SEPARATOR, _FIRST_BYTE = range(3)


def remove_repeated_spans(
    docs: DataFrame, min_length: int = MIN_REPEAT_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets,
    end exclusive) and the ``kept`` bytes. ``kept`` is binary because a span boundary may fall inside a
    multi-byte character. All occurrences are removed, including overlapping ones and those within a single
    document. Matches never cross document boundaries.

    Null texts are treated as empty and null ids are passed through. Duplicate rows count as repeats of each other.
    A very long text is segmented by a single task, using memory linear in its length, but is indexed in parallel.
    Other columns are ignored, and empty input produces empty output.

    Args:
        shard_bytes: approximate bytes of text per index shard. Does not affect the result.
    """
    if min_length < _NGRAM_BYTES:
        raise ValueError(f"min_length must be at least {_NGRAM_BYTES}")
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        segments = map_with_counts(
            scratch,
            texts,
            keys_of=lambda batch: _pieces(*flatten_bytes(batch["text"]))[2],
            finish=partial(_extract_candidate_segments, min_length),
            schema=f"{DOC_KEY_FIELD}, position long, anchor long, segment binary, size long, content binary",
            bytes_per_key=_PIECE_BYTES,
        )
        repeated = _find_repeated_windows(scratch, segments, min_length, shard_bytes)
        ranges_by_segment = repeated.groupBy("segment").agg(
            F.collect_list(F.struct("first", "last")).alias("stretches")
        )
        occurrences = left_join_lookup(
            segments.select("doc", "position", "segment"),
            ranges_by_segment,
            ["segment"],
        )
        occurrences = occurrences.select("doc", "position", F.inline("stretches"))
        start = F.col("position") + F.col("first")
        end = F.col("position") + F.col("last") + min_length
        spans_by_doc = store(
            occurrences.groupBy("doc").agg(
                F.collect_set(make_struct(start=start, end=end)).alias("cuts")
            )
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return left_join_lookup(
        texts, broadcast_if_small(spans_by_doc), ["doc"]
    ).mapInArrow(_cut_spans, schema)


def _hash_ngrams(data: np.ndarray) -> np.ndarray:
    """Hash the 8-byte n-gram starting at each position."""
    if len(data) < _NGRAM_BYTES:
        return np.empty(0, np.uint64)
    hashes = (
        np.ndarray(len(data) - _NGRAM_BYTES + 1, "<u8", data, strides=1) * GOLDEN_GAMMA
    )
    hashes ^= hashes >> np.uint64(32)
    hashes *= GOLDEN_GAMMA
    return hashes


def _pieces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and hash of each content-defined piece.

    A piece extends from one boundary n-gram to the end of the next one in the same text.
    """
    hashes = _hash_ngrams(data)
    boundaries = np.flatnonzero(hashes < np.uint64(2**64 // _PIECE_BYTES))
    starts = boundaries[:-1]
    ends = boundaries[1:] + _NGRAM_BYTES
    keys = np.add.reduceat(hashes, boundaries)[:-1]
    within_text = ends <= offsets[np.searchsorted(offsets, starts, side="right")]
    return starts[within_text], ends[within_text], mix64(keys[within_text])


def _extract_candidate_segments(
    length: int, batch: pa.RecordBatch, counts: np.ndarray
) -> pa.RecordBatch:
    """Group the windows that contain no unique piece into segments."""
    data, offsets = flatten_bytes(batch["text"])
    starts, ends, _ = _pieces(data, offsets)
    is_unique = (counts == 1) & (ends - starts <= length)
    # Also exclude windows that extend past the end of their text.
    excluded = np.append(ends[is_unique], offsets[1:] + 1) - length, np.append(
        starts[is_unique] + 1, offsets[1:]
    )
    run_begins, run_ends = find_true_runs(
        ~covered(np.maximum(excluded[0], 0), excluded[1], len(data))
    )
    run_windows = run_ends - run_begins

    run_bytes = run_windows + length - 1
    anchors = _compute_minimizers(data[ranges(run_begins, run_bytes)], length)[
        ranges(sizes_to_offsets(run_bytes)[:-1], run_windows)
    ]
    segment_starts = run_starts(anchors, sizes_to_segment_ids(run_windows))
    # Cap the segment size, since periodic text can keep the same anchor indefinitely.
    n_splits = -(-np.diff(segment_starts, append=len(anchors)) // _SEGMENT_WINDOWS)
    segment_starts = (
        np.repeat(segment_starts, n_splits)
        + ranges(np.zeros_like(n_splits), n_splits) * _SEGMENT_WINDOWS
    )

    positions = ranges(run_begins, run_windows)[segment_starts]
    sizes = np.diff(segment_starts, append=len(anchors)) + length - 1
    doc_indices = np.searchsorted(offsets, positions, side="right") - 1
    text = data.tobytes()
    contents = [
        text[start : start + size]
        for start, size in zip(positions.tolist(), sizes.tolist())
    ]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(doc_indices),
            "position": positions - offsets[doc_indices],
            "anchor": anchors[segment_starts].view(np.int64),
            "segment": pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary()),
            "size": sizes,
            "content": pa.array(contents, pa.binary()),
        }
    )


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimizer of the window at each position: the smallest hash of its fixed-size substrings."""
    hashes, width = _hash_ngrams(data), _NGRAM_BYTES
    while 2 * width <= min(_ANCHOR_BYTES, length):
        hashes = hashes[:-width] * GOLDEN_GAMMA + hashes[width:]
        width = 2 * width
    n_compared = 1
    while step := min(n_compared, length - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
        n_compared = n_compared + step
    return hashes


def _find_repeated_windows(
    scratch: ScratchSpace, segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of repeated windows in each distinct ``segment``, as ``first`` and ``last`` offsets."""
    anchor_sizes = (
        segments.select("anchor", "segment", "size").distinct().groupBy("anchor")
    )
    anchor_sizes = scratch.store(anchor_sizes.agg(F.sum("size").alias("bytes")))
    n_shards = (anchor_sizes.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes + 1
    hot_anchors = anchor_sizes.select(
        "anchor", F.ceil(F.col("bytes") / shard_bytes).alias("parts")
    ).filter("parts > 1")
    distinct_segments = segments.groupBy("anchor", "segment", "content").agg(
        F.count("*").alias("copies")
    )
    with_salt_counts = distinct_segments.join(
        broadcast_if_small(hot_anchors), "anchor", "left"
    ).fillna({"parts": 1})
    salt = F.pmod(F.xxhash64("segment"), F.col("parts"))
    shards = with_salt_counts.withColumn(
        "shard", F.pmod(F.xxhash64("anchor", salt), F.lit(n_shards))
    ).groupBy("shard")
    schema = "segment binary, first long, last long, digest binary"
    shard_results = scratch.store(
        shards.applyInArrow(lambda shard: _search_shard(shard, length), schema)
    )

    digests = shard_results.filter("digest IS NOT NULL")
    cross_shard_repeats = digests.join(
        digests.groupBy("digest").count().filter("count > 1"), "digest", "left_semi"
    )
    return (
        shard_results.filter("digest IS NULL")
        .unionByName(cross_shard_repeats)
        .drop("digest")
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return a shard's ranges of repeated windows, plus a ``digest`` for each distinct window of its salted anchors."""
    _, anchor_indices, anchor_counts = np.unique(
        shard["anchor"], return_inverse=True, return_counts=True
    )
    shares_anchor = (anchor_counts[anchor_indices] > 1) | (
        shard["parts"].to_numpy() > 1
    )
    # A duplicate segment is repeated in full, so it only needs indexing if other segments may share its windows.
    is_duplicate = shard["copies"].to_numpy() > 1
    sizes = np.diff(flatten_bytes(shard["content"].combine_chunks())[1])
    results = [
        _stretches(
            shard,
            np.flatnonzero(is_duplicate),
            np.zeros(is_duplicate.sum(), np.int64),
            sizes[is_duplicate] - length,
        )
    ]
    needs_index = shares_anchor | ~is_duplicate
    if not needs_index.any():
        return results[0]
    shard, is_duplicate, sizes = (
        shard.filter(needs_index),
        is_duplicate[needs_index],
        sizes[needs_index],
    )

    data, offsets = flatten_bytes(shard["content"].combine_chunks())
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    symbols[-1] = _END
    suffixes = build_suffix_array(symbols, length)
    matches = bounded_lcp(symbols[suffixes - 1], length) >= length
    is_repeated, is_representative = np.empty((2, len(symbols)), bool)
    is_repeated[suffixes], is_representative[suffixes] = (
        matches[:-1] | matches[1:],
        ~matches[:-1],
    )

    segment_starts = sizes_to_offsets(sizes + 1)[:-1]

    def window_start_mask(segment_mask: np.ndarray) -> np.ndarray:
        return covered(
            segment_starts[segment_mask],
            (segment_starts + sizes - length + 1)[segment_mask],
            len(symbols),
        )

    starts, ends = find_true_runs(is_repeated & window_start_mask(~is_duplicate))
    row_indices = np.searchsorted(segment_starts, starts, side="right") - 1
    results.append(
        _stretches(
            shard,
            row_indices,
            starts - segment_starts[row_indices],
            ends - 1 - segment_starts[row_indices],
        )
    )

    starts = np.flatnonzero(
        is_representative & window_start_mask(shard["parts"].to_numpy() > 1)
    )
    row_indices = np.searchsorted(segment_starts, starts, side="right") - 1
    digests = [
        xxhash.xxh3_128_digest(symbols[start : start + length])
        for start in starts.tolist()
    ]
    results.append(
        _stretches(
            shard,
            row_indices,
            starts - segment_starts[row_indices],
            starts - segment_starts[row_indices],
            digests,
        )
    )
    return pa.concat_tables(results)


def _stretches(
    shard: pa.Table,
    row_indices: np.ndarray,
    first_offsets: np.ndarray,
    last_offsets: np.ndarray,
    digests: list[bytes] | None = None,
) -> pa.Table:
    digests = pa.array(digests or [None] * len(row_indices), pa.binary())
    return pa.table(
        {
            "segment": shard["segment"].take(row_indices),
            "first": first_offsets,
            "last": last_offsets,
            "digest": digests,
        }
    )


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        data, offsets = flatten_bytes(batch["text"])
        # Pad each text by one position so that spans of adjacent texts do not merge.
        padded_offsets = offsets + np.arange(len(offsets))
        shifts = np.repeat(
            padded_offsets[:-1], batch["cuts"].value_lengths().fill_null(0)
        )
        starts, ends = (
            field.to_numpy() + shifts for field in batch["cuts"].flatten().flatten()
        )
        is_removed = covered(starts, ends, padded_offsets[-1])
        starts, ends = find_true_runs(is_removed)
        span_offsets = np.searchsorted(starts, padded_offsets)
        shifts = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - shifts, ends - shifts], ["start", "end"]
        )
        kept_bytes = data[~np.delete(is_removed, padded_offsets[1:] - 1)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "spans": list_array(spans, span_offsets),
                "kept": binary_array(
                    kept_bytes, offsets - sizes_to_offsets(ends - starts)[span_offsets]
                ),
            }
        )
