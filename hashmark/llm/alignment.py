"""Align two tokenizations of a corpus, for distillation or model transfer between vocabularies.

Tokens of A and B whose byte spans overlap form connected components, called groups. Each token points to
the rightmost token it overlaps in the other tokenization. Pointer jumping then resolves each token to the
last token of its group in a logarithmic number of array passes. The last A and B tokens of a group end at
the same byte offset, and that pair is called a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.llm.documents import doc_id
from hashmark.llm.vectors import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    split_batches_by_bytes,
)
from hashmark.llm.vocabularies import TOKEN_ID_DTYPE, JointEncoder, Vocabulary
from hashmark.sources.files import Location

ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, a_ids binary, b_ids binary, a_last binary, b_last binary"

_ID_BITS = 32
_ID_BYTES_PER_BATCH = 1024**2
# Separator after an id in the formatted groups: within a side, after a group's last A id, after its last B id, and at the end.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with two vocabularies and group the tokens. Does not shuffle.

    Returns one row per input row, with ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, and four binary columns.
    ``a_ids`` and ``b_ids`` hold little-endian 32-bit ids. ``a_last`` and ``b_last`` hold one byte per token, set to
    1 for the last token of a group. No special tokens are added, and special-token strings are treated as plain text.

    A text yields no tokens if it is null or empty, or if either tokenization does not round-trip to the original bytes.
    Null ids and duplicate rows are preserved. Even a very long text is aligned in a single task, which needs about
    50 times its size in memory. Other columns are ignored, and empty input produces no rows.

    Args:
        a_path, b_path: paths to a byte-level ``tokenizers`` file or a SentencePiece model, on any file system.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(
        {"files": [Location(spark, path).read_bytes() for path in (a_path, b_path)]}
    )
    prefixed_text = F.when(
        F.col("text") != "", F.concat(F.lit(" "), F.make_valid_utf8("text"))
    ).otherwise("")
    return docs.select(doc_id(), prefixed_text.alias("text")).mapInArrow(
        partial(_align_batches, shared), ALIGNMENT_SCHEMA
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the link ``count`` per ``a_id`` and ``b_id``, flagging the highest count per B id as ``best``, ties included.

    In every link one token is a suffix of the other, so the vocabularies bound the number of rows.
    """
    counts_df = aligned_df.mapInArrow(_count_pairs, "pair long, count long").groupBy(
        "pair"
    )
    counts_df = counts_df.agg(F.sum("count").alias("count")).select(
        F.shiftright("pair", _ID_BITS).alias("a_id"),
        F.col("pair").bitwiseAND(2**_ID_BITS - 1).alias("b_id"),
        "count",
    )
    return counts_df.withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def describe_alignments(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return each document's id, counts, link frequency statistics, and ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``.

    ``n_links`` is the number of links, ``n_best`` is how many are ``best``, and ``count_sum`` is the sum of their counts.
    ``counts_df`` is the output of ``count_links`` for this or another corpus; missing pairs count as 0. A document
    without tokens gets zeros and an empty ``groups`` string.
    """
    pair_key = (F.shiftleft("a_id", _ID_BITS) + F.col("b_id")).alias("pair")
    lookup_table = (
        counts_df.select(pair_key, "count", F.col("best").cast("long"))
        .toArrow()
        .sort_by("pair")
    )
    shared = aligned_df.sparkSession.sparkContext.broadcast(
        np.array([column.to_numpy() for column in lookup_table.columns])
    )
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return aligned_df.mapInArrow(partial(_describe_batches, shared), schema)


def assign_token_groups(
    a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based group id of each token in two tokenizations of the same bytes, given the token sizes."""
    a_ends = np.cumsum(a_sizes)
    b_ends = np.cumsum(b_sizes)
    n_a = len(a_sizes)
    a_to_b = sizes_to_segment_ids(b_sizes).take(a_ends - 1)
    b_to_a = sizes_to_segment_ids(a_sizes).take(b_ends - 1)
    # Tokens that end at the same offset would form a cycle. Break it by making the B token a terminal that points to itself.
    is_terminal = a_ends.take(b_to_a) == b_ends
    successors = np.concatenate(
        [n_a + a_to_b, np.where(is_terminal, n_a + np.arange(len(b_sizes)), b_to_a)]
    )
    while not np.array_equal(
        next_successors := successors.take(successors), successors
    ):
        successors = next_successors
    group_ids = sizes_to_offsets(is_terminal).take(successors - n_a)
    return group_ids[:n_a], group_ids[n_a:]


def _align_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        # Python workers keep broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in shared.value:
            shared.value["encoder"] = JointEncoder(
                [Vocabulary.parse(content) for content in shared.value["files"]]
            )
        encoder = shared.value["encoder"]
        encodings = encoder.encode(batch["text"])
        (a_ids, a_offsets), (b_ids, b_offsets) = map(_unpack_ids, encodings)
        a_sizes, b_sizes = (
            pc.binary_length(vocabulary.tokens).to_numpy()
            for vocabulary in encoder.vocabularies
        )
        # Both tokenizations have a boundary at the end of each text, so the batch can be aligned as one sequence.
        group_ids = assign_token_groups(a_sizes.take(a_ids), b_sizes.take(b_ids))
        a_last, b_last = (
            (np.diff(side_group_ids, append=-1) != 0).view(np.uint8)
            for side_group_ids in group_ids
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_a": np.diff(a_offsets),
                "n_b": np.diff(b_offsets),
                "n_groups": np.diff(sizes_to_offsets(a_last)[a_offsets]),
                "a_ids": encodings[0],
                "b_ids": encodings[1],
                "a_last": binary_array(a_last, a_offsets),
                "b_last": binary_array(b_last, b_offsets),
            }
        )


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(ids)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def _group_end_indices(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the index of each group's last token, for both tokenizations."""
    return [
        np.flatnonzero(flatten_bytes(batch[name])[0].view(bool))
        for name in ("a_last", "b_last")
    ]


def _encode_link_pairs(batch: pa.RecordBatch) -> pa.Array:
    a_ends, b_ends = _group_end_indices(batch)
    a_ids = _unpack_ids(batch["a_ids"])[0].take(a_ends)
    b_ids = _unpack_ids(batch["b_ids"])[0].take(b_ends)
    return pa.array(a_ids.astype(np.int64) << _ID_BITS | b_ids)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "a_ids", _ID_BYTES_PER_BATCH):
        pairs, counts = _encode_link_pairs(batch).value_counts().flatten()
        yield pa.record_batch({"pair": pairs, "count": counts})


def _describe_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Append a sentinel entry for pairs missing from the lookup table.
    known_pairs, counts, is_best = np.append(
        shared.value, [[2**63 - 1], [0], [0]], axis=1
    )
    for batch in split_batches_by_bytes(batches, "a_ids", _ID_BYTES_PER_BATCH):
        pairs = _encode_link_pairs(batch).dictionary_encode()
        indices = np.searchsorted(known_pairs, pairs.dictionary)
        indices = np.where(known_pairs[indices] == pairs.dictionary, indices, -1).take(
            pairs.indices
        )
        doc_offsets = np.searchsorted(
            _group_end_indices(batch)[0], flatten_bytes(batch["a_last"])[1]
        )
        output_columns = {
            name: batch[name] for name in ("doc_id", "n_a", "n_b", "n_groups")
        } | {
            "n_links": np.diff(doc_offsets),
            "n_best": np.diff(sizes_to_offsets(is_best.take(indices))[doc_offsets]),
            "count_sum": np.diff(sizes_to_offsets(counts.take(indices))[doc_offsets]),
            "groups": _format_groups(batch),
        }
        yield pa.record_batch(output_columns)


def _format_groups(batch: pa.RecordBatch) -> pa.Array:
    (a_ids, a_offsets), (b_ids, b_offsets) = _unpack_ids(batch["a_ids"]), _unpack_ids(
        batch["b_ids"]
    )
    a_ends, b_ends = _group_end_indices(batch)
    group_sizes = np.stack(
        [np.diff(a_ends, prepend=-1), np.diff(b_ends, prepend=-1)], axis=1
    )
    is_b_token = np.repeat(
        np.tile([False, True], len(group_sizes)), group_sizes.ravel()
    )
    doc_offsets = a_offsets + b_offsets
    entries = np.empty(len(is_b_token), np.int64)
    entries[~is_b_token], entries[is_b_token] = a_ids, b_ids
    entries *= len(_SEPARATORS)
    entries[np.cumsum(group_sizes).reshape(-1, 2) - 1] += [1, 2]
    entries[doc_offsets[1:][np.diff(doc_offsets) > 0] - 1] += 1

    encoded_entries = pa.array(entries).dictionary_encode()
    ids, separator_indices = np.divmod(
        encoded_entries.dictionary.to_numpy(), len(_SEPARATORS)
    )
    formatted = pc.binary_join_element_wise(
        pc.cast(ids, pa.string()), pa.array(_SEPARATORS).take(separator_indices), ""
    )
    data, offsets = flatten_bytes(formatted.take(encoded_entries.indices))
    return binary_array(data, offsets[doc_offsets]).view(pa.string())
