"""Compute corpus-wide counts of hashed keys and return them to each batch that contains those keys.

One row per shingle or passage would shuffle many times the size of the text. Instead, each batch sends its
distinct keys as packed arrays, one per hash range, and receives the totals in the same order. Each sender
emits a key only once regardless of its frequency, and no positions or document ids are shuffled.

Each sender targets at most ``FAN_OUT`` ranges, which avoids tiny messages at any corpus size. With more ranges, keys go
to a coarse range first, where each relay merges the messages of a subset of senders and forwards them to finer ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.llm.scratch import ScratchSpace
from hashmark.llm.vectors import (
    binary_array,
    flatten_bytes,
    run_starts,
    split_batches_by_bytes,
)

MAX_COUNT = 2**16 - 1
KEYS_PER_RANGE = 1_000_000
FAN_OUT = 1024

KeyFunction = Callable[[pa.RecordBatch], np.ndarray]

_HALF_WORD_BITS = np.uint64(32)
_MESSAGE_SCHEMA = "sender long, range long, keys binary, counts binary"
_REPLY_SCHEMA = "sender long, range long, counts binary"


def map_with_counts(
    scratch: ScratchSpace,
    rows: DataFrame,
    keys_of: KeyFunction,
    finish: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    bytes_per_key: int,
) -> DataFrame:
    """Apply ``finish(batch, counts)`` to each batch, with the corpus-wide counts of ``keys_of(batch)``, and store the result.

    Counts saturate at ``MAX_COUNT``. Below that they never undercount, but hash collisions overcount about one key in
    4,000, since only 32 bits distinguish keys within a range. A key has the same count in every batch.

    Args:
        rows: any DataFrame with a ``text`` column, whose byte size determines how batches are split.
        keys_of: returns uniformly distributed 64-bit keys for a batch; every occurrence of a key is counted.
        bytes_per_key: approximate bytes of text per key, used to size the hash ranges.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    with ScratchSpace(rows.sparkSession) as local_scratch:
        serialized_df = rows.mapInArrow(
            _serialize_batches, "text_bytes long, content binary"
        )
        batches = local_scratch.store(
            serialized_df.withColumn("sender", F.monotonically_increasing_id())
        )
        text_bytes = batches.agg(F.sum("text_bytes")).first()[0] or 0
        level = _ExchangeLevel.coarsest(
            text_bytes // (bytes_per_key * KEYS_PER_RANGE) + 1
        )
        totals = _exchange(
            local_scratch,
            batches.mapInArrow(
                partial(_emit_key_counts, keys_of, level), _MESSAGE_SCHEMA
            ),
            level,
        )

        def finish_batch(content: pa.Table, replies: pa.Table) -> pa.Table:
            batch = _deserialize_batch(content["content"][0])
            _, inverse = np.unique(keys_of(batch), return_inverse=True)
            return pa.Table.from_batches(
                [finish(batch, _collect_totals(replies)[inverse])]
            ).cast(arrow_schema)

        return scratch.store(
            batches.groupBy("sender")
            .cogroup(totals.groupBy("sender"))
            .applyInArrow(finish_batch, schema)
        )


@dataclass(frozen=True)
class _ExchangeLevel:
    """One level of the exchange, where each message covers ``span`` consecutive ranges out of the finest ``ranges``."""

    ranges: int
    span: int

    @classmethod
    def coarsest(cls, num_ranges: int) -> _ExchangeLevel:
        span = 1
        while span * FAN_OUT < num_ranges:
            span *= FAN_OUT
        return cls(num_ranges, span)

    def messages(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition sorted, distinct keys into one message per range. The finest level needs only their low 32 bits."""
        key_ranges = (
            (keys >> _HALF_WORD_BITS) * np.uint64(self.ranges) >> _HALF_WORD_BITS
        ).view(np.int64) // self.span
        starts = run_starts(key_ranges)
        offsets = np.append(starts, len(keys))
        return pa.record_batch(
            {
                "sender": np.full(len(starts), sender),
                "range": key_ranges[starts],
                "keys": binary_array(
                    keys if self.span > 1 else keys.astype(np.uint32), offsets
                ),
                "counts": binary_array(
                    np.minimum(counts, MAX_COUNT).astype(np.uint16), offsets
                ),
            }
        )


def _exchange(
    scratch: ScratchSpace, messages: DataFrame, level: _ExchangeLevel
) -> DataFrame:
    """Store and return one reply per message, containing the corpus-wide counts of its keys."""
    if level.span == 1:
        return scratch.store(
            messages.groupBy("range").applyInArrow(_sum_counts, _REPLY_SCHEMA)
        )
    # Salt each coarse range into one relay per finest range it covers, so a relay gets no more keys than a finest range.
    relay_id = F.col("range") * level.span + F.pmod(
        F.xxhash64("sender"), F.lit(level.span)
    )
    relay_groups = scratch.store(messages.withColumn("relay", relay_id)).groupBy(
        "relay"
    )
    next_level = replace(level, span=level.span // FAN_OUT)
    totals = _exchange(
        scratch,
        relay_groups.applyInArrow(
            lambda inbox: _relay_messages(inbox, next_level), _MESSAGE_SCHEMA
        ),
        next_level,
    )
    return scratch.store(
        relay_groups.cogroup(totals.groupBy("sender")).applyInArrow(
            _relay_replies, _REPLY_SCHEMA
        )
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {
                "text_bytes": [batch["text"].nbytes],
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_batch(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _emit_key_counts(
    keys_of: KeyFunction, level: _ExchangeLevel, stored: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in stored:
        for sender, content in zip(rows["sender"].to_pylist(), rows["content"]):
            yield level.messages(
                sender,
                *np.unique(keys_of(_deserialize_batch(content)), return_counts=True),
            )


def _concat_binary_column(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_bytes(messages[column].combine_chunks())[0].view(dtype)


def _build_replies(messages: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = flatten_bytes(messages["counts"].combine_chunks())[1] // totals.itemsize
    return messages.select(["sender", "range"]).append_column(
        "counts", binary_array(totals, offsets)
    )


def _collect_totals(replies: pa.Table) -> np.ndarray:
    """Return the total counts of one sender's distinct keys, in sorted key order."""
    return np.frombuffer(
        b"".join(replies.sort_by("range")["counts"].to_pylist()), np.uint16
    )


def _relay_messages(inbox: pa.Table, level: _ExchangeLevel) -> pa.Table:
    keys, inverse = np.unique(
        _concat_binary_column(inbox, "keys", np.uint64), return_inverse=True
    )
    counts = np.bincount(inverse, _concat_binary_column(inbox, "counts", np.uint16))
    return pa.table(level.messages(inbox["relay"][0].as_py(), keys, counts))


def _relay_replies(inbox: pa.Table, replies: pa.Table) -> pa.Table:
    _, inverse = np.unique(
        _concat_binary_column(inbox, "keys", np.uint64), return_inverse=True
    )
    return _build_replies(inbox, _collect_totals(replies)[inverse])


def _sum_counts(messages: pa.Table) -> pa.Table:
    keys = _concat_binary_column(messages, "keys", np.uint32)
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = np.sort(
        keys.astype(np.uint64) << _HALF_WORD_BITS
        | np.arange(len(keys), dtype=np.uint64)
    )
    order = packed.astype(np.uint32)
    starts = run_starts(packed >> _HALF_WORD_BITS)
    sums = np.add.reduceat(
        _concat_binary_column(messages, "counts", np.uint16)[order].astype(np.int64),
        starts,
    )
    totals = np.empty(len(keys), np.uint16)
    totals[order] = np.repeat(
        np.minimum(sums, MAX_COUNT), np.diff(starts, append=len(keys))
    )
    return _build_replies(messages, totals)
