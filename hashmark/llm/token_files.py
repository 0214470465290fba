"""Read and write a tokenized corpus as range-coded files, ordered by document id.

``<path>/segments`` holds the token stream. Each segment stores consecutive, complete documents: their ids and lengths,
and their tokens as ``range_coder`` blocks. The container format is Parquet, so Spark can commit and split the files
on any file system. ``<path>/index`` stores each segment's offset in the stream, and is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.documents import doc_id, text_or_empty
from hashmark.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from hashmark.llm.scratch import store
from hashmark.llm.tokenizing import Encoder, load_encoder
from hashmark.llm.vectors import (
    binary_array,
    list_array,
    sizes_to_offsets,
    split_batches_by_bytes,
)
from hashmark.operators.joins import broadcast_if_small
from hashmark.operators.ordering import running_total

# Using half the maximum block size makes the output 2% larger but fills twice as many parallel coder lanes.
BLOCK_TOKENS = 4096
MAX_LANES = 2560

_SEGMENT_TEXT_BYTES = 4 * 1024**2


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the token stream to a new directory at ``path``.

    Null text is treated as empty and yields only ``end_id``. Null ids sort last, rows with the same id are adjacent,
    and duplicate rows are preserved. A very long text is tokenized in full by a single task and encoded in as
    many blocks as needed. Other columns are ignored, and empty input produces files with no documents.
    """
    encoder = load_encoder(docs.sparkSession, tokenizer_path, end_id)
    texts = docs.select(doc_id(), text_or_empty())
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.withColumn("text", F.make_valid_utf8("text"))
    schema = "n_tokens long, doc_ids array<long>, doc_tokens array<long>, blocks array<binary>"
    encoded_df = sorted_df.mapInArrow(partial(_write_segments, encoder), schema)
    segments = store(
        encoded_df.withColumn("segment", F.monotonically_increasing_id()),
        f"{path}/segments",
    )
    segment_sizes = segments.select("segment", "n_tokens", F.lit(0).alias("stream"))
    segment_ends = running_total(segment_sizes, ["stream"], ["segment"], "n_tokens")
    store(
        segment_ends.select(
            "segment", (F.col("running_total") - F.col("n_tokens")).alias("start")
        ),
        f"{path}/index",
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and token ``ids``.

    ``ids`` is packed as little-endian 32-bit integers. A corrupt block fails the read with a ``CorruptBlockError``.
    """
    index = broadcast_if_small(spark.read.parquet(f"{path}/index"))
    segments = spark.read.parquet(f"{path}/segments").join(index, "segment")
    return segments.mapInArrow(
        _read_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_segments(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def tokenize_segments() -> Iterator[tuple[dict, list[np.ndarray]]]:
        for batch in split_batches_by_bytes(batches, max_bytes=_SEGMENT_TEXT_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            metadata = {
                "n_tokens": [len(ids)],
                "doc_ids": list_array(batch["doc_id"], [0, batch.num_rows]),
                "doc_tokens": list_array(np.diff(offsets), [0, batch.num_rows]),
            }
            yield metadata, np.array_split(ids, -(-len(ids) // BLOCK_TOKENS))

    for metadata, blocks in _apply_codec_in_batches(encode_blocks, tokenize_segments()):
        yield pa.record_batch({**metadata, "blocks": [blocks]})


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_struct_array())
    for segment, blocks in _apply_codec_in_batches(
        decode_blocks, ((row, row["blocks"].as_py()) for row in segments)
    ):
        ids = np.concatenate(blocks)
        offsets = sizes_to_offsets(segment["doc_tokens"].values.to_numpy())
        if len(ids) != offsets[-1]:
            raise CorruptBlockError("a segment's blocks do not add up to its documents")
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets),
            }
        )


def _apply_codec_in_batches(
    codec: Callable, segments: Iterable[tuple[object, list]]
) -> Iterator[tuple[object, list]]:
    """Apply ``codec`` to batches of ``MAX_LANES`` blocks across segment boundaries, and regroup the results by segment."""
    pending = []

    def iter_blocks() -> Iterator:
        for metadata, blocks in segments:
            pending.append((metadata, len(blocks)))
            yield from blocks

    results = chain.from_iterable(map(codec, batched(iter_blocks(), MAX_LANES)))
    for first_block in results:
        metadata, num_blocks = pending.pop(0)
        yield metadata, [first_block, *islice(results, num_blocks - 1)]
