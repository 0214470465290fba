"""Detect documents that contain benchmark test items, even when their passages are reordered.

Documents and items are joined on seeds: hashed n-grams of ``min_match`` words. Only an item's rarer seeds are
used as join keys, so common phrases do not generate candidates. Pairs whose shared seeds could reach the coverage
threshold are verified with greedy string tiling, where coverage is the fraction of the item's words in tiles.
Neither filter drops a pair that tiling would accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.llm.documents import (
    DOC_KEY_FIELD,
    join_doc_results,
    select_keyed_texts,
    restore_doc_columns,
    text_or_empty,
)
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.llm.string_tiling import Tile, greedy_string_tiling
from hashmark.llm.vectors import ranges, split_batches_by_bytes
from hashmark.llm.words import split_normalised_words
from hashmark.operators.joins import broadcast_if_small, left_join_lookup

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The seed bitmap has a fixed size. A larger benchmark only means that more false positives reach the join.
_BITMAP_WORDS = 2**21
_ITEM_SEED_SCHEMA = "item long, n_words long, place long, seed long"
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each (``doc``, ``item_id``) pair with ``coverage`` of at least ``min_coverage``, and its ``tiles``.

    Texts are tokenised into lowercase runs of letters and digits, and tile positions are word offsets. Null text
    is treated as empty. Items with fewer than ``min_match`` words never match; see ``find_untestable_items``.
    Items are deduplicated by text, keeping the smallest id, and duplicate documents count once. Even a very long
    document is tiled in full by a single task, once per candidate item.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    texts = select_keyed_texts(docs)
    items = benchmark.groupBy(F.make_valid_utf8(text_or_empty()).alias("text"))
    items = items.agg(F.min("item_id").cast("long").alias("item_id"))
    with ScratchSpace(docs.sparkSession) as scratch:
        items = scratch.store(items.withColumn("item", F.monotonically_increasing_id()))
        seeds = scratch.store(
            items.mapInArrow(partial(_extract_item_seeds, min_match), _ITEM_SEED_SCHEMA)
        )
        pairs = scratch.store(
            _find_candidate_pairs(scratch, texts, seeds, min_match, min_coverage)
        )
        candidate_docs = texts.join(
            broadcast_if_small(pairs.select("doc")), "doc", "semi"
        ).dropDuplicates(["doc"])
        text_pairs = pairs.join(
            items.withColumnRenamed("text", "item_text"), "item"
        ).join(candidate_docs, "doc")
        tilings = text_pairs.select("doc", "item_id", "text", "item_text").mapInArrow(
            partial(_compute_tilings, min_match),
            f"{DOC_KEY_FIELD}, item_id long, coverage double, "
            "tiles array<struct<item_start: long, doc_start: long, length: long>>",
        )
        return store(tilings.filter(F.col("coverage") >= min_coverage))


def find_untestable_items(
    benchmark: DataFrame, min_match: int = MIN_MATCH
) -> DataFrame:
    """Return benchmark rows too short to form a tile. Clean documents would contain these by chance."""
    return benchmark.filter(
        F.regexp_count(text_or_empty(), F.lit(r"[\p{L}\p{M}\p{N}]+")) < min_match
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items``, and the best match's ``coverage`` and ``item_id``.

    All input rows and columns are kept, and existing columns with these names are overwritten. Clean rows,
    including any with null or empty text, get coverage 0 and a null ``item_id``. Coverage ties go to the smallest
    item id. Rows with null ids and duplicate rows are checked by their text like any other. Empty input returns
    no rows, and an empty benchmark flags none.
    """
    doc_matches = find_contamination(docs, benchmark, min_match, min_coverage).groupBy(
        "doc"
    )
    doc_matches = doc_matches.agg(
        F.count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.min(F.struct(-F.col("coverage"), "item_id")).item_id.alias("item_id"),
    )
    return restore_doc_columns(
        join_doc_results(docs, doc_matches),
        contaminated=F.isnotnull("n_items"),
        n_items=F.zeroifnull("n_items"),
        coverage=F.zeroifnull("coverage"),
        item_id=F.col("item_id"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` marks as clean, with only their original columns."""
    match_counts = (
        find_contamination(docs, benchmark, min_match, min_coverage)
        .groupBy("doc")
        .count()
    )
    return restore_doc_columns(
        join_doc_results(docs, match_counts).filter(F.isnull("count"))
    )


def _find_candidate_pairs(
    scratch: ScratchSpace,
    texts: DataFrame,
    seeds: DataFrame,
    min_match: int,
    min_coverage: float,
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs that share enough seeds to possibly reach ``min_coverage``."""
    bitmap = texts.sparkSession.sparkContext.broadcast(_build_seed_bitmap(seeds))
    doc_seeds = scratch.store(
        texts.mapInArrow(
            partial(_extract_doc_seeds, min_match, bitmap),
            f"{DOC_KEY_FIELD}, seed long",
        )
    )
    bitmap.unpersist()
    pairs = (
        doc_seeds.join(_rare_seeds(seeds, doc_seeds, min_match, min_coverage), "seed")
        .select("doc", "item")
        .distinct()
    )
    shared_counts = (
        pairs.join(seeds, "item")
        .join(doc_seeds, ["doc", "seed"], "semi")
        .groupBy("doc", "item", "n_words")
        .count()
    )
    # Each seed covers at most min_match words, which gives an upper bound on coverage.
    return shared_counts.filter(
        F.col("count") * min_match / F.col("n_words") >= min_coverage
    ).select("doc", "item")


def _rare_seeds(
    seeds: DataFrame, held: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select enough of each item's rarest seeds that the remaining ones cannot reach ``min_coverage``.

    Seed frequencies are counted from ``held``, the seeds extracted from the documents.
    """
    seed_counts = left_join_lookup(
        seeds, held.groupBy("seed").count(), ["seed"]
    ).dropna()
    words = seed_counts.withColumn(
        "word", F.explode(F.sequence("place", F.col("place") + min_match - 1))
    )
    words = words.groupBy("item", "n_words", "word").agg(
        F.max("count").alias("commonest")
    )
    cumulative_coverage = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("commonest"))
    ) / F.col("n_words")
    required_words = words.withColumn("covered", cumulative_coverage).filter(
        F.col("covered") >= min_coverage
    )
    frequency_cutoffs = required_words.groupBy("item").agg(
        F.max("commonest").alias("highest")
    )
    return (
        seed_counts.join(frequency_cutoffs, "item")
        .filter("count <= highest")
        .select("item", "seed")
        .distinct()
    )


def _extract_item_seeds(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = split_normalised_words(batch["text"])
        row_indices, seeds = words.shingles(min_match)
        seed_counts = np.bincount(row_indices)
        yield pa.record_batch(
            {
                "item": batch["item"].take(row_indices),
                "n_words": words.counts()[row_indices],
                "place": ranges(np.zeros_like(seed_counts), seed_counts),
                "seed": seeds.view(np.int64),
            }
        )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    word_index = F.shiftright("seed", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word")
    word_indices, bitmasks = (
        seeds.groupBy(word_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[word_indices.to_numpy()] = bitmasks.to_numpy()
    return bitmap


def _extract_doc_seeds(
    min_match: int, bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct seeds that pass the benchmark's bitmap filter, false positives included."""
    for batch in split_batches_by_bytes(batches):
        row_indices, seeds = split_normalised_words(batch["text"]).shingles(min_match)
        seeds = seeds.view(np.int64)
        hit_indices = np.flatnonzero(
            bitmap.value[seeds >> 6 & _BITMAP_WORDS - 1] >> (seeds & 63) & 1
        )
        row_indices, seeds = np.unique(
            [row_indices[hit_indices], seeds[hit_indices]], axis=1
        )
        yield pa.record_batch({"doc": batch["doc"].take(row_indices), "seed": seeds})


def _compute_tilings(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        item_hashes, doc_hashes = (
            _hash_words(batch[column]) for column in ("item_text", "text")
        )
        tilings = [
            greedy_string_tiling(item, doc, min_match)
            for item, doc in zip(item_hashes, doc_hashes)
        ]
        coverage = [
            sum(tile.length for tile in tiles) / len(item)
            for tiles, item in zip(tilings, item_hashes)
        ]
        result = batch.select(["doc", "item_id"]).append_column(
            "coverage", pa.array(coverage)
        )
        yield result.append_column("tiles", pa.array(tilings, _TILES_TYPE))


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = split_normalised_words(texts)
    return np.split(words.hashes(), words.offsets[1:-1])
