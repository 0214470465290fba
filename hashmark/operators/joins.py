"""Join helpers that handle skewed keys and tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024**2

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48
_NO_PARTITION_LIMIT = 2**31 - 1

# The Bloom filter is stored as a table of pages, each an array of 64-bit words, and is capped at 32 MB.
_FILTER_BITS_PER_KEY = 16
_PAGE_WORDS = 32
_MAX_PAGES = 2**17


def left_join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join potentially skewed ``rows`` to a lookup table with at most one row per key.

    No broadcast hint is set: Spark broadcasts the lookup table if it is small, and otherwise shuffles
    and splits skewed partitions across tasks. Skew join optimization requires both sides to come directly
    from a shuffle, which Spark would skip for a table just aggregated on the join keys. The ``coalesce``
    merges no partitions; it only discards the known output partitioning to force that shuffle.
    """
    return rows.join(lookup_df.coalesce(_NO_PARTITION_LIMIT), list(keys), "left")


def broadcast_if_small(
    keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to the materialized ``keys`` if their estimated size is within ``max_bytes``.

    Spark has no size statistics for a checkpoint. Without the hint, it would shuffle the large side of
    a join before discovering that this side is small.
    """
    return F.broadcast(keys) if _estimate_broadcast_bytes(keys) <= max_bytes else keys


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match the materialized ``keys`` and those that do not, avoiding a full shuffle.

    If the keys are too large to broadcast, a bounded single-hash Bloom filter rules out definite non-matches, and
    only the remaining candidates go through the exact join. In that case ``rows`` is read twice for the second result.
    """
    join_keys = keys.columns
    if _estimate_broadcast_bytes(keys) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(keys), join_keys, "semi"), rows.join(
            F.broadcast(keys), join_keys, "anti"
        )

    page_count = min(
        _MAX_PAGES, keys.count() * _FILTER_BITS_PER_KEY // (64 * _PAGE_WORDS) + 1
    )
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in join_keys)
    )
    bit_position = {
        "_page": F.shiftrightunsigned(key_hash, 32) % page_count,
        "_word": (F.shiftrightunsigned(key_hash, 6) % _PAGE_WORDS).cast("int"),
        "_bit": F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        ),
    }
    words = F.array(
        *(
            F.bit_or(F.when(F.col("_word") == n, F.col("_bit")).otherwise(0))
            for n in range(_PAGE_WORDS)
        )
    )
    bloom_filter = (
        keys.withColumns(bit_position)
        .select(*bit_position)
        .repartition("_page")
        .groupBy("_page")
        .agg(words.alias("_words"))
    )
    probed_df = rows.withColumns(bit_position).join(
        F.broadcast(bloom_filter), "_page", "left"
    )
    might_match = (
        F.zeroifnull(F.col("_words")[F.col("_word")]).bitwiseAND(F.col("_bit")) != 0
    )
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop(*bit_position, "_words")
        for condition in (might_match, ~might_match)
    )
    return candidates_df.join(keys, join_keys, "semi"), candidates_df.join(
        keys, join_keys, "anti"
    ).unionByName(unmatched_df)


def _estimate_broadcast_bytes(keys: DataFrame) -> int:
    key_string = F.concat_ws("", *(F.col(name).cast("string") for name in keys.columns))
    return (
        keys.agg(F.sum(F.octet_length(key_string) + _ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
