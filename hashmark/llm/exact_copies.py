"""Skew-resistant exact deduplication, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.llm.documents import doc_id, text_or_empty
from hashmark.llm.scratch import ScratchSpace, store

PARTITIONS_PER_SALT = 8

_WHITESPACE = " \t\n\x0b\x0c\r"

DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), _WHITESPACE, text)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    partitions_per_salt: int = PARTITIONS_PER_SALT,
) -> DataFrame:
    """Group exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Among rows with equal normalised text, the one with the most code points before normalisation is kept,
    with ties broken by smallest id. Duplicates are aggregated in three stages: within each input partition
    (the map side of the first aggregation), across the few partitions that share a salt, and across the
    per-salt winners. Every stage groups by the full content, so a hash collision never merges two texts.
    For any group, a task holds at most the ids from ``partitions_per_salt`` partitions, or one entry per salt.

    Null text is treated as empty, and null ids sort last in ties. Identical rows are each counted and returned,
    and exactly one row per group is kept. A very long text is shuffled and compared as a single value. Other
    columns are ignored, and empty input returns no rows.
    """
    sort_key = make_struct(
        shortness=-F.length(text_or_empty()),
        unnamed=F.isnull("doc_id"),
        doc_id=doc_id(),
    )
    rows = docs.select(
        normalize(text_or_empty()).alias("content"), sort_key.alias("member")
    )
    salt = F.floor(F.spark_partition_id() / partitions_per_salt)
    salted = rows.withColumns({"digest": digest(F.col("content")), "salt": salt})
    salted_groups = salted.groupBy("digest", "salt", "content").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        partial_groups = scratch.store(
            salted_groups.withColumn("part", F.monotonically_increasing_id())
        )
        groups = partial_groups.groupBy("digest", "content").agg(
            F.min(make_struct(member=F.col("members")[0], part=F.col("part"))).alias(
                "winner"
            ),
            F.sum(F.size("members")).alias("group_size"),
            F.collect_list("part").alias("parts"),
        )
        winners = groups.select(
            "winner", "group_size", F.explode("parts").alias("part")
        )
        with_winners = partial_groups.select("part", "digest", "members").join(
            winners, "part"
        )
        member = F.posexplode("members").alias("place", "member")
        members = with_winners.select("part", "digest", "winner", "group_size", member)
        return store(
            members.select(
                "member.doc_id",
                F.col("winner.member.doc_id").alias("keep_id"),
                "group_size",
                ((F.col("part") == F.col("winner.part")) & (F.col("place") == 0)).alias(
                    "kept"
                ),
                "digest",
            )
        )
