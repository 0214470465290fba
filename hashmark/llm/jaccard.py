"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Compute the document frequency of each shingle (the tokens of the join). Prune documents that have too
   many corpus-unique shingles to match any other document, and deduplicate identical sets.
2. Partition similar sets into groups of bounded size, and store the token union of each group.
3. Build the token-group matrix, an inverted index from tokens to groups. Looking up a set's rarest tokens
   (prefix filtering) yields its candidate groups.
4. A set's overlap with a group's union is an upper bound on its overlap with any member. Only groups whose
   bound meets the threshold are verified member by member.

Groups already known to be connected are not compared, so a large cluster of near-duplicates costs
about one comparison per member. Tokens are 64-bit hashes of the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edges,
    spanning_edges,
    with_component,
)
from hashmark.llm.counting import map_with_counts
from hashmark.llm.documents import DOC_KEY_FIELD, join_doc_results, select_keyed_texts
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.llm.vectors import (
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_starts,
)
from hashmark.llm.words import split_words
from hashmark.operators.joins import left_join_lookup

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
GROUP_TOKENS = 32_768

_BYTES_PER_WORD = 6


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of distinct
    ``width``-word shingles, or by its whole word sequence if it is shorter. Two documents match when their
    Jaccard similarity is at least ``percent`` percent. A component's id is its smallest document id.

    Null, empty and blank texts have an empty set and match nothing. Duplicate rows match like any other copies.
    A null id is used as the component id only if the component has no other id. Each text, however long, is held
    in full by one task, at eight bytes per shingle. Other columns are ignored, and empty input returns no rows.

    Args:
        group_tokens: Approximate total token count across the members of a group. Does not affect the result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        assignments = _assign_components(scratch, docs, width, percent, group_tokens)
        component_id = F.col("first.doc_id").alias("component_id")
        return store(
            assignments.select(
                "doc.doc_id", "n_shingles", component_id, "component_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_components`` component, preserving all columns."""
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicates = _assign_components(
            scratch, docs, width, percent, GROUP_TOKENS
        ).filter("component_size > 1")
        duplicate_counts = store(
            duplicates.groupBy("doc", "first").agg(F.count("*").alias("repeats"))
        )
    joined = join_doc_results(docs, duplicate_counts)
    deduplicated = joined.filter(
        "first IS NULL OR (doc = first AND repeats = 1)"
    ).select("row.*")
    if duplicate_counts.filter("doc = first AND repeats > 1").isEmpty():
        return deduplicated
    return deduplicated.union(
        joined.filter("doc = first AND repeats > 1")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def _assign_components(
    scratch: ScratchSpace, docs: DataFrame, width: int, percent: int, group_tokens: int
) -> DataFrame:
    """Return each row's ``doc`` key and ``n_shingles``, with its component's representative (``first``) and size."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    doc_sets = map_with_counts(
        scratch,
        select_keyed_texts(docs),
        keys_of=lambda batch: _shingle_sets(batch["text"], width)[1],
        finish=partial(_extract_shared_tokens, width, percent),
        schema=f"{DOC_KEY_FIELD}, size long, digest binary, tokens array<long>",
        bytes_per_key=_BYTES_PER_WORD,
    )
    distinct_sets = doc_sets.filter("digest IS NOT NULL").groupBy("digest", "size")
    distinct_sets = distinct_sets.agg(
        F.min(F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")).alias("rank"),
        F.count("*").alias("copies"),
        F.first("tokens").alias("tokens"),
    )
    sets = scratch.store(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    members = with_component(
        sets.drop("tokens"),
        _find_set_components(scratch, sets, percent, group_tokens),
        "set_id",
    )
    components = members.groupBy("component").agg(
        F.min("rank").doc.alias("first"), F.sum("copies").alias("total")
    )
    component_by_digest = left_join_lookup(members, components, ["component"]).select(
        "digest", "first", "total"
    )

    singletons = doc_sets.filter("digest IS NULL").select(
        "doc", "size", "doc", F.lit(1).cast("long")
    )
    assigned = (
        doc_sets.drop("tokens")
        .join(component_by_digest, "digest")
        .select("doc", "size", "first", "total")
    )
    return assigned.union(singletons).toDF(
        "doc", "n_shingles", "first", "component_size"
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and token of every distinct shingle in each text, sorted by token."""
    texts = pc.ascii_lower(texts)
    words = split_words(texts)
    row_ids, tokens = words.shingles(width)
    short_rows = np.flatnonzero((words.counts() > 0) & (words.counts() < width))
    short_hashes = [
        xxhash.xxh3_64_intdigest(text.encode())
        for text in split_words(texts.take(short_rows)).joined().to_pylist()
    ]
    row_ids = np.append(row_ids, short_rows)
    tokens = np.append(tokens, np.array(short_hashes, np.uint64))
    order = np.argsort(tokens, kind="stable")
    order = order[run_starts(tokens[order], row_ids[order])]
    return row_ids[order], tokens[order]


def _extract_shared_tokens(
    width: int, percent: int, batch: pa.RecordBatch, counts: np.ndarray
) -> pa.RecordBatch:
    """Return each set's size and, unless it is pruned, its digest and the tokens shared with other sets, rarest first."""
    row_ids, tokens = _shingle_sets(batch["text"], width)
    sizes = np.bincount(row_ids, minlength=batch.num_rows)
    shared_counts = np.bincount(row_ids[counts > 1], minlength=batch.num_rows)
    shared_counts[100 * shared_counts < percent * sizes] = 0
    selected = np.flatnonzero((counts > 1) & (shared_counts[row_ids] > 0))
    tokens = tokens[selected[np.lexsort((counts[selected], row_ids[selected]))]].view(
        np.int64
    )
    offsets = sizes_to_offsets(shared_counts)
    digests = []
    for doc, size, start, end in zip(
        batch["doc"].to_pylist(), sizes, offsets, offsets[1:]
    ):
        # Salt the digest of a set with corpus-unique tokens: it equals no other set, even if their shared tokens match.
        salt = b"" if end - start == size else repr(doc).encode()
        digests.append(
            xxhash.xxh3_128_digest(tokens[start:end].tobytes() + salt)
            if end > start
            else None
        )
    digests = pa.array(digests, pa.binary())
    token_lists = list_array(tokens, offsets)
    return pa.record_batch(
        {"doc": batch["doc"], "size": sizes, "digest": digests, "tokens": token_lists}
    )


def _find_set_components(
    scratch: ScratchSpace, sets: DataFrame, percent: int, group_tokens: int
) -> DataFrame:
    """Compute the connected components of the distinct sets."""
    groups = scratch.store(_group_similar_sets(scratch, sets, percent, group_tokens))
    members = groups.select("group", "family", F.inline("members"))
    matrix = _explode_prefix_tokens(members, percent).groupBy(
        "token", "group", "family"
    )
    matrix = scratch.store(
        matrix.agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    queries = groups.select(
        F.col("group").alias("query_group"), F.col("members").alias("queries")
    )
    candidates = (
        _find_candidate_groups(matrix)
        .join(queries, "query_group")
        .join(groups, "group")
    )
    verified_edges = candidates.select("queries", "members", "token_union").mapInArrow(
        partial(_verify_candidate_groups, percent), EDGE_SCHEMA
    )
    family_edges = members.filter("family >= 0 AND family != set_id")
    family_edges = contract_edges(family_edges.select("set_id", "family"))
    return connected_components(scratch, verified_edges.union(family_edges))


def _explode_prefix_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix ``token``, meaning any token that could be the rarest one shared with a matching set.

    ``reach`` is the size of the largest set that could still match using only this token and the ones after it.
    """
    min_overlap = F.expr(f"(size * {percent} + 99) div 100")
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    prefixes = sets.withColumns(
        {"shared": F.size("tokens").cast("long"), "tokens": prefix}
    )
    prefixes = prefixes.select(
        "*", F.posexplode("tokens").alias("place", "token")
    ).drop("tokens")
    return prefixes.withColumn(
        "reach", F.expr(f"(shared - place) * {100 + percent} div {percent} - size")
    )


def _group_similar_sets(
    scratch: ScratchSpace, sets: DataFrame, percent: int, group_tokens: int
) -> DataFrame:
    """Partition similar sets into groups, returning ``group``, ``family``, ``members`` and the sorted ``token_union``.

    Each prefix token votes for the most central set that has it in its prefix, and each set is assigned the
    leader with the most votes among its prefix tokens. Sets that match their leader take its id as their
    ``family``. Every other group gets a unique negative family id.
    """
    sets = sets.select("set_id", "size", "tokens")
    prefix_tokens = _explode_prefix_tokens(sets, percent)
    centrality = F.struct(F.col("reach") / F.col("size"), "set_id")
    token_leaders = prefix_tokens.groupBy("token").agg(
        F.max(centrality).set_id.alias("leader")
    )
    set_leaders = (
        left_join_lookup(prefix_tokens, token_leaders, ["token"])
        .groupBy("set_id")
        .agg(F.mode("leader", True).alias("leader"))
    )
    with_leader = left_join_lookup(
        sets.join(set_leaders, "set_id"),
        sets.toDF("leader", "leader_size", "leader_tokens"),
        ["leader"],
    )
    overlap = F.size(F.array_intersect("tokens", "leader_tokens")).cast("long")
    matches_leader = (
        overlap * (100 + percent) >= (F.col("size") + F.col("leader_size")) * percent
    )
    with_leader = scratch.store(
        with_leader.select(*sets.columns, "leader", matches_leader.alias("linked"))
    )

    bucket_counts = with_leader.groupBy("leader", "linked").agg(
        F.ceil(F.sum("size") / group_tokens).alias("parts")
    )
    # Grouping by a single struct key forces a new shuffle. Otherwise Spark would reuse the join's partitioning
    # and keep a whole family in one partition.
    group_key = F.struct(
        "leader", "linked", F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("number")
    ).alias("part")
    groups = left_join_lookup(with_leader, bucket_counts, ["leader", "linked"]).groupBy(
        group_key
    )
    groups = groups.agg(
        F.min("set_id").alias("group"),
        F.collect_list(F.struct(*sets.columns)).alias("members"),
    )
    family = F.when(F.col("part.linked"), F.col("part.leader")).otherwise(
        -1 - F.col("group")
    )
    token_union = F.sort_array(F.array_distinct(F.flatten("members.tokens")))
    return groups.select(
        "group", family.alias("family"), "members", token_union.alias("token_union")
    )


def _find_candidate_groups(matrix: DataFrame) -> DataFrame:
    """Return candidate ``(query_group, group)`` pairs that share a prefix token and are not known to be connected."""
    # The smaller set of a matching pair always has reach >= size, so only those entries need to be indexed.
    index_entries = matrix.filter("reach >= size")
    queries = matrix.toDF(
        "token", "query_group", "query_family", "query_size", "query_reach"
    )
    # Join at the family level first to avoid pairing up all the groups within one large family.
    candidate_families = queries.join(
        index_entries.select("token", "family").distinct(), "token"
    )
    candidates = candidate_families.filter("family != query_family OR family < 0").join(
        index_entries, ["token", "family"]
    )
    return (
        candidates.filter("size <= query_reach AND query_size <= reach")
        .select("query_group", "group")
        .distinct()
    )


def _verify_candidate_groups(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for queries, members, token_union in zip(*batch.columns):
            edges.append(
                _find_group_edges(
                    queries.values,
                    members.values,
                    token_union.values.to_numpy(),
                    percent,
                )
            )
        yield spanning_edges(*np.concatenate(edges, axis=1))


def _find_group_edges(
    queries: pa.StructArray,
    members: pa.StructArray,
    token_union: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return edges that connect matching queries and members, as a 2 x N array of set ids."""
    query_ids, query_sizes, query_bitmaps = _build_membership_bitmaps(
        queries, token_union
    )
    candidates = np.flatnonzero(
        100 * np.bitwise_count(query_bitmaps).sum(axis=1) >= percent * query_sizes
    )
    if not len(candidates):
        return np.empty((2, 0), np.int64)
    member_ids, member_sizes, member_bitmaps = _build_membership_bitmaps(
        members, token_union
    )
    overlaps = np.array(
        [
            np.bitwise_count(member_bitmaps & bitmap).sum(axis=1)
            for bitmap in query_bitmaps[candidates]
        ]
    )
    left, right = np.nonzero(
        overlaps * (100 + percent)
        >= percent * (query_sizes[candidates, None] + member_sizes)
    )
    return np.array(
        [
            endpoints.to_numpy()
            for endpoints in spanning_edges(
                query_ids[candidates[left]], member_ids[right]
            )
        ]
    )


def _build_membership_bitmaps(
    sets: pa.StructArray, token_union: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id and size of each set, with a bitmap of the ``token_union`` tokens it contains."""
    ids, sizes, token_lists = sets.flatten()
    tokens = token_lists.flatten().to_numpy()
    row_ids = sizes_to_segment_ids(token_lists.value_lengths().to_numpy())
    positions = np.minimum(np.searchsorted(token_union, tokens), len(token_union) - 1)
    in_union = token_union[positions] == tokens
    membership = np.zeros((len(sets), len(token_union)), bool)
    membership[row_ids[in_union], positions[in_union]] = True
    return ids.to_numpy(), sizes.to_numpy(), np.packbits(membership, axis=1)
