from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import decontamination
from hashmark.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    find_untestable_items,
)
from hashmark.llm.string_tiling import greedy_string_tiling
from tests.llm.corpora import create_documents_df, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def reference_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                pairs = zip([*item[i:], "end"], [*doc[j:], None])
                length = next(k for k, (a, b) in enumerate(pairs) if a != b)
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["marked"] * length, [
            "used"
        ] * length
        tiles.append(best)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 2), max_size=45),
    st.lists(st.integers(0, 2), max_size=45),
    st.integers(1, 5),
)
def test_greedy_string_tiling_matches_reference(item, doc, min_match):
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert actual == reference_tiles(item, doc, min_match)


def test_flags_full_reordered_and_partial_matches(spark):
    rng = Random(6)
    sentences = [generate_text(rng, 8) for _ in range(5)]
    item = ". ".join(sentences)
    rows = [
        (1, f"{generate_text(rng, 30_000)} {item.upper()}"),
        (2, " filler ".join(reversed(sentences))),
        (3, " filler ".join(sentences[:3])),
        (4, " filler ".join(sentences[:2] * 5)),
        (5, " ".join(sorted(item.split()))),
        (6, None),
        (None, item),
        (None, item),
    ]
    items = [
        (9, item),
        (8, item),
        (7, None),
        (6, "filler"),
        (None, generate_text(rng, 20)),
    ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    flagged_df = flag_contaminated(
        create_documents_df(spark, rows), benchmark_df
    ).orderBy("doc_id")
    assert flagged_df.select(
        "doc_id", "contaminated", "n_items", "coverage", "item_id"
    ).collect() == [
        *[(None, True, 1, 1.0, 8)] * 2,
        (1, True, 1, 1.0, 8),
        (2, True, 1, 1.0, 8),
        (3, True, 1, 0.6, 8),
        *((doc_id, False, 0, 0.0, None) for doc_id in (4, 5, 6)),
    ]


def brute_force_leaks(
    rows: list[tuple], items: list[tuple], min_match: int, min_coverage: float
) -> list[tuple]:
    """Find all benchmark leaks by tiling every (document, item) pair."""
    leaks = []
    for doc_id, text in rows:
        for item_id, item in items:
            tiles = reference_tiles(item.split(), text.split(), min_match)
            if (
                coverage := sum(length for *_, length in tiles) / len(item.split())
            ) >= min_coverage:
                leaks.append((doc_id, item_id, coverage, tiles))
    return leaks


def collect_leaks(
    spark, rows: list[tuple], items: list[tuple], *thresholds
) -> list[tuple]:
    leaks_df = find_contamination(
        create_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        *thresholds,
    )
    return sorted(
        leaks_df.select("doc.doc_id", "item_id", "coverage", "tiles").collect()
    )


def test_common_phrase_does_not_explode_seed_join(spark, monkeypatch):
    rng = Random(24)
    phrase = "which of the following is true"
    original_rare_seeds = decontamination._rare_seeds
    join_counts = []
    items = [(i, f"{phrase} {generate_text(rng, 10)}") for i in range(30)]
    rows = [
        (i, f"{generate_text(rng, 3)} {phrase} {generate_text(rng, 3)}")
        for i in range(90)
    ]
    rows += [
        (100 + item_id, " ".join([*item.split()[-item_id % 10 - 10 :], phrase]))
        for item_id, item in items
    ]

    def spy_rare_seeds(item_seeds_df, doc_seeds_df, *args):
        rare_seeds_df = original_rare_seeds(item_seeds_df, doc_seeds_df, *args)
        join_counts.append(doc_seeds_df.join(rare_seeds_df, "seed").count())
        return rare_seeds_df

    monkeypatch.setattr(decontamination, "_rare_seeds", spy_rare_seeds)
    assert (
        collect_leaks(spark, rows, items, 4, 0.5)
        == brute_force_leaks(rows, items, 4, 0.5)
        != []
    )
    # Joining on all seeds would produce 10,800 rows for the common phrase alone.
    assert join_counts[0] < 200


@pytest.mark.parametrize("settings", [(3, 0.7), (2, 1.0)])
def test_small_vocabulary_matches_brute_force(spark, settings):
    rng = Random(25)
    texts = [
        " ".join(rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randint(6, 14)))
        for _ in range(110)
    ]
    rows = list(enumerate(texts[:80]))
    items = list(enumerate(sorted(set(texts[80:]))))
    assert (
        collect_leaks(spark, rows, items, *settings)
        == brute_force_leaks(rows, items, *settings)
        != []
    )


def test_items_shorter_than_min_match_are_untestable(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "One, two: 3!"), (2, "it's é 4"), (3, None)], ITEMS_SCHEMA
    )
    assert sorted(
        row.item_id for row in find_untestable_items(benchmark_df).collect()
    ) == [1, 3]


def test_drop_contaminated_preserves_clean_rows_and_columns(
    spark, awkward, awkward_rows
):
    leaked_text = awkward_rows[-4][1]
    clean_df = drop_contaminated(
        awkward, spark.createDataFrame([(1, leaked_text)], ITEMS_SCHEMA)
    )
    assert sorted(map(repr, clean_df.collect())) == sorted(
        repr(row) for row in awkward.collect() if row.text != leaked_text
    )


def test_empty_inputs(spark, awkward, no_documents):
    assert (
        drop_contaminated(awkward, spark.createDataFrame([], ITEMS_SCHEMA)).count()
        == awkward.count()
    )
    assert (
        flag_contaminated(
            no_documents, spark.createDataFrame([(1, "a b c d")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
