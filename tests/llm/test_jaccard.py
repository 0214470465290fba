from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from hashmark.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    id_order,
    generate_text,
)


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: id_order(row[0]))
    shingle_sets = []
    for _, text, *_ in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[i : i + width] for i in range(max(len(words) - width, 0) + 1)} - {()}
        )

    def has_edge(i: int, j: int) -> bool:
        return bool(shingle_sets[i]) and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= percent * len(shingle_sets[i] | shingle_sets[j])

    labels = find_connected_components(len(rows), has_edge)
    return [
        (row[0], len(shingles), rows[label][0], labels.count(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def test_edge_cases_match_brute_force(awkward, awkward_rows):
    actual = jaccard_components(awkward, 3, 90).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_clusters(awkward_rows, 3, 90)
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (1, 60)])
def test_clusters_and_transitive_chains_match_brute_force_with_small_groups(
    spark, width, percent
):
    rng, texts = Random(2), []
    for _ in range(4):
        base = text = generate_text(rng, 130)
        texts += [
            replace_random_words(rng, base, rng.choice([1, 1, 2, 3, 20, 30]))
            for _ in range(40)
        ]
        texts += [
            text := replace_random_words(rng, text, rng.choice([1, 2, 2, 3]))
            for _ in range(25)
        ]
        texts += [" ".join(base.split()[:size]) for size in range(60, 130, 7)]
    texts += [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 7)))
        for _ in range(120)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    result_df = jaccard_components(
        create_documents_df(spark, rows), width, percent, group_tokens=500
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_clusters(rows, width, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    actual = jaccard_components(create_documents_df(spark, rows), 1, 90).collect()
    assert sorted(actual) == [(1, 10, 1, 2), (2, 9, 1, 2), (3, 8, 3, 1)]


def test_keeps_one_row_per_component(awkward, awkward_rows):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    row_counts = Counter(
        (component_id, size)
        for _, _, component_id, size in brute_force_clusters(awkward_rows, 5, 80)
    )
    expected = [
        component_id
        for (component_id, size), count in row_counts.items()
        for _ in range(count // size)
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input(no_documents):
    assert jaccard_components(no_documents).count() == 0
