from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from itertools import combinations
from random import Random
from string import ascii_lowercase

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import simhash
from hashmark.llm.edit_distance import are_similar, is_similar, within_distance
from hashmark.llm.fuzzy_lines import drop_repeated_lines, remove_repeated_lines
from hashmark.llm.hamming_join import find_candidate_pairs
from hashmark.llm.lines import Lines
from hashmark.llm.scratch import ScratchSpace
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    id_order,
    generate_text,
)


def points(lines: list[str]) -> list[np.ndarray]:
    return [np.frombuffer(line.encode("utf-32-le"), "<u4") for line in lines]


def normalize_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def plain_simhash(line: str) -> bytes:
    padded = points([f"   {line} "])[0]
    sums = np.zeros(simhash.SIMHASH_BITS // 2, complex)
    for pos in range(len(line) + 1):
        angle = (pos + simhash.SLACK // 2) * (2**32 // (len(line) + 1 + simhash.SLACK))
        for gap in simhash.BIGRAM_GAPS:
            sums[
                simhash.hash_bigrams_to_slots(
                    padded[[pos + 3 - gap]], padded[[pos + 3]], gap
                )
            ] += simhash.PHASORS[angle >> 24]
    hadamard = reduce(np.kron, [[[1, 1], [1, -1]]] * 9)
    return np.packbits(
        hadamard @ (sums.view(float) * simhash.RANDOM_SIGNS) > 0
    ).tobytes()


def collect_candidate_pairs(spark, lines: list[str]) -> set[tuple[int, int]]:
    """Return the line index pairs selected as candidates for edit distance verification."""
    signatures = [
        row.tobytes() for row in simhash.compute_simhashes(Lines.of(pa.array(lines)))
    ]
    table = pa.table(
        {
            "line_id": range(len(lines)),
            "size": list(map(len, lines)),
            "signature": signatures,
        }
    )
    with ScratchSpace(spark) as scratch:
        pairs_df = find_candidate_pairs(
            scratch, scratch.store(spark.createDataFrame(table)), 80
        )
        return set(map(tuple, pairs_df.collect()))


def substitute_random_chars(rng: Random, line: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen characters with different lowercase letters."""
    characters = list(line)
    for pos in rng.sample(range(len(line)), num_edits):
        characters[pos] = rng.choice(ascii_lowercase.replace(line[pos], ""))
    return "".join(characters)


def add_random_typos(rng: Random, line: str, num_edits: int) -> str:
    """Apply `num_edits` random single-character insertions, substitutions or deletions."""
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(line)), rng.choice(
            [(0, "ж"), (1, "x"), (1, "")]
        )
        line = line[:pos] + inserted + line[pos + num_deleted :]
    return line


def brute_force_deduplicate(rows: list[tuple]) -> Counter:
    distinct_docs = sorted({row[:2] for row in rows}, key=lambda row: id_order(row[0]))
    lines = [
        (doc, line_number, line)
        for doc in distinct_docs
        for line_number, line in enumerate((doc[1] or "").split("\n"))
    ]
    lines = [
        (doc, line_number, normalize_line(line))
        for doc, line_number, line in lines
        if normalize_line(line)
    ]
    pairs = list(combinations(range(len(lines)), 2))
    code_points = points([line for *_, line in lines])
    similar = dict(
        zip(
            pairs,
            are_similar(
                [code_points[j] for j, _ in pairs],
                [code_points[i] for _, i in pairs],
                80,
            ),
        )
    )

    def has_edge(i: int, j: int) -> bool:
        return similar[j, i]

    removed = {
        lines[i][:2]
        for i, label in enumerate(find_connected_components(len(lines), has_edge))
        if label != i
    }

    def get_cleaned_text(doc: tuple) -> str | None:
        doc_lines = enumerate((doc[1] or "").split("\n"))
        return doc[1] and "\n".join(
            line for line_number, line in doc_lines if (doc, line_number) not in removed
        )

    return Counter((row[0], get_cleaned_text(row[:2])) for row in rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.text("ab éþÿ😀", max_size=70)] * 2), min_size=1, max_size=6
    ),
    st.integers(0, 100),
)
def test_edit_similarity_is_exact(pairs, percent):
    distances, (left, right) = np.array(
        [reference_edit_distance(*pair) for pair in pairs]
    ), map(points, zip(*pairs))
    for margin in (1, 4, 256):
        assert within_distance(left, right, distances, margin).all()
        assert not within_distance(left, right, distances - 1, margin).any()
    assert is_similar(*pairs[0], percent) == (
        100 * distances[0] <= (100 - percent) * max(map(len, pairs[0]))
    )


def test_edit_distance_is_exact_for_long_lines_with_moved_substrings():
    rng, pairs = Random(33), []
    for _ in range(300):
        line = generate_text(rng, rng.randint(20, 250)).replace("é", "e")
        start, size, insert_pos = (
            rng.randrange(len(line) // divisor) for divisor in (1, 4, 1)
        )
        remainder = substitute_random_chars(
            rng, line[:start] + line[start + size :], rng.randint(0, len(line) // 8)
        )
        pairs.append(
            (
                line,
                remainder[:insert_pos]
                + line[start : start + rng.randint(0, size)]
                + remainder[insert_pos:],
            )
        )
    distances = np.array(
        [
            duckdb.execute("SELECT levenshtein(?, ?)", pair).fetchall()[0][0]
            for pair in pairs
        ]
    )
    left, right = map(points, zip(*pairs))
    assert (
        within_distance(left, right, distances).all()
        and not within_distance(left, right, distances - 1).any()
    )


def test_very_long_lines_are_compared_without_truncation():
    rng = Random(14)
    line = generate_text(rng, 10_000)
    insertion = generate_text(rng, 500)
    assert is_similar(
        line, f"{insertion} {line[:30_000]} {insertion} {line[30_000:]} end", 80
    )
    assert not is_similar(line, line[:30_000] + line[30_000:][::-1], 80)


def test_lines_are_normalized_to_lowercase_words():
    texts = ["", "\n\n", " Été,  ÉTÉ!\r\n--\n漢字_x1 😀", "a"]
    actual = ["".join(map(chr, line)) for line in Lines.of(pa.array(texts)).split()]
    assert actual == [
        normalize_line(line) for text in texts for line in text.split("\n")
    ]


def test_simhash_matches_reference():
    lines = [generate_text(Random(size), size) for size in (1, 2, 7, 7, 300, 3000, 4)]
    assert [
        row.tobytes() for row in simhash.compute_simhashes(Lines.of(pa.array(lines)))
    ] == list(map(plain_simhash, lines))


def test_edge_cases_match_brute_force(awkward, awkward_rows):
    cleaned_df = remove_repeated_lines(awkward)
    assert cleaned_df.columns == [*awkward.columns, "removed_lines"]
    assert Counter(
        (row.doc_id, row.text) for row in cleaned_df.collect()
    ) == brute_force_deduplicate(awkward_rows)


def test_clusters_and_transitive_chains_match_brute_force(spark):
    rng, lines = Random(5), []
    for _ in range(5):
        base = line = generate_text(rng, 50)
        lines += [replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(40)]
        lines += [line := replace_random_words(rng, line, 1) for _ in range(40)]
        # Reordering the words gives the same hash, so only the edit distance check distinguishes these lines.
        shuffled = " ".join(rng.sample(base.split(), 50))
        lines += [
            replace_random_words(rng, shuffled, rng.randint(0, 1)) for _ in range(10)
        ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)]
    cleaned_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert Counter(
        (row.doc_id, row.text) for row in cleaned_df.collect()
    ) == brute_force_deduplicate(rows)


def test_finds_isolated_pairs_down_to_similarity_threshold(spark):
    rng, lines = Random(15), []
    for size in (5, 10, 20, 60):
        for edit_rate in (0.05, 0.1, 0.15, 0.2) * 4:
            lines += [
                line := generate_text(rng, size),
                replace_random_words(rng, line, max(1, int(size * edit_rate))),
            ]
    for size in (1, 2, 3) * 10:
        lines += [
            line := generate_text(rng, size),
            add_random_typos(rng, line, len(line) // 5),
        ]
    rows = list(enumerate(lines))
    cleaned_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert Counter(
        (row.doc_id, row.text) for row in cleaned_df.collect()
    ) == brute_force_deduplicate(rows)


def test_candidate_recall_is_at_least_90_percent_for_each_length_and_edit_type(
    spark, sample_dir
):
    texts = pq.read_table(f"{sample_dir}/../sf0.1/documents.parquet")[
        "text"
    ].to_pylist()
    sample_lines = sorted(
        {normalize_line(line) for text in texts for line in text.split("\n")} - {""}
    )
    rng = Random(16)
    edit_fns = {
        "replaced": lambda line, edit_rate: substitute_random_chars(
            rng, line, int(len(line) * edit_rate)
        ),
        "mistyped": lambda line, edit_rate: add_random_typos(
            rng, line, int(len(line) * edit_rate)
        ),
        "words": lambda line, edit_rate: replace_random_words(
            rng, line, max(1, int(len(line.split()) * edit_rate))
        ),
        "cut": lambda line, edit_rate: line[int(len(line) * edit_rate) :],
    }
    lines, expected_pairs = list(sample_lines), {}
    for length_range in (range(10, 33), range(33, 129), range(129, 10**6)):
        unused_ids = [
            line_id
            for line_id, line in enumerate(sample_lines)
            if len(line) in length_range
        ]
        rng.shuffle(unused_ids)
        for edit_type, edit_rate in (
            (edit_type, edit_rate)
            for edit_type in edit_fns
            for edit_rate in (0.1, 0.19)
        ):
            line_ids = [unused_ids.pop() for _ in range(400)]
            edited_lines = [
                normalize_line(edit_fns[edit_type](sample_lines[line_id], edit_rate))
                for line_id in line_ids
            ]
            similar_indices = np.flatnonzero(
                are_similar(
                    points([sample_lines[line_id] for line_id in line_ids]),
                    points(edited_lines),
                    80,
                )
            )
            expected_pairs[length_range, edit_type, edit_rate] = {
                (line_ids[i], len(lines) + i) for i in similar_indices
            }
            lines += edited_lines
    candidates = collect_candidate_pairs(spark, lines)
    recalls = {
        case: len(pairs & candidates) / len(pairs)
        for case, pairs in expected_pairs.items()
    }
    assert min(recalls.values()) >= 0.9, recalls
    assert len(candidates) < len(lines) / 2


@pytest.mark.parametrize("opening_words", [7, 10, 60])
def test_templated_lines_do_not_produce_quadratic_candidates(spark, opening_words):
    rng = Random(22)
    prefix = generate_text(rng, opening_words)
    lines = [f"{prefix} {generate_text(rng, 6)}" for _ in range(2000)]
    lines += [replace_random_words(rng, line, 1) for line in lines[:100]]
    candidates = collect_candidate_pairs(spark, lines)
    assert len(candidates) < 6 * len(lines)
    assert sum((line_id, 2000 + line_id) in candidates for line_id in range(100)) >= 97


def test_cluster_exceeding_bucket_size_is_not_split(spark):
    rng = Random(23)
    base = generate_text(rng, 60)
    unrelated_lines = [generate_text(rng, 30) for _ in range(300)]
    lines = [
        *unrelated_lines,
        *(replace_random_words(rng, base, 1) for _ in range(1200)),
        *(replace_random_words(rng, line, 2) for line in unrelated_lines),
    ]
    cleaned_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(lines))), bucket_lines=460
    )
    assert sorted(row.doc_id for row in cleaned_df.collect() if row.text) == list(
        range(301)
    )


def test_batched_similarity_matches_reference_edit_distance():
    rng = Random(17)
    left = [generate_text(rng, rng.randint(1, 20)) for _ in range(1000)]
    right = [
        add_random_typos(rng, line, rng.randint(0, len(line) // 2)) for line in left
    ]
    distances = np.array([reference_edit_distance(*pair) for pair in zip(left, right)])
    max_lengths = np.array([max(map(len, pair)) for pair in zip(left, right)])
    for percent in (0, 70, 80, 95, 100):
        expected = 100 * distances <= (100 - percent) * max_lengths
        assert (
            are_similar(points(left), points(right), percent).tolist()
            == expected.tolist()
        )


def test_drops_documents_with_all_words_removed(spark):
    rows = [
        (1, "Share this!\n---\nown words"),
        (2, "SHARE  this\n---"),
        (3, "---"),
        (4, None),
        (5, "share this\nmore"),
    ]
    deduplicated_df = drop_repeated_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert dict(deduplicated_df.collect()) == {
        1: rows[0][1],
        3: "---",
        4: None,
        5: "more",
    }


def test_empty_input(no_documents):
    assert remove_repeated_lines(no_documents).count() == 0
