"""Test on synthetic lines that cheap edit distance bounds skip alignment without changing results."""

from __future__ import annotations

from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from hashmark.llm import edit_distance
from hashmark.llm.crowds import _compare_tiles
from hashmark.llm.fuzzy_lines import _verify_pairs, remove_repeated_lines
from hashmark.llm.lines import Lines
from hashmark.llm.simhash import compute_simhashes
from tests.llm.corpora import generate_text


@pytest.fixture
def aligned(monkeypatch) -> list:
    """Record the pairs passed to banded alignment during the test."""
    aligned_pairs = []
    original_within_band = edit_distance._within_band

    def spy_within_band(pairs, *bounds):
        aligned_pairs.extend(pairs)
        return original_within_band(pairs, *bounds)

    monkeypatch.setattr(edit_distance, "_within_band", spy_within_band)
    return aligned_pairs


def get_verified_pair_indices(pairs: list[tuple[str, str]], percent: int) -> list[int]:
    """Return the indices of the pairs that meet the similarity threshold."""
    (left, right), indices = zip(*pairs), np.arange(len(pairs))
    batch = pa.record_batch(
        {
            "left": indices,
            "right": indices + len(pairs),
            "left_line": left,
            "right_line": right,
        }
    )
    return [
        index
        for edges in _verify_pairs(percent, [batch])
        for index in edges["parent"].to_pylist()
    ]


def test_lines_sharing_only_one_passage_skip_pairwise_alignment(aligned):
    rng = Random(51)
    passage = generate_text(rng, 60)
    texts = [
        f"{generate_text(rng, 25)} {passage} {generate_text(rng, 25)}"
        for _ in range(120)
    ]
    texts = pa.array([*texts, f"one {texts[7]} more"])
    lines = Lines.of(texts)
    line_ids = np.arange(len(texts))
    tile = {
        "side": 0 * line_ids,
        "component": line_ids,
        "size": lines.sizes(),
        "line": texts,
    }
    edges = _compare_tiles(
        pa.table(
            tile | {"signature": [row.tobytes() for row in compute_simhashes(lines)]}
        ),
        80,
    )
    assert edges.to_pylist() == [{"node": 120, "parent": 7}]
    assert len(aligned) < len(texts)


def test_lines_differing_in_one_short_substring_match_without_alignment(aligned):
    rng = Random(52)
    affixes = [
        (generate_text(rng, size), generate_text(rng, 200 - size))
        for size in range(0, 201, 20)
    ]
    pairs = [
        (f"{prefix} old {suffix}", f"{prefix} newer {suffix}")
        for prefix, suffix in affixes
    ]
    assert (
        get_verified_pair_indices(pairs, 80) == list(range(len(pairs))) and not aligned
    )


@pytest.mark.parametrize(
    "letters", ["ab", "abcdefghijklmnopqrstuvwxyz", "aáжé漢字𠀀1q"]
)
@pytest.mark.parametrize("percent", [70, 80, 95, 100])
def test_verification_near_threshold_matches_levenshtein(letters, percent):
    rng = Random(53)
    ascii_alphabet = "abcdefghijklmnopqrstuvwxyz"[: len(letters)]
    pairs = []
    for _ in range(1500):
        line = edited = "".join(
            rng.choices(ascii_alphabet, k=rng.choice([64, 128, rng.randint(2, 700)]))
        )
        remaining_edits = len(line) * (100 - percent) // 100 + rng.randint(0, 2)
        edit_types = [(1, 0), (0, 1), (1, 1)]
        edit_types = rng.sample(edit_types, rng.randint(1, 3))
        max_edit_size = rng.choice([1, remaining_edits])
        while remaining_edits:
            size, (deletes, inserts) = rng.randint(
                1, min(remaining_edits, max_edit_size)
            ), rng.choice(edit_types)
            pos = rng.choice(
                [0, max(len(edited) - deletes * size, 0), rng.randint(0, len(edited))]
            )
            edited = (
                edited[:pos]
                + "".join(rng.choices(ascii_alphabet, k=inserts * size))
                + edited[pos + deletes * size :]
            )
            remaining_edits -= size
        pairs.append((line, edited or "a"))
    table = duckdb.from_arrow(pa.table(list(map(pa.array, zip(*pairs))), ["a", "b"]))
    similar = table.project(
        f"100 * levenshtein(a, b) <= {100 - percent} * greatest(len(a), len(b))"
    ).fetchall()
    translated_pairs = [
        tuple(line.translate(str.maketrans(ascii_alphabet, letters)) for line in pair)
        for pair in pairs
    ]
    assert (
        get_verified_pair_indices(translated_pairs, percent)
        == np.flatnonzero(similar).tolist()
    )


def test_invalid_utf8_bytes_are_treated_as_word_separators(spark):
    # Synthetic text with deliberately invalid UTF-8.
    texts = [
        b"one\xfftwo three four\xc3\nown\xed\xa0\x80words",
        b"one two three fuor\nown words\nthe rest",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    cleaned_df = remove_repeated_lines(
        docs_df.withColumn("text", docs_df.text.cast("string"))
    )
    assert dict(cleaned_df.select("doc_id", "removed_lines").collect()) == {
        0: [],
        1: [0, 1],
    }
