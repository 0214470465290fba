"""Synthetic document builders and reference implementations for the tests."""

from __future__ import annotations

import os
from functools import reduce
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hashmark.llm.vectors import GOLDEN_GAMMA, mix64

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc row digest content salt part count size tokens removed spans cuts first line place rest coverage kind start "
    "queue run ids segment toxic order a.b"
).split()

_SYLLABLES = "ba ke di mo fu ra le si to nu ga pe vi zo chu wé".split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a random word sequence that is unlikely to repeat across calls."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_changes: int) -> str:
    """Return the text with ``num_changes`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "doc_id long, text string, source string"
    )
    df = df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    return df.repartition(partitions) if rows else df


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls, blanks, exact and near duplicates, shared passages, duplicate rows and ids, and one very long text."""
    rng = Random(1)
    base_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 90)
    duplicate_text = generate_text(rng, 100)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "one two",
        " one\ttwo ",
        "onetwo",
        "Été ÉTÉ été 漢字 😀 a\xa0 \u2003b It's <|endoftext|>  here.\n\n\x00",
        "ab" * 700,
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "  "),
        *(
            replace_random_words(rng, base_text, num_changes)
            for num_changes in (1, 1, 1, 2, 2, 3, 4, 6, 30)
        ),
        *(
            f"{generate_text(rng, 40)}\n{shared_passage}\n{generate_text(rng, num_words)}"
            for num_words in (0, 1, 5, 60)
        ),
        "\n".join(generate_text(rng, 100) for _ in range(300)) + f" {shared_passage}",
        *(generate_text(rng, num_words) for num_words in (3, 5, 50, 500)),
    ]
    rows = [
        (7 * i - 20, text, (None, "web", "web", "books")[i % 4])
        for i, text in enumerate(texts)
    ]
    rows += [
        (900, duplicate_text, "web"),
        (900, duplicate_text, "web"),
        (900, generate_text(rng, 9), None),
    ]
    return rows + [(None, base_text, "web"), (None, None, None)]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def compute_ngram_buckets(
    words: list[str], ngram_sizes: range, hash_bits: int
) -> list[int]:
    """Return the hash bucket of each character n-gram of the boundary-marked words, hashing one n-gram at a time."""
    marked_words = [f"<{word}>" for word in words]
    ngrams = [
        word[start : start + size]
        for word in marked_words
        for size in ngram_sizes
        for start in range(len(word) - size + 1)
    ]
    hashes = [
        reduce(
            lambda acc, char: (acc * int(GOLDEN_GAMMA) + ord(char)) % 2**64, ngram, 0
        )
        for ngram in ngrams
    ]
    return [
        value >> 64 - hash_bits for value in mix64(np.array(hashes, np.uint64)).tolist()
    ]


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0


def find_connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest node in its connected component, by brute force over all pairs."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels
