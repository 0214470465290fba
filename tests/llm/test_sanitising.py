"""Tests for PII detection and sanitisation. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from functools import cache, partial
from random import Random

from hashmark.llm import jobs
from hashmark.llm.sanitising import sanitise
from tests.llm.corpora import create_documents_df, generate_text

WORD_PATTERN = r"[^\W\d_]+"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def reference_sanitise(texts: list[str], alpha: float = 1.05) -> list[str]:
    """Sanitise texts by brute force, checking each term against each entity. Assumes all entities are emails."""
    email_pattern = REFERENCE_RULES["email"][0]
    entities = [
        {match[0].lower() for match in re.finditer(email_pattern, text)}
        for text in texts
    ]
    term_sets = [
        {
            form
            for term in re.findall(WORD_PATTERN, text.lower())
            for form in (term, f"{term[:3]}*")
        }
        for text in texts
    ]

    @cache
    def discloses(term: str, entity: str) -> bool:
        prior = sum(entity in doc_entities for doc_entities in entities) / len(texts)
        cooccurs = [
            entity in doc_entities
            for doc_entities, doc_terms in zip(entities, term_sets)
            if term in doc_terms
        ]
        return (
            math.log(sum(cooccurs) / len(cooccurs) / prior)
            >= -math.log(prior) / alpha
            > 0
        )

    def mask_word(doc_entities: set[str], match: re.Match) -> str:
        term = match[0].lower()
        if not any(discloses(term, entity) for entity in doc_entities):
            return match[0]
        can_generalise = len(term) > 3 and not any(
            discloses(f"{term[:3]}*", entity) for entity in doc_entities
        )
        return f"{match[0][:3]}*" if can_generalise else "[REMOVED]"

    masked = (
        re.sub(
            WORD_PATTERN,
            partial(mask_word, doc_entities),
            re.sub(email_pattern, "\0", text),
        )
        for text, doc_entities in zip(texts, entities)
    )
    return [text.replace("\0", "[EMAIL]") for text in masked]


def test_pii_spans_match_reference_regex_search(spark, awkward_rows, tmp_path):
    rng = Random(8)
    fragments = [
        *"@.+- ()_a😀é\n019",
        "255",
        "256",
        "x@y.z",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 (555) 010-0000",
    ]
    rows = [
        (1000 + i, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for i in range(1500)
    ]
    rows += [*awkward_rows, *[(None, "a@b.c_d@e.f 1.2.3.0004")] * 2]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.personal_data_sanitising(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        reference_report(*row[:2]) for row in rows
    )


def test_disclosing_terms_are_generalised_or_removed(spark):
    rng = Random(9)
    note = "ask the Harpooner Quixley at q@ship.example today"
    rows = [(1, f"{generate_text(rng, 30)} {note} {generate_text(rng, 30)} 😀 QUIXLEY")]
    rows += [
        (doc_id, f"{generate_text(rng, 30)} {note} {generate_text(rng, 30)}")
        for doc_id in range(2, 16)
    ]
    rows += [
        (doc_id, f"ask the harbour at noon today {generate_text(rng, 300)}")
        for doc_id in range(16, 90)
    ]
    rows += [
        (90, "Quixley alone"),
        *((doc_id, "Zanzibar z@isle.example") for doc_id in range(91, 96)),
    ]
    actual = {
        row.doc_id: row for row in sanitise(create_documents_df(spark, rows)).collect()
    }
    assert [actual[doc_id].text for doc_id, _ in rows] == reference_sanitise(
        [text for _, text in rows]
    )
    assert "ask the Har* [REMOVED] at [EMAIL] today" in actual[1].text and actual[
        1
    ].text.endswith("😀 [REMOVED]")
    span_texts = [rows[0][1][span.start : span.end] for span in actual[1].spans]
    changed_words = [
        word
        for word, sanitised in zip(rows[0][1].split(), actual[1].text.split())
        if word != sanitised
    ]
    assert span_texts == sorted(changed_words, key=lambda word: "@" not in word)
    assert all(
        (actual[doc_id].text, actual[doc_id].spans) == (text, [])
        for doc_id, text in rows[15:90]
    )
    assert actual[91].text == "[REMOVED] [EMAIL]"


def test_removes_terms_disclosing_single_document_entity(spark):
    rows = [
        (1, "write to Zanzibar at z@isle.example"),
        *((doc_id, "write to us at noon") for doc_id in range(2, 40)),
    ]
    actual = dict(
        sanitise(create_documents_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert actual == {**dict(rows), 1: "write to [REMOVED] at [EMAIL]"}


def test_masks_every_name_occurrence_regardless_of_distance_from_email(spark):
    filler = "and so on " * 30
    rows = [(1, f"Quixley {filler}q@ship.example {filler}Quixley {filler}Quixley")]
    rows += [(doc_id, "quite so and on") for doc_id in range(2, 40)]
    actual = dict(
        sanitise(create_documents_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert actual == {
        **dict(rows),
        1: f"Qui* {filler}[EMAIL] {filler}Qui* {filler}Qui*",
    }


def test_matches_reference_with_multiple_entities(spark):
    rng, texts = Random(27), []
    people = [
        (f"{generate_text(rng, 1).title()}xq", f"user{i}@mail.example")
        for i in range(12)
    ]
    for _ in range(150):
        parts = [
            generate_text(rng, 25),
            *(name for name, _ in people if rng.random() < 0.02),
        ]
        for name, email in rng.sample(people, rng.choice([0, 0, 1, 3])):
            parts += [email] * rng.randint(1, 2) + [name] * rng.randint(0, 3)
        texts.append(" ".join(rng.sample(parts, len(parts))))
    texts.append(
        " ".join(f"{generate_text(rng, 2)} member{i}@club.example" for i in range(200))
    )
    rows = sorted([*enumerate(texts), *enumerate(texts[:20])])
    actual = (
        sanitise(create_documents_df(spark, rows), alpha=1.2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == reference_sanitise(
        [text for _, text in rows], 1.2
    )


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    assert (
        sanitise(create_documents_df(spark, [(1, "write to z@isle.example")]))
        .first()
        .text
        == "write to [EMAIL]"
    )


def test_handles_overlaps_nulls_and_very_long_runs(spark):
    long_runs = " x ".join(
        ["1 " * 200_000, "7" * 200_000 + ".", "a" * 200_000 + "@", "+1" + "." * 200_000]
    )
    rows = [
        (1, "\ufeffsee 10.0.0.1@host.example, +1 555 010.0.0.12!"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, long_runs), (5, "a@b" + ".c" * 100_000)]
    docs_df = create_documents_df(spark, rows)
    result_df = sanitise(docs_df)
    assert result_df.columns == docs_df.columns
    # "see" occurs in no other row, so it counts as disclosing the email address.
    expected = {**dict(rows), 1: "\ufeff[REMOVED] [EMAIL], [PHONE]!", 5: "[EMAIL]"}
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_empty_table(no_documents):
    assert sanitise(no_documents).count() == 0
