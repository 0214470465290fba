"""Information-theoretic PII sanitisation (Sanchez and Batet, 2016), using only built-in DataFrame functions.

Masking an address or a number is not enough if the surrounding words identify the same person. Corpus
statistics are therefore used to measure how much each term reveals about each protected entity:

    IC(e)     = -log P(e)                  information content of the entity
    PMI(e; t) = log (P(e | t) / P(e))      pointwise mutual information of the entity and the term

P(e) is the fraction of all documents that mention the entity, and P(e | t) is that fraction among the documents that
contain the term, regardless of frequency or position. A term discloses the entity if PMI >= IC / alpha > 0. In documents
that mention the entity, a disclosing term is generalised to its stem if the stem discloses nothing, and redacted otherwise.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.llm.documents import (
    join_doc_results,
    select_keyed_texts,
    let,
    restore_doc_columns,
)
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.operators.joins import broadcast_if_small, left_join_lookup

ALPHA = 1.05
STEM_LENGTH = 3

REDACTION_PLACEHOLDER = "[REMOVED]"
TERM_SPAN_KIND = "term"

_STEM_WILDCARD = "*"
_TERM_PATTERN = r"[\p{L}\p{M}]+"
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]+"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class EntityRecognizer:
    """Detects protected entities as the leftmost, non-overlapping matches of ``pattern`` that pass ``valid``.

    ``clue`` is a prefilter: texts that do not contain this literal substring are skipped.
    """

    pattern: str
    clue: str = ""
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    identity: Callable[[Column], Column] = F.lower


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_valid_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_valid_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(_extract_digits(match)).between(13, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# Quantifiers are possessive, and an address can only start at the beginning of a run or the end of the previous match.
# Neither changes what matches, but they prevent stack overflows and quadratic backtracking on very long runs.
PII_RECOGNIZERS = {
    "email": EntityRecognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": EntityRecognizer(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_valid_ipv4
    ),
    "card": EntityRecognizer(
        r"[0-9](?:[ -]?+[0-9])++", "", _is_valid_card_number, _extract_digits
    ),
    "phone": EntityRecognizer(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_valid_phone, _extract_digits
    ),
}


def sanitise(
    docs: DataFrame,
    recognizers: Mapping[str, EntityRecognizer] = PII_RECOGNIZERS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return all rows and columns, with ``text`` sanitised and ``spans`` listing the replaced parts of the original.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``replacement``. Spans are
    ordered by kind, with disclosing terms last, and then by start. Spans of different kinds may overlap, but a
    term inside an entity mention gets no span. Documents that mention no entity are left unchanged.

    Null texts stay null and have no spans. Rows with null ids are sanitised normally, and duplicate rows count as
    separate documents. A very long text is rewritten by a single task, in time proportional to its word count times its
    number of distinct disclosing terms. An existing ``spans`` column is overwritten, and empty input produces empty output.

    Args:
        alpha: at 1, only terms that fully disclose an entity are replaced; larger values replace more terms.
    """
    if alpha < 1:
        raise ValueError("alpha must be at least 1")
    texts = select_keyed_texts(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        mentions = scratch.store(_find_entity_mentions(texts, recognizers))
        placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias(
            "replacement"
        )
        spans = mentions.select("doc", "kind", "start", "end", placeholder)
        spans = spans.unionByName(
            _find_term_spans(
                texts,
                scratch.store(_build_replacement_maps(scratch, texts, mentions, alpha)),
            )
        )
        is_mention = F.col("kind") != TERM_SPAN_KIND
        running_window = Window.partitionBy("doc").orderBy("start")
        max_mention_end = F.max(F.when(is_mention, F.col("end")).otherwise(0)).over(
            running_window
        )
        spans = spans.withColumn(
            "needed", is_mention | (F.col("end") > max_mention_end)
        ).filter("needed")
        rank = F.array_position(F.lit([*recognizers, TERM_SPAN_KIND]), F.col("kind"))
        span = F.struct("kind", "start", "end", "replacement")
        sorted_spans = F.sort_array(
            F.collect_list(make_struct(rank=rank, span=span))
        ).span
        spans_by_doc = store(spans.groupBy("doc").agg(sorted_spans.alias("spans")))
    original_text = F.col("row.text")
    return restore_doc_columns(
        join_doc_results(docs, spans_by_doc),
        text=F.when(F.isnull("spans"), original_text).otherwise(
            _replace_spans(F.make_valid_utf8(original_text), F.col("spans"))
        ),
        spans=F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)),
    )


def _build_replacement_maps(
    scratch: ScratchSpace, texts: DataFrame, mentions: DataFrame, alpha: float
) -> DataFrame:
    """Build a ``changes`` map from raw term to replacement for each ``doc`` that has disclosing terms."""
    subjects = scratch.store(_group_entities_into_subjects(mentions))
    subject_texts = texts.join(broadcast_if_small(subjects), "doc")
    disclosures = scratch.store(_find_disclosing_terms(texts, subject_texts, alpha))
    is_stem = F.col("clue").endswith(_STEM_WILDCARD)
    terms = disclosures.filter(~is_stem).toDF("subject", "term")
    stems = (
        disclosures.filter(is_stem)
        .toDF("subject", "stem")
        .withColumn("stem_discloses", F.lit(True))
    )

    raw_terms = subject_texts.select(
        "doc", "subject", F.explode(_distinct_raw_terms()).alias("spelling")
    )
    disclosing = raw_terms.withColumn("term", F.lower("spelling")).join(
        broadcast_if_small(terms), ["subject", "term"]
    )
    disclosing = left_join_lookup(
        disclosing.withColumn("stem", _stem(F.col("term"))),
        broadcast_if_small(stems),
        ["subject", "stem"],
    )
    should_redact = F.bool_or(
        F.col("stem_discloses") | (F.length("term") <= STEM_LENGTH)
    )
    replacement = (
        F.when(should_redact, REDACTION_PLACEHOLDER)
        .otherwise(_stem(F.col("spelling")))
        .alias("replacement")
    )
    replacement_map = F.map_from_entries(
        F.collect_list(F.struct("spelling", "replacement"))
    ).alias("changes")
    return (
        disclosing.groupBy("doc", "spelling")
        .agg(replacement)
        .groupBy("doc")
        .agg(replacement_map)
    )


def _group_entities_into_subjects(mentions: DataFrame) -> DataFrame:
    """Return each ``doc`` and ``subject`` pair, with the subject's document frequency in ``with_subject``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are grouped into one subject.
    A document listing a thousand addresses is then joined to its terms once instead of a thousand times.
    """
    entity_keys = ["kind", "entity"]
    entity_docs = mentions.select(*entity_keys, "doc", "copies").distinct()
    subjects = entity_docs.groupBy(*entity_keys)
    subjects = subjects.agg(
        F.bit_xor(F.xxhash64("doc")).alias("subject"),
        F.sum("copies").alias("with_subject"),
    )
    return (
        left_join_lookup(entity_docs, subjects, entity_keys)
        .select("doc", "subject", "with_subject")
        .distinct()
    )


def _find_disclosing_terms(
    texts: DataFrame, subject_texts: DataFrame, alpha: float
) -> DataFrame:
    """Return each ``subject`` paired with every term or stem (``clue``) that discloses it."""
    terms = F.transform(_distinct_raw_terms(), lambda raw_term: F.lower(raw_term))
    term_or_stem = F.explode(
        let(
            terms,
            lambda doc_terms: F.array_union(doc_terms, F.transform(doc_terms, _stem)),
        )
    ).alias("clue")
    doc_frequencies = (
        texts.select(term_or_stem).groupBy("clue").agg(F.count("*").alias("with_clue"))
    )
    cooccurrences = subject_texts.select("subject", "with_subject", term_or_stem)
    cooccurrences = cooccurrences.groupBy(*cooccurrences.columns).agg(
        F.count("*").alias("with_both")
    )

    ic = -F.log(F.col("with_subject") / (texts.count() or 1))
    pmi = F.log(F.col("with_both") / F.col("with_clue")) + ic
    disclosures = left_join_lookup(cooccurrences, doc_frequencies, ["clue"]).filter(
        (pmi >= ic / alpha) & (ic > 0)
    )
    return disclosures.select("subject", "clue")


def _distinct_raw_terms() -> Column:
    return F.array_except(F.split("text", _TERM_SEPARATOR_PATTERN), F.array(F.lit("")))


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, STEM_LENGTH), F.lit(_STEM_WILDCARD))


def _split_on_matches(pattern: str) -> Column:
    """Return an array with each ``match`` in the text and the text since the previous match (``before``)."""

    def zip_matches_with_gaps(gaps: Column) -> Column:
        matches = F.regexp_extract_all("text", F.lit(pattern), 0)
        return F.transform(
            matches, lambda match, i: make_struct(number=i, match=match, before=gaps[i])
        )

    return let(F.split("text", pattern), zip_matches_with_gaps)


def _advance(match_info: Column) -> Column:
    return F.length(match_info.before) + F.length(match_info.match)


def _with_match_offsets(matches: DataFrame, *partition_keys: str) -> DataFrame:
    """Add ``start`` and ``end`` offsets from the running sum of ``advance``, the distance between consecutive match ends."""
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*partition_keys).orderBy("number"))
        .cast("int")
    )
    return matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("match")
    )


def _find_entity_mentions(
    texts: DataFrame, recognizers: Mapping[str, EntityRecognizer]
) -> DataFrame:
    """Return each valid match with its offsets, its normalised ``entity`` and the number of ``copies`` of its row."""

    def extract_mentions(kind: str, recognizer: EntityRecognizer) -> Column:
        def to_mention(match_info: Column) -> Column:
            return make_struct(
                kind=kind,
                number=match_info.number,
                match=match_info.match,
                advance=_advance(match_info),
                entity=recognizer.identity(match_info.match),
                valid=recognizer.valid(match_info.match),
            )

        return F.when(
            F.col("text").contains(recognizer.clue),
            F.transform(_split_on_matches(recognizer.pattern), to_mention),
        )

    candidates = F.flatten(
        F.array_compact(
            F.array(
                *(
                    extract_mentions(kind, recognizer)
                    for kind, recognizer in recognizers.items()
                )
            )
        )
    )
    matches = texts.select("doc", F.inline(candidates))
    matches = matches.groupBy(*matches.columns).agg(F.count("*").alias("copies"))
    return _with_match_offsets(matches, "doc", "kind").filter("valid")


def _find_term_spans(texts: DataFrame, replacement_maps: DataFrame) -> DataFrame:
    """Return a span for every occurrence of the terms in each document's ``changes`` map."""

    def find_hits(words: Column) -> Column:
        def to_match(hits: Column, hit: Column, index: Column) -> Column:
            prev_word_index = F.coalesce(F.get(hits, index - 1).number, F.lit(-1))
            words_since_prev = F.slice(
                words, prev_word_index + 2, hit.number - prev_word_index
            )
            advance = F.aggregate(
                words_since_prev, F.lit(0), lambda acc, word: acc + _advance(word)
            )
            return make_struct(
                number=index,
                match=hit.match,
                advance=advance,
                replacement=F.col("changes")[hit.match],
            )

        words_to_replace = F.filter(
            words, lambda word: F.col("changes")[word.match].isNotNull()
        )
        return let(
            words_to_replace,
            lambda hits: F.transform(
                hits, lambda hit, index: to_match(hits, hit, index)
            ),
        )

    hits = texts.join(broadcast_if_small(replacement_maps), "doc").select(
        "doc", F.inline(let(_split_on_matches(_TERM_PATTERN), find_hits))
    )
    return _with_match_offsets(hits.distinct(), "doc").select(
        "doc", F.lit(TERM_SPAN_KIND).alias("kind"), "start", "end", "replacement"
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in the text. Overlapping spans are merged and use the replacement of the earliest, then longest, span."""

    def rewrite(utf32_text: Column) -> Column:
        def slice_code_points(start: Column, end: Column) -> Column:
            return F.substring(utf32_text, 4 * start + 1, 4 * (end - start))

        def apply_span(acc: Column, item: Column) -> Column:
            span = item.span
            piece = F.concat(
                slice_code_points(acc.end, span.start),
                F.encode(span.replacement, "UTF-32"),
            )
            pieces = F.when(
                span.start >= acc.end, F.array_append(acc.pieces, piece)
            ).otherwise(acc.pieces)
            return make_struct(pieces=pieces, end=F.greatest(acc.end, span.end))

        def finish(acc: Column) -> Column:
            pieces = F.array_append(
                acc.pieces,
                slice_code_points(acc.end, (F.length(utf32_text) / 4).cast("int")),
            )
            byte_order_mark = F.lit(codecs.BOM_UTF32_BE)
            decoded = F.transform(
                pieces,
                lambda piece: F.decode(F.concat(byte_order_mark, piece), "UTF-32"),
            )
            return F.array_join(decoded, "")

        keyed_spans = F.transform(
            spans,
            lambda span: make_struct(start=span.start, shortness=-span.end, span=span),
        )
        sorted_spans = F.sort_array(keyed_spans)
        return F.aggregate(
            sorted_spans,
            make_struct(pieces=F.array().cast("array<binary>"), end=0),
            apply_span,
            finish,
        )

    # UTF-32 uses four bytes per code point, so an offset can be located without scanning the text.
    return let(F.encode(text, "UTF-32"), rewrite)
