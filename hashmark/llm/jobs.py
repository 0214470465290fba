"""Jobs that run each operator on the tables in a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.alignment import align_tokens, count_links, describe_alignments
from hashmark.llm.decontamination import flag_contaminated
from hashmark.llm.exact_copies import find_exact_duplicates
from hashmark.llm.fuzzy_lines import remove_repeated_lines
from hashmark.llm.jaccard import jaccard_components
from hashmark.llm.packing import pack_mixture
from hashmark.llm.quality import fit_quality, quality_score
from hashmark.llm.repeats import remove_repeated_spans
from hashmark.llm.sanitising import PII_RECOGNIZERS, TERM_SPAN_KIND, sanitise
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.llm.style_tree import extract_main_text
from hashmark.llm.token_files import read_token_files, write_token_files
from hashmark.llm.tokenizing import vocabulary_path
from hashmark.llm.toxicity import fit_toxicity_model, toxicity_score
from hashmark.runtime import resolve_output_dir

# Tokenizer vocabulary and end-of-document token id for each output type.
STREAM_VOCABULARY = "word_bpe_49k.json"
STREAM_END_ID = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split used to evaluate classifiers."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def range_coded_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as range-coded token files, then read back each document's offset and checksum."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    vocab_path = vocabulary_path(STREAM_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, vocab_path, STREAM_END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences that each match the corpus's source mixture, and return one row per piece."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    token_ids = F.substring(
        "input_ids",
        (4 * F.col("offset") + 1).cast("int"),
        (4 * F.col("length")).cast("int"),
    )
    output_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    ]
    with ScratchSpace(spark) as scratch:
        sequences = pack_mixture(
            read_table(spark, data_dir, "documents"),
            vocab_path,
            PACKING_END_ID,
            scratch=scratch,
        )
        pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
        return store(
            pieces.withColumn("ids_crc32", F.crc32(token_ids)).select(*output_columns)
        )


def style_tree_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes, and return removal counts, the remaining text and its digest.

    In ``kept_text``, partial UTF-8 characters left at span boundaries are replaced with U+FFFD.
    """
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def subword_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    return _classify_by_threshold(
        docs,
        toxicity_score(fit_toxicity_model(docs, read_training_labels(spark, data_dir))),
        TOXICITY_THRESHOLD,
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    return _classify_by_threshold(
        docs,
        quality_score(fit_quality(docs, read_training_labels(spark, data_dir))),
        QUALITY_THRESHOLD,
    )


def benchmark_tiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of any benchmark item, and report the item with the highest coverage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def personal_data_sanitising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sanitised text, with the counts and spans of PII and of terms that could reveal it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_RECOGNIZERS
        ),
        F.sha2(format_spans(filter_spans(*PII_RECOGNIZERS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(TERM_SPAN_KIND)).cast("long").alias("n_terms"),
        F.col("text").alias("sanitised_text"),
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, width: int = 3, percent: int = 90
) -> DataFrame:
    """Assign each document to a connected component based on the Jaccard similarity of shingle sets."""
    return jaccard_components(read_table(spark, data_dir, "documents"), width, percent)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the document to keep in each group of texts that differ only in whitespace."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document, and report how frequent its token links are across the corpus."""
    vocab_paths = (
        vocabulary_path(name, tokenizer_dir) for name in ALIGNED_VOCABULARIES
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with ScratchSpace(spark) as scratch:
        aligned = scratch.store(
            align_tokens(read_table(spark, data_dir, "documents"), *vocab_paths)
        )
        alignment_stats = describe_alignments(aligned, count_links(aligned))
        return store(alignment_stats.withColumn("groups_sha256", digest).drop("groups"))


def _classify_by_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
