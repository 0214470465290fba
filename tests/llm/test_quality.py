"""Tests for the quality classifier. Low-quality examples are generated by corrupting synthetic text."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hashmark.llm import examples, jobs, quality
from hashmark.llm.quality import (
    QualityModel,
    extract_features,
    fit_quality,
    quality_score,
)
from hashmark.llm.vectors import rolling_hashes
from hashmark.llm.words import split_words
from tests.llm.corpora import create_documents_df, compute_ngram_buckets, generate_text
from tests.llm.gradients import (
    assert_gradients_match,
    reference_probabilities,
    make_random_model,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = ["Été, été été été a", "a B!!", "", " \n", "x"]


def make_labelled_rows(num_rows: int) -> tuple[list[tuple], list[tuple]]:
    rng, rows = Random(30), []
    for doc_id in range(num_rows):
        words = generate_text(rng, rng.randint(30, 90)).split()
        corrupted_texts = [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(words[:1] * len(words)),
        ]
        rows.append(
            (doc_id, corrupted_texts[doc_id % 9] if doc_id % 9 < 3 else " ".join(words))
        )
    return rows, [(doc_id, int(doc_id % 9 >= 3)) for doc_id in range(num_rows)]


def reference_features(text: str) -> list[int]:
    raw_words = text.split()
    words = [
        "〃" if word == prev_word else word
        for prev_word, word in zip([None, *raw_words], raw_words)
    ]
    hashes = split_words(pa.array([" ".join(words)])).hashes()
    word_buckets = [
        int(value) >> 64 - quality.BUCKET_BITS
        for value in (*hashes, *rolling_hashes(hashes, 2))
    ]
    return word_buckets + compute_ngram_buckets(
        words, quality.NGRAM_SIZES, quality.BUCKET_BITS
    )


def test_scores_match_reference_forward_pass(spark):
    model = make_random_model(QualityModel, 2**quality.BUCKET_BITS, 3)
    scores = dict(
        create_documents_df(spark, list(enumerate(TEXTS)), 1)
        .select("doc_id", quality_score(model))
        .collect()
    )
    expected = [
        reference_probabilities(model, reference_features(text))[1] for text in TEXTS
    ]
    np.testing.assert_allclose(
        [scores[doc_id] for doc_id in range(len(TEXTS))], expected
    )


def test_gradients_match_finite_differences():
    model = make_random_model(QualityModel, 2**quality.BUCKET_BITS, 3)
    for label, text, (feature_ids, feature_weights) in zip(
        (0, 1, 1), TEXTS, extract_features(pa.array(TEXTS))
    ):
        features, gradients = reference_features(text), model.gradients(
            feature_ids, feature_weights, label
        )
        assert_gradients_match(
            model,
            feature_ids,
            gradients,
            lambda: -np.log(reference_probabilities(model, features)[label]),
        )


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(examples, "SHARD_BYTES", 30_000)
    (rows, labels), results = make_labelled_rows(270), []
    for flip_labels, num_partitions in ((False, 2), (True, 5)):
        create_documents_df(spark, rows, num_partitions).write.parquet(
            f"{tmp_path}/{flip_labels}/documents.parquet"
        )
        label_col = F.when(
            jobs.is_held_out() & F.lit(flip_labels), 1 - F.col("quality")
        ).otherwise(F.col("quality"))
        labels_df = spark.createDataFrame(labels, LABELS_SCHEMA).withColumn(
            "quality", label_col
        )
        labels_df.write.parquet(f"{tmp_path}/{flip_labels}/labels.parquet")
        results.append(
            sorted(
                jobs.quality_classifier(spark, f"{tmp_path}/{flip_labels}").collect()
            )
        )
    assert results[0] == results[1]
    assert [(row.doc_id, row.predicted) for row in results[0]] == labels


def test_training_and_scoring_handle_edge_cases(spark, awkward, awkward_rows):
    labels = [(row[0], i % 2) for i, row in enumerate(awkward_rows)] + [
        (1, None),
        (1, 7),
        (12345, 1),
    ]
    model = fit_quality(awkward, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_rows = awkward.select("text", quality_score(model)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(awkward_rows) and all(
        0 <= score == scores[text] <= 1 for text, score in scored_rows
    )
    assert scores[None] == scores[""]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    scored_df = (
        jobs.quality_classifier(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    class_accuracy_df = scored_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert min(dict(class_accuracy_df.collect()).values()) >= 0.9


def test_empty_training_set_scores_all_texts_one_half(spark, awkward, no_documents):
    model = fit_quality(no_documents, spark.createDataFrame([], LABELS_SCHEMA))
    assert awkward.select(quality_score(model)).distinct().collect() == [(0.5,)]
    assert no_documents.select(quality_score(model)).collect() == []
