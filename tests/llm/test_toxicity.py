from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hashmark.llm import jobs
from hashmark.llm.subword_model import (
    BUCKET_BITS,
    NGRAM_SIZES,
    SubwordModel,
    build_ngram_bags,
    train,
)
from hashmark.llm.toxicity import fit_toxicity_model, toxicity_score
from tests.llm.corpora import create_documents_df, compute_ngram_buckets, generate_text
from tests.llm.gradients import (
    assert_gradients_match,
    reference_probabilities,
    make_random_model,
)

# Made-up words that stand in for toxic terms.
INSULTS = ("grumblewart", "snotwhistle", "dunderclod")
LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_rows(count: int) -> tuple[list[tuple], list[tuple]]:
    rng = Random(10)
    labels = [(doc_id, int(doc_id % 4 == 1)) for doc_id in range(count)]
    rows = [
        (doc_id, " ".join([generate_text(rng, 60), *rng.choices(INSULTS, k=2 * toxic)]))
        for doc_id, toxic in labels
    ]
    return rows, labels


def test_bag_weights_are_relative_ngram_frequencies():
    bags = build_ngram_bags(pa.array(["Ab, ab a", "", "?!"]))
    # "<ab", "ab>" and "<ab>" each occur twice, and "<a>" occurs once.
    np.testing.assert_allclose(
        sorted(bags.shares), [1 / 7, 2 / 7, 2 / 7, 2 / 7], rtol=1e-6
    )
    assert bags.offsets.tolist() == [0, 4, 4, 4]


def test_scores_and_gradients_match_reference_forward_pass():
    model = make_random_model(SubwordModel, 2**BUCKET_BITS, 3)
    texts = ["été a été", "", "dunderclod a"]
    labels = np.array([0, 1, 1])
    bags = build_ngram_bags(pa.array(texts))
    features = [
        compute_ngram_buckets(text.split(), NGRAM_SIZES, BUCKET_BITS) for text in texts
    ]

    def reference_forward() -> np.ndarray:
        return np.array(
            [reference_probabilities(model, buckets) for buckets in features]
        )

    np.testing.assert_allclose(
        model.scorer().probabilities(pa.array(texts)), reference_forward()[:, 1]
    )
    assert_gradients_match(
        model,
        bags.buckets,
        model.gradients(bags, labels),
        lambda: -np.log(reference_forward()[range(3), labels]).sum(),
    )


def test_every_training_ngram_gets_an_embedding():
    # Labels are independent of the texts, so no n-gram is predictive and every text produces a non-zero gradient.
    texts = pa.array([generate_text(Random(seed), 60) for seed in range(100)])
    model = train(texts, np.arange(100) % 2)
    assert np.flatnonzero(model.embeddings.any(axis=1)).tolist() == sorted(
        build_ngram_bags(texts).buckets
    )


def test_training_on_only_clean_or_wordless_examples_predicts_clean():
    for texts in (["", "?!"], ["one two", "three"]):
        model = train(pa.array(texts), np.zeros(2, int))
        assert (
            model.scorer().probabilities(pa.array(["", "one", "dunderclod"])) < 0.5
        ).all()


def test_flags_unseen_misspellings_but_not_edge_case_rows(spark, awkward):
    rows, labels = make_labelled_rows(300)
    labels += [(None, 1), (0, None), (1, 1), (999, 1)]
    model = fit_toxicity_model(
        create_documents_df(spark, [*rows, (None, None), rows[0]]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    filler = generate_text(Random(11), 60)
    test_rows = [
        (1, f"{filler} grumblewrat snotwhissle"),
        (2, f"DUNDERKLOD {filler} gruumblewart"),
        (3, filler),
    ]
    scores = dict(
        create_documents_df(spark, test_rows)
        .select("doc_id", toxicity_score(model))
        .collect()
    )
    assert scores[1] > 0.5 and scores[2] > 0.5 > scores[3]
    assert all(
        0 <= score < 0.5 for (score,) in awkward.select(toxicity_score(model)).collect()
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows, labels = make_labelled_rows(120)
    results = []
    for flip, n_partitions in ((False, 2), (True, 5)):
        create_documents_df(spark, rows, n_partitions).write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        toxic = F.when(jobs.is_held_out() & F.lit(flip), 1 - F.col("toxic")).otherwise(
            F.col("toxic")
        )
        labels_df = spark.createDataFrame(labels, LABELS_SCHEMA).withColumn(
            "toxic", toxic
        )
        labels_df.write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        results.append(
            sorted(jobs.subword_toxicity(spark, f"{tmp_path}/{flip}").collect())
        )
    assert results[0] == results[1]
    assert [(row.doc_id, row.predicted) for row in results[0]] == labels


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    scored_df = (
        jobs.subword_toxicity(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, baseline_accuracy = scored_df.agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")), 1 - F.avg("toxic")
    ).first()
    assert accuracy > max(baseline_accuracy, 0.9)


def test_empty_training_set_predicts_clean(spark, awkward, no_documents):
    model = fit_toxicity_model(no_documents, spark.createDataFrame([], LABELS_SCHEMA))
    assert awkward.filter(toxicity_score(model) >= 0.5).count() == 0
    assert no_documents.select(toxicity_score(model)).collect() == []
