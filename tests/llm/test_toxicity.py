"""Tests for the toxicity classifier. All texts and "insults" are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lpad

from plimsoll.llm.learning import sample_texts
from plimsoll.llm.toxicity import (
    ToxicityLearner,
    calibrate_thresholds,
    with_toxicity,
    with_toxicity_flags,
)
from plimsoll.llm.word_cnn import PADDING_ID, WordCnn
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def random_text_containing(rng: random.Random, phrase: str) -> str:
    return f"{random_text(rng, rng.randrange(40), 200)} {phrase} {random_text(rng, rng.randrange(40), 200)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    phrases = [
        ("grumbletoad", 1),
        ("soggy muffin", 1),
        ("muffin soggy", 0),
        ("soggy w1 muffin", 0),
        ("", 0),
    ]
    samples = rng.choices(phrases, k=800)
    docs_df = create_documents_df(
        spark, [random_text_containing(rng, phrase) for phrase, _ in samples] + [None]
    )
    labels = [
        *enumerate(label for _, label in samples),
        (800, 0),
        (None, 1),
        (0, None),
        (900, 1),
    ]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    return ToxicityLearner().fit(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels)
    )


def test_learns_words_and_word_order(spark, model):
    rng = random.Random(2)
    phrases = ["GRUMBLETOAD!!", "Soggy, muffin", "muffin soggy", "unheard"] * 50
    scored_df = with_toxicity(
        create_documents_df(
            spark, [random_text_containing(rng, phrase) for phrase in phrases]
        ),
        model,
    )
    assert (
        np.mean(
            (np.array(collect_sorted_by_id(scored_df, "toxicity")) >= 0.5)
            == [True, True, False, False] * 50
        )
        >= 0.97
    )


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, "w1 " * 200_000 + "grumbletoad"]
    *edge_case_scores, long_text_score = collect_sorted_by_id(
        with_toxicity(
            with_conflicting_columns(create_documents_df(spark, texts)), model
        ),
        "toxicity",
    )
    assert (
        len(set(edge_case_scores)) == 1
        and 0 <= edge_case_scores[0] < 0.5 < long_text_score <= 1
    )


def test_invalid_utf8_bytes_separate_words(spark, model):
    # The texts are corrupted on purpose.
    rows = [
        (0, b"w1\xff\xfegrumbletoad \xc3", 1),
        (1, b"w1 grumbletoad", 1),
        (2, b"\xff", 0),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary, toxic int")
    docs_df = docs_df.withColumn("text", col("text").cast("string"))
    corrupt_score, valid_score, blank_score = collect_sorted_by_id(
        with_toxicity(docs_df, model), "toxicity"
    )
    assert blank_score < 0.5 < corrupt_score == valid_score
    assert (
        len(ToxicityLearner(fewest_texts=2, steps=2).fit(docs_df, docs_df).buckets) == 2
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    float32_network = WordCnn.untrained(rng.random(12), 3, (1, 2, 3), 2, rng)
    network = WordCnn(
        **{name: x.astype(float) for name, x in float32_network.weights().items()},
        widths=float32_network.widths,
    )
    network.thresholds[:] = -0.1
    texts = [rng.integers(12, size=size) for size in (0, 1, 5, 9)]
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        probabilities = network.probabilities(
            np.stack([network.strongest_windows(text) for text in texts])
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients, word_ids = network.gradients(
        np.stack([network.strongest_windows(text) for text in texts]), labels
    )
    for name, weights in network.weights().items():
        perturbation = rng.normal(size=weights.shape) * (weights != 0) * 1e-7
        initial_loss = compute_loss()
        weights += perturbation
        delta = perturbation[word_ids] if name == "embeddings" else perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )
    assert not gradients["embeddings"][word_ids == PADDING_ID].any()


def test_calibrates_thresholds_per_language(spark):
    groups = [
        ("low", 0.1, 0),
        ("low", 0.305, 1),
        (None, 0.705, 0),
        (None, 0.9, 1),
        ("unsure", 0.3, 1),
    ]
    rows = [(doc_id, *groups[doc_id % 5]) for doc_id in range(100)]
    scored_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, lang string, toxicity double, toxic int"
        )
    )
    flags_df = with_toxicity_flags(
        scored_df, calibrate_thresholds(scored_df, scored_df)
    )
    assert collect_sorted_by_id(flags_df, "threshold", "flagged")[:5] == [
        (0.3, False),
        (0.3, True),
        (0.71, False),
        (0.71, True),
        (0.5, False),
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    examples_df = spark.range(3_000).select(
        (col("id") % 10 == 0).cast("int").alias("label"),
        lpad(col("id"), 100, "x").alias("text"),
    )
    sample = sample_texts(examples_df, 10_000)
    assert np.bincount(sample["label"]).tolist() == [50, 50]
    assert sample == sample_texts(examples_df.repartition(5), 10_000)


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    empty_model = ToxicityLearner().fit(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        with_toxicity(create_documents_df(spark, ["grumbletoad"]), empty_model)
        .first()
        .toxicity
        < 0.5
    )
    assert with_toxicity(create_documents_df(spark, []), empty_model).collect() == []
