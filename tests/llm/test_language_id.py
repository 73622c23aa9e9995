"""Tests for language identification, using two synthetic languages that differ only in letter order."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plimsoll.llm.byte_gru import PADDING, ByteGru
from plimsoll.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    with_language,
    with_language_spans,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
)


def generate_language_text(rng: random.Random, language: str, num_words: int) -> str:
    letters = "abcdéf" if language == "up" else "fédcba"
    return " ".join(
        (letters * 3)[rng.randrange(6) :][: rng.randint(3, 8)] for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_language_text(rng, language, 30), language)
        for language in ("up", "down") * 30
    ]
    rows += [(None, "up"), ("", "silent"), ("123", "digits"), ("unlabelled", None)]
    docs_df = spark.createDataFrame(rows, "text string, lang string")
    return fit_language_model(with_conflicting_columns(docs_df), steps=200)


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = ["up", "down"] * 20
    docs_df = create_documents_df(
        spark,
        [
            generate_language_text(rng, language, rng.randint(3, 90))
            for language in languages
        ],
    )
    assert model.languages == ("down", "up")
    assert collect_sorted_by_id(with_language(docs_df, model), "lang_pred") == languages


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    prefix = generate_language_text(rng, "up", 20_000)
    docs_df = create_documents_df(
        spark, [f"{prefix} {generate_language_text(rng, 'down', 60_000)}", None]
    )
    (language, score), _ = collect_sorted_by_id(
        with_language(docs_df, model), "lang_pred", "lang_score"
    )
    assert language == "down" and score == pytest.approx(0.75, abs=0.03)

    spans, null_text_spans = collect_sorted_by_id(
        with_language_spans(docs_df, model), "lang_spans"
    )
    num_up_bytes = sum(span.end - span.start for span in spans if span.lang == "up")
    assert (
        num_up_bytes == pytest.approx(len(prefix.encode()), rel=0.02)
        and null_text_spans == []
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [None, "", " 12 !? 🙂", "abcdéf", "abcdéf", "字"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [1, 2, 3, 4, 4, 5])
    )
    predictions = collect_sorted_by_id(
        with_language(docs_df, model), "lang_pred", "lang_score"
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert all(
        language in model.languages and 0.5 <= score <= 1
        for language, score in predictions[3:]
    )

    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_by_id(
        filtered_df, "doc_id"
    ) == [4, 4, 5]
    mixed_language_df = create_documents_df(spark, ["abcdéf " * 99 + "fédcba " * 99])
    assert filter_by_language_score(mixed_language_df, model, min_score=0.7).isEmpty()


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(
        create_documents_df(spark, []).withColumn("lang", lit("en"))
    )
    assert with_language(create_documents_df(spark, []), empty_model).collect() == []
    assert collect_sorted_by_id(
        with_language(create_documents_df(spark, ["text"]), empty_model), "lang_pred"
    ) == ["und"]
    assert collect_sorted_by_id(
        filter_by_language_score(
            create_documents_df(spark, ["text", "1"]), empty_model
        ),
        "text",
    ) == ["text"]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(x.astype(float) * 3 for x in vars(ByteGru.untrained(4, 3, rng)).values())
    )
    windows = rng.integers(5, size=(7, 3))
    labels = np.array([2, 0, 1])
    windows[4:, 1] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, labels, range(3)][windows != PADDING]
        ).mean()

    for name, gradient in network.gradients(windows, labels).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        if name == "inputs":
            perturbation[:, :, PADDING] = 0
        baseline_loss = compute_loss()
        vars(network)[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_padding_does_not_affect_probabilities():
    network = ByteGru.untrained(4, 3, np.random.default_rng(1))
    padded = np.array([[5], [6], [7], [PADDING], [PADDING]])
    assert np.array_equal(
        network.probabilities(padded)[:3], network.probabilities(padded[:3])
    )
