"""Tests for the maximum-entropy language model and its unigram baseline."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from plimsoll.llm.class_tree import ClassTree
from plimsoll.llm.lm_scoring import TextModelLearner, _hash_texts
from plimsoll.llm.maxent import FEATURES, MaxEnt, Tokens, _sum_by_row
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)

SMALL_LEARNER = TextModelLearner(classes=4, table_bits=12, frequent_words=18)


def generate_sequential_text(rng: random.Random, num_words: int, step: int = 1) -> str:
    """Generate synthetic text in which each word is determined by the previous word."""
    start = rng.randrange(12)
    return " ".join(f"N{(start + step * i) % 12}" for i in range(num_words))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rare_texts = [f"rare{i} " * (i + 1) for i in range(12)]
    return (
        [generate_sequential_text(rng, rng.randint(5, 80)) for _ in range(900)]
        + rare_texts
        + EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return SMALL_LEARNER.fit(
        with_conflicting_columns(create_documents_df(spark, training))
    )


def test_counts_and_base_scores_match_smoothed_unigram_model(spark, training, model):
    counts = Counter(token for text in training for token in [*split_words(text), None])
    texts = [
        *training[-40:],
        "never met N3 RARE1",
        "same",
        "same",
        "n1 unknown " * 200_000,
    ]
    scores_df = model.score(
        with_conflicting_columns(
            create_documents_df(spark, texts, [None, *range(40), 41, 41, 42])
        )
    )
    actual = collect_sorted_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    for text, (*token_counts, base_score, score) in zip(texts, actual, strict=True):
        frequencies = [counts[token] for token in [*split_words(text), None]]
        assert token_counts == [
            len(frequencies),
            np.count_nonzero(frequencies),
            counts.total(),
        ]
        log_probs = (
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert (
            base_score == pytest.approx(math.fsum(log_probs), rel=1e-11)
            and -math.inf < score < 0
        )


def test_context_scores_fluent_text_above_unigram_baseline(spark, model):
    fluent_text, reversed_text = (
        generate_sequential_text(random.Random(2), 60, step) for step in (1, -1)
    )
    scores_df = model.score(create_documents_df(spark, [fluent_text, reversed_text]))
    (base, score), (reversed_base, reversed_score) = collect_sorted_by_id(
        scores_df, "base_score", "score"
    )
    assert base == pytest.approx(reversed_base) and reversed_score < base < 3 * score


def test_outcome_probabilities_sum_to_one(model):
    tokens = Tokens.of(np.array([1, 2, 3, 12, 25, 12]), np.array([4, 2]))
    total = sum(
        np.exp(
            model.maxent.log_probabilities(
                replace(tokens, outcomes=np.full(6, outcome))
            )
        )
        for outcome in range(model.counts.count() + 1)
    )
    assert total == pytest.approx(np.ones(6), rel=1e-5)


@pytest.mark.parametrize("frequent_words", [TextModelLearner.frequent_words, 100])
def test_context_distinguishes_rare_words(spark, frequent_words):
    # Synthetic vocabulary: 1,200 fillers are more frequent than the pairs, and each cue has a unique answer.
    rng = random.Random(3)
    fillers = [f"filler{i}" for i in range(1_200)]
    texts = [" ".join(rng.sample(fillers, len(fillers))) for _ in range(160)]
    texts += [
        " ".join(f"cue{i} answer{i}" for i in rng.sample(range(20), 20))
        for _ in range(150)
    ]
    fitted_model = TextModelLearner(frequent_words=frequent_words).fit(
        create_documents_df(spark, texts)
    )
    test_texts = [
        f"cue{i} answer{(i + shift) % 20}" for shift in (0, 1) for i in range(20)
    ]
    base_scores, scores = np.array(
        collect_sorted_by_id(
            fitted_model.score(create_documents_df(spark, test_texts)),
            "base_score",
            "score",
        )
    ).T
    assert base_scores[:20] == pytest.approx(base_scores[20:])
    assert (scores[:20] - scores[20:]).min() > math.log10(2)


def test_training_words_have_unique_ranks(model):
    ranked = sorted(
        model.counts.collect(), key=lambda row: (-row["count"], row["word"].encode())
    )
    assert [row["rank"] for row in ranked] == list(range(model.vocabulary.n_distinct))


@pytest.mark.parametrize("width", [2, 5, 32])
def test_untrained_model_returns_unigram_probabilities(width):
    masses = np.array([900_000, 5_000, 70, 3, 2, 1])
    repeats = np.array([1, 40, 1_500, 9_000, 60_001, 1])
    tree = ClassTree(masses, repeats, width)
    tokens = Tokens.of(np.arange(tree.size), np.array([tree.size]))
    probabilities = np.exp(
        MaxEnt.untrained(tree, 8, FEATURES).log_probabilities(tokens)
    )
    assert np.allclose(
        probabilities,
        np.repeat(masses, repeats) / (masses @ repeats),
        rtol=1e-5,
        atol=0,
    )
    assert tree.biases.size < tree.size / 20


def test_errors_are_summed_per_row():
    rng = np.random.default_rng(1)
    rows = rng.zipf(1.5, (4, 700)) % 50
    errors = rng.normal(size=(700, 3))
    expected = np.zeros((50, 3))
    np.add.at(expected, rows, np.broadcast_to(errors, (4, 700, 3)))
    unique_rows, counts, totals = _sum_by_row(rows, errors)
    assert np.allclose(totals, expected[unique_rows]) and counts.sum() == rows.size


def test_empty_training_set_makes_all_tokens_unknown(spark):
    empty_model = SMALL_LEARNER.fit(create_documents_df(spark, []))
    assert empty_model.score(create_documents_df(spark, ["two words"])).collect() == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]
    assert empty_model.score(create_documents_df(spark, [])).collect() == []


def test_score_training_reuses_ranks_from_fit_without_join(spark, training, model):
    docs_df = create_documents_df(spark, training)
    columns = ("n_tokens", "n_known", "base_score", "score")
    keyed_model = SMALL_LEARNER.fit(docs_df, key="doc_id")
    scores_df = keyed_model.score_training()
    assert "Join" not in scores_df._jdf.queryExecution().executedPlan().toString()
    assert np.array(collect_sorted_by_id(scores_df, *columns)) == pytest.approx(
        np.array(collect_sorted_by_id(keyed_model.score(docs_df), *columns))
    )
    with pytest.raises(ValueError, match="fitted with a key"):
        model.score_training()


def test_text_hash_matches_spark_xxhash64(spark):
    table = (
        create_documents_df(spark, [None, "", "é", "word " * 30])
        .selectExpr("text", "xxhash64(text)")
        .toArrow()
    )
    assert _hash_texts(table[0].combine_chunks()).tolist() == table[1].to_pylist()


@pytest.mark.parametrize("largest", [1, 15, 60])
def test_scores_match_softmax_of_clipped_weights(largest):
    rng = np.random.default_rng(2)
    tree = ClassTree(np.array([9, 4, 1]), np.array([1, 2, 1]), 4)
    maxent = MaxEnt.untrained(tree, 4, FEATURES)
    maxent.weights[:] = weight_row = largest * np.array([1, -0.1, 0.6, 0])
    tokens = Tokens.of(rng.integers(0, 4, 50), np.array([50]))
    unnormalized = np.array([9, 4, 4, 1]) * np.exp(
        (len(FEATURES) * weight_row).clip(-30, 30)
    )
    initial_log_probs = maxent.log_probabilities(tokens)
    assert initial_log_probs == pytest.approx(
        np.log(unnormalized / unnormalized.sum())[tokens.outcomes], abs=1e-5
    )
    maxent.learn(tokens, 0.1)
    assert maxent.log_probabilities(tokens).sum() > initial_log_probs.sum()
