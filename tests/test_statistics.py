"""Check metrics and significance tests on hand-computed cases, and approximations against exact values."""

import math

import numpy as np
import pandas as pd
import pytest

from plimsoll.functions.confusion import matthews_correlation
from plimsoll.models.evaluator import ConfusionEvaluator
from plimsoll.operators import curves, metrics
from plimsoll.queries import evaluation, profiles
from plimsoll.queries.drift import approx_drift_ks
from plimsoll.schema import FAMILY_KEY, LABEL
from plimsoll.session import create_small_dataframe
from tests.support import column, pairwise_auc

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize(
    "folder", ["medium_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ten_scores(spark):
    labels = [1, 0, 1, 1, 0, 1, 0, 0, 0, 0]
    scores = [9, 8, 8, 6, 5, 4, 3, 3, 2, 1]
    return create_small_dataframe(
        spark, [(y, p / 10) for y, p in zip(labels, scores)], "y int, p double"
    )


def values(spark, dtype, *items):
    return create_small_dataframe(spark, [(item,) for item in items], f"x {dtype}")


def test_metrics_match_hand_computed_values(ten_scores):
    row = metrics.evaluate(ten_scores, [], "y", "p").first()
    assert (row.tn, row.fp, row.fn, row.tp) == (5, 1, 1, 3)
    actual = (
        row.accuracy,
        row.balanced_accuracy,
        row.mcc,
        row.roc_auc,
        row.average_precision,
    )
    assert actual == pytest.approx(
        (0.8, 0.791667, 0.583333, 0.854167, 0.770833), abs=1e-6
    )


def test_confusion_evaluator_computes_given_metric(ten_scores):
    evaluator = ConfusionEvaluator(matthews_correlation, label="y", prediction="p")
    assert evaluator.evaluate(ten_scores) == pytest.approx(7 / 12)


def test_matthews_correlation_does_not_overflow_on_large_counts(spark):
    counts_df = create_small_dataframe(
        spark,
        [(5 * 10**12, 10**12, 10**12, 3 * 10**12)],
        "tn bigint, fp bigint, fn bigint, tp bigint",
    )
    assert metrics.with_metrics(counts_df).first().mcc == pytest.approx(7 / 12)


@PARAMETRIZE_DATA_DIRS
def test_approx_quartiles_are_within_rank_error_bound(spark, folder):
    pdf = pd.read_parquet(f"{folder}/passengers.parquet")
    actual = profiles.approx_quartiles(spark, folder).collect()
    assert len(actual) == 8
    for row in actual:
        non_null = pdf.loc[pdf[LABEL] == row.survived, row.feature].dropna()
        assert row.n == len(non_null)
        for level, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (non_null < estimate).sum() <= (level + 0.001) * row.n + 1
            assert (non_null <= estimate).sum() >= (level - 0.001) * row.n - 1


@PARAMETRIZE_DATA_DIRS
def test_approx_cardinalities_are_within_five_percent(spark, folder):
    pdf = pd.read_parquet(f"{folder}/passengers.parquet")
    actual = profiles.approx_category_cardinality(spark, folder).collect()
    assert len(actual) == 13
    for name, n_values, estimate in actual:
        non_null = pdf[list(FAMILY_KEY) if name == "family_key" else [name]].dropna()
        assert n_values == len(non_null)
        assert estimate == pytest.approx(
            len(non_null.drop_duplicates()), rel=0.05, abs=2
        )


@PARAMETRIZE_DATA_DIRS
def test_approx_roc_auc_is_close_to_exact(spark, folder):
    approx_df = evaluation.approx_roc_auc(spark, folder)
    exact_df = evaluation.ranking_metrics(spark, folder).select(*approx_df.columns)
    for actual, expected in zip(
        sorted(approx_df.collect()), sorted(exact_df.collect()), strict=True
    ):
        assert tuple(actual) == pytest.approx(tuple(expected), abs=0.002)


def test_approx_roc_auc_is_accurate_for_tightly_clustered_scores(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 6_000)
    scores = 0.5 + 1e-9 * (rng.normal(size=6_000) + labels).clip(min=0)
    df = create_small_dataframe(spark, zip(labels, scores), "y int, p double")
    estimate = curves.estimate_roc_auc(df, [], "y", "p").first().roc_auc
    assert estimate == pytest.approx(pairwise_auc(labels, scores), abs=0.002)


@PARAMETRIZE_DATA_DIRS
def test_approx_daily_ks_statistics_are_close_to_exact(spark, folder):
    train = pd.read_parquet(f"{folder}/passengers.parquet")
    feed = pd.read_parquet(f"{folder}/booking_feed.parquet").drop_duplicates(
        "message_id"
    )
    days = feed["sent_at"].dt.date
    actual = approx_drift_ks(spark, folder).collect()
    assert len(actual) == 4 * days.nunique()
    for row in actual:
        baseline, daily = (
            np.sort(pdf[row.feature].dropna())
            for pdf in (train, feed[days == row.sent_day])
        )
        grid = np.concatenate([baseline, daily])
        cdf_diff = baseline.searchsorted(grid, "right") / len(
            baseline
        ) - daily.searchsorted(grid, "right") / len(daily)
        assert (row.train_n, row.day_n) == (len(baseline), len(daily))
        assert row.statistic == pytest.approx(np.abs(cdf_diff).max(), abs=0.005)
