"""Splits and folds have exact sizes, are random, and do not depend on row order or partitioning."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from plimsoll.operators import splits
from plimsoll.queries.encoding import family_survival_out_of_fold
from plimsoll.schema import FAMILY_KEY, ID, LABEL
from tests.support import column


def make_labelled_df(spark, zeros, ones):
    return spark.range(zeros + ones).select(
        "id", (col("id") >= zeros).cast("int").alias("y")
    )


@pytest.mark.parametrize("size", [0, 1, 5, 6, 1_003])
def test_random_split_rounds_test_size_up(spark, size):
    counts = Counter(
        column(splits.random_split(spark.range(size), "id"), "split_name", "id")
    )
    assert (counts["test"], counts["train"]) == (
        math.ceil(size / 5),
        size - math.ceil(size / 5),
    )


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    def get_test_ids(df, seed):
        split_df = splits.random_split(df, "id", seed=seed)
        return {row.id for row in split_df.where("split_name = 'test'").collect()}

    df = spark.range(5_000)
    test_ids = get_test_ids(df, 42)
    other_seed_ids = get_test_ids(df, 43)
    assert test_ids == get_test_ids(df.orderBy(desc("id")).repartition(5), 42)
    assert len(other_seed_ids) == len(test_ids)
    assert 140 < len(test_ids & other_seed_ids) < 260
    assert np.mean(list(test_ids)) == pytest.approx(2_500, abs=170)


@pytest.mark.parametrize(
    ("zeros", "ones"), [(0, 7), (1, 1), (2, 2), (15, 5), (75, 50), (611, 390)]
)
def test_stratified_split_preserves_class_proportions_rounding_half_down(
    spark, zeros, ones
):
    split_df = splits.stratified_split(make_labelled_df(spark, zeros, ones), "id", "y")
    counts = Counter((row.split_name, row.y) for row in split_df.collect())
    for name, fraction in (("test", Fraction(1, 5)), ("validation", Fraction(3, 20))):
        size = math.ceil(fraction * (zeros + ones))
        positives = math.ceil(Fraction(size * ones, zeros + ones) - Fraction(1, 2))
        assert (counts[name, 0], counts[name, 1]) == (size - positives, positives)
        zeros = zeros - counts[name, 0]
        ones = ones - positives
    assert (counts["train", 0], counts["train", 1]) == (zeros, ones)


@pytest.mark.parametrize(("zeros", "ones"), [(3, 3), (0, 11), (13, 2), (604, 398)])
def test_fold_sizes_differ_by_at_most_one(spark, zeros, ones):
    assignments = splits.stratified_folds(
        make_labelled_df(spark, zeros, ones), "id", "y"
    ).collect()
    for labels in ({0}, {1}, {0, 1}):
        sizes = [
            sum(row.fold_no == fold and row.y in labels for row in assignments)
            for fold in range(1, 6)
        ]
        assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == zeros + ones


def test_fold_assignments_are_independent_across_repeats(spark):
    assignments = splits.repeated_stratified_folds(
        make_labelled_df(spark, 6_000, 4_000), "id", "y"
    ).toPandas()
    assert set(assignments.groupby(["repeat_no", "fold_no", "y"]).size()) == {600, 400}
    folds = assignments.pivot(index="id", columns="repeat_no", values="fold_no")
    assert folds.shape == (10_000, 5)
    for repeat_no in range(2, 6):
        overlaps = pd.crosstab(folds[repeat_no - 1], folds[repeat_no]).to_numpy()
        assert 60 < overlaps.min() and overlaps.max() < 140


def test_extra_refinement_passes_produce_same_folds(spark, monkeypatch):
    df = make_labelled_df(spark, 3_000, 2_000)
    expected = column(splits.stratified_folds(df, "id", "y"), "fold_no", "id")
    monkeypatch.setattr(splits, "_LAST_PASS_ROWS", 0)
    assert column(splits.stratified_folds(df, "id", "y"), "fold_no", "id") == expected


def test_stratified_folds_rejects_non_binary_labels(spark):
    with pytest.raises(Exception, match="y must be 0 or 1"):
        splits.stratified_folds(
            spark.range(9).withColumn("y", col("id") % 3), "id", "y"
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_out_of_fold_family_rates_use_only_other_folds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    encoded_pdf = family_survival_out_of_fold(spark, data_dir).toPandas()
    pdf = pd.read_parquet(f"{data_dir}/passengers.parquet").merge(
        encoded_pdf, on=ID, how="left"
    )
    keys = pdf[list(FAMILY_KEY)].to_numpy(float)
    folds = pdf["fold_no"].to_numpy()
    oof_family_mask = (keys[:, None] == keys).all(axis=2) & (folds[:, None] != folds)
    sizes = oof_family_mask.sum(axis=1)
    expected_rates = np.where(
        sizes >= 2, oof_family_mask @ pdf[LABEL].to_numpy() / sizes.clip(min=1), 0.5
    )
    assert pdf["family_rows"].tolist() == sizes.tolist()
    assert pdf["family_survival"].to_numpy() == pytest.approx(expected_rates)
