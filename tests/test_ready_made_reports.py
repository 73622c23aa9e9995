"""Tests for built-in queries that fit no model: hand-computed results and output tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, get, lit
from plimsoll.operators.quantiles import QUARTILES, bracketed_quantiles
from plimsoll.operators.splits import stratified_split
from plimsoll.queries import encoding, evaluation, features, profiles
from plimsoll.schema import ID
from plimsoll.session import get_case_sensitive_session, create_small_dataframe
from plimsoll.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def by_hand(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("by-hand"))
    scores = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.3), (0, 0.1), (None, 0.8), (1, None)]
    create_small_dataframe(
        spark,
        [(i, "m", *score) for i, score in enumerate(scores)],
        "passenger_id long, model_name string, survived int, probability double",
    ).write.parquet(table_path(data_dir, "score_log"))
    passenger_rows = [
        (1, 20.0, 1.0),
        (1, 40.0, 2.0),
        (1, None, 3.0),
        (1, None, 4.0),
        (1, None, 100.0),
    ]
    passengers_df = create_small_dataframe(
        spark, passenger_rows, "survived int, age double, fare double"
    )
    passengers_df.write.parquet(table_path(data_dir, "passengers"))
    return data_dir


def test_curves_and_classification_report_match_hand_computed_values(spark, by_hand):
    roc = (
        evaluation.roc_curve(spark, by_hand)
        .orderBy("point_no")
        .select("fpr", "tpr")
        .collect()
    )
    assert np.allclose(roc, [(0, 0), (0, 1 / 3), (1 / 2, 2 / 3), (1 / 2, 1), (1, 1)])
    pr = (
        evaluation.pr_curve(spark, by_hand)
        .orderBy("point_no")
        .select("precision_at", "recall_at")
        .collect()
    )
    assert np.allclose(pr, [(1, 1 / 3), (2 / 3, 2 / 3), (3 / 4, 1), (3 / 5, 1)])
    report = evaluation.classification_report(spark, by_hand).toPandas()
    assert sorted(report.filter(like="f1").iloc[:, 0]) == pytest.approx(
        [1 / 2, 7 / 12, 0.6, 0.6, 2 / 3]
    )


def test_fare_box_stats_returns_summary_and_writes_outliers(spark, by_hand, tmp_path):
    assert profiles.fare_box_stats(spark, by_hand, str(tmp_path)).collect() == [
        (1, 5, 2, 3, 4, 1, 4, 0, 1)
    ]
    assert pd.read_parquet(tmp_path / "fare_outliers")["fare"].tolist() == [100]


def test_age_density_matches_gaussian_kde(spark, by_hand):
    curve = profiles.age_density_by_outcome(spark, by_hand).toPandas()
    bandwidth = math.sqrt(200) * 2**-0.2
    kernel_sum = sum(
        np.exp(-0.5 * ((curve["age"].to_numpy() - age) / bandwidth) ** 2)
        for age in (20, 40)
    )
    assert curve["density"].to_numpy() == pytest.approx(
        kernel_sum / (2 * bandwidth * math.sqrt(2 * math.pi))
    )
    assert (len(curve), curve["age"].min()) == (200, pytest.approx(20 - 3 * bandwidth))


def test_design_matrix_keeps_column_names_that_differ_only_in_case(
    spark, passengers, tmp_path
):
    sex_expr = get(lit(["FEMALE", "Male", "female", "male"]), (col(ID) % 4).cast("int"))
    passengers.withColumn("sex", sex_expr).write.parquet(
        table_path(str(tmp_path), "passengers")
    )
    long_df = encoding.dummies_drop_first(spark, str(tmp_path), str(tmp_path))
    wide_df = get_case_sensitive_session(spark).read.parquet(
        str(tmp_path / "design_matrix")
    )
    assert {row.column_name for row in long_df.collect()} == set(wide_df.columns[1:])
    actual = wide_df.select(col(ID) % 4, "sex_Male", "sex_male").distinct().collect()
    assert sorted(actual) == [(0, 0, 0), (1, 1, 0), (2, 0, 0), (3, 0, 1)]


def test_bracketed_quartiles_are_exact(spark):
    df = spark.range(50_002).selectExpr(
        "if(id % 3 = 0, 7.5D, if(id % 11 = 0, NULL, hash(id) / 1000)) AS x"
    )
    actual = bracketed_quantiles(df, "x", QUARTILES)
    expected = df.toPandas()["x"].quantile([0.25, 0.5, 0.75]).tolist()
    assert [actual.q1, actual.q2, actual.q3] == pytest.approx(expected, rel=1e-14)
