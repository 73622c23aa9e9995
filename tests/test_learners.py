"""Each learner is checked against its defining equations or by held-out accuracy."""

import math
import time
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from plimsoll.models.base import Learner, TrainingSet, fit_learners
from plimsoll.models.inputs import INPUTS, InputEncoder
from plimsoll.models.task import SURVIVAL
from plimsoll.models.trees import Forest, Tree
from plimsoll.session import map_concurrently, create_small_dataframe
from plimsoll.settings import CONCURRENT_JOBS
from plimsoll.sources.tables import read_table
from tests.support import limits


@pytest.fixture(scope="module")
def prepared(passengers):
    return SURVIVAL.prepare(passengers)


@pytest.fixture(scope="module")
def matrix(prepared):
    pdf = prepared.training.as_arrays().toPandas()
    return np.array(pdf[INPUTS].tolist()), pdf["label"].to_numpy()


def probabilities(scorer, training) -> np.ndarray:
    return (
        scorer.score(training.as_arrays(), "p").select("p").toPandas()["p"].to_numpy()
    )


def make_training_set(spark, *rows):
    return TrainingSet.of(
        create_small_dataframe(spark, rows, f"y int, {INPUTS} array<double>"),
        "y",
        width=1,
    )


def test_unpruned_forest_matches_spark_ml(prepared):
    training = prepared.training
    df = training.weighted(training.counts.balanced_weight("label"))
    reference_model = RandomForestClassifier(
        numTrees=9, maxDepth=6, minInstancesPerNode=3, weightCol="weight", seed=1
    ).fit(df)
    scorer = Forest(n_trees=9, max_depth=6, min_split=2, min_leaf=3, seed=1).fit(
        training
    )
    expected = (
        reference_model.transform(df)
        .select(vector_to_array("probability")[1].alias("p"))
        .toPandas()
    )
    assert probabilities(scorer, training) == pytest.approx(expected["p"].to_numpy())
    assert scorer.importances()["forest"] == pytest.approx(
        reference_model.featureImportances.toArray()
    )


def test_node_below_min_split_is_not_split(prepared):
    training = prepared.training
    num_rows = sum(prepared.training.counts)
    deep = Tree(max_depth=None)
    unsplit, split_once = (
        replace(deep, min_split=min_split) for min_split in (num_rows + 1, num_rows)
    )
    trees = [
        scorer.groves[0].trees[0]
        for scorer in fit_learners([deep, unsplit, split_once], training)
    ]
    assert trees[0].depth > 7
    assert [tree.numNodes for tree in trees[1:]] == [1, 3]


def test_nested_pools_share_fit_concurrency_limit(spark, prepared):
    active_fits, concurrency_samples = [], []

    @dataclass(frozen=True)
    class SlowLearner(Learner):
        no: int

        @classmethod
        def fit_family(cls, learners, training):
            active_fits.append(None)
            time.sleep(0.2)
            concurrency_samples.append(len(active_fits))
            return [active_fits.pop()]

    with limits(spark, {CONCURRENT_JOBS: 3}):
        learners = [SlowLearner(i) for i in range(3)]
        map_concurrently(
            spark, lambda _: fit_learners(learners, prepared.training), range(3)
        )
    assert len(concurrency_samples) == 9 and max(concurrency_samples) == 3


def test_high_cardinality_column_is_encoded_and_stored_sparsely(spark):
    df = spark.range(20_000).selectExpr("id", "int(id % 2) AS y", "string(id) AS title")
    encoder = InputEncoder(["title"], ["id"]).fit(df)
    training = TrainingSet.of(
        encoder.transform(df.where("id = 9999")), "y", len(encoder.input_names)
    )
    vector = training.rows.first().features
    assert vector.size == 20_001 and dict(zip(vector.indices, vector.values)) == {
        19_999: 1,
        20_000: 9999,
    }
