"""Tests that deep forests on large inputs are trained in chunks, never by Spark ML on the application heap."""

import numpy as np
from pyspark.ml.classification import RandomForestClassifier

from plimsoll.models import trees
from plimsoll.models.binned import BinnedRows
from plimsoll.models.inputs import INPUTS
from plimsoll.models.trees import Forest
from plimsoll.settings import UNBINNED_ROWS
from tests.support import limits


def get_inputs_with_ids(training_set):
    return training_set.as_arrays().selectExpr(
        "monotonically_increasing_id() AS id", INPUTS
    )


def collect_probabilities_by_id(scored_df) -> np.ndarray:
    return np.array(
        [p for _, p in sorted(scored_df.select("id", "probability").collect())]
    )


def test_deep_forest_is_close_to_spark_ml(spark, few_valued, monkeypatch):
    forest = Forest(20, max_depth=None, min_split=2, min_leaf=20)
    df = get_inputs_with_ids(few_valued)
    expected = collect_probabilities_by_id(
        forest.fit(few_valued).score(df, "probability")
    )
    monkeypatch.delattr(RandomForestClassifier, "_create_model")
    with limits(spark, {UNBINNED_ROWS: 0}):
        scorer = forest.fit(few_valued)
    assert (
        np.abs(
            collect_probabilities_by_id(scorer.score(df, "probability")) - expected
        ).mean()
        < 0.04
    )
    root_sizes = [top_tree.nodes["counts"][0].sum() for top_tree in scorer.trunks]
    assert abs(np.mean(root_sizes) - 6_000) < 60 and 40 < np.std(root_sizes) < 120
