"""Batch scoring of shallow forests fitted on large datasets matches Spark ML's row-wise scoring."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from plimsoll.models.trees import Forest, ForestScorer
from plimsoll.settings import UNBINNED_ROWS
from tests.support import limits, synthetic_row_probabilities


@pytest.mark.parametrize(
    "forest", [Forest(3, max_depth=10, min_split=2, min_leaf=1), Forest(2, 1, 10_000)]
)
def test_forest_batch_scoring_matches_spark_ml(spark, few_valued, monkeypatch, forest):
    with limits(spark, {UNBINNED_ROWS: 0}):
        scorer = forest.fit(few_valued)
    expected = synthetic_row_probabilities(spark, ForestScorer("forest", scorer.groves))
    monkeypatch.setattr(RandomForestClassificationModel, "transform", None)
    actual = synthetic_row_probabilities(spark, scorer)
    assert actual == pytest.approx(expected, abs=1e-14)
    assert np.array_equal(
        synthetic_row_probabilities(spark, scorer, size=1), actual[:1]
    )
