"""Tests that deep trees trained in chunks match Spark ML regardless of chunk size."""

import numpy as np
import pytest

from plimsoll.models.base import TrainingSet, fit_learners
from plimsoll.models.inputs import INPUTS
from plimsoll.models.trees import Tree
from plimsoll.session import create_small_dataframe
from plimsoll.settings import BRANCH_BINS, UNBINNED_ROWS
from tests.support import limits

CHUNKED_TRAINING_CONF = {UNBINNED_ROWS: 0, BRANCH_BINS: 7 * 1_500}


def collect_probabilities_by_inputs(scored_df) -> dict:
    return {tuple(inputs): p for inputs, p in scored_df.select(INPUTS, "p").collect()}


def test_weighted_tree_leaves_match_spark_ml(spark, few_valued):
    tree = Tree(max_depth=None, min_leaf=40, balanced=True)
    df = few_valued.as_arrays()

    # Two candidate splits at one node have identical counts. Weight rounding breaks the tie in Spark ML.
    def fit_sorted_probabilities() -> np.ndarray:
        return np.sort(tree.fit(few_valued).score(df, "p").select("p").toArrow()["p"])

    expected = fit_sorted_probabilities()
    with limits(spark, CHUNKED_TRAINING_CONF):
        assert np.allclose(fit_sorted_probabilities(), expected, rtol=0, atol=1e-12)


def test_loaded_tree_batch_and_streaming_scores_match(spark, few_valued, tmp_path):
    with limits(spark, CHUNKED_TRAINING_CONF):
        scorer = Tree(max_depth=None).fit(few_valued)
    df = few_valued.as_arrays()
    base_dir = str(tmp_path)
    expected = collect_probabilities_by_inputs(scorer.score(df, "p"))
    assert scorer.pieces.count() >= 4
    assert expected == pytest.approx(
        collect_probabilities_by_inputs(
            df.groupBy(INPUTS).avg("label").toDF(INPUTS, "p")
        ),
        abs=0.5,
    )

    scorer.save(f"{base_dir}/tree")
    loaded = type(scorer).load(f"{base_dir}/tree")
    assert collect_probabilities_by_inputs(loaded.score(df, "p")) == expected
    assert loaded.score(df.limit(0), "p").collect() == []

    df.write.parquet(f"{base_dir}/rows")
    writer = loaded.score(
        spark.readStream.schema(df.schema).parquet(f"{base_dir}/rows"), "p"
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{base_dir}/progress"
    )
    writer.start(f"{base_dir}/scored").awaitTermination()
    assert (
        collect_probabilities_by_inputs(spark.read.parquet(f"{base_dir}/scored"))
        == expected
    )


@pytest.mark.parametrize("labels", [(0, 0, 1, 1, 1), (1, 1, 1, 1, 1)])
def test_shallow_trees_handle_non_finite_values_and_single_class(spark, labels):
    values = [[-np.inf], [1.0], [2.0], [np.inf], [np.nan]]
    df = create_small_dataframe(
        spark, zip(labels, values), f"y int, {INPUTS} array<double>"
    )
    with limits(spark, CHUNKED_TRAINING_CONF):
        (scorer,) = fit_learners([Tree(max_depth=None)], TrainingSet.of(df, "y", 1))
    assert sorted(scorer.score(df, "p").select("y", "p").collect()) == list(
        zip(labels, labels)
    )
