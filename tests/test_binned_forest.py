"""Tests for binned forest training, which uses Spark ML's algorithm without per-row, per-tree state."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from plimsoll.models import binned, binned_forest
from plimsoll.models.growth import GrowingTree
from plimsoll.models.trees import Forest, ForestScorer, Tree
from plimsoll.settings import UNBINNED_ROWS
from tests.support import fitted_probabilities, limits


@pytest.mark.parametrize(
    "tree",
    [
        Tree(max_depth=4, min_leaf=60, balanced=True),
        Tree(min_leaf=20, criterion="entropy"),
    ],
)
def test_tree_without_sampling_matches_spark_ml(few_valued, tree):
    expected = tree.fit(few_valued)
    actual = ForestScorer("tree", [binned_forest.grow_forest(tree, few_valued)])
    assert fitted_probabilities(actual, few_valued) == pytest.approx(
        fitted_probabilities(expected, few_valued)
    )
    assert actual.importances()["tree"] == pytest.approx(expected.importances()["tree"])


def test_forest_is_close_to_spark_ml_regardless_of_batching(
    spark, few_valued, monkeypatch
):
    forest = Forest(max_depth=5, min_split=2)
    expected = fitted_probabilities(forest.fit(few_valued), few_valued)
    monkeypatch.delattr(RandomForestClassifier, "_create_model")
    with limits(spark, {UNBINNED_ROWS: 0}):
        actual = fitted_probabilities(forest.fit(few_valued), few_valued)
        monkeypatch.setattr(binned, "_FEWEST_ROWS_PER_TASK", 1)
        monkeypatch.setattr(binned, "_MOST_COLLECTED", 1)
        monkeypatch.setattr(binned_forest, "_CELLS_PER_PASS", 10_000)
        monkeypatch.setattr(binned_forest, "_FEW_CELLS", 0)
        assert (
            fitted_probabilities(forest.fit(few_valued), few_valued).tolist()
            == actual.tolist()
        )
    assert np.abs(actual - expected).mean() < 0.02


def test_each_tree_uses_one_bootstrap_sample_and_respects_min_node_sizes(
    spark, few_valued, tmp_path
):
    with limits(spark, {UNBINNED_ROWS: 0}):
        scorer = Forest(n_trees=30, min_split=200, min_leaf=40).fit(few_valued)
    scorer.save(str(tmp_path / "forest"))
    nodes = (
        spark.read.parquet(str(tmp_path / "forest/grove-0/data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_sizes = {(node.treeID, node.id): node.rawCount for node in nodes}
    for node in nodes:
        if node.leftChild >= 0:
            children_size = (
                node_sizes[node.treeID, node.leftChild]
                + node_sizes[node.treeID, node.rightChild]
            )
            assert 200 <= node.rawCount == children_size
    root_sizes = [node_sizes[tree_id, 0] for tree_id in range(30)]
    assert min(node_sizes.values()) >= 40 and np.mean(root_sizes) == pytest.approx(
        6_000, rel=0.01
    )
    assert np.std(root_sizes) == pytest.approx(6_000**0.5, rel=0.4)

    loaded = ForestScorer.load(str(tmp_path / "forest"))
    assert np.array_equal(
        *(fitted_probabilities(model, few_valued) for model in (scorer, loaded))
    )


@pytest.mark.parametrize("few_cells", [0, 10**6])
def test_bundled_and_unbundled_histograms_match(monkeypatch, few_cells):
    monkeypatch.setattr(binned_forest, "_FEW_CELLS", few_cells)
    rng = np.random.default_rng(1)
    num_bins = np.array([2, 30, 1, 20, 5, 32])
    tree = GrowingTree(6, 2)
    bundles = list(
        binned._bundle_features(
            rng.integers(0, num_bins[:, None], (6, 40_001)).astype(np.uint8)
        )
    )
    labels = (np.arange(40_001) > 25_002).astype(np.uint8)
    for level in range(6):
        candidates = tree.trials(level, num_bins, 3, rng)
        histograms = []
        plan = binned_forest._HistogramPlan(tree, candidates, level, num_bins)
        for prefers_bundles in (lambda *_: False, lambda *_: True):
            monkeypatch.setattr(plan, "prefers_bundles", prefers_bundles)
            histograms.append(
                binned_forest._count_by_cell(
                    [plan], [(1, 0)], num_bins, 0, labels, bundles
                )
            )
        assert histograms[0].any() and np.array_equal(*histograms)
        tree.split(
            candidates,
            histograms[0],
            lambda left, _: rng.random(len(left)),
            min_leaf=500,
        )
