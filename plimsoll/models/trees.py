"""Decision trees and random forests, stored as Spark ML models.

Spark ML holds all trees of a fit in one process, so a forest is trained as small subforests. A
hyperparameter search can then score and release one subforest at a time, and forests that differ
only in tree count share their first subforests. On large datasets, shallow subforests are trained on
binned features and score rows in batches; deep trees are trained and stored in chunks, outside Spark ML.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from plimsoll.functions.arithmetic import sum_columns
from plimsoll.models.base import Learner, Scorer, TrainingSet, with_probability
from plimsoll.models.binned_forest import grow_forest
from plimsoll.models.deep_trees import DeepScorer, grow_deep_trees
from plimsoll.models.growth import MAX_SHALLOW_DEPTH
from plimsoll.models.leaves import sum_leaf_values
from plimsoll.storage import copy_dir, scratch_folder

# The maximum tree depth Spark ML supports, used to represent "no limit".
MAX_DEPTH = 30

_SHALLOW_TREES_PER_BATCH = 100
_TREES_PER_DEEP_SUBFOREST = 20
_SEED_STEP = 1 << 24


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest that uses bootstrap samples and considers sqrt(n_features) features per split."""

    n_trees: int = 100
    max_depth: int | None = 7
    min_split: int = 15
    min_leaf: int = 7
    criterion: str = "gini"
    balanced: bool = True
    seed: int = 432

    name = "forest"
    randomised = True

    def parts(self) -> list["Forest"]:
        """Split the forest into subforests, each with its own seed."""
        size = (
            _SHALLOW_TREES_PER_BATCH
            if self._depth <= MAX_SHALLOW_DEPTH
            else _TREES_PER_DEEP_SUBFOREST
        )
        # Splitting a node always requires enough rows for two leaves.
        subforest = replace(self, min_split=max(self.min_split, 2 * self.min_leaf))
        return [
            replace(
                subforest,
                n_trees=min(size, self.n_trees - offset),
                seed=self.seed + offset * _SEED_STEP,
            )
            for offset in range(0, self.n_trees, size)
        ]

    def assemble(self, fitted: Mapping[Learner, Scorer]) -> Scorer:
        scorers = [fitted[part] for part in self.parts()]
        if isinstance(scorers[0], DeepScorer):
            return DeepScorer.of_groves(scorers)
        subforests = [subforest for scorer in scorers for subforest in scorer.groves]
        return ForestScorer(
            self.name, subforests, all(scorer.in_batches for scorer in scorers)
        )

    def combine(self, probabilities: Mapping[Learner, Column]) -> Column:
        return _weighted_subforest_mean(
            [(probabilities[part], part.n_trees) for part in self.parts()]
        )

    def family(self) -> Hashable:
        return replace(self, min_split=2)

    @classmethod
    def fit_family(
        cls, learners: Sequence["Forest"], training: TrainingSet
    ) -> list[Scorer]:
        deepest = max(learners, key=lambda learner: learner._depth)
        if training.is_large and MAX_SHALLOW_DEPTH < deepest._depth <= MAX_DEPTH:
            limits = [(learner._depth, learner.min_split) for learner in learners]
            # All subforests of a forest are trained on the same bins.
            return grow_deep_trees(deepest, limits, training, deepest.seed % _SEED_STEP)
        fitted = {}
        for depth in {learner._depth for learner in learners}:
            learners_at_depth = [
                learner for learner in learners if learner._depth == depth
            ]
            fitted.update(
                zip(learners_at_depth, cls._fit_one_depth(learners_at_depth, training))
            )
        return [fitted[learner] for learner in learners]

    @classmethod
    def _fit_one_depth(
        cls, learners: Sequence["Forest"], training: TrainingSet
    ) -> list["ForestScorer"]:
        first = learners[0]
        # A single tree makes too few passes to justify the cost of binning.
        use_bins = (
            training.is_large
            and cls.randomised
            and 0 < first._depth <= MAX_SHALLOW_DEPTH
        )
        model = (
            grow_forest(first, training) if use_bins else first._grow_unbinned(training)
        )
        min_splits = [
            learner.min_split
            for learner in learners
            if learner.min_split > 2 * learner.min_leaf
        ]
        pruned = (
            _prune_small_splits(training.rows.sparkSession, model, min_splits)
            if min_splits
            else {}
        )
        return [
            ForestScorer(cls.name, [pruned.get(learner.min_split, model)], use_bins)
            for learner in learners
        ]

    def _grow_unbinned(self, training: TrainingSet) -> RandomForestClassificationModel:
        classifier = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self._depth,
            minInstancesPerNode=self.min_leaf,
            impurity=self.criterion,
            bootstrap=self.randomised,
            featureSubsetStrategy="sqrt" if self.randomised else "all",
            cacheNodeIds=self.randomised,
            checkpointInterval=20,
            weightCol="weight",
            seed=self.seed,
        )
        weight = training.counts.balanced_weight("label") if self.balanced else lit(1.0)
        return classifier.fit(training.weighted(weight))

    @property
    def _depth(self) -> int:
        return MAX_DEPTH if self.max_depth is None else self.max_depth


@dataclass(frozen=True)
class Tree(Forest):
    """A single unweighted decision tree that uses all rows and considers all features at every split."""

    n_trees: int = 1
    max_depth: int | None = 5
    min_split: int = 2
    min_leaf: int = 1
    balanced: bool = False
    seed: int = 42

    name = "tree"
    randomised = False

    def family(self) -> Hashable:
        """Group trees across depths: without random sampling, a shallow tree is a truncated deeper one."""
        return replace(self, max_depth=None, min_split=2)


@dataclass(eq=False)
class ForestScorer(Scorer):
    """Scores a row by averaging its leaf's positive-class fraction over the trees of all subforests."""

    name: str
    groves: list[RandomForestClassificationModel]
    in_batches: bool = False

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        models = {f"_grove_{i}": model for i, model in enumerate(self.groves)}
        for score_col, model in models.items():
            if self.in_batches:
                df = df.withColumn(
                    score_col,
                    sum_leaf_values(df.sparkSession, model) / model.getNumTrees,
                )
            else:
                df = with_probability(df, model, score_col)
        mean = _weighted_subforest_mean(
            [(col(score_col), model.getNumTrees) for score_col, model in models.items()]
        )
        return df.withColumn(output_col, mean).drop(*models)

    def importances(self) -> dict[str, list[float]]:
        totals = np.sum(
            [
                model.getNumTrees * model.featureImportances.toArray()
                for model in self.groves
            ],
            0,
        )
        return {self.name: (totals / (totals.sum() or 1.0)).tolist()}

    def save_state(self, spark: SparkSession, path: str) -> dict:
        for i, model in enumerate(self.groves):
            model.write().session(spark).save(f"{path}/grove-{i}")
        return {
            "name": self.name,
            "groves": len(self.groves),
            "in_batches": self.in_batches,
        }

    @classmethod
    def from_state(cls, spark: SparkSession, path: str, state: dict) -> "ForestScorer":
        subforests = [
            _load_forest_model(spark, f"{path}/grove-{i}")
            for i in range(state["groves"])
        ]
        return cls(state["name"], subforests, state.get("in_batches", False))


def _weighted_subforest_mean(subforests: Sequence[tuple[Column, int]]) -> Column:
    if len(subforests) == 1:
        return subforests[0][0]
    return sum_columns([mean * n_trees for mean, n_trees in subforests]) / sum(
        n_trees for _, n_trees in subforests
    )


def _prune_small_splits(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    min_splits: Sequence[int],
) -> dict[int, RandomForestClassificationModel]:
    """Return a pruned model per ``min_splits`` value, in which every node with fewer rows is a leaf.

    Spark ML has no such parameter. Because trees are built top-down, it is enough to unlink those
    nodes' children in the saved model's node table.
    """
    pruned = {}
    with scratch_folder(spark, "trees") as tmp_dir:
        model.write().session(spark).save(f"{tmp_dir}/grown")
        nodes_df = spark.read.parquet(f"{tmp_dir}/grown/data")
        node = col("nodeData")
        leaf = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
        for min_split in min_splits:
            pruned_node = when(node["rawCount"] < min_split, leaf).otherwise(node)
            nodes_df.withColumn("nodeData", pruned_node).write.parquet(
                f"{tmp_dir}/{min_split}/data"
            )
            for metadata_dir in ("metadata", "treesMetadata"):
                copy_dir(
                    spark,
                    f"{tmp_dir}/grown/{metadata_dir}",
                    f"{tmp_dir}/{min_split}/{metadata_dir}",
                )
            pruned[min_split] = _load_forest_model(spark, f"{tmp_dir}/{min_split}")
    return pruned


def _load_forest_model(
    spark: SparkSession, path: str
) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.read().session(spark).load(path)
