"""Base classes and utilities shared by all learners: training sets, fitted models and fit scheduling."""

import math
import threading
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from plimsoll.functions.confusion import predicted_label
from plimsoll.models.inputs import INPUTS
from plimsoll.models.persistence import SavedStage
from plimsoll.operators.balance import ClassCounts
from plimsoll.operators.splits import validate_binary_label
from plimsoll.schema import PREDICTION, PROBABILITY
from plimsoll.session import map_concurrently
from plimsoll.settings import CONCURRENT_JOBS, UNBINNED_ROWS
from plimsoll.storage import checkpoint

# Fitting makes hundreds of short passes over the data. Below the minimum, task startup overhead exceeds
# the run time; above the maximum, a partition no longer fits comfortably in the cache.
_FEWEST_ROWS_PER_TASK = 16_000
_MAX_ROWS_PER_TASK = 400_000

# Tells Spark ML that there are two classes, even if the data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_slots = cache(threading.Semaphore)
_slots_lock = threading.Lock()


def num_fit_partitions(num_rows: int) -> int:
    """Return the number of partitions to use when fitting on ``num_rows`` rows.

    Spark ML samples per partition, so this must not depend on the cluster. Between the minimum and
    maximum rows per task, partition count and size both grow with the square root of ``num_rows``.
    """
    return max(
        1,
        min(num_rows // _FEWEST_ROWS_PER_TASK, math.isqrt(num_rows // 2_000)),
        num_rows // _MAX_ROWS_PER_TASK,
    )


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort each partition by ``keys``, so seeded sampling is independent of input layout."""
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class TrainingSet:
    """Rows with a ``label`` and a ``features`` vector, checkpointed for iterative training."""

    rows: DataFrame
    counts: ClassCounts
    width: int
    tasks: int

    @classmethod
    def of(cls, encoded_df: DataFrame, label_col: str, width: int) -> "TrainingSet":
        """Build a checkpointed training set from rows with ``width`` features, preserving partitioning."""
        vector_metadata = {"ml_attr": {"num_attrs": width}}
        labelled_df = encoded_df.select(
            validate_binary_label(label_col)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            array_to_vector(INPUTS).alias("dense", metadata=vector_metadata),
        )
        # VectorAssembler emits sparse vectors when they are smaller. Its feature names are not needed.
        assembler = VectorAssembler(
            inputCols=["dense"], outputCol="compact", handleInvalid="keep"
        )
        train_df = checkpoint(
            assembler.transform(labelled_df).select(
                "label", col("compact").alias("features", metadata=vector_metadata)
            )
        )
        negatives, positives, num_partitions = (
            train_df.withColumn("task", spark_partition_id())
            .selectExpr("count_if(label = 0)", "count_if(label = 1)", "max(task) + 1")
            .first()
        )
        if not num_partitions:
            raise ValueError("there are no rows to learn from")
        return cls(train_df, ClassCounts(negatives, positives), width, num_partitions)

    @property
    def is_large(self) -> bool:
        """Whether the set is large enough that shallow trees fit faster on binned rows than with Spark ML."""
        return sum(self.counts) > UNBINNED_ROWS.get(self.rows.sparkSession)

    def weighted(self, weight: Column) -> DataFrame:
        """Return the rows with a ``weight`` column, as input for Spark ML estimators."""
        return self.rows.withColumn("weight", weight)

    def as_arrays(self) -> DataFrame:
        """Return the rows as an integer ``label`` and an ``inputs`` array."""
        return self.rows.select(
            col("label").cast("int"), vector_to_array("features").alias(INPUTS)
        )


def with_probability(
    df: DataFrame, model: ProbabilisticClassificationModel, output_col: str
) -> DataFrame:
    """Score ``inputs`` with a Spark ML model and add the probability of label 1 as ``output_col``."""
    model.setFeaturesCol("_features").setProbabilityCol("_both").setRawPredictionCol(
        ""
    ).setPredictionCol("")
    scored_df = model.transform(df.withColumn("_features", array_to_vector(INPUTS)))
    return scored_df.withColumn(output_col, vector_to_array("_both")[1]).drop(
        "_features", "_both"
    )


class Scorer(SavedStage):
    """A fitted classifier. As a pipeline stage it adds a probability and a predicted label."""

    @abstractmethod
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Score ``inputs`` and add the probability of label 1 as ``output_col``."""

    @classmethod
    def score_family(
        cls, scorers: Sequence["Scorer"], df: DataFrame, output_cols: Sequence[str]
    ) -> DataFrame:
        """Add a probability column to a checkpointed DataFrame for each fitted model in a family."""
        for scorer, output_col in zip(scorers, output_cols):
            df = scorer.score(df, output_col)
        return df

    def importances(self) -> dict[str, list[float]]:
        """Return feature importances (each feature's share of the split gain) per tree-based member."""
        return {}

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.score(df, PROBABILITY)
        return scored_df.withColumn(PREDICTION, predicted_label(col(PROBABILITY)))


class Learner:
    """A learning algorithm and its hyperparameters. Subclasses are frozen dataclasses."""

    # Whether the model depends on how the rows are partitioned and ordered.
    draws_samples = True

    def fit(self, training_set: TrainingSet) -> Scorer:
        """Fit a model with these hyperparameters."""
        return fit_learners([self], training_set)[0]

    def parts(self) -> Sequence["Learner"]:
        """Return the base learners that must be fitted to build this learner's model."""
        return [self]

    def assemble(self, fitted_models: Mapping["Learner", Scorer]) -> Scorer:
        """Build this learner's model from its fitted base learners."""
        return fitted_models[self]

    def combine(self, probabilities: Mapping["Learner", Column]) -> Column:
        """Combine the base learners' probabilities into the one the assembled model would predict."""
        return probabilities[self]

    def family(self) -> Hashable:
        """Return a grouping key shared by learners that are cheaper to fit together than separately."""
        return self

    @classmethod
    def fit_family(
        cls, learners: Sequence["Learner"], training_set: TrainingSet
    ) -> list[Scorer]:
        """Fit base learners of one family. Learners that only combine others need not implement this."""
        raise NotImplementedError


def group_learners_by_fit(learners: Sequence[Learner]) -> list[list[Learner]]:
    """Deduplicate the base learners and group them into families that can be fitted together."""
    families = defaultdict(list)
    for base_learner in dict.fromkeys(
        base_learner for learner in learners for base_learner in learner.parts()
    ):
        families[base_learner.family()].append(base_learner)
    return list(families.values())


def get_fit_semaphore(training_set: TrainingSet) -> threading.Semaphore:
    """Return the semaphore that limits concurrent fits across all threads, including nested thread pools."""
    with _slots_lock:
        return _slots(CONCURRENT_JOBS.get(training_set.rows.sparkSession))


def fit_learners(
    learners: Sequence[Learner], training_set: TrainingSet
) -> list[Scorer]:
    """Fit multiple learners on the same training set, running shared work only once."""

    def fit(family: list[Learner]) -> dict[Learner, Scorer]:
        with get_fit_semaphore(training_set):
            return dict(zip(family, family[0].fit_family(family, training_set)))

    fitted_models = {}
    for scorers in map_concurrently(
        training_set.rows.sparkSession, fit, group_learners_by_fit(learners)
    ):
        fitted_models.update(scorers)
    return [learner.assemble(fitted_models) for learner in learners]
