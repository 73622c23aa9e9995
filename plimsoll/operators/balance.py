"""Class weighting and synthetic oversampling for imbalanced binary labels."""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when

from plimsoll.functions.arrays import matrix_to_list_array
from plimsoll.functions.draws import random_fraction, random_number
from plimsoll.functions.packed import unpack, with_packed_array
from plimsoll.operators.neighbours import APPROXIMATE, nearest_neighbours
from plimsoll.operators.ordering import number_rows
from plimsoll.operators.splits import validate_binary_label
from plimsoll.session import create_small_dataframe
from plimsoll.storage import checkpoint

_DRAWS_PER_TASK = 5_000_000


class ClassCounts(NamedTuple):
    """Row counts for labels 0 and 1, indexable by label."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame, label: str) -> "ClassCounts":
        counts = dict(rows.groupBy(validate_binary_label(label)).count().collect())
        return cls(counts.get(0, 0), counts.get(1, 0))

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return 0 if self.negatives < self.positives else 1

    def balanced_weight(self, label: str) -> Column:
        """Return weights that give each class the same total weight and sum to the row count."""
        weight_per_class = sum(self) / max(1, sum(count > 0 for count in self))
        return _value_by_label(
            label, *(weight_per_class / max(1, count) for count in self)
        )

    def positive_weight(self, label: str) -> Column:
        """Return a weight of 1 for negatives and the negative-to-positive ratio for positives."""
        return _value_by_label(label, 1.0, self.negatives / max(1, self.positives))


def class_count_table(
    spark: SparkSession, stages: Mapping[str, ClassCounts]
) -> DataFrame:
    """Build a report table of class counts per stage, such as before and after oversampling."""
    records = [(stage, *counts) for stage, counts in stages.items()]
    return create_small_dataframe(
        spark, records, "stage string, negatives bigint, positives bigint"
    )


def with_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Add ``class_rows``, ``balanced_weight`` and ``positive_weight``."""
    counts = ClassCounts.of(rows, label)
    return rows.withColumns(
        {
            "class_rows": _value_by_label(label, *counts).cast("bigint"),
            "balanced_weight": counts.balanced_weight(label),
            "positive_weight": counts.positive_weight(label),
        }
    )


def filter_minority_class(rows: DataFrame, label: str) -> DataFrame:
    """Return the rows of the minority class."""
    return rows.filter(col(label) == ClassCounts.of(rows, label).minority)


def oversample(
    rows: DataFrame,
    key: str,
    label: str,
    inputs: str,
    n_neighbours: int = 5,
    seed: int = 432,
) -> DataFrame:
    """Add synthetic minority rows until the classes are balanced (SMOTE, Chawla et al. 2002).

    Each synthetic row is interpolated at fraction ``step_size`` from a random minority row, ``base_id``,
    to one of its nearest minority neighbours, ``neighbour_id``. It has a ``synthetic_no`` instead of a key.
    Interpolation needs at least two minority rows; with fewer, nothing is added.
    """
    rows = rows.select(key, label, inputs)
    counts = ClassCounts.of(rows, label)
    n_minority = counts[counts.minority]
    n_synthetic = max(counts) - n_minority if n_minority >= 2 else 0
    minority_df = (
        rows.filter(col(label) == counts.minority)
        .select(key, inputs)
        .toDF("base_id", "_base")
    )
    minority_df = checkpoint(with_packed_array(minority_df, "_base"))

    spark = rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_synthetic // _DRAWS_PER_TASK
    )
    max_rank = max(1, min(n_neighbours, n_minority - 1))
    samples_df = spark.range(1, n_synthetic + 1, numPartitions=n_partitions).select(
        col("id").alias("synthetic_no"),
        random_number(max(1, n_minority), seed, "base row", "id").alias("_base_no"),
        random_number(max_rank, seed, "neighbour", "id")
        .cast("int")
        .alias("neighbour_rank"),
        random_fraction(seed, "step", "id").alias("step_size"),
    )
    numbered_df = number_rows(
        minority_df.select("base_id"), [], ["base_id"], "_base_no"
    )
    neighbours_df = nearest_neighbours(
        minority_df, "base_id", "_base", n_neighbours, APPROXIMATE
    )

    def interpolate(bases: pa.Array, targets: pa.Array, steps: pa.Array) -> pa.Array:
        start = unpack(bases)
        return matrix_to_list_array(
            start + steps.to_numpy()[:, None] * (unpack(targets) - start)
        )

    # Rows with identical features share the same few neighbours. At distance 0, look up the base
    # row's own (equal) features instead, so those neighbours do not become hot join keys.
    target_id = when(col("distance") > 0, col("neighbour_id")).otherwise(col("base_id"))
    interpolated = arrow_udf(interpolate, "array<double>")(
        "_base", "_target", "step_size"
    )
    synthetic_df = (
        samples_df.join(numbered_df, "_base_no")
        .join(neighbours_df, ["base_id", "neighbour_rank"])
        .join(minority_df, "base_id")
        .withColumn("_target_id", target_id)
        .join(minority_df.toDF("_target_id", "_target"), "_target_id")
        .select(
            lit(counts.minority).alias(label),
            interpolated.alias(inputs),
            "synthetic_no",
            "base_id",
            "neighbour_id",
            "step_size",
        )
    )
    return rows.unionByName(synthetic_df, allowMissingColumns=True)


def _value_by_label(label: str, negative_value: float, positive_value: float) -> Column:
    return when(col(label) == 1, positive_value).otherwise(negative_value)
