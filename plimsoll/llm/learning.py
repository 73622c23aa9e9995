"""Shared utilities for the two neural classifiers: bounded stratified sampling and the Adam optimiser."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from plimsoll.session import collect_at_most, create_small_dataframe

MAX_LABELS = 1_000

# Minimum size charged per text, so that the byte budget also bounds the row count.
_MIN_TEXT_BYTES = 64

# Minimum expected number of candidate rows per label, even if all of its texts are very long.
_MIN_SAMPLE_ROWS = 32


def sample_texts(examples: DataFrame, sample_bytes: int) -> pa.Table:
    """Sample distinct ``(label, text)`` pairs, splitting the ``sample_bytes`` budget evenly across labels.

    Texts are never truncated, so a label may exceed its budget by at most one text. Sampling uses the
    text hash and is independent of ids, row order and partitioning. Rows with a null label are dropped,
    and null texts are treated as empty.
    """
    labelled_df = examples.filter("label IS NOT NULL").selectExpr(
        "label", "coalesce(text, '') AS text"
    )
    size = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES))
    stats = collect_at_most(
        labelled_df.groupBy("label").agg(F.sum(size), F.count("*")),
        MAX_LABELS,
        "labels",
    )
    budget = sample_bytes / max(1, len(stats))
    rates_df = create_small_dataframe(
        labelled_df.sparkSession,
        [
            (label, max(2 * budget / total, _MIN_SAMPLE_ROWS / count))
            for label, total, count in stats
        ],
        f"label {labelled_df.schema['label'].dataType.simpleString()}, rate double",
    )

    hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    running_window = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample_df = (
        labelled_df.withColumn("draw", hash_fraction)
        .join(broadcast(rates_df), "label")
        .filter("draw < rate")
        .distinct()
        .withColumn("before", F.sum(size).over(running_window) - size)
        .filter(col("before") < budget)
    )
    sample_table = sample_df.select("draw", "label", "text").toArrow()
    return sample_table.sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    ).drop_columns("draw")


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015); the learning rate decays linearly to 0 over ``steps``."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], rate: float, steps: int
    ) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(
        self,
        gradients: Mapping[str, np.ndarray],
        rows: Mapping[str, np.ndarray] | None = None,
    ) -> None:
        """Apply one update. For arrays named in ``rows``, the gradient is sparse and covers only those rows."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        rate *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            idx = (rows or {}).get(name, ...)
            mean = self._means[name][idx] = (
                0.9 * self._means[name][idx] + 0.1 * gradient
            )
            mean_square = self._squares[name][idx] = (
                0.999 * self._squares[name][idx] + 0.001 * gradient**2
            )
            self._weights[name][idx] -= rate * mean / (np.sqrt(mean_square) + 1e-8)
