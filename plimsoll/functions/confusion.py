"""Binary classification metrics as column expressions over confusion matrix counts.

A metric is any function from ``Confusion`` to a column, so callers can define custom metrics. The
built-in metrics return 0 when the denominator is zero.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, signum, sqrt

from plimsoll.functions.arithmetic import safe_divide

DECISION_THRESHOLD = 0.5


class Confusion(NamedTuple):
    """True negatives, false positives, false negatives and true positives."""

    tn: Column
    fp: Column
    fn: Column
    tp: Column

    @classmethod
    def from_columns(cls) -> "Confusion":
        """Read the columns named after the fields, cast to double so products do not overflow."""
        return cls(*(col(name).cast("double") for name in cls._fields))

    @property
    def positives(self) -> Column:
        return self.tp + self.fn

    @property
    def negatives(self) -> Column:
        return self.tn + self.fp

    @property
    def rows(self) -> Column:
        return self.positives + self.negatives

    def swapped(self) -> "Confusion":
        """Return the counts with label 0 as the positive class."""
        return Confusion(tn=self.tp, fp=self.fn, fn=self.fp, tp=self.tn)


Metric = Callable[[Confusion], Column]


def predicted_label(probability: Column) -> Column:
    """Return 1 for probabilities above the decision threshold and 0 for those at or below it."""
    return (probability > DECISION_THRESHOLD).cast("int")


def accuracy(counts: Confusion) -> Column:
    """Return the fraction of predictions that are correct."""
    return safe_divide(counts.tn + counts.tp, counts.rows)


def precision(counts: Confusion) -> Column:
    """Return the fraction of positive predictions that are correct."""
    return safe_divide(counts.tp, counts.tp + counts.fp)


def recall(counts: Confusion) -> Column:
    """Return the fraction of actual positives that are predicted positive."""
    return safe_divide(counts.tp, counts.positives)


def f1(counts: Confusion) -> Column:
    """Return the harmonic mean of precision and recall."""
    return safe_divide(2 * counts.tp, counts.tp + counts.fp + counts.positives)


def balanced_accuracy(counts: Confusion) -> Column:
    """Return the mean recall over the classes present in the data."""
    num_classes = signum(counts.positives) + signum(counts.negatives)
    return safe_divide(recall(counts) + recall(counts.swapped()), num_classes)


def matthews_correlation(counts: Confusion) -> Column:
    """Return the Matthews correlation coefficient (MCC) between labels and predictions."""
    tn, fp, fn, tp = counts
    return safe_divide(
        tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )


def weighted(metric: Metric) -> Metric:
    """Return a metric that averages ``metric`` over both classes, weighted by support."""

    def weighted_average(counts: Confusion) -> Column:
        total = (
            metric(counts) * counts.positives
            + metric(counts.swapped()) * counts.negatives
        )
        return safe_divide(total, counts.rows)

    return weighted_average


METRICS: dict[str, Metric] = {
    "accuracy": accuracy,
    "balanced_accuracy": balanced_accuracy,
    "weighted_precision": weighted(precision),
    # Support-weighted recall is equivalent to accuracy.
    "weighted_recall": accuracy,
    "weighted_f1": weighted(f1),
    "positive_recall": recall,
    "mcc": matthews_correlation,
}
