"""Binning with right-closed intervals. Spark's built-in bucketing functions are left-closed."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

# Fraction of the range subtracted from the lowest edge so that the first bin includes the minimum.
LOWEST_EDGE_MARGIN = 0.001


def unbounded_bin_number(value: Column, inner_edges: Sequence[float]) -> Column:
    """Return the 1-based bin index of ``value``. The first and last bins are unbounded."""
    bin_expr = when(value.isNull(), lit(None).cast("int"))
    for index, edge in enumerate(inner_edges, start=1):
        bin_expr = bin_expr.when(value <= edge, index)
    return bin_expr.otherwise(len(inner_edges) + 1)


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bin index of ``value``, or null if it is out of range."""
    return when(
        (value > edges[0]) & (value <= edges[-1]),
        unbounded_bin_number(value, edges[1:-1]),
    )


def select_by_index(index: Column, choices: Sequence) -> Column:
    """Return the element of ``choices`` at the 1-based ``index``, or null if the index is null."""
    return get(lit(list(choices)), index - 1)


def bin_label(
    value: Column, edges: Sequence[float], labels: Sequence[str] = ()
) -> Column:
    """Return the bin label for ``value``, using interval notation if no labels are given."""
    return select_by_index(bin_number(value, edges), labels or interval_labels(edges))


def interval_labels(edges: Sequence[float]) -> list[str]:
    """Return a label such as ``(0, 10]`` for each pair of consecutive edges."""
    return [f"({low}, {high}]" for low, high in pairwise(edges)]


def equal_width_edges(minimum: float, maximum: float, num_bins: int) -> list[float]:
    """Return the edges of equal-width bins covering ``minimum`` to ``maximum`` inclusive."""
    span = maximum - minimum
    inner_edges = [minimum + span * index / num_bins for index in range(1, num_bins)]
    return [minimum - span * LOWEST_EDGE_MARGIN, *inner_edges, maximum]
