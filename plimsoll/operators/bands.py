"""Bins whose edges are learned from the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from plimsoll.functions.binning import (
    equal_width_edges,
    unbounded_bin_number,
    select_by_index,
)
from plimsoll.operators.columns import unpivot_columns
from plimsoll.operators.quantiles import MEDIAN, quantiles


def with_equal_width_bins(
    df: DataFrame, bins_per_column: Mapping[str, int]
) -> DataFrame:
    """Split each column's range into the given number of equal-width bins.

    Adds the 1-based bin number ``<name>_band`` and the bin edges ``<name>_low`` and ``<name>_high``.
    """
    ranges = df.agg(
        *(
            array(F.min(name), F.max(name)).cast("array<double>").alias(name)
            for name in bins_per_column
        )
    ).first()
    columns = {}
    for name, n_bins in bins_per_column.items():
        minimum, maximum = (bound or 0.0 for bound in ranges[name])
        edges = equal_width_edges(minimum, maximum, n_bins)
        bin_number = unbounded_bin_number(col(name), edges[1:-1])
        columns[f"{name}_band"] = bin_number
        columns[f"{name}_low"] = select_by_index(bin_number, edges[:-1])
        columns[f"{name}_high"] = select_by_index(bin_number, edges[1:])
    return df.withColumns(columns)


def learn_quantile_edges(
    df: DataFrame, column: str, n_bins: int
) -> tuple[float | None, list[float]]:
    """Return a column's median and its equal-frequency bin edges after median imputation.

    The edges run from the minimum to the maximum and may repeat. An empty or all-null column has none.
    """
    fractions = {f"edge_{i}": i / n_bins for i in range(n_bins + 1)}
    values_df = unpivot_columns(df, [column], "double")
    stats = quantiles(
        values_df, ["feature"], "value", MEDIAN, shares_once_filled=fractions
    ).first()
    if stats is None or stats.n == 0:
        return None, []
    return stats.median, [stats[name] for name in fractions]
