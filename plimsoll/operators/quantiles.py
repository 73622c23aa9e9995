"""Exact, linearly interpolated quantiles.

Spark's ``percentile`` collects a group's distinct values in one task. This module first aggregates
to a count per value, then looks up the target ranks in the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    percentile_approx,
    when,
)

from plimsoll.operators.columns import unpivot_columns
from plimsoll.operators.ordering import running_totals

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# The fraction of rows that a bracket covers on either side of a target rank.
_BRACKET_MARGIN = 0.0005


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    shares_once_filled: Mapping[str, float] | None = None,
    times: str | None = None,
) -> DataFrame:
    """Return one row per group with non-null count ``n``, null count ``missing`` and each quantile.

    ``probabilities`` maps output names to quantile levels over the non-null values.
    ``shares_once_filled`` does the same as if nulls were imputed with the group's median, which
    saves a second pass. ``times`` names an optional column of frequency weights.
    """
    non_null_count, null_count = count(value_col), count_if(isnull(value_col))
    if times:
        non_null_count, null_count = (
            when(n > 0, F.sum(times)).otherwise(0) for n in (non_null_count, null_count)
        )
    counts_df = df.groupBy(*keys, col(value_col).cast("double").alias("_value")).agg(
        non_null_count.alias("_known"), null_count.alias("_missing")
    )
    cumulative_df = running_totals(counts_df, keys, ["_value"], ["_known", "_missing"])
    return cumulative_df.groupBy(*keys).agg(
        F.sum("_known").alias("n"),
        F.sum("_missing").alias("missing"),
        *(
            expr(_non_null_quantile_sql(p)).alias(name)
            for name, p in probabilities.items()
        ),
        *(
            expr(_imputed_quantile_sql(p)).alias(name)
            for name, p in (shares_once_filled or {}).items()
        ),
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> dict[str, Row]:
    """Compute quantiles of several columns in a single scan. All-null columns are omitted."""
    values_df = unpivot_columns(df, columns, "double").filter(col("value").isNotNull())
    return {
        row.feature: row
        for row in quantiles(values_df, ["feature"], "value", probabilities).collect()
    }


def bracketed_quantiles(
    df: DataFrame, column: str, probabilities: Mapping[str, float]
) -> Row | None:
    """Return exact quantiles of a high-cardinality column, or None if it has no non-null values.

    A quantile sketch brackets each target rank. Values outside the brackets are clamped to a bracket
    edge, which preserves the values at the target ranks and leaves only bracketed values to sort.
    """
    values_df = df.select(col(column).cast("double").alias("value")).dropna()
    levels = sorted(probabilities.values())
    edge_levels = [
        level
        for p in levels
        for level in (max(p - _BRACKET_MARGIN, 0.0), min(p + _BRACKET_MARGIN, 1.0))
    ]
    n, edges = values_df.agg(
        count("*"), percentile_approx("value", edge_levels, round(4 / _BRACKET_MARGIN))
    ).first()
    # With fewer rows, a bracket might not cover both the sketch's error and the adjacent rank.
    if n >= 4 / _BRACKET_MARGIN:
        clamped = lit(edges[-1])
        for low, high in reversed(list(zip(edges[::2], edges[1::2]))):
            clamped = when(col("value") <= high, greatest("value", lit(low))).otherwise(
                clamped
            )
        values_df = values_df.select(clamped.alias("value"))
    return column_quantiles(values_df, ["value"], probabilities).get("value")


def iqr_fences(q1: Column | float, q3: Column | float, multiplier: float) -> tuple:
    """Return the bounds ``multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def _value_at_sql(position: str) -> str:
    """Build SQL for the non-null value at a zero-based position in sorted order."""
    return f"min(if(_known_through > {position}, _value, NULL))"


def _interpolate_sql(low: str, high: str, position: str) -> str:
    return f"({low} + ({high} - {low}) * max({position} - floor({position})))"


def _non_null_quantile_sql(probability: float) -> str:
    position = f"{probability}D * (_known_total - 1)"
    return _interpolate_sql(
        _value_at_sql(f"floor({position})"),
        _value_at_sql(f"ceil({position})"),
        position,
    )


def _imputed_value_at_sql(position: str) -> str:
    """Build SQL for the value at a sorted position after median imputation.

    Imputed values form a block in the middle, shifting the upper half's positions by the null count.
    """
    middle = "_known_total div 2"
    return f"""CASE
        WHEN max({position} < {middle}) THEN {_value_at_sql(position)}
        WHEN max({position} < {middle} + _missing_total) THEN {_non_null_quantile_sql(0.5)}
        ELSE {_value_at_sql(f"{position} - _missing_total")}
    END"""


def _imputed_quantile_sql(probability: float) -> str:
    position = f"{probability}D * (_known_total + _missing_total - 1)"
    low = _imputed_value_at_sql(f"floor({position})")
    high = _imputed_value_at_sql(f"ceil({position})")
    return _interpolate_sql(low, high, position)
