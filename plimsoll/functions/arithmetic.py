"""Numeric and date expressions shared by the operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    exp,
    floor,
    from_json,
    lit,
    try_divide,
    unix_seconds,
    when,
)

# Tolerance for floating-point rounding error.
EPSILON = 1e-12

_SECONDS_PER_DAY = 86_400


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with 0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    if len(columns) <= 1:
        return columns[0] if columns else lit(0.0)
    mid = len(columns) // 2
    return sum_columns(columns[:mid]) + sum_columns(columns[mid:])


def collection_literal(value: list | dict, sql_type: str) -> Column:
    """Build an array or map literal from a single JSON string to avoid one Spark call per element."""
    return from_json(lit(json.dumps(value)), sql_type, {"mode": "FAILFAST"})


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
