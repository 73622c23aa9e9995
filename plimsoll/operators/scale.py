"""Centring and scaling numeric columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct, when

from plimsoll.operators.quantiles import QUARTILES, column_quantiles


class ScalerParams(NamedTuple):
    """Parameters for ``(x - center) / spread``. ``center`` is None for an all-null column."""

    center: float | None
    spread: float


def learn_standard_scales(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerParams]:
    """Fit the mean and population standard deviation per column; constant columns get a spread of 1."""
    moments = df.agg(
        *(
            struct(
                avg(name).cast("double").alias("mean"),
                when(F.min(name) < F.max(name), stddev_pop(name)).alias("deviation"),
            ).alias(name)
            for name in columns
        )
    ).first()
    return {
        name: ScalerParams(moments[name].mean, moments[name].deviation or 1.0)
        for name in columns
    }


def learn_robust_scales(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerParams]:
    """Fit the median and interquartile range per column; a range of 0 is replaced by 1."""
    scaler_params = dict.fromkeys(columns, ScalerParams(None, 1.0))
    for name, quartiles in column_quantiles(df, columns, QUARTILES).items():
        scaler_params[name] = ScalerParams(
            quartiles.q2, (quartiles.q3 - quartiles.q1) or 1.0
        )
    return scaler_params


def rescale(df: DataFrame, scaler_params: Mapping[str, ScalerParams]) -> DataFrame:
    """Apply fitted scaler parameters. Nulls are preserved and values are not clipped."""
    return df.withColumns(
        {
            name: (col(name).cast("double") - lit(center)) / spread
            for name, (center, spread) in scaler_params.items()
        }
    )
