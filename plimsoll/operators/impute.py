"""Missing value imputation. Fill values are learned separately, so they can be reused on new data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from plimsoll.operators.lookup import Lookup
from plimsoll.operators.quantiles import MEDIAN, column_quantiles, quantiles


def learn_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None if it has no non-null values."""
    stats = column_quantiles(df, columns, MEDIAN)
    return {name: stats[name].median if name in stats else None for name in columns}


def learn_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's mean, or None if it has no non-null values."""
    return (
        df.agg(*(avg(name).cast("double").alias(name) for name in columns))
        .first()
        .asDict()
    )


def learn_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return each column's mode (the smallest on a tie), or None if it has no non-null values."""
    modes = {}
    for name in columns:
        counts_df = (
            df.dropna(subset=[name]).groupBy(name).agg(count("*").alias("_rows"))
        )
        mode_row = counts_df.orderBy(desc("_rows"), name).first()
        modes[name] = mode_row[name] if mode_row else None
    return modes


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, object], as_type: str | None = None
) -> DataFrame:
    """Replace nulls with learned values. Unlike ``fillna``, this never truncates a value to an integer."""
    filled_cols = {
        name: coalesce(name, lit(value)) for name, value in fill_values.items()
    }
    if as_type:
        filled_cols = {
            name: column.cast(as_type) for name, column in filled_cols.items()
        }
    return df.withColumns(filled_cols)


def flag_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0/1 indicator ``<name>_missing`` per column to record nulls before imputation."""
    return df.withColumns(
        {f"{name}_missing": isnull(name).cast("int") for name in columns}
    )


def fill_with_group_medians(
    df: DataFrame, column: str, tiers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fill nulls with the median of the row's group, trying each tier of grouping keys in order.

    The added column ``filled_from`` holds ``given``, the name of the tier used, or ``none``. Medians
    are computed from observed values only, and a null key matches no group.
    """
    return fill_from_medians(df, column, tiers, learn_group_medians(df, column, tiers))


def learn_group_medians(
    df: DataFrame, column: str, tiers: Mapping[str, Sequence[str]]
) -> Lookup:
    """Compute the column's median for every group of every tier in a single scan."""
    keys = list(dict.fromkeys(key for tier_keys in tiers.values() for key in tier_keys))
    group_structs = [
        when(
            expr(" AND ".join(f"`{key}` IS NOT NULL" for key in tier_keys)),
            struct(
                lit(name).alias("_tier"),
                *(when(lit(key in tier_keys), col(key)).alias(key) for key in keys),
            ),
        )
        for name, tier_keys in tiers.items()
    ]
    exploded_df = (
        df.filter(col(column).isNotNull())
        .select(column, inline(array(*group_structs)))
        .filter(col("_tier").isNotNull())
    )
    return Lookup.of(
        quantiles(exploded_df, ["_tier", *keys], column, MEDIAN), ["_tier", *keys]
    )


def fill_from_medians(
    df: DataFrame,
    column: str,
    tiers: Mapping[str, Sequence[str]],
    medians: Lookup,
    source_col: str = "filled_from",
) -> DataFrame:
    """Fill nulls from ``learn_group_medians`` and record each value's source in ``source_col``."""
    source = when(col(column).isNotNull(), "given")
    median_cols = [f"_median_{name}" for name in tiers]
    for (name, tier_keys), median_col in zip(tiers.items(), median_cols):
        tier_df = medians.table.filter(col("_tier") == name)
        tier_df = tier_df.select(*tier_keys, col("median").alias(median_col))
        df = Lookup(tier_df, tier_keys, medians.size).attach(df)
        source = source.when(col(median_col).isNotNull(), name)
    return df.withColumns(
        {column: coalesce(column, *median_cols), source_col: source.otherwise("none")}
    ).drop(*median_cols)
