"""Column selection, schema alignment and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit
from pyspark.sql.types import NumericType


def select_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return df.select(*(name for name in columns if name in df.columns))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing:
        name += "_"
    return name


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order. Booleans are not numeric."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def align_columns(
    df: DataFrame, target_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Align a DataFrame to ``target_cols``: add missing columns as 0, drop extra ones and reorder.

    Matching is case-sensitive, because indicator column names may differ only in case.
    """
    renamed_df, aliases = _rename_by_position(df)
    return renamed_df.select(
        *(
            (col(aliases[name]) if name in aliases else lit(0)).alias(name)
            for name in (*keep, *target_cols)
        )
    )


def unpivot_matrix(matrix_df: DataFrame, key: str) -> DataFrame:
    """Unpivot a wide numeric DataFrame into ``column_no``, ``column_name`` and ``cell_value``."""
    renamed_df, aliases = _rename_by_position(matrix_df)
    value_cols = [name for name in matrix_df.columns if name != key]
    values_sql = ", ".join(f"double({aliases[name]})" for name in value_cols)
    long_df = renamed_df.selectExpr(
        aliases[key], f"posexplode(array({values_sql})) AS (pos, cell_value)"
    )
    return long_df.select(
        col(aliases[key]).alias(key),
        (col("pos") + 1).alias("column_no"),
        get(lit(value_cols), "pos").alias("column_name"),
        "cell_value",
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    as_type: str,
    keep: Sequence[str] = (),
    name: str = "feature",
    value: str = "value",
) -> DataFrame:
    """Unpivot columns into (name, value) rows, so that a single aggregation covers all of them."""
    cast_df = df.select(
        *keep, *(col(column).cast(as_type).alias(column) for column in columns)
    )
    return cast_df.unpivot(list(keep), list(columns), name, value)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def tagged_union(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source in a leading ``tag_col`` column."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def _rename_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Alias columns by position to avoid ambiguity in Spark's case-insensitive name resolution."""
    aliases = [f"_{position}" for position in range(len(df.columns))]
    return df.toDF(*aliases), dict(zip(df.columns, aliases))
