"""One-hot and target encoding of categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    isnull,
    lit,
    when,
)

from plimsoll.operators.columns import unpivot_columns
from plimsoll.operators.lookup import Lookup
from plimsoll.operators.ordering import number_rows
from plimsoll.session import collect_at_most
from plimsoll.settings import MAX_INPUTS

# Groups below MIN_GROUP_SIZE rows are too small to estimate a rate and fall back to DEFAULT_RATE.
DEFAULT_RATE = 0.5
MIN_GROUP_SIZE = 2


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> Lookup:
    """Assign a contiguous, zero-based index, ``slot_no``, to every category of the given columns.

    Indices are ordered by column, then by category string, with null as a separate, last category.
    The vocabulary stays distributed, so columns may have any cardinality.
    """
    categories_df = unpivot_columns(df, columns, "string", value="category").distinct()
    sortable_df = categories_df.withColumns(
        {
            "_column_no": array_position(lit(list(columns)), col("feature")),
            "_is_null": isnull("category"),
        }
    )
    numbered_df = number_rows(
        sortable_df, [], ["_column_no", "_is_null", "category"], "_number"
    )
    index = (col("_number") - 1).cast("int").alias("slot_no")
    return Lookup.of(
        numbered_df.select("feature", "category", index), ["feature", "category"]
    )


def one_hot(
    df: DataFrame, key: str, columns: Sequence[str], vocabulary: Lookup
) -> DataFrame:
    """One-hot encode in long format, one row per active indicator. Out-of-vocabulary values are dropped."""
    values_df = unpivot_columns(df, columns, "string", keep=[key], value="category")
    return vocabulary.attach(values_df, how="inner")


def learn_levels(
    df: DataFrame, columns: Sequence[str], drop_first: bool = False
) -> dict[str, list[str]]:
    """Return each column's distinct non-null strings in code point order, for dummy encoding."""
    distinct_df = unpivot_columns(df, columns, "string").dropna().distinct()
    level_rows = collect_at_most(
        distinct_df, MAX_INPUTS.get(df.sparkSession), "indicator columns"
    )
    start = 1 if drop_first else 0
    return {
        name: sorted(row.value for row in level_rows if row.feature == name)[start:]
        for name in columns
    }


def with_dummies(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each categorical column with 0/1 columns named ``<column>_<level>``, placed last."""
    other_cols = [name for name in df.columns if name not in levels]
    dummies = [
        col(name).cast("string").eqNullSafe(level).cast("int").alias(f"{name}_{level}")
        for name, values in levels.items()
        for level in values
    ]
    return df.select(*other_cols, *dummies)


def learn_group_rates(df: DataFrame, keys: Sequence[str], label: str) -> Lookup:
    """Count rows and positive labels per group, excluding groups with any null key."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return Lookup.of(
        grouped.agg(count(label).alias("_rows"), F.sum(label).alias("_ones")), keys
    )


def target_encode(df: DataFrame, rates: Lookup) -> DataFrame:
    """Add ``group_rows`` and ``group_rate``, the mean training label of the row's group."""
    encoded_df = rates.attach(df).withColumns(_rate_columns(col("_rows"), col("_ones")))
    return encoded_df.drop("_rows", "_ones")


def target_encode_out_of_fold(
    df: DataFrame, keys: Sequence[str], label: str, n_folds: int, fold: str = "fold_no"
) -> DataFrame:
    """Encode the training rows like ``target_encode``, using only labels from the other folds."""
    return target_encode_by_fold(
        df, learn_fold_rates(df, keys, label, n_folds, fold), col(fold)
    )


def learn_fold_rates(
    df: DataFrame, keys: Sequence[str], label: str, n_folds: int, fold: str
) -> Lookup:
    """Count each group's rows and positive labels, overall and per fold, in a single aggregation."""
    labels_by_fold = [
        when(col(fold) == fold_id, col(label)) for fold_id in range(1, n_folds + 1)
    ]
    counts_df = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count(label).alias("_rows"),
            F.sum(label).alias("_ones"),
            array(*(count(labels) for labels in labels_by_fold)).alias("_fold_rows"),
            array(*(count_if(labels == 1) for labels in labels_by_fold)).alias(
                "_fold_ones"
            ),
        )
    )
    return Lookup.of(counts_df, keys, row_weight=1 + n_folds // 3)


def target_encode_by_fold(df: DataFrame, rates: Lookup, fold: Column) -> DataFrame:
    """Add ``group_rows`` and ``group_rate``, excluding the row's own fold. A null fold excludes nothing."""
    out_of_fold_count = col("_rows") - coalesce(element_at("_fold_rows", fold), lit(0))
    out_of_fold_positives = col("_ones") - coalesce(
        element_at("_fold_ones", fold), lit(0)
    )
    encoded_df = rates.attach(df).withColumns(
        _rate_columns(out_of_fold_count, out_of_fold_positives)
    )
    return encoded_df.drop("_rows", "_ones", "_fold_rows", "_fold_ones")


def _rate_columns(row_count: Column, positives: Column) -> dict[str, Column]:
    return {
        "group_rows": coalesce(row_count, lit(0)),
        "group_rate": when(
            row_count >= MIN_GROUP_SIZE, positives / row_count
        ).otherwise(DEFAULT_RATE),
    }
