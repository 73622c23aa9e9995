"""Queries that encode features as numeric model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plimsoll.functions.binning import select_by_index
from plimsoll.models.recipe import with_title
from plimsoll.models.task import SURVIVAL
from plimsoll.operators import encode
from plimsoll.operators.columns import align_columns, unpivot_matrix, tagged_union
from plimsoll.operators.splits import stratified_folds
from plimsoll.schema import FAMILY_KEY, ID, LABEL, RAW_NUMERIC_COLUMNS
from plimsoll.session import get_case_sensitive_session
from plimsoll.sources.tables import read_table, write_table
from plimsoll.storage import resolve_output_dir

_FAMILY_COLUMNS = ("group_rows AS family_rows", "group_rate AS family_survival")


def family_survival_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode training and new passengers with family survival rates from the training set."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("passengers", "new_passengers")
    }
    rates = encode.learn_group_rates(tables["passengers"], FAMILY_KEY, LABEL)
    family_key_dfs = {name: df.select(ID, *FAMILY_KEY) for name, df in tables.items()}
    encoded_df = encode.target_encode(
        tagged_union(family_key_dfs, "source_table"), rates
    )
    return encoded_df.selectExpr("source_table", ID, *_FAMILY_COLUMNS)


def family_survival_out_of_fold(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Return the out-of-fold family survival rate for each training passenger."""
    folds_df = stratified_folds(
        read_table(spark, data_dir, "passengers"), ID, LABEL, folds
    )
    encoded_df = encode.target_encode_out_of_fold(folds_df, FAMILY_KEY, LABEL, folds)
    return encoded_df.selectExpr(ID, "fold_no", *_FAMILY_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode sex, port and cabin for new passengers, returning the non-zero entries."""
    columns = ("sex", "embarked", "cabin")
    vocabulary = encode.learn_vocabulary(
        read_table(spark, data_dir, "passengers"), columns
    )
    return encode.one_hot(
        read_table(spark, data_dir, "new_passengers"), ID, columns, vocabulary
    )


def design_matrix(
    passengers_df: DataFrame, categorical_cols: tuple[str, ...], drop_first: bool
) -> DataFrame:
    """Build a wide table of the ID, raw numeric columns and dummy variables fitted on the input."""
    levels = encode.learn_levels(passengers_df, categorical_cols, drop_first)
    return encode.with_dummies(
        passengers_df.select(ID, *RAW_NUMERIC_COLUMNS, *categorical_cols), levels
    )


def dummies_drop_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the basic design matrix in long format: five numeric columns plus sex and port dummies.

    The matrix is also written as a wide table. Its column names may differ only by case (e.g.
    ``sex_Male`` and ``sex_male``), so it must be read using ``get_case_sensitive_session``.
    """
    categorical_cols = ("sex", "embarked")
    output_path = resolve_output_dir(spark, "design-matrix", output_dir)
    levels = encode.learn_levels(
        read_table(spark, data_dir, "passengers"), categorical_cols, drop_first=True
    )

    def build_matrix(session: SparkSession) -> DataFrame:
        passengers_df = read_table(session, data_dir, "passengers")
        return encode.with_dummies(
            passengers_df.select(ID, *RAW_NUMERIC_COLUMNS, *categorical_cols), levels
        )

    write_table(
        build_matrix(get_case_sensitive_session(spark)), f"{output_path}/design_matrix"
    )
    return unpivot_matrix(build_matrix(spark), ID).drop("column_no")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the new passengers' design matrix to the training schema and return it in long format."""
    categorical_cols = ("sex", "embarked", "title")
    train_df = design_matrix(
        with_title(read_table(spark, data_dir, "passengers")), categorical_cols, True
    )
    new_df = design_matrix(
        with_title(read_table(spark, data_dir, "new_passengers")),
        categorical_cols,
        False,
    )
    train_cols = train_df.columns[1:]
    long_df = unpivot_matrix(align_columns(new_df, train_cols, keep=[ID]), ID)
    added_flags = [name not in new_df.columns for name in train_cols]
    return long_df.withColumn(
        "was_added", select_by_index(col("column_no"), added_flags)
    )


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the new passengers' non-zero model inputs and write a table of all input names."""
    recipe, encoder = SURVIVAL.preprocess(
        read_table(spark, data_dir, "passengers")
    ).stages
    output_path = resolve_output_dir(spark, "input-names", output_dir)
    write_table(encoder.name_table(spark), f"{output_path}/input_names")
    features_df = recipe.transform(read_table(spark, data_dir, "new_passengers"))
    nonzero_df = encoder.entries(features_df, keep=[ID]).filter(col("input_value") != 0)
    input_name = select_by_index(col("slot_no") + 1, encoder.input_names).alias(
        "input_name"
    )
    return nonzero_df.select(ID, "slot_no", input_name, "input_value")
