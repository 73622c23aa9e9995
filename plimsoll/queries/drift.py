"""Queries that detect distribution drift between training and scoring data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plimsoll.functions.arithmetic import utc_day
from plimsoll.functions.binning import select_by_index
from plimsoll.functions.passenger import first_character
from plimsoll.models.recipe import FeatureRecipe
from plimsoll.models.task import SURVIVAL
from plimsoll.operators import drift
from plimsoll.operators.splits import stratified_split
from plimsoll.plans.training import split_drift
from plimsoll.schema import (
    FEATURES,
    ID,
    LABEL,
    QUANTITATIVE_COLUMNS,
    RAW_NUMERIC_COLUMNS,
)
from plimsoll.sources.tables import read_table


def category_counts_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every category of the raw string columns in both tables."""
    columns = ("sex", "embarked", "cabin", "ticket")
    return drift.aligned_category_counts(
        *_read_passenger_tables(spark, data_dir), columns
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each raw numeric column."""
    return drift.ks_tests(*_read_passenger_tables(spark, data_dir), RAW_NUMERIC_COLUMNS)


def drift_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests on passenger class, sex, embarkation port and deck."""
    train_df, new_df = (
        df.withColumn("deck", first_character("cabin"))
        for df in _read_passenger_tables(spark, data_dir)
    )
    return drift.chi_square_tests(
        train_df, new_df, ("pclass", "sex", "embarked", "deck")
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the derived features with statistically significant drift."""
    train_df, new_df = _read_passenger_tables(spark, data_dir)
    recipe = FeatureRecipe().fit(train_df)
    return drift.drift_report(
        recipe.transform(train_df), recipe.transform(new_df), FEATURES
    )


def drift_between_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feature for drift in the validation and test splits relative to the train split."""
    split_df = stratified_split(read_table(spark, data_dir, "passengers"), ID, LABEL)
    return split_drift(split_df)


def drift_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each encoded model input."""
    train_df, new_df = _read_passenger_tables(spark, data_dir)
    recipe, encoder = SURVIVAL.preprocess(train_df).stages
    entry_dfs = (encoder.entries(recipe.transform(df)) for df in (train_df, new_df))
    results_df = drift.ks_tests_of_entries(
        *entry_dfs, "slot_no", "input_value", train_df.count(), new_df.count()
    )
    return results_df.select(
        "slot_no",
        select_by_index(col("slot_no") + 1, encoder.input_names).alias("input_name"),
        "statistic",
        "p_value",
        (col("p_value") < drift.SIGNIFICANCE).alias("drifted"),
    )


def approx_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the KS statistic against the training data for each booking day and numeric column."""
    feed_df = read_table(spark, data_dir, "booking_feed")
    messages_df = feed_df.select(
        "message_id", utc_day("sent_at").alias("sent_day"), *QUANTITATIVE_COLUMNS
    )
    estimates_df = drift.estimate_ks_by_group(
        read_table(spark, data_dir, "passengers"),
        messages_df.dropDuplicates(["message_id"]),
        ["sent_day"],
        QUANTITATIVE_COLUMNS,
    )
    return estimates_df.withColumnRenamed("new_n", "day_n")


def _read_passenger_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "passengers"), read_table(
        spark, data_dir, "new_passengers"
    )
