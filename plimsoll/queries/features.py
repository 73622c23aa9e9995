"""Queries for feature engineering, imputation, binning and scaling."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if

from plimsoll.functions import passenger
from plimsoll.functions.binning import unbounded_bin_number
from plimsoll.models.persistence import load_model, save_model
from plimsoll.models.recipe import (
    FeatureRecipe,
    ShortRecipe,
    derive_batch_features,
    with_title,
)
from plimsoll.models.stages import TierImputer
from plimsoll.operators import impute, scale
from plimsoll.operators.bands import with_equal_width_bins, learn_quantile_edges
from plimsoll.operators.columns import tagged_union
from plimsoll.operators.outliers import remove_outliers
from plimsoll.schema import FEATURES, ID, RAW_NUMERIC_COLUMNS
from plimsoll.session import map_concurrently, create_small_dataframe
from plimsoll.sources.tables import read_table
from plimsoll.storage import resolve_output_dir, releasing_checkpoints

AGE_TIERS = {"title_class": ["title", "pclass"], "title": ["title"]}
FARE_TIERS = {"class_port": ["pclass", "embarked"], "class": ["pclass"]}

_PASSENGER_TABLES = ("passengers", "new_passengers")


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the nineteen features for each training passenger."""
    return derive_batch_features(read_table(spark, data_dir, "passengers")).select(
        ID, *FEATURES
    )


def features_for_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive new passengers' features from training statistics, saving the recipe for later batches."""
    recipe = FeatureRecipe().fit(read_table(spark, data_dir, "passengers"))
    output_path = resolve_output_dir(spark, "recipe", output_dir)
    save_model(PipelineModel([recipe]), f"{output_path}/recipe")
    return recipe.transform(read_table(spark, data_dir, "new_passengers")).select(
        ID, *FEATURES
    )


def passenger_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's raw and normalized title."""
    passengers_df = read_table(spark, data_dir, "passengers")
    raw_titles_df = passengers_df.select(
        ID, passenger.extract_title().alias("raw_title")
    )
    return raw_titles_df.withColumn(
        "title", passenger.normalize_title(col("raw_title"))
    )


def ticket_digit_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's first character and class, mapping all digits to a single class."""
    return read_table(spark, data_dir, "passengers").select(
        ID,
        passenger.first_character("ticket").alias("ticket_first_char"),
        passenger.ticket_class().alias("ticket_class"),
    )


def impute_port_and_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ports with the mode and fares with the median, adding missing-value indicators."""
    passengers_df = read_table(spark, data_dir, "passengers").select(
        ID, "embarked", "fare"
    )
    fill_values = impute.learn_modes(
        passengers_df, ["embarked"]
    ) | impute.learn_medians(passengers_df, ["fare"])
    return impute.fill_missing(
        impute.flag_missing(passengers_df, list(fill_values)), fill_values
    )


def impute_age_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages with the median by title, adding a missing-value indicator."""
    flagged_df = impute.flag_missing(
        with_title(read_table(spark, data_dir, "passengers")), ["age"]
    )
    imputed_df = impute.fill_with_group_medians(flagged_df, "age", {"title": ["title"]})
    return imputed_df.select(ID, "title", "age_missing", "age")


def impute_age_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages with the median by title and class, falling back to title alone."""
    passengers_df = with_title(read_table(spark, data_dir, "passengers"))
    return impute.fill_with_group_medians(passengers_df, "age", AGE_TIERS).select(
        ID, "age", "filled_from"
    )


def impute_fare_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute fares with the median by class and port, falling back to class alone."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return impute.fill_with_group_medians(passengers_df, "fare", FARE_TIERS).select(
        ID, "fare", "filled_from"
    )


def impute_fitted_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save tiered training medians, then use them to impute new passengers' ages and fares."""
    stages = [
        ShortRecipe(),
        TierImputer("age", AGE_TIERS),
        TierImputer("fare", FARE_TIERS),
    ]
    model_path = resolve_output_dir(spark, "tiers", output_dir) + "/medians"
    with releasing_checkpoints():
        save_model(
            Pipeline(stages=stages).fit(read_table(spark, data_dir, "passengers")),
            model_path,
        )
    imputed_df = load_model(spark, model_path).transform(
        read_table(spark, data_dir, "new_passengers")
    )
    return imputed_df.select(ID, "age", "age_filled_from", "fare", "fare_filled_from")


def impute_fitted_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the new passengers' numeric columns with the training medians."""
    medians = impute.learn_medians(
        read_table(spark, data_dir, "passengers"), RAW_NUMERIC_COLUMNS
    )
    return impute.fill_missing(
        _numbers(spark, data_dir, "new_passengers"), medians, "double"
    )


def impute_fitted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the new passengers' numeric columns with the training means."""
    means = impute.learn_means(
        read_table(spark, data_dir, "passengers"), RAW_NUMERIC_COLUMNS
    )
    return impute.fill_missing(
        _numbers(spark, data_dir, "new_passengers"), means, "double"
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out passengers with an IQR outlier in any numeric column."""
    return remove_outliers(read_table(spark, data_dir, "passengers"))


def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign imputed ages to five equal-width bins and imputed fares to four."""
    imputed_df = derive_batch_features(
        read_table(spark, data_dir, "passengers")
    ).select(ID, "age", "fare")
    return with_equal_width_bins(imputed_df, {"age": 5, "fare": 4}).drop("age", "fare")


def fare_quartile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training fare quartile bins with training and new row counts for each."""
    fare_dfs = {
        name: read_table(spark, data_dir, name).select("fare")
        for name in _PASSENGER_TABLES
    }
    median, edges = learn_quantile_edges(
        fare_dfs["passengers"], "fare", len(passenger.FARE_GROUPS)
    )
    bins_df = create_small_dataframe(
        spark,
        zip(range(1, len(edges)), passenger.FARE_GROUPS, edges, edges[1:]),
        "group_no int, fare_group string, low_edge double, high_edge double",
    )
    imputed_df = impute.fill_missing(tagged_union(fare_dfs, "source"), {"fare": median})
    counts_df = imputed_df.groupBy(
        unbounded_bin_number(col("fare"), edges[1:-1]).alias("group_no")
    ).agg(
        count_if(col("source") == "passengers").alias("train_n"),
        count_if(col("source") == "new_passengers").alias("new_n"),
    )
    return (
        bins_df.join(broadcast(counts_df), "group_no", "left")
        .drop("group_no")
        .fillna(0)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the new passengers' numeric columns by the training mean and standard deviation."""
    scales = scale.learn_standard_scales(
        read_table(spark, data_dir, "passengers"), RAW_NUMERIC_COLUMNS
    )
    return scale.rescale(_numbers(spark, data_dir, "new_passengers"), scales)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each passenger table's numeric columns by its own medians and interquartile ranges."""

    def scale_table(table: str) -> DataFrame:
        numeric_df = _numbers(spark, data_dir, table)
        return scale.rescale(
            numeric_df, scale.learn_robust_scales(numeric_df, RAW_NUMERIC_COLUMNS)
        )

    scaled_dfs = dict(
        zip(_PASSENGER_TABLES, map_concurrently(spark, scale_table, _PASSENGER_TABLES))
    )
    return tagged_union(scaled_dfs, "source_table")


def _numbers(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select(ID, *RAW_NUMERIC_COLUMNS)
