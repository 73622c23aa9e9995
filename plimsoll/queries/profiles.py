"""Data profiling and survival rate queries for the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plimsoll.models.recipe import derive_batch_features
from plimsoll.operators import profile
from plimsoll.operators.cohorts import percent_pivot, ranked_cohort_rates
from plimsoll.operators.columns import tagged_union
from plimsoll.operators.outliers import box_plot
from plimsoll.plans.exploration import missing_values
from plimsoll.schema import FAMILY_KEY, LABEL, PASSENGER_COLUMNS, QUANTITATIVE_COLUMNS
from plimsoll.sources.tables import read_table, write_table
from plimsoll.storage import resolve_output_dir

DERIVED_CATEGORIES = (
    "title",
    "is_alone",
    "age_group",
    "fare_group",
    "cabin_letter",
    "ticket_first_char",
    "age_sex",
    "class_sex",
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, column types and null counts for the training and scoring tables."""
    table_names = ("passengers", "new_passengers")
    profiles = {
        name: profile.table_profile(read_table(spark, data_dir, name))
        for name in table_names
    }
    return tagged_union(profiles, "source_table")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and missing value counts before and after preprocessing."""
    return missing_values(read_table(spark, data_dir, "passengers"))


def survival_pivot_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival percentage by sex, pivoted on ticket class."""
    pivot_columns = {pclass: f"class_{pclass}_pct" for pclass in (1, 2, 3)}
    return percent_pivot(
        read_table(spark, data_dir, "passengers"), "sex", "pclass", pivot_columns, LABEL
    )


def survival_by_derived_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories of each derived feature by survival rate."""
    features_df = derive_batch_features(read_table(spark, data_dir, "passengers"))
    rates_df = ranked_cohort_rates(
        features_df, {name: col(name) for name in DERIVED_CATEGORIES}, LABEL
    )
    return rates_df.withColumnsRenamed(
        {"positives": "survivors", "rate": "survival_rate"}
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return profile.correlations(read_table(spark, data_dir, "passengers"))


def age_density_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of age for each survival outcome."""
    return profile.density_curves(
        read_table(spark, data_dir, "passengers"), [LABEL], "age"
    )


def fare_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fare box plot statistics per outcome and write the outliers to a table."""
    fares_df = read_table(spark, data_dir, "passengers").select(LABEL, "fare")
    fare_box_plot = box_plot(fares_df, [LABEL], "fare")
    resolved_dir = resolve_output_dir(spark, "fare-outliers", output_dir)
    write_table(fare_box_plot.outliers, f"{resolved_dir}/fare_outliers")
    return fare_box_plot.statistics


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the quantitative columns per outcome."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return profile.estimate_quartiles(passengers_df, [LABEL], QUANTITATIVE_COLUMNS)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for each column and for the composite family key."""
    column_sets = {
        **{name: [name] for name in PASSENGER_COLUMNS},
        "family_key": FAMILY_KEY,
    }
    return profile.estimate_cardinalities(
        read_table(spark, data_dir, "passengers"), column_sets
    )
