"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from plimsoll.models.recipe import FeatureRecipe
from plimsoll.models.terms import TermModel
from plimsoll.schema import BOOKING_SCHEMA, MANIFEST_LINE_SCHEMA, OUTCOME_SCHEMA
from plimsoll.sources.tables import read_table, stream_table, table_path
from plimsoll.storage import new_scratch_dir
from plimsoll.streaming import bookings, manifests


def stream_score_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each passenger in the booking feed."""
    output_dir = new_scratch_dir(spark, "live-predictions")
    return bookings.current_predictions(
        _scored_bookings(spark, data_dir), output_dir
    ).result()


def stream_daily_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message and predicted survivor counts for the booking feed."""
    output_dir = new_scratch_dir(spark, "daily-summary")
    return bookings.daily_summary(
        _scored_bookings(spark, data_dir), output_dir
    ).result()


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each day's bookings for drift from the training data in class, sex and port."""
    train_df = read_table(spark, data_dir, "passengers")
    output_dir = new_scratch_dir(spark, "drift")
    return bookings.drift_monitor(
        _bookings(spark, data_dir), train_df, output_dir
    ).result()


def stream_outcome_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and accuracy of the streaming predictions per booking day."""
    outcomes_df = stream_table(
        spark, table_path(data_dir, "outcome_feed"), OUTCOME_SCHEMA
    )
    output_dir = new_scratch_dir(spark, "live-accuracy")
    return bookings.live_accuracy(
        _scored_bookings(spark, data_dir), outcomes_df, output_dir
    ).result()


def stream_manifest_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival rates by sex and class from the ingested manifests, with corrections applied."""
    lines_df = stream_table(
        spark, table_path(data_dir, "manifest_lines"), MANIFEST_LINE_SCHEMA
    )
    return manifests.live_cohort_rates(
        lines_df, new_scratch_dir(spark, "cohort-rates")
    ).result()


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "booking_feed"), BOOKING_SCHEMA)


def _scored_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe = FeatureRecipe().fit(read_table(spark, data_dir, "passengers"))
    model = TermModel.load(spark, table_path(data_dir, "model_terms"))
    return model.transform(recipe.transform(_bookings(spark, data_dir)))
