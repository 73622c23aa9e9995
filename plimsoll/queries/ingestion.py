"""Queries that ingest passenger records from CSV lines and export them as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plimsoll.plans.ingestion import ingest, merge
from plimsoll.schema import PASSENGER_COLUMNS
from plimsoll.sources.csv_files import read_passengers_csv, write_csv
from plimsoll.sources.manifests import STATUS_OK, infer_column_types
from plimsoll.sources.tables import read_repartitioned, read_table
from plimsoll.storage import resolve_output_dir


def ingest_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the manifests and return each line's status, with typed values for accepted lines."""
    lines_df = read_repartitioned(spark, data_dir, "manifest_lines")
    ingest_result = ingest(lines_df, resolve_output_dir(spark, "ingest", output_dir))
    accepted_df = ingest_result.records.select(
        "line_id", lit(STATUS_OK).alias("status"), *PASSENGER_COLUMNS
    )
    rejected_df = ingest_result.quarantine.select("line_id", "status")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def merge_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the training table with the manifest records upserted."""
    passengers_df = read_table(spark, data_dir, "passengers")
    lines_df = read_repartitioned(spark, data_dir, "manifest_lines")
    return merge(
        passengers_df, lines_df, resolve_output_dir(spark, "merge", output_dir)
    )


def manifest_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and missing-value count per file and column."""
    return infer_column_types(read_repartitioned(spark, data_dir, "manifest_lines"))


def export_passengers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the passengers as CSV files and read them back."""
    path = resolve_output_dir(spark, "export", output_dir) + "/passengers"
    write_csv(read_repartitioned(spark, data_dir, "passengers"), path)
    return read_passengers_csv(spark, path)
