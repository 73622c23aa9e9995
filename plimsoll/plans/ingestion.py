"""Manifest ingestion: validate incoming lines and merge them into the training table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plimsoll.operators.ordering import latest_per_key
from plimsoll.schema import ID, PASSENGER_COLUMNS
from plimsoll.sources.keyed_table import KeyedTable
from plimsoll.sources.manifests import accepted_records, parse_lines, rejected_lines
from plimsoll.sources.tables import write_report
from plimsoll.storage import cached

SOURCE_LINE = "source_line_id"


class IngestionResult(NamedTuple):
    """The typed records and quarantined lines written by an ingestion run."""

    records: DataFrame
    quarantine: DataFrame


def ingest(lines_df: DataFrame, output_dir: str) -> IngestionResult:
    """Write the valid records to ``output_dir/records`` and the rest to ``output_dir/quarantine``.

    Reruns are idempotent because both outputs are overwritten.
    """
    with cached(parse_lines(lines_df)) as parsed_df:
        tables = {
            "records": accepted_records(parsed_df),
            "quarantine": rejected_lines(parsed_df),
        }
        return IngestionResult(**write_report(output_dir, tables))


def merge(passengers_df: DataFrame, lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert valid records into the table at ``output_dir/passengers`` and return that table.

    The first run initialises the table from ``passengers_df``. Each row stores its source line id
    and is only replaced by a later line, so merges are idempotent and independent of batch order.
    Rejected lines accumulate in ``output_dir/rejected``.
    """
    spark = lines_df.sparkSession
    target_table = KeyedTable(spark, f"{output_dir}/passengers", [ID])
    rejected_table = KeyedTable(spark, f"{output_dir}/rejected", ["line_id"])
    if target_table.last_write() is None:
        null_source_line = lit(None).cast("bigint").alias(SOURCE_LINE)
        target_table.replace(
            passengers_df.select(*PASSENGER_COLUMNS, null_source_line), write_no=0
        )

    with cached(parse_lines(lines_df)) as parsed_df:
        rejected_table.upsert(rejected_lines(parsed_df), rejected_table.next_write())
        latest_df = latest_per_key(accepted_records(parsed_df), [ID], ["line_id"])
        stored_versions_df = (
            target_table.read()
            .select(ID, SOURCE_LINE)
            .filter(col(SOURCE_LINE).isNotNull())
        )
        newer_df = latest_df.join(stored_versions_df, ID, "left").filter(
            col(SOURCE_LINE).isNull() | (col("line_id") > col(SOURCE_LINE))
        )
        changes_df = newer_df.select(
            *PASSENGER_COLUMNS, col("line_id").alias(SOURCE_LINE)
        )
        target_table.upsert(changes_df, target_table.next_write())
    return target_table.read()
