"""Update cohort statistics incrementally from a stream of labelled manifest lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from plimsoll.schema import ID, LABEL
from plimsoll.sources.manifests import accepted_records, parse_lines, rejected_lines
from plimsoll.streaming.changes import build_changelog
from plimsoll.streaming.sinks import LiveTable, IncrementalCounts, start


def live_cohort_rates(
    lines_df: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain survival rates by sex and class, using each passenger's most recently delivered valid line.

    Invalid lines never stop the stream; they are appended to ``output_dir/quarantine``.
    """
    parsed_df = parse_lines(lines_df)
    cohort_cols = ["sex", "pclass"]
    valid_df = accepted_records(parsed_df).select(
        ID, "line_id", lit(0).alias("no_ties"), LABEL, *cohort_cols
    )
    cohort_counts = IncrementalCounts(
        groups=cohort_cols,
        counts={"n": lit(True), "survivors": col(LABEL) == 1},
        derived={"survival_pct": expr("100 * survivors / n")},
    )
    rates = cohort_counts.keep_current(build_changelog(valid_df), output_dir, every)

    quarantine_writer = rejected_lines(parsed_df).writeStream.format("parquet")
    quarantine_writer = quarantine_writer.option("path", f"{output_dir}/quarantine")
    quarantine_query = start(
        quarantine_writer, f"{output_dir}/quarantine_checkpoint", every
    )
    return LiveTable(rates.table, [*rates.queries, quarantine_query])
