"""Tests for CSV ingestion, manifest parsing and keyed tables."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from plimsoll.plans.ingestion import ingest, merge
from plimsoll.schema import MANIFEST_HEADER, MANIFEST_LINE_SCHEMA, PASSENGER_COLUMNS
from plimsoll.session import create_small_dataframe
from plimsoll.sources.keyed_table import KeyedTable
from plimsoll.sources.manifests import parse_lines
from plimsoll.sources.tables import read_table
from tests.awkward import MANIFEST_RECORDS
from tests.support import column

HEADER = ",".join(MANIFEST_HEADER)


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row[0])


def test_parse_lines_assigns_first_matching_status(spark):
    lines = [(i, "a.csv", i + 2, text) for i, (text, _) in enumerate(MANIFEST_RECORDS)]
    parsed_df = parse_lines(create_small_dataframe(spark, lines, MANIFEST_LINE_SCHEMA))
    assert column(parsed_df, "status", "line_id") == [
        status for _, status in MANIFEST_RECORDS
    ]
    coerced_row = parsed_df.filter("line_id = 2").select(*PASSENGER_COLUMNS).first()
    assert tuple(coerced_row) == (
        900,
        1,
        3,
        " Lee ",
        "male",
        0.5,
        -1,
        0,
        "7",
        150,
        "NA ",
        "S",
    )


def test_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "manifest_lines")
    ingest(lines_df, str(tmp_path))
    records_df, quarantine_df = ingest(lines_df, str(tmp_path))
    rejected = [(text, status) for text, status in MANIFEST_RECORDS if status != "ok"]
    assert [
        (row.line_text, row.status) for row in collect_sorted(quarantine_df)
    ] == rejected
    assert records_df.count() == len(MANIFEST_RECORDS) - len(rejected) + 1


def test_out_of_order_incremental_merge_matches_bulk_merge(
    spark, awkward_dir, tmp_path
):
    passengers_df = read_table(spark, awkward_dir, "passengers")
    lines_df = read_table(spark, awkward_dir, "manifest_lines")
    bulk_rows = collect_sorted(merge(passengers_df, lines_df, str(tmp_path / "once")))
    for file_no in (2, 1, 0, 1):
        batch_df = lines_df.filter(col("file_name") == f"file_{file_no}.csv")
        incremental_df = merge(passengers_df, batch_df, str(tmp_path / "steps"))
    assert collect_sorted(incremental_df) == bulk_rows
    bulk_rejected, incremental_rejected = (
        collect_sorted(
            KeyedTable(spark, f"{tmp_path}/{run}/rejected", ["line_id"]).read()
        )
        for run in ("once", "steps")
    )
    assert bulk_rejected == incremental_rejected


def test_keyed_table_handles_retried_and_interrupted_writes(spark, tmp_path):
    def make_df(**values):
        return create_small_dataframe(spark, values.items(), "key string, value int")

    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_df(a=1, b=1), 0)
    table.upsert(make_df(b=2, c=2), 1)
    table.upsert(make_df(b=2, c=2), 1)
    assert dict(table.read().collect()) == {"a": 1, "b": 2, "c": 2}
    assert table.read().count() == 3

    # An interrupted write leaves data files but no success marker.
    uncommitted_dir = Path(table.path) / "changes-0000000002"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"half a file")
    assert table.next_write() == 2
    assert dict(table.read().collect()) == {"a": 1, "b": 2, "c": 2}

    table.upsert(make_df(a=None), 2)
    table.upsert(make_df(c=4), 3)
    assert (tmp_path / "snapshot-0000000002").is_dir()
    assert sorted(map(tuple, table.read().collect())) == [
        ("a", None),
        ("b", 2),
        ("c", 4),
    ]
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 2, "c": 2}
