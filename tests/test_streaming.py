"""Streaming jobs produce the same tables regardless of batch boundaries, arrival order and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from plimsoll.queries import streams_sql
from plimsoll.schema import BOOKING_SCHEMA, MANIFEST_LINE_SCHEMA, OUTCOME_SCHEMA
from plimsoll.sources.tables import read_table, stream_table
from plimsoll.streaming import bookings, manifests, sinks
from plimsoll.streaming.changes import build_changelog

SCHEMAS = {
    "booking_feed": BOOKING_SCHEMA,
    "outcome_feed": OUTCOME_SCHEMA,
    "manifest_lines": MANIFEST_LINE_SCHEMA,
}
NUM_BATCHES = 3


JOBS = {
    "predictions": (
        lambda feeds, output: bookings.current_predictions(feeds.scored(), output),
        streams_sql.STREAM_SCORE_BOOKINGS,
    ),
    "summary": (
        lambda feeds, output: bookings.daily_summary(feeds.scored(), output),
        streams_sql.STREAM_DAILY_PREDICTION_SUMMARY,
    ),
    "drift": (
        lambda feeds, output: bookings.drift_monitor(
            feeds.stream("booking_feed"), feeds.passengers, output
        ),
        streams_sql.STREAM_DRIFT_MONITOR,
    ),
    "accuracy": (
        lambda feeds, output: bookings.live_accuracy(
            feeds.scored(), feeds.stream("outcome_feed"), output
        ),
        streams_sql.STREAM_OUTCOME_ACCURACY,
    ),
    "cohorts": (
        lambda feeds, output: manifests.live_cohort_rates(
            feeds.stream("manifest_lines"), output
        ),
        streams_sql.STREAM_MANIFEST_COHORT_RATES,
    ),
}


def test_late_update_emits_only_one_retraction_and_one_insert(spark, tmp_path):
    schema = "id long, major long, minor long, value long"
    input_dir = str(tmp_path / "inbox")
    batches = []
    history = [(i, 5, 0, 2**60 + i) for i in range(200)]
    for input_rows in (history, [(7, 5, 1, None), (8, 4, 9, 0), history[9]]):
        spark.createDataFrame(input_rows, schema).write.mode("append").parquet(
            input_dir
        )
        changelog_df = build_changelog(stream_table(spark, input_dir, schema))
        writer = changelog_df.writeStream.foreachBatch(
            lambda df, _: batches.append(df.collect())
        )
        sinks.start(writer, str(tmp_path / "checkpoint"), every=None).awaitTermination()
    assert len(batches[0]) == 200 and batches[1] == [(-1, 2**60 + 7), (1, None)]


def test_changelog_keeps_one_state_row_per_shard(spark, tmp_path):
    schema = "id long, major long, minor long, value long"
    input_dir = str(tmp_path / "inbox")
    batches = []
    spark.range(5_000).selectExpr(
        "id", "1L AS major", "0L AS minor", "id AS value"
    ).write.parquet(input_dir)
    changelog_df = build_changelog(stream_table(spark, input_dir, schema), shards=16)
    writer = changelog_df.writeStream.foreachBatch(
        lambda df, _: batches.append(df.collect())
    )
    query = sinks.start(writer, str(tmp_path / "checkpoint"), every=None)
    query.awaitTermination()
    assert sorted(batches[0]) == [(1, i) for i in range(5_000)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 16


def test_live_accuracy_needs_fewer_state_rows_than_passengers(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    source_df = spark.range(6_000).selectExpr(
        *(f"id AS {name}" for name in ("passenger_id", "message_id", "report_id")),
        *(f"timestamp_seconds(id) AS {name}" for name in ("sent_at", "reported_at")),
        "int(id % 2) AS survived_predicted",
        "int(id % 3 = 0) AS survived",
    )
    source_df.write.parquet(input_dir)
    scored_df, outcomes_df = (
        stream_table(spark, input_dir, source_df.schema.toDDL()) for _ in range(2)
    )
    job = bookings.live_accuracy(scored_df, outcomes_df, str(tmp_path / "output"))
    assert job.result().drop("sent_day").collect() == [
        (6_000, 2_000, 2_000, 1_000, 1_000, 0.5)
    ]
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal <= 4_096


@pytest.mark.parametrize(
    "key", ["nullif(id % 1000, 0)", "string(nullif(id % 1000, 0))"]
)
def test_stateful_operator_emits_one_row_per_shard(spark, tmp_path, key):
    source_df = spark.range(3_000).selectExpr(
        f"{key} AS key", "id div 2000 AS major", "-id AS minor", "id"
    )
    input_dir, batches = str(tmp_path / "inbox"), []
    for input_df in (source_df.filter("id < 2000"), source_df):
        input_df.coalesce(2).write.mode("append").parquet(input_dir)
        changelog_df = build_changelog(
            stream_table(spark, input_dir, source_df.schema.toDDL()), shards=4
        )
        writer = changelog_df.writeStream.foreachBatch(
            lambda df, _: batches.append(sorted(df.collect()))
        )
        query = sinks.start(writer, str(tmp_path / "checkpoint"), every=None)
        query.awaitTermination()
    assert batches[0] == [(1, i) for i in range(1_000)]
    assert batches[1] == [(-1, i) for i in range(1_000)] + [
        (1, i) for i in range(2_000, 3_000)
    ]

    plan_node = query._jsq.streamingQuery().lastExecution().executedPlan()
    while "WithState" not in plan_node.nodeName():
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() == 4
