"""Streaming jobs that score and monitor the booking feed.

Late-arriving messages must always be counted, so these jobs set no watermark. Their state holds a
few values per passenger or message and is partitioned by ID.

``scored_df`` is the feed after a fitted model's ``transform``. Models store their own statistics, so
scores do not depend on micro-batch boundaries.

Each job writes its table and checkpoint under ``output_dir``. It runs every ``trigger_interval``, or
processes all available input and stops if no interval is given.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, unix_micros

from plimsoll.functions.arithmetic import utc_day
from plimsoll.operators.drift import SIGNIFICANCE, category_counts, chi_square_by_group
from plimsoll.operators.ordering import latest_per_key
from plimsoll.schema import ID, LABEL, PREDICTION, PROBABILITY
from plimsoll.storage import checkpoint
from plimsoll.streaming.changes import build_changelog
from plimsoll.streaming.sinks import (
    LiveTable,
    IncrementalCounts,
    start_overwrite_sink,
    start_upsert_sink,
)

MONITORED_FEATURES = ("pclass", "sex", "embarked")


def current_predictions(
    scored_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Upsert each passenger's latest prediction by event time, regardless of arrival order."""
    predictions_df = scored_df.select(
        ID, "sent_at", "message_id", PREDICTION, PROBABILITY
    )
    latest_df = latest_per_key(predictions_df, [ID], ["sent_at", "message_id"])
    return start_upsert_sink(
        latest_df.drop("sent_at"), [ID], output_dir, trigger_interval
    )


def daily_summary(
    scored_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain the message count, predicted survivor count and mean probability per ``sent_day``."""
    message_count = count("*")
    survivor_count = F.sum(PREDICTION)
    summary_df = (
        _deduplicate_messages(scored_df, PREDICTION, PROBABILITY)
        .groupBy("sent_day")
        .agg(
            message_count.alias("n_messages"),
            survivor_count.alias("predicted_survivors"),
            (100 * survivor_count / message_count).alias("predicted_pct"),
            avg(PROBABILITY).alias("mean_probability"),
        )
    )
    return start_overwrite_sink(summary_df, ["sent_day"], output_dir, trigger_interval)


def drift_monitor(
    bookings_df: DataFrame,
    train_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain daily chi-square tests for drift from the training data in class, sex and port."""
    baseline_df = checkpoint(category_counts(train_df, MONITORED_FEATURES))
    messages_df = _deduplicate_messages(bookings_df, *MONITORED_FEATURES)

    def detect_drift(counts_df: DataFrame) -> DataFrame:
        chi_square_df = chi_square_by_group(baseline_df, counts_df, ["sent_day"])
        return chi_square_df.withColumn("drifted", col("p_value") < SIGNIFICANCE)

    counts_df = category_counts(messages_df, MONITORED_FEATURES, ["sent_day"])
    return start_overwrite_sink(
        counts_df,
        ["sent_day", "feature"],
        output_dir,
        trigger_interval,
        finish=detect_drift,
    )


def live_accuracy(
    scored_df: DataFrame,
    outcomes_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain a confusion matrix per booking day. Bookings and outcomes may arrive in any order.

    A stream-stream join would buffer every message and match every version of a passenger's
    booking with every report. Instead, both feeds are merged into one state row per passenger.
    """
    sent_day = utc_day("sent_at").alias("sent_day")
    changelog_df = build_changelog(
        scored_df.select(
            ID, unix_micros("sent_at").alias("sent"), "message_id", sent_day, PREDICTION
        ),
        outcomes_df.filter(col(LABEL).isNotNull()).select(
            ID, unix_micros("reported_at").alias("reported"), "report_id", LABEL
        ),
    )
    confusion_cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    confusion_counts = IncrementalCounts(
        groups=["sent_day"],
        counts={
            "n_passengers": lit(True),
            **{
                name: (col(LABEL) == actual) & (col(PREDICTION) == predicted)
                for name, (actual, predicted) in confusion_cells.items()
            },
        },
        derived={"accuracy": expr("try_divide(tn + tp, tn + fp + fn + tp)")},
    )
    return confusion_counts.keep_current(changelog_df, output_dir, trigger_interval)


def _deduplicate_messages(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``message_id``, keeping ``sent_day`` and the given columns."""
    projected_df = messages_df.select(
        "message_id", utc_day("sent_at").alias("sent_day"), *columns
    )
    return projected_df.dropDuplicates(["message_id"])
