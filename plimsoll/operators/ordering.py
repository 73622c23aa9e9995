"""Running totals and row numbers that never sort a large group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from plimsoll.operators.lookup import null_safe_join
from plimsoll.settings import SORT_ROWS
from plimsoll.storage import checkpoint, checkpoint_and_count

# Rows per range partition when the data needs more than the session's shuffle partition count.
_MAX_RANGE_ROWS = 20_000_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals of ``value_cols`` per group of ``keys``, sorted by ascending ``order_cols``.

    Adds three columns per value column: ``<name>_through``, the sum up to and including the row;
    ``<name>_total``, the group's sum; and ``<name>_next``, the value in the following row.
    ``order_cols`` must be unique within a group.

    The input is checkpointed and counted. Small inputs use a plain window. Larger inputs are
    range-partitioned into roughly equal sizes regardless of group skew; each partition is summed
    independently and then offset by the totals of the preceding partitions.
    """
    spark = df.sparkSession
    df, row_count = checkpoint_and_count(df)
    target_ranges = math.ceil(row_count / SORT_ROWS.get(spark))
    if keys and target_ranges <= 1:
        return _running_totals_by_window(df, keys, order_cols, value_cols)
    max_ranges = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _MAX_RANGE_ROWS,
    )
    return _running_totals_by_range(
        df, keys, order_cols, value_cols, ranges=max(1, min(target_ranges, max_ranges))
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, sorted by ascending ``order_cols``, which must be unique."""
    totals_df = running_totals(
        df.withColumn("_row", lit(1)), keys, order_cols, ["_row"]
    )
    return totals_df.select(*df.columns, col("_row_through").alias(output_col))


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``, breaking ties by ascending ``tiebreak_col``."""
    negated_df = df.withColumn("_falling", -col(value_col))
    ranked_df = number_rows(negated_df, keys, ["_falling", tiebreak_col], output_col)
    return ranked_df.select(*df.columns, col(output_col).cast("int"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, keeping the row with the highest version per key.

    This uses an aggregate rather than a window, so a hot key is reduced to one row per task
    before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*version_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def _running_totals_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {}
    for name in value_cols:
        window_exprs[f"{name}_through"] = F.sum(name).over(cumulative_window)
        window_exprs[f"{name}_total"] = F.sum(name).over(full_window)
        window_exprs[f"{name}_next"] = lead(name).over(window)
    return df.withColumns(window_exprs)


def _running_totals_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    ranges: int,
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both uses below the same partition assignment.
    ranged_df = checkpoint(
        df.repartitionByRange(ranges, *keys, *order_cols).withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_range": spark_partition_id(),
            }
        )
    )
    subtotals_df = ranged_df.groupBy("_group", "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols),
        *(
            min_by(name, struct(*order_cols)).alias(f"{name}_first")
            for name in value_cols
        ),
    )
    first_value_cols = [f"{name}_first" for name in value_cols]
    offsets_df = _running_totals_by_window(
        subtotals_df, ["_group"], ["_range"], [*value_cols, *first_value_cols]
    ).select(
        "_group",
        "_range",
        *(
            struct(
                (col(f"{name}_through") - col(name)).alias("before"),
                col(f"{name}_total").alias("total"),
                col(f"{name}_first_next").alias("next"),
            ).alias(f"_around_{name}")
            for name in value_cols
        ),
    )
    range_keys = ["_group", "_range"]
    local_df = _running_totals_by_window(
        null_safe_join(ranged_df, offsets_df, range_keys),
        range_keys,
        order_cols,
        value_cols,
    )
    global_exprs = []
    for name in value_cols:
        offsets = col(f"_around_{name}")
        global_exprs += [
            (col(f"{name}_through") + offsets["before"]).alias(f"{name}_through"),
            offsets["total"].alias(f"{name}_total"),
            coalesce(f"{name}_next", offsets["next"]).alias(f"{name}_next"),
        ]
    return local_df.select(*df.columns, *global_exprs)
