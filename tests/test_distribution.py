"""Running totals, quantiles and lookups give the same results regardless of partitioning."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_if, expr, lit, spark_partition_id

from plimsoll.operators.lookup import Lookup
from plimsoll.operators.ordering import latest_per_key, number_rows, running_totals
from plimsoll.operators.quantiles import quantiles
from plimsoll.session import create_small_dataframe
from plimsoll.settings import MAX_BROADCAST_ROWS, SORT_ROWS
from tests.support import column, limits

QUANTILE_LEVELS = {
    "low": 0.0,
    "tenth": 0.1,
    "quarter": 0.25,
    "half": 0.5,
    "most": 0.75,
    "high": 1.0,
}


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(st.none() | st.integers(-5, 5) | st.floats(-1e6, 1e6), max_size=40),
    sort_rows=st.sampled_from([3, 1_000]),
)
@example(values=[1, 9, None, None, None], sort_rows=1_000)
def test_quantiles_match_numpy_before_and_after_imputation(spark, values, sort_rows):
    values = [2.5, *values]
    df = create_small_dataframe(
        spark, [(None, value) for value in values], "key string, x double"
    )
    imputed_levels = {
        f"filled_{name}": level for name, level in QUANTILE_LEVELS.items()
    }
    with limits(spark, {SORT_ROWS: sort_rows}):
        actual = quantiles(df, ["key"], "x", QUANTILE_LEVELS, imputed_levels).first()

    non_null = [value for value in values if value is not None]
    imputed = [np.median(non_null) if value is None else value for value in values]
    assert (actual.n, actual.missing) == (len(non_null), len(values) - len(non_null))
    for levels, sample in ((QUANTILE_LEVELS, non_null), (imputed_levels, imputed)):
        expected = np.quantile(sample, list(levels.values()))
        assert [actual[name] for name in levels] == pytest.approx(
            expected, rel=1e-9, abs=1e-9
        )


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    group_sizes = {"hot": 50, None: 9, "a": 1}
    rows = [
        (group, i, i % 4) for group, size in group_sizes.items() for i in range(size)
    ]
    df = create_small_dataframe(spark, rows, "group string, no int, amount bigint")
    totals = running_totals(df, ["group"], ["no"], ["amount"]).orderBy("no").collect()
    for group in ("hot", None, "a"):
        group_rows = [row for row in totals if row.group == group]
        amounts = [amount for key, _, amount in rows if key == group]
        assert [row.amount_through for row in group_rows] == list(accumulate(amounts))
        assert [row.amount_next for row in group_rows] == [*amounts[1:], None]
        assert {row.amount_total for row in group_rows} == {sum(amounts)}


def test_number_rows_spreads_skewed_group_across_partitions(spark):
    df = spark.range(40_000).withColumn("group", lit("hot"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with limits(spark, {SORT_ROWS: 5_000}):
            numbered_df = number_rows(df, ["group"], ["id"], "no")
        counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(expr("no = id + 1"))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 20_000


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), [], ["id"], "no").collect() == []


@pytest.mark.parametrize("limit", [2, 1_000])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_handles_hot_rare_null_and_unmatched_keys(spark, limit, how):
    entries = {None: "none", **{key: f"value {key}" for key in range(10)}}
    keys = [0] * 30 + [99] * 20 + [None, None, 98] + list(range(10))
    lookup_df = create_small_dataframe(spark, entries.items(), "key int, value string")
    with limits(spark, {MAX_BROADCAST_ROWS: limit}):
        df = create_small_dataframe(spark, enumerate(keys), "no int, key int")
        joined_df = Lookup.of(lookup_df, ["key"]).attach(df, how)
    expected = [entries.get(key) for key in keys if how == "left" or key in entries]
    assert column(joined_df, "value", order="no") == expected


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [(1, 5, 1, "old"), (1, 5, 2, None), (1, 4, 9, "older"), (2, 1, 1, "only")]
    df = create_small_dataframe(spark, rows, "key int, day int, no int, text string")
    assert column(latest_per_key(df, ["key"], ["day", "no"]), "text", "key") == [
        None,
        "only",
    ]
