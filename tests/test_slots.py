"""Array slot values are counted per batch, without exploding the arrays."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plimsoll.functions.packed import with_packed_array
from plimsoll.models.inputs import INPUTS
from plimsoll.models.stages import BatchScaler
from plimsoll.operators.slots import count_slot_values


def test_slot_value_counts_match_posexplode(spark):
    edge_case_expr = "array(0D, -0D, 1D, double('nan'), double('inf'), -2.5D)[id % 6]"
    df = spark.range(900, numPartitions=2).selectExpr(
        f"array(id % 2, 0, 1, id % 7 / 2, {edge_case_expr}) AS x"
    )
    expected_df = df.selectExpr("posexplode(x)").groupBy("pos", "col").count()
    for input_df in (df, with_packed_array(df, "x")):
        partial_counts_df = count_slot_values(input_df, "x")
        total_counts_df = partial_counts_df.groupBy("slot_no", "value").sum("times")
        assert sorted(str(tuple(row)) for row in total_counts_df.collect()) == sorted(
            str(tuple(row)) for row in expected_df.collect()
        )
        assert partial_counts_df.count() == 2 * 16


def test_batch_scaler_scales_without_exploding_arrays(few_valued, monkeypatch):
    monkeypatch.delattr(F, "posexplode")
    input_df = few_valued.as_arrays()
    unscaled, scaled = (
        np.array(df.toArrow()[INPUTS].to_pylist())
        for df in (input_df, BatchScaler().transform(input_df))
    )
    q1, q2, q3 = np.quantile(unscaled, [0.25, 0.5, 0.75], axis=0)
    assert np.array_equal(scaled, (unscaled - q2) / np.where(q3 > q1, q3 - q1, 1))
    assert BatchScaler().transform(input_df.filter("label = 2")).count() == 0
