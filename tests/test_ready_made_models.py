"""Tests for the defaults, invariants and outputs of built-in queries that fit models."""

import inspect
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from plimsoll.models.task import survival_task
from plimsoll.models.trees import Tree
from plimsoll.schema import ID, LABEL
from plimsoll.sources.tables import read_table


def get_parameter_default(query, parameter: str):
    return inspect.signature(query).parameters[parameter].default


def test_scoring_labels_do_not_leak_into_family_rates(passengers):
    model = survival_task(family_rates=True).fit(passengers, Tree())
    flipped_df = passengers.withColumn(LABEL, 1 - col(LABEL))
    original_rates, flipped_rates = (
        sorted(model.transform(df).select(ID, "family_survival").collect())
        for df in (passengers, flipped_df)
    )
    assert (
        original_rates == flipped_rates
        and len({rate for _, rate in original_rates}) > 5
    )
