"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from plimsoll.queries import evaluation, features, profiles
from plimsoll.sources.manifests import accepted_records, parse_lines
from plimsoll.sources.tables import read_table

# The JVM interprets, rather than JIT-compiles, any method with more bytecode than this.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, explain):
    pivot_plan = explain(profiles.survival_pivot_sex_class(spark, small_dir))
    assert "ReadSchema: struct<survived:int,pclass:int,sex:string>" in pivot_plan
    assert "EqualTo(side,test)" in explain(evaluation.best_candidate(spark, small_dir))
    assert "LessThanOrEqual(fare," in explain(features.iqr_filter(spark, small_dir))


def test_manifest_lines_are_tokenized_once(spark, small_dir, explain):
    records_df = accepted_records(
        parse_lines(read_table(spark, small_dir, "manifest_lines"))
    )
    assert explain(records_df).count("regexp_extract_all") == 1
