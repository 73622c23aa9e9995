"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plimsoll.models.base import TrainingSet
from plimsoll.models.inputs import INPUTS
from plimsoll.settings import MAX_BROADCAST_ROWS, CELL_POINTS, SORT_ROWS
from plimsoll.sources.tables import read_table
from tests.awkward import write_edge_case_tables
from tests.support import limits


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Day boundaries must be UTC in any session time zone, so test with a zone far from UTC.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def passengers(spark, small_dir):
    return read_table(spark, small_dir, "passengers")


@pytest.fixture(scope="session")
def few_valued(spark):
    """Return a synthetic training set with low-cardinality features, so every threshold is a split candidate."""
    feature_exprs = (
        f"double(pmod(xxhash64(id, {i}), {cardinality}))"
        for i, cardinality in enumerate((2, 30, 1, 20, 5, 25, 2))
    )
    features_df = spark.range(6_000, numPartitions=3).selectExpr(
        "id", f"array({', '.join(feature_exprs)}) AS x"
    )
    probability_expr = "0.3 * x[0] + 0.01 * x[1] + 0.004 * x[3] * x[4]"
    labelled_df = features_df.selectExpr(
        f"int(pmod(hash(id), 1000) / 1000 < {probability_expr}) AS y", f"x AS {INPUTS}"
    )
    return TrainingSet.of(labelled_df, "y", 7)


@pytest.fixture
def as_if_large(spark):
    """Lower the size limits so that small inputs exercise the code paths for very large tables."""
    with limits(spark, {MAX_BROADCAST_ROWS: 3, SORT_ROWS: 7, CELL_POINTS: 40}):
        yield
