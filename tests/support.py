"""Shared test helpers."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plimsoll.schema import PASSENGER_TYPES

PASSENGER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PASSENGER_TYPES.items()
)

# Synthetic test data.
TEN_PASSENGERS = [
    (1, 0, 3, "Arden, Mr. Tom", "male", 20.0, 1, 0, "A/5 100", 8.0, None, "S"),
    (
        2,
        0,
        3,
        'Arden, Mrs. Eve ("Evie", Lund)',
        "female",
        35.0,
        1,
        0,
        "A/5 100",
        8.0,
        None,
        "S",
    ),
    (3, 1, 1, "Brisk, Mlle. Ana", "female", 18.0, 0, 0, "PC 200", 50.0, "B12 B14", "C"),
    (4, 1, 1, "Coyle, Ms. Ida", "female", None, 0, 0, "300", 100.0, "C7", None),
    (5, 0, 3, "Dunn, Mr. Abe", "male", 31.0, 0, 0, "400", 0.0, None, "C"),
    (6, 0, 2, "Eke, Mr. Lev", "male", None, 0, 0, "500", 25.0, None, "C"),
    (7, 1, 2, "Frey, Master. Kit", "male", 12.0, 1, 2, "600", 30.0, "F2", "S"),
    (8, 1, 2, "Frey, Mme. Lou", "female", 60.0, 1, 2, "600", 30.0, "F2", "S"),
    (9, 0, 1, "Gale, Don. Rui", "male", None, 0, 0, "PC 700", 601.0, None, "C"),
    (10, 0, 3, "Hale Jo", "male", 40.0, 0, 0, "800", None, None, "Q"),
]


@contextmanager
def limits(spark, values):
    """Set Spark config values for the duration of a ``with`` block, then unset them."""
    for setting, value in values.items():
        spark.conf.set(setting.key, str(value))
    try:
        yield
    finally:
        for setting in values:
            spark.conf.unset(setting.key)


def column(df: DataFrame, name: str, order: str = "passenger_id") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error in doubles."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert value == expected_row[name], (actual_row, expected_row)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive row with every negative row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def fitted_probabilities(scorer, training_set) -> np.ndarray:
    """Return the predicted probabilities for a training set, in row order."""
    return (
        scorer.score(training_set.as_arrays(), "p")
        .select("p")
        .toArrow()["p"]
        .to_numpy()
    )


def synthetic_row_probabilities(spark, scorer, size: int = 1_001) -> np.ndarray:
    """Predict probabilities for synthetic seven-feature rows, including threshold and non-finite values."""
    values = [*np.arange(-1, 30, 0.5), *[0, 1] * 20, np.nan, np.inf, -np.inf]
    inputs = np.random.default_rng(3).choice(values, (size, 7)).tolist()
    df = spark.createDataFrame(pa.table({"inputs": inputs})).coalesce(1)
    return scorer.score(df, "p").select("p").toArrow()["p"].to_numpy()
