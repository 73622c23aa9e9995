"""Tests for nearest-neighbour search and oversampling, using brute-force search as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from plimsoll.functions.packed import pack_matrix
from plimsoll.models.inputs import INPUTS
from plimsoll.models.task import SURVIVAL
from plimsoll.operators import balance
from plimsoll.operators.balance import ClassCounts, oversample
from plimsoll.operators.cells import Cells
from plimsoll.operators.neighbours import _find_nearest_in_cell, nearest_neighbours
from plimsoll.schema import ID, LABEL
from plimsoll.session import create_small_dataframe
from plimsoll.settings import CELL_POINTS
from tests.support import pairwise_distances, limits


def make_points_df(spark, points):
    return create_small_dataframe(
        spark, enumerate(np.asarray(points).tolist()), "id bigint, point array<double>"
    )


def check_neighbours(actual: pd.DataFrame, points: pd.DataFrame, id_col: str) -> float:
    """Validate ranks and distances; return the fraction of neighbours beyond the true k-th distance."""
    distances = pairwise_distances(points.to_numpy())
    k = min(5, len(points) - 1)
    actual = actual.sort_values([id_col, "neighbour_rank"])
    query_idx, neighbour_idx = (
        points.index.get_indexer(actual[name]) for name in (id_col, "neighbour_id")
    )
    assert actual["neighbour_rank"].tolist() == list(range(1, k + 1)) * len(points)
    assert not actual.duplicated([id_col, "neighbour_id"]).any()
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[query_idx, neighbour_idx], rel=1e-12
    )
    assert actual.groupby(id_col)["distance"].is_monotonic_increasing.all()
    kth_distances = np.sort(distances, axis=1)[query_idx, k - 1]
    return float((actual["distance"] > kth_distances * (1 + 1e-12)).mean())


@pytest.fixture(scope="module")
def minority_inputs(passengers) -> pd.DataFrame:
    encoded = SURVIVAL.encode(passengers)
    minority_pdf = encoded.rows.where(f"{LABEL} = 1").toPandas()
    input_names = encoded.preprocessing.stages[-1].input_names
    return pd.DataFrame(
        minority_pdf[INPUTS].tolist(), index=minority_pdf[ID], columns=input_names
    )


def test_search_is_exact_with_duplicates_ties_and_distant_clusters(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            np.zeros((1_500, 3)),
            rng.integers(0, 6, (900, 3)),
            rng.exponential(3, (2_000, 3)),
            1e9 + rng.random((9, 3)),
            [[-1e12, 0, 0]],
        ]
    )
    with limits(spark, {CELL_POINTS: 10}):
        actual = nearest_neighbours(
            make_points_df(spark, points), "id", "point"
        ).toPandas()
    assert check_neighbours(actual, pd.DataFrame(points), "id") == 0


def test_cells_are_split_until_within_size_limit(spark):
    points = np.random.default_rng(2).lognormal(size=(4_000, 2))
    cells = Cells.of(make_points_df(spark, points), len(points), limit=10)
    cell_sizes = cells.points.groupBy("cell").count().toPandas()["count"]
    assert len(cells.levels) > 1
    assert cell_sizes.max() <= 10 and cell_sizes.sum() == len(points)


def test_search_returns_all_other_points_when_fewer_than_k(spark):
    points = pd.DataFrame([[0.0], [0.0], [3.0]])
    actual = nearest_neighbours(make_points_df(spark, points), "id", "point").toPandas()
    assert check_neighbours(actual, points, "id") == 0
    assert (
        nearest_neighbours(make_points_df(spark, [[1.0]]), "id", "point").collect()
        == []
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [("0011111", (5, 5)), ("0011", (2, 2)), ("0001", (3, 1)), ("000", (3, 0))],
)
def test_oversampling_balances_classes_given_at_least_two_minority_rows(
    spark, labels, expected
):
    rows = [(i, int(label), [float(i)]) for i, label in enumerate(labels)]
    df = create_small_dataframe(spark, rows, "id bigint, y int, x array<double>")
    assert ClassCounts.of(oversample(df, "id", "y", "x"), "y") == expected


def test_oversampling_is_independent_of_row_order(spark, as_if_large):
    points = np.random.default_rng(3).integers(0, 9, (400, 2)).astype(float).tolist()
    rows = [(i, int(i % 3 == 0), point) for i, point in enumerate(points)]
    forward_result, reversed_result = (
        oversample(
            create_small_dataframe(spark, data, "id bigint, y int, x array<double>"),
            "id",
            "y",
            "x",
        )
        .orderBy("id", "synthetic_no")
        .collect()
        for data in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_search_is_exact_when_few_cells_can_be_pruned(spark, as_if_large):
    # In high dimensions few cells can be pruned, so each cell receives several batches of query points.
    points = np.random.default_rng(5).normal(size=(500, 16))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, point array<double>"
    )
    actual_df = nearest_neighbours(df, "id", "point", count=3).select(
        "id", "neighbour_rank", "neighbour_id"
    )
    expected = distances.argsort()[:, 1:4].ravel().tolist()
    assert [row.neighbour_id for row in sorted(actual_df.collect())] == expected


def test_high_dimensional_points_are_packed(spark):
    cells = Cells.of(make_points_df(spark, np.eye(200)), 200, limit=200)
    assert cells.points.selectExpr("max(octet_length(point))").first()[0] <= 64


def test_cell_search_returns_only_neighbours_within_distance_limit():
    cell = pa.table(
        {"id": [1, 2, 3], "point": pack_matrix(np.array([[1.0], [2.0], [3.0]]))}
    )
    query_points = pa.table(
        {"id": [8, 9], "point": pack_matrix(np.array([[0.0], [-5.0]]))}
    )
    actual = _find_nearest_in_cell(query_points, cell, 3, limits=np.array([2.0, 2.0]))
    assert actual.to_pydict() == {
        "id": [8, 8],
        "neighbour_id": [1, 2],
        "distance": [1.0, 2.0],
    }


def test_oversampling_checkpoints_and_joins_packed_inputs(spark, monkeypatch):
    dtypes = []
    original_checkpoint = balance.checkpoint
    monkeypatch.setattr(
        balance,
        "checkpoint",
        lambda df: dtypes.extend(df.dtypes) or original_checkpoint(df),
    )
    rows = [(i, int(i < 2), [1.0, 0.0, 4.0 * i]) for i in range(5)]
    balanced = oversample(
        create_small_dataframe(spark, rows, "id bigint, y int, x array<double>"),
        "id",
        "y",
        "x",
    )
    (sample,) = balanced.where("synthetic_no = 1").collect()
    assert [dtype for _, dtype in dtypes] == ["bigint", "binary"]
    assert sample.x == [
        1,
        0,
        4
        * (sample.base_id + sample.step_size * (sample.neighbour_id - sample.base_id)),
    ]
