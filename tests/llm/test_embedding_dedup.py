"""Tests for the embedding similarity join against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from plimsoll.llm.embedding_dedup import _assign_chunk_cells, group_similar_embeddings
from tests.llm.corpus import (
    collect_sorted_by_id,
    brute_force_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(("dimensions", "max_pivots"), [(3, 100), (4, 2), (32, 100)])
def test_link_counts_and_components_match_brute_force(spark, dimensions, max_pivots):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(600, dimensions)).astype(np.float32)
    vectors[:200] = vectors[0] / np.linalg.norm(vectors[0]) + vectors[
        200:400
    ] * 0.15 / math.sqrt(dimensions)
    vectors[580:] = vectors[5]
    labels = np.where(rng.random(600) < 0.8, 0, rng.integers(1, 30, 600))

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    expected = zip(
        adjacency.sum(axis=1).tolist(),
        brute_force_components(600, lambda a, b: adjacency[a, b]),
    )

    embeddings_df = spark.createDataFrame(
        zip(range(600), vectors.tolist(), labels.tolist()), SCHEMA
    )
    groups_df = group_similar_embeddings(
        embeddings_df, cell_size=25, max_pivots=max_pivots
    )
    assert collect_sorted_by_id(groups_df, "n_links", "component_id") == list(expected)


def test_cell_assignment_colocates_similar_pairs_with_low_replication():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_100, 64))
    vectors[1_100:] = vectors[100:1_100] + rng.normal(0, 0.19, (1_000, 64))
    ids = np.arange(len(vectors))
    columns = {
        "node": ids,
        "copies": ids,
        "vector": vectors.tolist(),
        "is_pivot": ids < 100,
    }
    *_, primary_cells, replica_cells = _assign_chunk_cells(
        0.2, pa.record_batch(columns)
    )
    assigned_cells = [
        {cell, *replicas}
        for cell, replicas in zip(primary_cells, replica_cells.to_pylist())
    ]

    unit_vectors = vectors[100:] / np.linalg.norm(vectors[100:], axis=1, keepdims=True)
    similar_pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
    assert sum(primary_cells[a] != primary_cells[b] for a, b in similar_pairs) > 100
    assert all(
        primary_cells[a] in assigned_cells[b] or primary_cells[b] in assigned_cells[a]
        for a, b in similar_pairs
    )
    assert len(replica_cells.flatten()) < 12 * len(primary_cells)


def test_groups_duplicate_vectors_without_broadcast(spark, as_if_large):
    angles = [i // 2 * 0.15 for i in range(12)] + [2.0] * 30 + [3.0]
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)], 1)
        for vec_id, angle in enumerate(angles)
    ]
    groups_df = group_similar_embeddings(
        spark.createDataFrame(rows, SCHEMA), cell_size=1
    )
    expected_chain = [(3, 0)] * 2 + [(5, 0)] * 8 + [(3, 0)] * 2
    assert collect_sorted_by_id(groups_df, "n_links", "component_id") == [
        *expected_chain,
        *[(29, 12)] * 30,
        (0, 42),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, [1.0, 0.0], 1),
        *(
            (i, vector, 1)
            for i, vector in enumerate(
                [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan]]
            )
        ),
        (5, [math.inf, 1.0], 1),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0, 0.0], 1),
        (9, [3e38, -0.0], 1),
        (10, [1e-44, 0.0], 1),
        (10, [1e-44, 0.0], 1),
        # The cosine similarity of these two vectors is exactly 49 / 50.
        (11, [49.0, 9.0, 3.0, 3.0], 1),
        (12, [1.0, 0.0, 0.0, 0.0], 1),
    ]
    groups_df = group_similar_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert collect_sorted_by_id(groups_df, "n_links", "component_id", "kept") == [
        (3, 9, False),
        *((0, i, True) for i in range(9)),
        (3, 9, True),
        (3, 9, False),
        (3, 9, False),
        (1, 11, True),
        (1, 11, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
