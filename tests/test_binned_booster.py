"""Tests for binned boosting, which applies Spark ML's algorithm to rows stored in a few bytes each."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from plimsoll.models import binned
from plimsoll.models.base import TrainingSet
from plimsoll.models.inputs import INPUTS
from plimsoll.session import create_small_dataframe
from plimsoll.storage import evolving, exists


def test_blocks_store_bins_in_a_few_bytes_per_row(few_valued, monkeypatch):
    blocks = binned.BinnedRows.of(few_valued, 1).blocks.collect()
    assert len(pickle.dumps(blocks)) < 10 * sum(few_valued.counts)

    monkeypatch.setattr(binned, "_BLOCK_ROWS", 700)
    binned_rows = binned.BinnedRows.of(few_valued, 1)
    expected = few_valued.as_arrays().toPandas()
    block_index = expected.index // 2_000 * 3 + expected.index % 2_000 // 700
    expected = expected.iloc[np.lexsort([expected["label"], block_index])]
    block_ids, labels, bundles = zip(*binned_rows.blocks.collect())
    assert (
        len(set(block_ids)) == 9
        and np.concatenate(labels).tolist() == expected["label"].tolist()
    )
    bins = np.hstack(
        [
            np.vstack([table[:, indices] for table, indices in block])
            for block in bundles
        ]
    )
    for feature_bins, values in zip(
        bins, np.array(expected[INPUTS].tolist()).T, strict=True
    ):
        assert (
            feature_bins.tolist() == np.unique(values, return_inverse=True)[1].tolist()
        )


def test_sparse_and_dense_vectors_are_binned_consistently(spark):
    matrix = np.vstack([np.eye(12), np.ones(12), np.zeros(12), 1 - np.eye(12)])
    df = create_small_dataframe(
        spark, [(0, row) for row in matrix.tolist()], f"y int, {INPUTS} array<double>"
    )
    ((_, _, bundles),) = binned.BinnedRows.of(
        TrainingSet.of(df.coalesce(1), "y", 12), 1
    ).blocks.collect()
    assert np.array_equal(
        np.vstack([table[:, indices] for table, indices in bundles]).T, matrix
    )


def test_high_cardinality_feature_uses_equal_frequency_bins(spark):
    df = spark.range(3_200).selectExpr(
        "int(id % 2) AS y", f"array(double(id)) AS {INPUTS}"
    )
    (thresholds,) = binned.BinnedRows.of(TrainingSet.of(df, "y", 1), 1).thresholds
    assert thresholds.tolist() == [end - 0.5 for end in range(100, 3_200, 100)]


def test_evolving_rdd_survives_unpersist_and_cleans_up_checkpoints(spark):
    versions = []
    with evolving(
        spark, spark.sparkContext.range(4, numSlices=2), checkpoint_every=2
    ) as update:
        for step in range(1, 6):
            versions.append(update(lambda value: value + 1))
            assert versions[-1].sum() == 6 + 4 * step
        checkpoint_paths = [versions[i].getCheckpointFile() for i in (1, 3)]
        assert [exists(spark, path) for path in checkpoint_paths] == [False, True]
        assert [version.is_cached for version in versions] == [
            False,
            False,
            False,
            True,
            True,
        ]
        versions[3].unpersist(blocking=True)
        assert versions[4].unpersist(blocking=True).sum() == 26
    assert not exists(spark, checkpoint_paths[1])
