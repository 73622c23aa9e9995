"""Check feature permutations and the resulting drop in correct predictions against their definitions."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from plimsoll.functions.draws import random_bits
from plimsoll.functions.packed import pack_matrix, unpack


def get_permutation_indices(spark, size: int, seed: int, repeat_no: int) -> np.ndarray:
    sort_keys_df = spark.range(1, size + 1).select(
        random_bits(seed, "seat", lit(repeat_no), "id")
    )
    return np.ravel(sort_keys_df.collect()).argsort().argsort()


def test_packing_is_lossless_and_compresses_indicator_columns():
    rng = np.random.default_rng(0)
    matrix = np.hstack([rng.integers(0, 2, (50, 80)), rng.normal(size=(50, 5))])
    packed = pack_matrix(matrix)
    assert packed.nbytes < matrix.nbytes / 8
    assert (unpack(packed[7:30]) == matrix[7:30]).all()
    assert (unpack(pa.chunked_array([packed[:9], packed[9:]])) == matrix).all()
    assert pack_matrix(np.array([[-0.0]])) == pack_matrix(np.array([[0.0]]))
