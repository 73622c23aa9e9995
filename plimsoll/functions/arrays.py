"""Moving array columns between Arrow and NumPy inside tasks."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions along with the tasks, so executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


register_pickle_by_value(__name__)
