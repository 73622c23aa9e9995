"""Compact binary encoding for arrays of doubles that are mostly 0 or 1, such as encoded features.

A packed array is a sequence of 64-bit words. The header holds the array length, a bitmask of entries
equal to 1 and a bitmask of entries that are neither 0 nor 1. The values of the latter follow the
header. The encoding is lossless, and equal arrays produce identical bytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import BinaryType

from plimsoll.functions.arrays import (
    matrix_to_list_array,
    register_pickle_by_value,
    to_matrix,
)

register_pickle_by_value(__name__)


def with_packed_array(df: DataFrame, col_name: str) -> DataFrame:
    """Pack a column of equal-length arrays without nulls. No-op if it is already packed."""
    if df.select(col_name).schema[0].dataType == BinaryType():
        return df

    def pack_batch(batch: pa.Array) -> pa.Array:
        return pack_matrix(to_matrix(batch))

    return df.withColumn(
        col_name, arrow_udf(pack_batch, "binary")(col(col_name).cast("array<double>"))
    )


def unpack_array(col_name: str) -> Column:
    """Decode a packed column into arrays of doubles."""

    def unpack_batch(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(unpack(batch))

    return arrow_udf(unpack_batch, "array<double>")(col_name)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Encode a matrix of doubles as a binary column with one packed array per row."""
    num_rows, width = matrix.shape
    header_words = _header_word_count(width)
    is_one = matrix == 1
    is_nonbinary = (matrix != 0) & ~is_one
    masks = np.packbits(np.hstack([is_one, is_nonbinary]), axis=1)
    headers = np.zeros((num_rows, header_words), "<u8")
    headers[:, 0] = width
    headers.view(np.uint8)[:, 8 : 8 + masks.shape[1]] = masks

    word_offsets = np.append(
        0, np.cumsum(header_words + np.count_nonzero(is_nonbinary, axis=1))
    )
    words = np.empty(word_offsets[-1], "<u8")
    is_header = _header_mask(word_offsets, header_words)
    words[is_header] = headers.ravel()
    words.view("<f8")[~is_header] = matrix[is_nonbinary]
    buffers = [None, pa.py_buffer(word_offsets * 8), pa.py_buffer(words)]
    return pa.Array.from_buffers(pa.large_binary(), num_rows, buffers).cast(pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a non-empty packed column into a matrix with one row per array."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    word_offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(column) + 1, 8 * column.offset) // 8
    )
    words = np.frombuffer(data_buffer, "<u8", word_offsets[-1])[word_offsets[0] :]
    width = int(words[0])
    is_header = _header_mask(word_offsets - word_offsets[0], _header_word_count(width))

    headers = words[is_header].view(np.uint8).reshape(len(column), -1)
    masks = np.unpackbits(headers[:, 8:], axis=1, count=2 * width)
    matrix = masks[:, :width].astype(np.float64)
    matrix.put(
        np.flatnonzero(masks[:, width:].view(bool)), words.view("<f8")[~is_header]
    )
    return matrix


def _header_word_count(width: int) -> int:
    return 1 + (2 * width + 63) // 64


def _header_mask(word_offsets: np.ndarray, header_words: int) -> np.ndarray:
    mask = np.zeros(word_offsets[-1], bool)
    mask[word_offsets[:-1, None] + np.arange(header_words)] = True
    return mask
