"""Value counts for each slot of an array column, without exploding the arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from plimsoll.functions.arrays import to_matrix
from plimsoll.functions.packed import unpack


def count_slot_values(df: DataFrame, array_col: str) -> DataFrame:
    """Return partial counts (``times``) per ``slot_no`` and ``value``. Sum repeated pairs to get totals.

    The column holds packed or unpacked equal-length arrays of non-null doubles. Each batch is aggregated
    map-side, so a 0/1 indicator slot produces at most two rows per batch rather than one per input row.
    """
    arrays_df = df.select(array_col)
    as_matrix = unpack if arrays_df.schema[0].dataType == BinaryType() else to_matrix

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = as_matrix(batch.column(0))
            if not matrix.size:
                continue
            binary_counts = np.column_stack(
                [(matrix == value).sum(axis=0, dtype=np.int64) for value in (0, 1)]
            )
            is_binary = binary_counts.sum(axis=1) == len(matrix)
            slots, values = np.nonzero(binary_counts * is_binary[:, None])
            results = [(slots, values.astype(np.float64), binary_counts[slots, values])]
            for slot in np.flatnonzero(~is_binary):
                values, counts = np.unique(matrix[:, slot], return_counts=True)
                results.append((np.full(len(values), slot), values, counts))
            slots, values, counts = map(np.concatenate, zip(*results))
            yield pa.record_batch(
                {"slot_no": slots.astype(np.int32), "value": values, "times": counts}
            )

    return arrays_df.mapInArrow(count_values, "slot_no int, value double, times bigint")
