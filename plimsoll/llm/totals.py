"""Sum fixed-size arrays, such as counters or model updates, across partitions."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plimsoll.llm.tasks import Columns, map_partitions

_SHARD_VALUES = 1 << 14


def sum_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the ``size`` float32 values that ``func`` computes per partition.

    The arrays are split into shards, which are shuffled and summed incrementally. No task holds more
    than one full array, and the driver collects only the total.
    """

    def emit_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = func(batches).astype(np.float32, copy=False).ravel()
        shards = {
            start: values[start : start + _SHARD_VALUES]
            for start in range(0, size, _SHARD_VALUES)
        }
        compressed = {
            start: zstandard.compress(shard.tobytes(), 1)
            for start, shard in shards.items()
            if shard.any()
        }
        yield list(compressed), [TaskContext.get().partitionId()] * len(
            compressed
        ), list(compressed.values())

    def reduce_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for start, compressed in zip(batch["start"].to_pylist(), batch["packed"]):
                shard = np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.float32
                )
                sums[start] = sums.get(start, 0.0) + shard.astype(np.float64)
        yield list(sums), [
            shard.astype(np.float32).tobytes() for shard in sums.values()
        ]

    n_partitions = min(
        math.ceil(size / _SHARD_VALUES), df.sparkSession.sparkContext.defaultParallelism
    )
    shards_df = map_partitions(df, emit_shards, "start long, sender int, packed binary")
    sorted_df = shards_df.repartition(n_partitions, "start").sortWithinPartitions(
        "start", "sender"
    )
    total = np.zeros(size, np.float32)
    for start, values in map_partitions(
        sorted_df, reduce_shards, "start long, values binary"
    ).collect():
        total[start : start + _SHARD_VALUES] = np.frombuffer(values, np.float32)
    return total
