"""Binned training data, compact enough to stay cached for hundreds of passes.

Rows are stored in columnar blocks. Adjacent features, such as the one-hot columns of one category, are
dictionary-encoded as a bundle: a table of the block's distinct bin combinations, and each row's index into it.
"""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lead,
    monotonically_increasing_id,
    row_number,
    unwrap_udt,
    when,
)

from plimsoll.functions.arrays import register_pickle_by_value
from plimsoll.models.base import TrainingSet
from plimsoll.models.inputs import INPUTS

register_pickle_by_value(__name__)

# A lookup table of shape (features, bin combinations), and each training row's column index into it.
Bundle = tuple[np.ndarray, np.ndarray]

# A block ID that seeds sampling, the row labels in ascending order, and the feature bundles.
Block = tuple[int, np.ndarray, list[Bundle]]

MOST_BINS = 32

# As in Spark ML, thresholds are computed from a sample. All rows are then binned and used for training.
_THRESHOLD_SAMPLE_ROWS = 50_000

_COMBINATIONS = 1_024
_BLOCK_ROWS, _BLOCK_ENTRIES = 1 << 18, 1 << 25

# A pass is so cheap per row that startup overhead would dominate a smaller task.
_FEWEST_ROWS_PER_TASK = 250_000
_MOST_ROWS_PER_TASK = 8_000_000

# If the partial sums of all tasks hold more elements than this, reduce them on the executors first.
_MOST_COLLECTED = 2_000_000

_loans, _loans_lock = {}, threading.Lock()


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows. A value's bin is the number of its feature's ``thresholds`` that it exceeds.

    Blocks follow the partitioning of the training set, so they are identical on any cluster.
    """

    thresholds: Sequence[np.ndarray]
    blocks: RDD

    @classmethod
    def of(cls, training: TrainingSet, seed: int) -> "BinnedRows":
        thresholds = _compute_thresholds(training, seed)
        num_features = training.width
        block_size = max(1, min(_BLOCK_ROWS, _BLOCK_ENTRIES // num_features))

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins = np.empty((1 + num_features, block_size), np.uint8)
            offset = 0
            for batch in batches:
                while len(batch):
                    chunk = batch[: block_size - offset]
                    batch = batch[block_size - offset :]
                    row_slice = slice(offset, offset + len(chunk))
                    last_row_id = chunk["row"][-1].as_py()
                    bins[0, row_slice] = chunk["label"].to_numpy()
                    for feature, values in enumerate(
                        _vectors_to_matrix(chunk["vector"], num_features)
                    ):
                        bins[1 + feature, row_slice] = assign_bins(
                            values, thresholds[feature]
                        )
                    if not (offset := row_slice.stop % block_size):
                        yield pa.record_batch(
                            {"no": [last_row_id], "bins": [bins.tobytes()]}
                        )
            if offset:
                yield pa.record_batch(
                    {"no": [last_row_id], "bins": [bins[:, :offset].tobytes()]}
                )

        def to_block(row: Row) -> Block:
            bins = np.frombuffer(row.bins, np.uint8).reshape(1 + num_features, -1)
            bins = bins.take(bins[0].argsort(stable=True), axis=1)
            return row.no, bins[0].copy(), list(_bundle_features(bins[1:]))

        indexed_df = training.rows.select(
            monotonically_increasing_id().alias("row"),
            "label",
            unwrap_udt("features").alias("vector"),
        )
        binned_df = indexed_df.mapInArrow(bin_batches, "no bigint, bins binary")
        return cls(
            thresholds, binned_df.coalesce(_num_partitions(training)).rdd.map(to_block)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(edges) + 1 for edges in self.thresholds])


@dataclass
class _SharedCacheEntry:
    by_seed: dict[int, BinnedRows] = field(default_factory=dict)
    borrowers: int = 0
    lock: threading.Lock = field(default_factory=threading.Lock)


@contextmanager
def keeping_bins(training: TrainingSet) -> Iterator[_SharedCacheEntry]:
    """Keep any binned data for this training set cached until the context exits, so later fits can reuse it."""
    with _loans_lock:
        entry = _loans.setdefault(training, _SharedCacheEntry())
        entry.borrowers += 1
    try:
        yield entry
    finally:
        with _loans_lock:
            entry.borrowers -= 1
            if not entry.borrowers:
                for binned in _loans.pop(training).by_seed.values():
                    binned.blocks.unpersist()


@contextmanager
def cached_bins(training: TrainingSet, seed: int) -> Iterator[BinnedRows]:
    """Yield the binned, cached training rows. Concurrent fits with the same seed share them."""
    with keeping_bins(training) as entry:
        with entry.lock:
            if seed not in entry.by_seed:
                entry.by_seed[seed] = BinnedRows.of(training, seed)
                entry.by_seed[seed].blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        yield entry.by_seed[seed]


def assign_bins(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of thresholds it exceeds. NaN goes in the last bin."""
    return (~(values <= thresholds[:, None])).view(np.uint8).sum(axis=0, dtype=np.uint8)


def sum_blocks(blocks: RDD, count: Callable[..., np.ndarray], size: int) -> np.ndarray:
    """Apply ``count`` to each block and sum the resulting ``size``-element arrays in a single pass."""
    partial_sums = blocks.map(lambda block: count(*block))
    if size * blocks.getNumPartitions() > _MOST_COLLECTED:
        return partial_sums.treeReduce(add, depth=3)
    return partial_sums.reduce(add)


def bin_indicator_matrices(
    bundles: Sequence[Bundle], num_bins: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a matrix per bundle that maps per-combination sums to per-bin sums for each of its features."""
    for table, _ in bundles:
        bundle_num_bins, num_bins = np.split(num_bins, [len(table)])
        indicator = np.zeros((bundle_num_bins.sum(), table.shape[1]))
        indicator[
            (bundle_num_bins.cumsum() - bundle_num_bins)[:, None] + table,
            np.arange(table.shape[1]),
        ] = 1
        yield indicator


def _num_partitions(training: TrainingSet) -> int:
    num_rows = sum(training.counts)
    num_cores = training.rows.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(num_rows / (num_cores * _MOST_ROWS_PER_TASK))
    return min(math.ceil(num_rows / _FEWEST_ROWS_PER_TASK), num_cores * num_waves)


def _compute_thresholds(training: TrainingSet, seed: int) -> list[np.ndarray]:
    """Return midpoints between each feature's distinct values: all if few, else those nearest its quantiles."""
    fraction = min(1.0, _THRESHOLD_SAMPLE_ROWS / sum(training.counts))
    sample_df = replace(training, rows=training.rows.sample(fraction, seed)).as_arrays()
    counts_df = (
        sample_df.selectExpr(f"posexplode({INPUTS}) AS (slot, value)")
        .groupBy("slot", "value")
        .count()
    )

    feature_window = Window.partitionBy("slot")
    ordered_window = feature_window.orderBy("value")
    quantile = (F.sum("count").over(ordered_window) - col("count") / 2) / F.sum(
        "count"
    ).over(feature_window)
    is_low_cardinality = F.count("*").over(feature_window) <= MOST_BINS
    bin_id = when(is_low_cardinality, row_number().over(ordered_window)).otherwise(
        floor(quantile * MOST_BINS)
    )
    candidates_df = counts_df.withColumn("bin", bin_id).select(
        "slot",
        (col("value") / 2 + lead("value").over(ordered_window) / 2).alias("threshold"),
        (col("bin") < lead("bin").over(ordered_window)).alias("ends_bin"),
    )
    edges_df = candidates_df.filter("ends_bin AND NOT isnan(threshold)")
    edges_by_feature = dict(
        edges_df.groupBy("slot").agg(collect_list("threshold")).collect()
    )
    return [
        np.unique(edges_by_feature.get(feature, []))
        for feature in range(training.width)
    ]


def _vectors_to_matrix(vectors: pa.StructArray, width: int) -> np.ndarray:
    """Convert Spark ML vectors to a matrix with one column per vector. Only sparse vectors store indices."""
    values = vectors.field("values")
    indices = vectors.field("indices")
    rows = np.repeat(np.arange(len(vectors)), values.value_lengths())
    is_sparse = indices.is_valid().to_numpy(zero_copy_only=False)[rows]
    features = np.empty_like(rows)
    matrix = np.zeros((width, len(vectors)))
    features[is_sparse], features[~is_sparse] = (
        indices.flatten(),
        np.arange(np.count_nonzero(~is_sparse)) % width,
    )
    matrix[features, rows] = values.flatten()
    return matrix


def _bundle_features(bins: np.ndarray) -> Iterator[Bundle]:
    def build_bundle(features: slice, codes: np.ndarray) -> Bundle:
        row_by_code = np.zeros(codes.max() + 1, np.intp)
        row_by_code[codes] = np.arange(len(codes))
        return bins[features].take(row_by_code, axis=1), codes.astype(
            np.min_scalar_type(codes.max())
        )

    start, codes = 0, bins[0].astype(np.intp)
    for feature in range(1, len(bins)):
        combined_codes = codes * MOST_BINS + bins[feature]
        dense_codes = np.cumsum(np.bincount(combined_codes) > 0) - 1
        if dense_codes[-1] < _COMBINATIONS:
            codes = dense_codes.take(combined_codes)
        else:
            yield build_bundle(slice(start, feature), codes)
            start, codes = feature, bins[feature].astype(np.intp)
    yield build_bundle(slice(start, None), codes)
