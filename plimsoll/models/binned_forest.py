"""Spark ML's random forest algorithm on binned rows. Each pass over the cached blocks adds a level to many trees.

No per-row, per-tree state is stored: each pass regenerates the same bootstrap samples from their seeds.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel

from plimsoll.functions.arrays import register_pickle_by_value
from plimsoll.models.base import TrainingSet
from plimsoll.models.binned import (
    MOST_BINS,
    Bundle,
    sum_blocks,
    bin_indicator_matrices,
    cached_bins,
)
from plimsoll.models.growth import (
    UNSPLIT_BIN,
    GrowingTree,
    Trials,
    as_spark_model,
    create_rng,
)
from plimsoll.models.leaves import pack_bitmap, find_leaf_positions

if TYPE_CHECKING:
    from plimsoll.models.trees import Forest

register_pickle_by_value(__name__)

_CELLS_PER_PASS = 1_000_000

# The bins for this many rows stay in the CPU cache while all trees read them.
_SLICE_ROWS = 16_384

# Up to this many histogram cells, testing 64 rows at a time per cell is cheaper than looking up each row's cells.
_FEW_CELLS = 1_200

# Maximum number of elements in a task's indicator matrices, which map bundle combinations to bins.
_MOST_HELD = 4_000_000

# The Poisson(1) CDF scaled to 16 bits, used to draw each row's count in a bootstrap sample.
_AT_MOST = np.rint(
    2**16 * np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
)


def grow_forest(
    config: "Forest", training: TrainingSet
) -> RandomForestClassificationModel:
    """Train a depth-limited forest on the full training set, ignoring ``min_split``."""
    weights = class_weights(config, training)
    seed = config.seed
    impurity = partial(_impurity, config.criterion)
    max_features = (
        math.ceil(math.sqrt(training.width)) if config.randomised else training.width
    )

    def compute_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = left * weights, right * weights
        left_fraction = left.sum(axis=1) / (left + right).sum(axis=1)
        return (
            impurity(left + right)
            - left_fraction * impurity(left)
            - (1 - left_fraction) * impurity(right)
        )

    trees = [GrowingTree(config.max_depth, 2) for _ in range(config.n_trees)]
    rngs = [create_rng(seed, tree_id) for tree_id in range(len(trees))]
    with cached_bins(training, seed) as binned:
        blocks, sizes = binned.blocks, binned.sizes
        for level in range(config.max_depth):
            candidates = [
                tree.trials(level, sizes, max_features, rng)
                for tree, rng in zip(trees, rngs)
            ]
            for tree_ids in _plan_passes(candidates):
                plans = [
                    _HistogramPlan(trees[tree_id], candidates[tree_id], level, sizes)
                    for tree_id in tree_ids
                ]
                seeds = [
                    (seed, tree_id) if config.randomised else None
                    for tree_id in tree_ids
                ]
                ends = np.cumsum([plan.size for plan in plans])
                histograms = sum_blocks(
                    blocks, partial(_count_by_cell, plans, seeds, sizes), 2 * ends[-1]
                )
                for tree_id, histogram in zip(
                    tree_ids, np.split(histograms, ends[:-1])
                ):
                    trees[tree_id].split(
                        candidates[tree_id], histogram, compute_gain, config.min_leaf
                    )

    def to_records(tree: GrowingTree) -> list[dict]:
        weighted = tree.sums * weights
        return tree.records(
            binned.thresholds, weighted.argmax(axis=1), impurity(weighted), weighted
        )

    return as_spark_model(
        training.rows.sparkSession,
        RandomForestClassificationModel,
        "classification.DecisionTreeClassificationModel",
        [(1.0, to_records(tree)) for tree in trees],
        training.width,
        impurity=config.criterion,
        numTrees=len(trees),
    )


def class_weights(config: "Forest", training: TrainingSet) -> np.ndarray:
    """Return the class weights for labels 0 and 1."""
    counts = np.array(training.counts)
    return (
        counts.sum() / np.count_nonzero(counts) / counts.clip(1)
        if config.balanced
        else np.ones(2)
    )


def bootstrap_table() -> np.ndarray:
    """Return a lookup table from a random 16-bit value to a row's bootstrap sample count."""
    return _AT_MOST.searchsorted(np.arange(2**16), "right").astype(np.uint8)


def _impurity(criterion: str, weighted: np.ndarray) -> np.ndarray:
    totals = weighted.sum(axis=1, keepdims=True)
    probs = np.divide(weighted, totals, out=np.zeros_like(weighted), where=weighted > 0)
    if criterion.lower() == "gini":
        return 2 * probs.prod(axis=1)
    return -(probs * np.log2(probs, out=np.zeros_like(probs), where=probs > 0)).sum(
        axis=1
    )


def _plan_passes(candidates: Sequence[Trials]) -> Iterator[list[int]]:
    """Yield the IDs of trees with active nodes, in batches whose histograms fit in a task's memory."""
    tree_ids, num_cells = [], 0
    for tree_id, tree_candidates in enumerate(candidates):
        if size := tree_candidates.sizes.sum():
            if tree_ids and num_cells + size > _CELLS_PER_PASS:
                yield tree_ids
                tree_ids, num_cells = [], 0
            tree_ids.append(tree_id)
            num_cells += size
    if tree_ids:
        yield tree_ids


class _HistogramPlan:
    """Computes the histogram for one level of a tree, weighting each row by its bootstrap count (``times``)."""

    def __init__(
        self, tree: GrowingTree, candidates: Trials, level: int, sizes: np.ndarray
    ) -> None:
        self.level = level
        self.size = candidates.sizes.sum()
        self.slots = tree.slots[: 1 << level]
        self.bins = tree.bins[: 1 << level]
        self.uses_bits = self.size <= _FEW_CELLS
        positions = candidates.nodes - (1 << level)
        self.trials = candidates
        bin_offsets = sizes.cumsum() - sizes
        self.rights = bin_offsets[self.slots] + np.where(
            self.bins == UNSPLIT_BIN, 0, self.bins + 1
        )
        if self.uses_bits:
            bins = candidates.bins()
            # Every row satisfies bin >= 0, so all features of a node share that test.
            bitmap_indices = (bins > 0) * candidates.by_cell(
                bin_offsets[candidates.slots]
            ) + bins
            tests = [candidates.by_cell(positions[:, None]), bitmap_indices]
            self.tests, self.test_of = np.unique(tests, axis=1, return_inverse=True)
            self.has_next = bins[1:] > 0
        else:
            # Rows that already reached a leaf are counted in padding cells at the end of the histogram.
            shape = candidates.slots.shape[1], 1 << level
            self.tried, self.starts = np.zeros(shape, np.int32), np.full(
                shape, self.size, np.int32
            )
            self.tried[:, positions], self.starts[:, positions] = (
                candidates.slots.T,
                candidates.starts.T,
            )

    def prefers_bundles(self, rows: int, bundles: int, matrix_size: int) -> bool:
        """Return whether ``count_bundles`` is the cheapest strategy, based on estimated nanoseconds per row."""
        other_cost = (
            self.tests.shape[1] / 5
            if self.uses_bits
            else 12 * (len(self.tried) + self.level)
        )
        return (
            matrix_size <= _MOST_HELD
            and 10 + 3 * bundles + (matrix_size << self.level) / (7 * rows) < other_cost
        )

    def count_bundles(
        self,
        bitmaps: np.ndarray,
        bundles: Sequence[tuple],
        bin_offsets: np.ndarray,
        times: np.ndarray,
    ) -> np.ndarray:
        """Compute the histogram by counting per node and bin combination, covering a whole bundle at once.

        Each bundle is given as its indicator matrix and its row codes multiplied by the level's node count.
        """
        num_nodes, candidates, times = (
            1 << self.level,
            self.trials,
            times.astype(np.float64),
        )
        nodes = find_leaf_positions(bitmaps, self.rights, len(times)).astype(np.intp)
        bin_counts = [
            indicator
            @ np.bincount(codes + nodes, times, indicator.shape[1] * num_nodes).reshape(
                -1, num_nodes
            )
            for indicator, codes in bundles
        ]
        bins = candidates.by_cell(bin_offsets[candidates.slots]) + candidates.bins()
        return np.vstack(bin_counts)[
            bins, candidates.by_cell(candidates.nodes[:, None] - num_nodes)
        ]

    def count_bits(self, bitmaps: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Compute the histogram from one bitmap per feature and bin, marking the rows in that bin or higher."""
        node_masks = bitmaps[:1]
        for depth in range(self.level):
            right = node_masks & bitmaps.take(
                self.rights[1 << depth : 2 << depth], axis=0
            )
            node_masks = np.concatenate([node_masks ^ right, right], axis=1).reshape(
                2 << depth, -1
            )
        test_masks = node_masks.take(self.tests[0], axis=0)
        test_masks &= bitmaps.take(self.tests[1], axis=0)
        counts = np.zeros(len(test_masks), np.int64)
        for bit in range(int(times.max()).bit_length()):
            bit_plane = pack_bitmap(times & (1 << bit))
            words = (
                np.flatnonzero(bit_plane)
                if 4 * np.count_nonzero(bit_plane) < len(bit_plane)
                else slice(None)
            )
            popcounts = np.bitwise_count(test_masks[:, words] & bit_plane[words]).sum(
                axis=1, dtype=np.uint16
            )
            counts += popcounts.astype(np.int64) << bit
        histogram = counts.take(self.test_of.ravel())
        histogram[:-1] -= histogram[1:] * self.has_next
        return histogram

    def count_rows(self, bins: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Compute the histogram from a bin matrix of shape (features, rows)."""
        rows = np.flatnonzero(times > 0)
        num_rows = len(times)
        times = times.take(rows).astype(np.float64)
        nodes = np.ones(len(rows), np.intp)
        for _ in range(self.level):
            nodes += nodes + (
                bins.take((self.slots * num_rows).take(nodes) + rows)
                > self.bins.take(nodes)
            )
        nodes -= 1 << self.level
        histogram = np.zeros(self.size + MOST_BINS)
        for offsets, starts in zip(
            self.tried.astype(np.intp) * num_rows, self.starts.astype(np.intp)
        ):
            cell_indices = starts.take(nodes) + bins.take(offsets.take(nodes) + rows)
            histogram += np.bincount(cell_indices, times, len(histogram))
        return histogram[: self.size]


def _build_threshold_bitmaps(bins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            pack_bitmap(values >= np.arange(n, dtype=np.uint8)[:, None])
            for values, n in zip(bins, sizes)
        ]
    )


def _count_by_cell(
    plans: Sequence[_HistogramPlan],
    seeds: Sequence[tuple | None],
    sizes: np.ndarray,
    no: int,
    labels: np.ndarray,
    bundles: list[Bundle],
) -> np.ndarray:
    """Count a block's sampled rows by histogram cell and label, concatenated in tree order."""
    poisson_table = bootstrap_table()
    rngs = [seed and create_rng(*seed, no) for seed in seeds]
    histograms = [np.zeros((plan.size, 2)) for plan in plans]
    num_negatives = len(labels) - np.count_nonzero(labels)
    num_combinations = np.concatenate([np.full(*table.shape) for table, _ in bundles])
    matrix_size = int(sizes @ num_combinations)
    bin_offsets = sizes.cumsum() - sizes

    def draw_counts(rng: np.random.Generator | None, rows: int) -> np.ndarray:
        if not rng:
            return np.ones(rows, np.uint8)
        return poisson_table.take(
            rng.bit_generator.random_raw(math.ceil(rows / 4)).view(np.uint16)[:rows]
        )

    for label, (start, end) in enumerate(pairwise([0, num_negatives, len(labels)])):
        if not (num_rows := end - start):
            continue
        bins = np.vstack(
            [table.take(codes[start:end], axis=1) for table, codes in bundles]
        )
        bitmaps = _build_threshold_bitmaps(bins, sizes)
        bundled = []
        sliced = []
        for tree in zip(plans, rngs, histograms):
            (
                bundled
                if tree[0].prefers_bundles(num_rows, len(bundles), matrix_size)
                else sliced
            ).append(tree)

        if bundled:
            strided = (
                codes[start:end].astype(np.intp) << plans[0].level
                for _, codes in bundles
            )
            strided = list(zip(bin_indicator_matrices(bundles, sizes), strided))
            for plan, rng, histogram in bundled:
                histogram[:, label] = plan.count_bundles(
                    bitmaps, strided, bin_offsets, draw_counts(rng, num_rows)
                )
        for offset in range(0, num_rows if sliced else 0, _SLICE_ROWS):
            slice_bins = bins[:, offset : offset + _SLICE_ROWS].copy()
            slice_bits = bitmaps[:, offset // 64 : (offset + _SLICE_ROWS) // 64].copy()
            for plan, rng, histogram in sliced:
                times = draw_counts(rng, slice_bins.shape[1])
                counts = (
                    plan.count_bits(slice_bits, times)
                    if plan.uses_bits
                    else plan.count_rows(slice_bins, times)
                )
                histogram[:, label] += counts
    return np.vstack(histograms)
