"""Distributed training, storage and scoring of deep trees as subtrees (based on PLANET; Panda et al. 2009).

Full passes over the data split only the nodes that are too large for one task. These form the top tree
(``trunks``). Rows are then shuffled by top-tree leaf, and each task fully grows the subtrees under a few
of those leaves. The subtrees (``pieces``) stay in a DataFrame, and scoring shuffles rows to them the same way.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id

from plimsoll.functions.arrays import (
    matrix_to_list_array,
    register_pickle_by_value,
    to_matrix,
)
from plimsoll.models.base import Scorer, TrainingSet
from plimsoll.models.binned import Block, Bundle, sum_blocks, assign_bins, cached_bins
from plimsoll.models.binned_forest import bootstrap_table, class_weights
from plimsoll.models.growth import create_rng
from plimsoll.models.inputs import INPUTS
from plimsoll.models.nodes import (
    NODE_DTYPE,
    Splitter,
    find_leaves,
    create_root,
    find_pruned_leaves,
    extend_nodes,
)
from plimsoll.operators.columns import union_all
from plimsoll.session import create_small_dataframe
from plimsoll.settings import BRANCH_BINS
from plimsoll.storage import checkpoint

if TYPE_CHECKING:
    from plimsoll.models.trees import Forest

register_pickle_by_value(__name__)

_SUBTREE_SCHEMA = "tree int, piece int, nodes binary, dissent binary"
_TOP_TREE_SCHEMA = "tree int, nodes binary, pieces array<int>"

_BATCHES_PER_BLOCK = 16

# Votes are rounded to multiples of this value, so their sums are exact regardless of aggregation order.
_FIXED_POINT_UNIT = 2.0**-48


@dataclass(frozen=True)
class _TopTree:
    """The upper nodes of a tree, with the ID of the subtree that continues each node, or -1 if none."""

    nodes: np.ndarray
    pieces: np.ndarray

    def deal(
        self, bins: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group the given row indices by the subtree they are routed to."""
        subtree_ids = self.pieces.take(find_leaves(self.nodes, bins, rows))
        order = subtree_ids.argsort(stable=True)
        starts = np.flatnonzero(np.diff(subtree_ids.take(order), prepend=-2))
        return zip(
            subtree_ids[order[starts]].tolist(), np.split(rows.take(order), starts[1:])
        )


def grow_deep_trees(
    config: "Forest",
    limits: Sequence[tuple[int, int]],
    training: TrainingSet,
    bin_seed: int,
) -> list["DeepScorer"]:
    """Train the trees once on all rows and return a model for each ``(depth, min_split)`` pair in ``limits``."""
    spark = training.rows.sparkSession
    num_features = training.width
    criterion = config.criterion.lower()
    weights = class_weights(config, training)
    max_rows = max(1, BRANCH_BINS.get(spark) // num_features)
    max_features = (
        math.ceil(math.sqrt(num_features)) if config.randomised else num_features
    )
    seeds = [
        (config.seed, tree_id) if config.randomised else None
        for tree_id in range(config.n_trees)
    ]
    salts = create_rng(config.seed).bit_generator.random_raw(config.n_trees)

    with cached_bins(training, bin_seed) as binned:
        splitter_args = (
            binned.sizes,
            weights,
            criterion,
            max(limits)[0],
            config.min_leaf,
            max_features,
        )
        splitters = [Splitter(*splitter_args, salt) for salt in salts]
        trunks = _grow_top_trees(binned.blocks, splitters, seeds, max_rows)
        offsets = np.cumsum(
            [0, *(top_tree.pieces.max() + 1 for top_tree in trunks)]
        ).tolist()
        routed_rdd = binned.blocks.flatMap(partial(_route_training_rows, trunks, seeds))
        grouped_rdd = routed_rdd.groupByKey(
            max(1, offsets[-1]), lambda key: offsets[key[0]] + key[1]
        )
        subtrees_df = _checkpoint_and_clean_shuffle(
            spark,
            grouped_rdd.map(partial(_grow_subtree, trunks, splitters)),
            _SUBTREE_SCHEMA,
        )
    levels_rdd = subtrees_df.select("tree", "dissent").rdd.mapValues(
        lambda levels: np.frombuffer(levels, np.uint8)
    )
    for tree_id, levels in levels_rdd.reduceByKeyLocally(np.minimum).items():
        trunks[tree_id].nodes["dissent"] = levels
    model_args = (
        config.name,
        [edges.tolist() for edges in binned.thresholds],
        weights.tolist(),
        trunks,
        subtrees_df,
    )
    return [DeepScorer(*model_args, *limit) for limit in limits]


@dataclass(eq=False)
class DeepScorer(Scorer):
    """Averages the probability of label 1 over the trees, pruned by ``depth`` and ``min_split``."""

    name: str
    thresholds: list[list[float]]
    weights: list[float]
    trunks: list[_TopTree]
    pieces: DataFrame
    depth: int
    min_split: int

    @classmethod
    def of_groves(cls, subforests: Sequence["DeepScorer"]) -> "DeepScorer":
        """Merge subforests trained on the same bins into a single model."""
        trunks, subtree_dfs = [], []
        for subforest in subforests:
            subtree_dfs.append(
                subforest.pieces.withColumn("tree", col("tree") + len(trunks))
            )
            trunks += subforest.trunks
        return replace(subforests[0], trunks=trunks, pieces=union_all(subtree_dfs))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        if df.isStreaming:
            return df.withColumn(output_col, self._from_broadcast())
        return self.score_family([self], checkpoint(df), [output_col])

    @classmethod
    def score_family(
        cls, scorers: Sequence["DeepScorer"], df: DataFrame, output_cols: Sequence[str]
    ) -> DataFrame:
        """Score the rows for all models with a single traversal of their shared trees."""
        model = scorers[0]
        limits = [(scorer.depth, scorer.min_split) for scorer in scorers]
        spark, trunks = df.sparkSession, model.trunks
        indexed_df = df.withColumn("_row", monotonically_increasing_id())
        blocks_df = indexed_df.select("_row", INPUTS).mapInArrow(
            partial(_to_blocks, model.thresholds),
            "first bigint, size bigint, bins binary",
        )
        routed_rdd = blocks_df.rdd.flatMap(partial(_route_scoring_rows, trunks))
        num_partitions = max(
            1,
            routed_rdd.getNumPartitions(),
            sum(int(tree.pieces.max()) + 1 for tree in trunks) // 4,
        )
        grouped_rdd = routed_rdd.cogroup(model._keyed_pieces(), num_partitions)
        votes_rdd = grouped_rdd.flatMap(
            partial(_score_subtree, trunks, model.weights, limits)
        ).groupByKey(num_partitions)
        means_df = _checkpoint_and_clean_shuffle(
            spark,
            votes_rdd.map(partial(_mean_vote, len(trunks))),
            "first bigint, means binary",
        )
        scores_df = means_df.mapInArrow(
            partial(_to_rows, len(limits)), "_row bigint, _means array<double>"
        )
        score_cols = {
            output_col: col("_means")[i] for i, output_col in enumerate(output_cols)
        }
        return (
            indexed_df.join(scores_df.hint("merge"), "_row")
            .withColumns(score_cols)
            .drop("_row", "_means")
        )

    def importances(self) -> dict[str, list[float]]:
        trunks = self.trunks
        sum_gains = partial(
            _sum_gains_by_feature, len(self.thresholds), self.depth, self.min_split
        )

        def sum_subtree_gains(subtree: Row) -> tuple[int, np.ndarray]:
            top_tree = trunks[subtree.tree]
            nodes = _load_subtree(top_tree, subtree.nodes)
            nodes["gain"][np.flatnonzero(top_tree.nodes["left"])] = 0
            return subtree.tree, sum_gains(nodes)

        subtree_gains = (
            self.pieces.rdd.map(sum_subtree_gains).reduceByKey(np.add).collectAsMap()
        )
        tree_gains = [
            sum_gains(tree.nodes) + subtree_gains.get(tree_id, 0.0)
            for tree_id, tree in enumerate(trunks)
        ]
        totals = sum(gains / (gains.sum() or 1.0) for gains in tree_gains)
        return {self.name: (totals / (totals.sum() or 1.0)).tolist()}

    def save_state(self, spark: SparkSession, path: str) -> dict:
        rows = [
            (tree_id, tree.nodes.tobytes(), tree.pieces.tolist())
            for tree_id, tree in enumerate(self.trunks)
        ]
        create_small_dataframe(spark, rows, _TOP_TREE_SCHEMA).write.parquet(
            f"{path}/trunks"
        )
        self.pieces.write.parquet(f"{path}/pieces")
        return {
            name: getattr(self, name)
            for name in ("name", "thresholds", "weights", "depth", "min_split")
        }

    @classmethod
    def from_state(cls, spark: SparkSession, path: str, state: dict) -> "DeepScorer":
        rows = sorted(
            spark.read.schema(_TOP_TREE_SCHEMA).parquet(f"{path}/trunks").collect()
        )
        trunks = [
            _TopTree(np.frombuffer(row.nodes, NODE_DTYPE), np.array(row.pieces))
            for row in rows
        ]
        return cls(
            trunks=trunks,
            pieces=spark.read.schema(_SUBTREE_SCHEMA).parquet(f"{path}/pieces"),
            **state,
        )

    def _keyed_pieces(self) -> RDD:
        return self.pieces.rdd.map(lambda row: ((row.tree, row.piece), row.nodes))

    def _from_broadcast(self) -> Column:
        """Compute the same probability without a shuffle, for streaming. Every task holds the full model."""
        subtrees_bc = self.pieces.sparkSession.sparkContext.broadcast(
            self._keyed_pieces().collectAsMap()
        )
        trunks, thresholds = self.trunks, self.thresholds
        predict_nodes = partial(
            _node_predictions, self.weights, [(self.depth, self.min_split)]
        )

        def mean_vote(features: pa.Array) -> pa.Array:
            bins = _bin_inputs(thresholds, features)
            total = np.zeros(len(features))
            for tree_id, top_tree in enumerate(trunks):
                for subtree_id, rows in top_tree.deal(bins, np.arange(len(bins))):
                    nodes = _load_subtree(
                        top_tree, subtrees_bc.value.get((tree_id, subtree_id))
                    )
                    total[rows] += predict_nodes(nodes)[
                        find_leaves(nodes, bins, rows), 0
                    ]
            return pa.array(total / len(trunks))

        return arrow_udf(mean_vote, "double")(INPUTS)


def _grow_top_trees(
    blocks: RDD, splitters: Sequence[Splitter], seeds: Sequence, max_rows: int
) -> list[_TopTree]:
    """Split nodes one level per pass until no splittable node has more than ``max_rows`` rows."""
    trees = [create_root() for _ in splitters]
    num_cells = splitters[0].sizes.sum()
    frontier = {tree_id: np.zeros(1, np.intp) for tree_id in range(len(trees))}
    while frontier:
        plans = [
            (splitters[tree_id], seeds[tree_id], trees[tree_id], active)
            for tree_id, active in frontier.items()
        ]
        ends = np.cumsum([len(active) for active in frontier.values()])
        histograms = sum_blocks(
            blocks, partial(_compute_histograms, plans), 2 * ends[-1] * num_cells
        )
        for tree_id, histogram in zip(
            list(frontier), np.split(histograms, ends[:-1], axis=1)
        ):
            first_child, nodes = len(trees[tree_id]), extend_nodes(
                trees[tree_id], 2 * len(frontier[tree_id])
            )
            trees[tree_id] = nodes[
                : splitters[tree_id].split(
                    nodes, first_child, frontier.pop(tree_id), histogram
                )
            ]
            children = trees[tree_id][first_child:]
            if (
                is_large := splitters[tree_id].splittable(children)
                & (children["counts"].sum(axis=1) > max_rows)
            ).any():
                frontier[tree_id] = first_child + np.flatnonzero(is_large)

    def assign_subtrees(splitter: Splitter, nodes: np.ndarray) -> _TopTree:
        subtree_ids = np.full(len(nodes), -1)
        row_counts = nodes["counts"].sum(axis=1)
        subtree_id = -1
        capacity = 0
        for leaf in np.flatnonzero(
            splitter.splittable(nodes) & (nodes["left"] == 0) & (row_counts <= max_rows)
        ):
            if row_counts[leaf] > capacity:
                subtree_id, capacity = subtree_id + 1, max_rows
            subtree_ids[leaf], capacity = subtree_id, capacity - row_counts[leaf]
        return _TopTree(splitter.with_dissent(nodes), subtree_ids)

    return list(map(assign_subtrees, splitters, trees))


def _bootstrap_samples(
    seeds: Iterable, block_id: int, labels: np.ndarray, bundles: list[Bundle]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each tree, yield the block's bins, each row's label and bootstrap count, and the sampled row indices."""
    bins = np.hstack([table.T.copy().take(codes, axis=0) for table, codes in bundles])
    poisson_table = bootstrap_table()
    counts = np.ones_like(labels)
    for seed in seeds:
        if seed:
            counts = poisson_table.take(
                create_rng(*seed, block_id).integers(
                    2**16, size=len(labels), dtype=np.uint16
                )
            )
        yield bins, np.column_stack([labels, counts]), np.flatnonzero(counts > 0)


def _compute_histograms(plans: Sequence[tuple], *block) -> np.ndarray:
    """Compute a block's histograms for the active nodes, concatenated in tree order."""
    histograms = []
    samples = _bootstrap_samples((seed for _, seed, _, _ in plans), *block)
    for (splitter, _, nodes, active), (bins, row_stats, rows) in zip(plans, samples):
        position_by_node = np.full(len(nodes), -1)
        position_by_node[active] = np.arange(len(active))
        positions = position_by_node.take(find_leaves(nodes, bins, rows))
        valid = np.flatnonzero(positions >= 0)
        histograms.append(
            splitter.count(
                nodes["id"][active],
                bins,
                row_stats,
                rows.take(valid),
                positions.take(valid),
            )
        )
    return np.concatenate(histograms, axis=1)


def _route_training_rows(
    trunks: Sequence[_TopTree], seeds: Sequence, block: Block
) -> Iterator[tuple]:
    for tree_id, (bins, row_stats, sampled_rows) in enumerate(
        _bootstrap_samples(seeds, *block)
    ):
        for subtree_id, rows in trunks[tree_id].deal(bins, sampled_rows):
            if subtree_id >= 0:
                yield (tree_id, subtree_id), (
                    _compress(bins.take(rows, axis=0)),
                    row_stats.take(rows, axis=0),
                )


def _grow_subtree(
    trunks: Sequence[_TopTree], splitters: Sequence[Splitter], group: tuple
) -> tuple:
    (tree_id, subtree_id), chunks = group
    compressed_bins, row_stats = zip(*chunks)
    top_nodes = trunks[tree_id].nodes
    row_stats = np.vstack(row_stats)
    bins = np.concatenate(list(map(_decompress, compressed_bins))).reshape(
        len(row_stats), -1
    )
    nodes = splitters[tree_id].finish(top_nodes, bins, row_stats)
    return (
        tree_id,
        subtree_id,
        _compress(nodes),
        nodes["dissent"][: len(top_nodes)].tobytes(),
    )


def _checkpoint_and_clean_shuffle(
    spark: SparkSession, rdd: RDD, schema: str
) -> DataFrame:
    """Checkpoint a shuffled RDD and delete its shuffle files so they don't accumulate across batches of trees."""
    checkpointed_df = checkpoint(spark.createDataFrame(rdd, schema))
    rdd.cleanShuffleDependencies()
    return checkpointed_df


def _bin_inputs(
    thresholds: Sequence[Sequence[float]], features: pa.Array
) -> np.ndarray:
    columns = zip(to_matrix(features).T.copy(), thresholds, strict=True)
    return np.array(
        [assign_bins(values, np.array(edges)) for values, edges in columns]
    ).T.copy()


def _to_blocks(
    thresholds: Sequence, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    binned = (
        (batch["_row"][0].as_py(), _bin_inputs(thresholds, batch[INPUTS]))
        for batch in filter(len, batches)
    )
    for chunks in batched(binned, _BATCHES_PER_BLOCK):
        bins = np.vstack([chunk_bins for _, chunk_bins in chunks])
        yield pa.record_batch(
            {"first": [chunks[0][0]], "size": [len(bins)], "bins": [bins.tobytes()]}
        )


def _route_scoring_rows(trunks: Sequence[_TopTree], block: Row) -> Iterator[tuple]:
    bins = np.frombuffer(block.bins, np.uint8).reshape(block.size, -1)
    for tree_id, top_tree in enumerate(trunks):
        for subtree_id, rows in top_tree.deal(bins, np.arange(block.size)):
            # Rows that stop in the top tree need no subtree, so they are keyed by block instead.
            key = tree_id, (
                subtree_id if subtree_id >= 0 else -1 - block.first % 1_000_003
            )
            yield key, (
                (block.first, block.size),
                rows.astype(np.int32),
                _compress(bins.take(rows, axis=0)),
            )


def _score_subtree(
    trunks: Sequence[_TopTree], weights: Sequence, limits: Sequence, group: tuple
) -> Iterator[tuple]:
    (tree_id, _), (chunks, compressed_subtrees) = group
    if not len(chunks):
        return
    nodes = _load_subtree(trunks[tree_id], next(iter(compressed_subtrees), None))
    predictions = _node_predictions(weights, limits, nodes)
    for (first_row_id, block_size), rows, compressed_bins in chunks:
        leaves = find_leaves(
            nodes,
            _decompress(compressed_bins).reshape(len(rows), -1),
            np.arange(len(rows)),
        )
        # Blocks differ mostly by partition ID (the upper bits of the row ID), which hash partitioning would miss.
        yield (first_row_id >> 33, first_row_id, block_size), (
            rows,
            predictions.take(leaves, axis=0),
        )


def _mean_vote(trees: int, group: tuple) -> tuple[int, bytes]:
    (_, first_row_id, block_size), chunks = group
    total = None
    for rows, votes in chunks:
        if total is None:
            total = np.zeros((block_size, votes.shape[1]))
        total[rows] += votes
    return first_row_id, (total / trees).tobytes()


def _to_rows(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row_id, means in zip(batch["first"].to_pylist(), batch["means"]):
            matrix = np.frombuffer(means.as_py()).reshape(-1, width)
            yield pa.record_batch(
                {
                    "_row": first_row_id + np.arange(len(matrix)),
                    "_means": matrix_to_list_array(matrix),
                }
            )


def _load_subtree(top_tree: _TopTree, compressed_nodes: bytes | None) -> np.ndarray:
    """Decompress a subtree, updating its copy of the top tree with ``dissent`` merged from all subtrees."""
    if compressed_nodes is None:
        return top_tree.nodes
    nodes = _decompress(compressed_nodes).view(NODE_DTYPE).copy()
    nodes["dissent"][: len(top_tree.nodes)] = top_tree.nodes["dissent"]
    return nodes


def _node_predictions(
    weights: Sequence[float], limits: Sequence[tuple[int, int]], nodes: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for a row reaching each node, per ``(depth, min_split)`` pair."""
    neg, pos = (nodes["counts"] * weights).T
    probs = (
        np.rint(
            np.divide(pos, neg + pos, out=np.zeros(len(nodes)), where=pos > 0)
            / _FIXED_POINT_UNIT
        )
        * _FIXED_POINT_UNIT
    )
    return np.column_stack(
        [probs.take(find_pruned_leaves(nodes, *limit)) for limit in limits]
    )


def _sum_gains_by_feature(
    width: int, depth: int, min_split: int, nodes: np.ndarray
) -> np.ndarray:
    left = nodes["left"]
    split_nodes = nodes[
        (left > 0) & (find_pruned_leaves(nodes, depth, min_split)[left] == left)
    ]
    return np.bincount(split_nodes["slot"], split_nodes["gain"], width)


def _compress(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def _decompress(squeezed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(squeezed[8:], int.from_bytes(squeezed[:8]), "zstd"), np.uint8
    )
