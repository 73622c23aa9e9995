"""Vectorized scoring of shallow trees using bitmaps that pack 64 rows per machine word.

Spark ML traverses node pointers for every row and tree. This module evaluates each distinct split
condition once per batch, and represents a node's rows as a bitmap that its split divides in two.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from plimsoll.functions.arrays import register_pickle_by_value, to_matrix
from plimsoll.models.inputs import INPUTS
from plimsoll.storage import scratch_folder

register_pickle_by_value(__name__)

_flat_trees_cache = WeakKeyDictionary()


def sum_leaf_values(spark: SparkSession, model: Model) -> Column:
    """Sum the leaf values for each row's ``inputs`` across an ensemble of shallow trees.

    The leaf value is the fraction of label 1 for a random forest, or the weighted prediction for GBT.
    """
    if model not in _flat_trees_cache:
        _flat_trees_cache[model] = _flatten(spark, model)
    trees = _flat_trees_cache[model]

    def score_batch(inputs: pa.Array) -> pa.Array:
        return pa.array(trees.total(to_matrix(inputs)))

    return arrow_udf(score_batch, "double")(INPUTS)


def pack_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask along its last axis into zero-padded 64-bit words."""
    *leading_dims, length = mask.shape
    words = np.zeros((*leading_dims, -(-length // 64)), np.uint64)
    words.view(np.uint8)[..., : -(-length // 8)] = np.packbits(mask, axis=-1)
    return words


def find_leaf_positions(
    goes_right: np.ndarray, split_ids: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return each row's leaf index, counted from the left in the level below the given nodes.

    Node n has children 2n and 2n + 1. Rows set in bitmap ``goes_right[split_ids[n]]`` go to the latter.
    """
    positions = np.zeros(num_rows, np.min_scalar_type(len(split_ids) - 1))
    node_bitmaps = ~np.zeros_like(goes_right[:1])
    while (level_size := len(node_bitmaps)) < len(split_ids):
        right = goes_right.take(split_ids[level_size : 2 * level_size], axis=0)
        right &= node_bitmaps
        positions += positions
        positions += np.unpackbits(
            np.bitwise_or.reduce(right).view(np.uint8), count=num_rows
        )
        if 2 * level_size == len(split_ids):
            break
        node_bitmaps = np.concatenate([node_bitmaps ^ right, right], axis=1).reshape(
            2 * level_size, -1
        )
    return positions


@dataclass(frozen=True)
class _FlatTrees:
    """A tree ensemble stored as arrays: per tree, each node's split ID and the last level's leaf values.

    ``questions`` holds the (slot, threshold) splits, with IDs starting at 1. Split 0 sends all rows left.
    """

    questions: Sequence[tuple[int, float]]
    trees: Sequence[tuple[np.ndarray, np.ndarray]]

    def total(self, inputs: np.ndarray) -> np.ndarray:
        columns = {
            slot: inputs[:, slot].copy()
            for slot in {slot for slot, _ in self.questions}
        }
        goes_left = np.ones((1 + len(self.questions), len(inputs)), bool)
        for mask, (slot, threshold) in zip(goes_left[1:], self.questions):
            np.less_equal(columns[slot], threshold, out=mask)
        goes_right = ~pack_bitmap(goes_left)
        total = np.zeros(len(inputs))
        for split_ids, leaf_values in self.trees:
            total += leaf_values.take(
                find_leaf_positions(goes_right, split_ids, len(inputs))
            )
        return total


def _flatten(spark: SparkSession, model: Model) -> _FlatTrees:
    weights = model.treeWeights if isinstance(model, GBTClassificationModel) else None
    split_to_id, trees = {}, []
    for tree_id, nodes in sorted(_read_saved_nodes(spark, model).items()):
        split_ids, level = [0], [nodes[0]]
        while any(node["leftChild"] >= 0 for node in level):
            next_level = []
            for node in level:
                if node["leftChild"] < 0:
                    split_ids.append(0)
                    next_level += [node, node]
                else:
                    split = (
                        node["split"]["featureIndex"],
                        node["split"]["leftCategoriesOrThreshold"][0],
                    )
                    split_ids.append(
                        split_to_id.setdefault(split, len(split_to_id) + 1)
                    )
                    next_level += [nodes[node["leftChild"]], nodes[node["rightChild"]]]
            level = next_level
        if weights:
            leaf_values = [weights[tree_id] * node["prediction"] for node in level]
        else:
            leaf_values = [
                node["impurityStats"][1] / (sum(node["impurityStats"]) or 1.0)
                for node in level
            ]
        trees.append((np.array(split_ids, np.int32), np.array(leaf_values)))
    return _FlatTrees(list(split_to_id), trees)


def _read_saved_nodes(spark: SparkSession, model: Model) -> dict[int, dict[int, dict]]:
    """Return nodes keyed by tree ID and node ID. Spark ML exposes them only through the saved model."""
    nodes = defaultdict(dict)
    with scratch_folder(spark, "trees") as path:
        model.write().session(spark).save(path)
        for node in (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .toArrow()
            .to_pylist()
        ):
            nodes[node["treeID"]][node["id"]] = node
    return nodes
