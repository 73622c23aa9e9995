"""Choosing a shallow tree's splits from sums per bin, and handing finished trees to Spark ML.

Nodes are numbered from 1 at the root, and the children of node n are 2n and 2n + 1. The sums of a node
or a bin begin with its rows of label 0 and of label 1.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.sql import SparkSession

from plimsoll.functions.arrays import register_pickle_by_value
from plimsoll.session import create_small_dataframe
from plimsoll.storage import scratch_folder

register_pickle_by_value(__name__)

# Up to this depth a tree has at most 2,047 nodes, however many rows there are.
MAX_SHALLOW_DEPTH = 10

# No bin is above this one, so at a node that is not split all rows go on to the left.
UNSPLIT_BIN = 255

# A smaller gain is rounding error.
_MIN_GAIN = 1e-15

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def create_rng(*seeds: int) -> np.random.Generator:
    """Random numbers that depend on the given whole numbers alone."""
    return np.random.default_rng(np.array(seeds, np.int64).view(np.uint32))


@dataclass(frozen=True)
class Trials:
    """The ``slots`` that each of a level's open ``nodes`` tries.

    Every bin of those inputs is a cell. A node's input has ``sizes`` cells, numbered from ``starts``.
    """

    nodes: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum().reshape(self.sizes.shape) - self.sizes

    def by_cell(self, values: np.ndarray) -> np.ndarray:
        """Repeat a value per node and input for each of its cells."""
        return np.repeat(np.broadcast_to(values, self.sizes.shape), self.sizes.ravel())

    def bins(self) -> np.ndarray:
        return np.arange(self.sizes.sum()) - self.by_cell(self.starts)


class GrowingTree:
    """At node n, rows go right if their bin of input ``slots[n]`` is above ``bins[n]``."""

    def __init__(self, depth: int, sums: int) -> None:
        size = 2 << depth
        self.slots = np.zeros(size, np.intp)
        self.bins = np.full(size, UNSPLIT_BIN, np.uint8)
        self.gains = np.zeros(size)
        self.sums = np.zeros((size, sums))

    def trials(
        self, level: int, sizes: np.ndarray, tried: int, chance: np.random.Generator
    ) -> Trials:
        """Draw ``tried`` of the inputs, which have ``sizes`` bins, for every open node of a level."""
        nodes = np.arange(1 << level, 2 << level)
        nodes = nodes[(self.bins[nodes // 2] != UNSPLIT_BIN) | (nodes == 1)]
        slots = np.sort(
            chance.random((len(nodes), len(sizes))).argpartition(tried - 1)[:, :tried]
        )
        return Trials(nodes, slots, sizes[slots])

    def split(
        self,
        trials: Trials,
        cells: np.ndarray,
        gain: Callable[..., np.ndarray],
        min_leaf: int = 1,
    ) -> None:
        """Split each node where the ``gain`` of its left and right sums is highest, given its cells' sums."""
        running = np.vstack([np.zeros_like(cells[:1]), cells.cumsum(axis=0)])
        left = running[1:] - running[trials.by_cell(trials.starts)]
        right = running[trials.by_cell(trials.starts + trials.sizes)] - running[1:]
        allowed = (
            np.minimum(left[:, 0] + left[:, 1], right[:, 0] + right[:, 1]) >= min_leaf
        )
        gains = np.zeros(len(cells))
        gains[allowed] = gain(left[allowed], right[allowed])

        best = np.lexsort([-gains, trials.by_cell(trials.nodes[:, None])])[
            trials.starts[:, 0]
        ]
        self.sums[trials.nodes] = left[best] + right[best]
        useful = gains[best] > _MIN_GAIN
        nodes, best = trials.nodes[useful], best[useful]
        self.slots[nodes], self.bins[nodes] = (
            trials.by_cell(trials.slots)[best],
            trials.bins()[best],
        )
        self.gains[nodes] = gains[best]
        self.sums[2 * nodes], self.sums[2 * nodes + 1] = left[best], right[best]

    def records(
        self,
        thresholds: Sequence[np.ndarray],
        predictions: np.ndarray,
        impurities: np.ndarray,
        statistics: np.ndarray,
    ) -> list[dict]:
        """The nodes as Spark ML saves them. As there, two leaves that predict the same become one."""

        def below(node: int, first: int) -> list[dict]:
            leaf = {
                "id": first,
                "prediction": float(predictions[node]),
                "impurity": float(impurities[node]),
                "impurityStats": statistics[node].tolist(),
                "rawCount": int(self.sums[node, 0] + self.sums[node, 1]),
                "gain": -1.0,
                "leftChild": -1,
                "rightChild": -1,
                "split": (-1, [], -1),
            }
            if self.bins[node] == UNSPLIT_BIN:
                return [leaf]
            left = below(2 * node, first + 1)
            right = below(2 * node + 1, first + 1 + len(left))
            if (
                len(left) == len(right) == 1
                and left[0]["prediction"] == right[0]["prediction"]
            ):
                return [leaf]
            slot = int(self.slots[node])
            branching = {
                "gain": float(self.gains[node]),
                "leftChild": left[0]["id"],
                "rightChild": right[0]["id"],
                "split": (slot, [float(thresholds[slot][self.bins[node]])], -1),
            }
            return [leaf | branching, *left, *right]

        return below(1, 0)


def as_spark_model(
    spark: SparkSession,
    kind: type[Model],
    tree_kind: str,
    trees: Sequence[tuple[float, list[dict]]],
    width: int,
    **settings,
) -> Model:
    """An ensemble of weighted trees. Spark ML takes finished trees only in its saved form."""

    def metadata(name: str, uid: str, settings: dict) -> str:
        described = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        sizes = {"numFeatures": width, "numClasses": 2, "numTrees": len(trees)}
        return json.dumps(
            {
                **described,
                **sizes,
                "timestamp": 0,
                "paramMap": settings,
                "defaultParamMap": {},
            }
        )

    of_model = metadata(f"classification.{kind.__name__}", kind.__name__, settings)
    of_tree = metadata(tree_kind, "tree", {"impurity": settings["impurity"]})
    weights = [(no, of_tree, weight) for no, (weight, _) in enumerate(trees)]
    nodes = [(no, node) for no, (_, records) in enumerate(trees) for node in records]
    with scratch_folder(spark, "trees") as folder:
        for name, form, rows, schema in (
            ("metadata", "text", [(of_model,)], "value string"),
            (
                "treesMetadata",
                "parquet",
                weights,
                "treeID int, metadata string, weights double",
            ),
            ("data", "parquet", nodes, _NODE_SCHEMA),
        ):
            create_small_dataframe(spark, rows, schema).write.save(
                f"{folder}/{name}", form
            )
        return kind.read().session(spark).load(folder)
