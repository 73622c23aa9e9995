"""Connected components by iterative graph contraction.

In each round, every node selects the minimum of itself and its neighbours under some ordering as its
parent, and edges are relabelled to connect the parents. Random orderings converge in a logarithmic
number of rounds on any graph (Bögeholz, Brand and Todor, "In-database Connected Component Analysis",
2020).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from plimsoll.operators.lookup import Lookup
from plimsoll.storage import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative node as its ``component``.

    Partial aggregation reduces a high-degree node's edges to one row per task before the shuffle, and
    adaptive query execution splits the skewed joins. Every round is checkpointed.
    """
    remaining_df = checkpoint(edges_df.select("a", "b").filter("a != b"))
    parents_by_round = []
    while not remaining_df.isEmpty():
        parents_df = checkpoint(_select_parents(remaining_df, len(parents_by_round)))
        parents_by_round.append(parents_df)
        remaining_df = checkpoint(
            remaining_df.join(parents_df.toDF("a", "new_a"), "a")
            .join(parents_df.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )

    labels_df = parents_by_round.pop() if parents_by_round else remaining_df
    for parents_df in reversed(parents_by_round):
        joined_df = Lookup.of(labels_df.toDF("parent", "component"), ["parent"]).attach(
            parents_df
        )
        labels_df = joined_df.select("node", coalesce("component", "parent"))
    return labels_df.toDF("node", "component")


def summarize_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component`` and the component's minimum id and row count.

    Each node represents ``copies`` rows whose minimum id is ``id``. The aggregates are returned as
    ``component_id`` and ``group_size``.
    """
    members_df = checkpoint(
        connected_components(edges_df).join(
            nodes_df.select("node", "id", "copies"), "node"
        )
    )
    stats_df = members_df.groupBy("component").agg(
        F.min("id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    return Lookup.of(stats_df, ["component"]).attach(members_df).drop("id", "copies")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, computed in memory within one task."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents


def _select_parents(edges_df: DataFrame, round_index: int) -> DataFrame:
    # Use each ordering for two rounds: the first makes a star's minimum node its centre, and the
    # second contracts the star.
    sort_key = (
        col("other") if round_index < 2 else xxhash64("other", lit(round_index // 2))
    )
    adjacency_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    return adjacency_df.groupBy("node").agg(min_by("other", sort_key).alias("parent"))
