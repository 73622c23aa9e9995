"""Array representation of a deep decision tree, with per-task histogram building and split finding.

Input is a matrix of bin indices with one row per sample. The root has ``id`` 1, and the children of node n
have IDs 2n and 2n + 1. They are stored at indices ``left`` and ``left + 1``; ``left`` is 0 for a leaf.
"""

from dataclasses import dataclass

import numpy as np

from plimsoll.functions.arrays import register_pickle_by_value

register_pickle_by_value(__name__)

# ``dissent`` is the smallest tree depth at which predictions within a node's subtree differ.
NODE_DTYPE = np.dtype(
    [
        ("id", "<u4"),
        ("left", "<i4"),
        ("slot", "<i4"),
        ("bin", "u1"),
        ("dissent", "u1"),
        ("gain", "<f4"),
        ("counts", "<i8", 2),
    ]
)

_UNREACHABLE_DEPTH = 255

# Number of bin indices or histogram entries per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 17


def extend_nodes(nodes: np.ndarray, num_extra: int) -> np.ndarray:
    """Return a copy of ``nodes`` with ``num_extra`` zero-initialized nodes appended."""
    extended = np.zeros(len(nodes) + num_extra, NODE_DTYPE)
    extended[: len(nodes)] = nodes
    return extended


def create_root() -> np.ndarray:
    """Create a tree containing only the root node."""
    nodes = np.zeros(1, NODE_DTYPE)
    nodes["id"] = 1
    return nodes


def find_leaves(nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the index of the leaf reached by each of the given rows."""
    left, slots, thresholds = (
        nodes[name].astype(np.intp) for name in ("left", "slot", "bin")
    )
    leaf_idx = np.zeros(len(rows), np.intp)
    active = np.arange(len(rows) if left[0] else 0)
    offsets = rows * bins.shape[1]
    current = np.zeros_like(active)
    while len(active):
        current = left.take(current) + (
            bins.take(offsets + slots.take(current)) > thresholds.take(current)
        )
        leaf_idx[active] = current
        non_leaf = np.flatnonzero(left.take(current) > 0)
        active = active.take(non_leaf)
        offsets = offsets.take(non_leaf)
        current = current.take(non_leaf)
    return leaf_idx


def find_pruned_leaves(nodes: np.ndarray, max_depth: int, min_split: int) -> np.ndarray:
    """Map each node to the leaf that replaces it under stricter limits, or to itself if it is not pruned.

    As in Spark ML, a node becomes a leaf if its entire subtree makes the same prediction.
    """
    keeps_split = (nodes["dissent"] <= max_depth) & (
        nodes["counts"].sum(axis=1) >= min_split
    )
    leaf_idx = np.arange(len(nodes))
    for parents in _parents_by_level(nodes):
        pruned = parents[(leaf_idx[parents] != parents) | ~keeps_split[parents]]
        leaf_idx[nodes["left"][pruned]] = leaf_idx[nodes["left"][pruned] + 1] = (
            leaf_idx[pruned]
        )
    return leaf_idx


@dataclass(frozen=True)
class Splitter:
    """Split finder for one tree. Each node samples ``tried`` features; ``sizes`` gives bins per feature."""

    sizes: np.ndarray
    weights: np.ndarray
    criterion: str
    depth: int
    min_leaf: int
    tried: int
    salt: np.uint64

    def splittable(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of impure nodes that are not at maximum depth and have enough rows for two leaves."""
        negatives, positives = nodes["counts"].T
        is_impure = (negatives > 0) & (positives > 0)
        return (
            (nodes["id"] < 1 << self.depth)
            & is_impure
            & (negatives + positives >= 2 * self.min_leaf)
        )

    def count(
        self,
        ids: np.ndarray,
        bins: np.ndarray,
        targets: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        """Build histograms of ``rows`` by label, node and bin for the sampled features.

        ``node_idx`` indexes each row's node in ``ids``, and ``targets`` holds each row's label and bootstrap
        count. Most values are in bin 0, so it is derived from the node total, stored in feature 0's bin 0.
        """
        width = len(self.sizes)
        num_bins = self.sizes.sum()
        bin_offsets = self.sizes.cumsum() - self.sizes
        labels, sample_counts = targets.take(rows, axis=0).T.astype(np.int64, order="C")
        offsets = (labels * len(ids) + node_idx) * num_bins
        hist = np.zeros(2 * len(ids) * num_bins, np.int64)
        np.add.at(hist, offsets, sample_counts)
        feature_subsets = self._tries(ids) if self.tried < width else None
        step = max(1, _CHUNK_SIZE // width)
        for start in range(0, len(rows), step):
            chunk = slice(start, start + step)
            if feature_subsets is None:
                chunk_bins = bins.take(rows[chunk], axis=0)
            else:
                slots = feature_subsets.take(node_idx[chunk], axis=0)
                chunk_bins = bins.take(slots + width * rows[chunk, None])
            nonzero = np.flatnonzero(chunk_bins > 0)
            row = nonzero // self.tried
            slot = (
                nonzero - row * width
                if feature_subsets is None
                else slots.take(nonzero)
            )
            hist_idx = (
                offsets[chunk].take(row)
                + bin_offsets.take(slot)
                + chunk_bins.take(nonzero)
            )
            np.add.at(hist, hist_idx, sample_counts[chunk].take(row))
        return hist.reshape(2, len(ids), num_bins)

    def split(
        self, nodes: np.ndarray, num_nodes: int, frontier: np.ndarray, hist: np.ndarray
    ) -> int:
        """Split ``frontier`` nodes using ``hist``, append children at ``num_nodes``, return the new count."""
        totals, num_bins = hist[:, :, 0], hist.shape[2]
        nodes["counts"][frontier] = totals.T
        occupied = (hist[0] | hist[1]) > 0
        occupied[:, 0] = False
        nonzero = np.flatnonzero(occupied)
        node_idx, bin_idx = np.divmod(nonzero, num_bins)
        slot = np.repeat(np.arange(len(self.sizes)), self.sizes).take(bin_idx)
        is_first = np.diff(node_idx * len(self.sizes) + slot, prepend=-1) > 0
        last_idx = np.flatnonzero(np.roll(is_first, -1)).take(is_first.cumsum() - 1)

        bin_counts = hist.reshape(2, -1).take(nonzero, axis=1)
        cumulative = bin_counts.cumsum(axis=1)
        right = cumulative.take(last_idx, axis=1) - cumulative + bin_counts
        left = totals.take(node_idx, axis=1) - right
        # Equal label ratios on both sides mean zero gain. Cross-multiply integers to avoid rounding errors.
        has_gain = left[0] * right[1] != left[1] * right[0]
        valid = np.flatnonzero(
            has_gain
            & (np.minimum(left.sum(axis=0), right.sum(axis=0)) >= self.min_leaf)
        )
        if not len(valid):
            return num_nodes
        costs = self._cost(left.take(valid, axis=1)) + self._cost(
            right.take(valid, axis=1)
        )
        min_costs = np.full(len(frontier), np.inf)
        valid_node_idx = node_idx.take(valid)
        np.minimum.at(min_costs, valid_node_idx, costs)
        tied = valid[costs == min_costs.take(valid_node_idx)]
        best = tied[np.diff(node_idx[tied], prepend=-1) > 0]

        parents = frontier[node_idx[best]]
        children = num_nodes + 2 * np.arange(len(best))
        previous_bin = (
            bin_idx[best - 1] - (self.sizes.cumsum() - self.sizes)[slot[best]]
        )
        nodes["slot"][parents], nodes["bin"][parents] = slot[best], np.where(
            is_first[best], 0, previous_bin
        )
        nodes["gain"][parents] = (
            self._cost(totals[:, node_idx[best]]) - min_costs[node_idx[best]]
        )
        nodes["left"][parents] = children
        for side, counts in enumerate((left, right)):
            nodes["id"][children + side] = 2 * nodes["id"][parents] + side
            nodes["counts"][children + side] = counts[:, best].T
        return num_nodes + 2 * len(best)

    def finish(
        self, base_tree: np.ndarray, bins: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return ``base_tree`` with fully grown subtrees under the leaves reached by the given rows."""
        rows = np.arange(len(bins))
        num_nodes = len(base_tree)
        nodes = extend_nodes(base_tree, 2 * len(bins))
        frontier, node_idx = np.unique(
            find_leaves(base_tree, bins, rows), return_inverse=True
        )
        stack = [
            (
                frontier,
                self.count(nodes["id"][frontier], bins, targets, rows, node_idx),
                rows,
                node_idx,
            )
        ]
        while stack:
            frontier, hist, rows, node_idx = stack.pop()
            if len(frontier) > 1 and hist.size > _CHUNK_SIZE:
                mid = len(frontier) // 2
                is_lower = node_idx < mid
                stack.append(
                    (frontier[:mid], hist[:, :mid], rows[is_lower], node_idx[is_lower])
                )
                stack.append(
                    (
                        frontier[mid:],
                        hist[:, mid:],
                        rows[~is_lower],
                        node_idx[~is_lower] - mid,
                    )
                )
                continue
            first_child = num_nodes
            num_nodes = self.split(nodes, num_nodes, frontier, hist)
            parents = nodes[frontier]
            children = nodes[first_child:num_nodes]
            # Rows of unsplit nodes are routed to two inactive sentinel entries at the end.
            is_active = np.append(self.splittable(children), [False, False])
            if not len(active := np.flatnonzero(is_active)):
                continue
            left_idx = (
                np.where(parents["left"] > 0, parents["left"], num_nodes).astype(
                    np.intp
                )
                - first_child
            )
            values = bins.take(rows * bins.shape[1] + parents["slot"].take(node_idx))
            child = left_idx.take(node_idx) + (values > parents["bin"].take(node_idx))
            active_rows = np.flatnonzero(is_active.take(child))
            assignments = rows.take(active_rows), (is_active.cumsum() - 1).take(
                child.take(active_rows)
            )
            if self.tried < len(self.sizes):
                hist = self.count(children["id"][active], bins, targets, *assignments)
            else:
                hist = hist.compress(parents["left"] > 0, axis=1)
                hist = self._count_siblings(
                    children, hist, bins, targets, rows, child
                ).take(active, axis=1)
            stack.append((first_child + active, hist, *assignments))
        return self.with_dissent(nodes[:num_nodes])

    def with_dissent(self, nodes: np.ndarray) -> np.ndarray:
        """Populate the ``dissent`` field in place, working bottom-up from the leaves."""
        predictions = (nodes["counts"] * self.weights).argmax(axis=1)
        divergence_depth = nodes["dissent"]
        divergence_depth[:] = _UNREACHABLE_DEPTH
        for level, parents in reversed(
            list(enumerate(_parents_by_level(nodes), start=1))
        ):
            left = nodes["left"][parents]
            child_min = np.minimum(divergence_depth[left], divergence_depth[left + 1])
            divergence_depth[parents] = np.where(
                predictions[left] == predictions[left + 1], child_min, level
            )
        return nodes

    def _count_siblings(
        self,
        children: np.ndarray,
        parent_hist: np.ndarray,
        bins: np.ndarray,
        targets: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        """Count the smaller child and derive its sibling by histogram subtraction. Requires all features."""
        sizes = children["counts"].sum(axis=1).reshape(-1, 2)
        smaller = 2 * np.arange(len(sizes)) + sizes.argmin(axis=1)
        subset = np.flatnonzero(
            (np.bincount(smaller, minlength=len(children) + 2) > 0).take(node_idx)
        )
        smaller_hist = self.count(
            children["id"][smaller], bins, targets, rows[subset], node_idx[subset] // 2
        )
        hist = np.empty((2, len(children), smaller_hist.shape[2]), np.int64)
        hist[:, smaller], hist[:, smaller ^ 1] = (
            smaller_hist,
            parent_hist - smaller_hist,
        )
        return hist

    def _tries(self, ids: np.ndarray) -> np.ndarray:
        """Sample each node's features by hashing its ID with SplitMix64, so all tasks get the same subset."""
        width = len(self.sizes)
        hashes = ids.astype(np.uint64)[:, None] * width + np.arange(
            width, dtype=np.uint64
        )
        hashes = hashes * 0x9E3779B97F4A7C15 + self.salt
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ hashes >> shift) * factor
        return hashes.argpartition(self.tried, axis=1)[:, : self.tried].copy()

    def _cost(self, counts: np.ndarray) -> np.ndarray:
        """Compute impurity multiplied by total weight from per-label row counts."""
        negatives, positives = counts * self.weights[:, None]
        total = negatives + positives
        if self.criterion == "gini":
            return 2 * negatives * positives / total
        return -sum(
            n * np.log2(np.where(n > 0, n / total, 1)) for n in (negatives, positives)
        )


def _parents_by_level(nodes: np.ndarray) -> list[np.ndarray]:
    levels = []
    level = np.zeros(1, np.intp)
    left = nodes["left"]
    while len(parents := level[left[level] > 0]):
        levels.append(parents)
        level = np.concatenate([left[parents], left[parents] + 1])
    return levels
