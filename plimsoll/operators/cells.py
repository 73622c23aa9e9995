"""Spatial partitioning of points into axis-aligned cells of bounded size, as in a k-d tree.

Cells are refined level by level: a task computes bounding boxes for one oversized cell from a bounded
sample, then every point is assigned to the box that contains it. Boxes stay in DataFrames and are
cogrouped with the points by cell, so neither points nor boxes are ever collected or broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from plimsoll.functions.arrays import (
    matrix_to_list_array,
    register_pickle_by_value,
    to_matrix,
)
from plimsoll.functions.draws import random_fraction, random_number
from plimsoll.functions.packed import unpack, with_packed_array
from plimsoll.storage import checkpoint

register_pickle_by_value(__name__)

# Each level bisects a cell to a depth of at most eight, based on a sample of this many points.
_SPLIT_DEPTH_PER_LEVEL = 8
_SAMPLE_POINTS = 16_384

# How many points of one cell a task compares with that cell's boxes at a time.
_POINTS_PER_SHARD = 10_000

_BOX_SCHEMA = "parent bigint, place bigint, low array<double>, high array<double>, wall array<bigint>"


@dataclass(frozen=True)
class _PartitionLevel:
    boxes: DataFrame
    shards: int

    def route(self, rows: DataFrame) -> DataFrame:
        """Assign rows to child cells. Large cells are salted, with their boxes replicated per salt."""
        salted_df = rows.withColumn(
            "shard", random_number(self.shards, 0, "shard", "id")
        )
        shard_numbers = sequence(lit(1), lit(self.shards).cast("bigint"))
        boxes_df = self.boxes.withColumn("copy", explode(shard_numbers))
        cogrouped = salted_df.groupBy("cell", "shard").cogroup(
            boxes_df.groupBy("parent", "copy")
        )
        return cogrouped.applyInArrow(_assign_to_boxes, rows.schema.toNullable())


@dataclass(frozen=True)
class Cells:
    """Points (``id``, packed ``point``) with their ``cell``, and the partition levels that assigned it."""

    points: DataFrame
    levels: tuple[_PartitionLevel, ...]

    @classmethod
    def of(cls, points_df: DataFrame, n_points: int, limit: int) -> "Cells":
        """Partition points into cells of at most ``limit``. Each point must occur fewer than ``limit`` times."""
        df = with_packed_array(points_df, "point").select(
            "id", "point", lit(0).cast("bigint").alias("cell")
        )
        levels, max_cell_size = [], n_points
        while max_cell_size > limit:
            boxes_df = _build_bounding_boxes(
                df, min(1.0, _SAMPLE_POINTS / max_cell_size), limit, len(levels)
            )
            levels.append(
                _PartitionLevel(boxes_df, math.ceil(max_cell_size / _POINTS_PER_SHARD))
            )
            df = checkpoint(levels[-1].route(df))
            max_cell_size = df.groupBy("cell").count().agg(F.max("count")).first()[0]
        return cls(df, tuple(levels))

    def within_reach(self, queries_df: DataFrame) -> DataFrame:
        """Replicate each query (``id``, packed ``point``, ``radius``) per ``cell`` closer than its radius."""
        routed_df = queries_df.withColumn("cell", lit(0).cast("bigint"))
        for level in self.levels:
            routed_df = level.route(routed_df)
        return routed_df


def _build_bounding_boxes(
    points_df: DataFrame, sample_rate: float, limit: int, level_index: int
) -> DataFrame:
    # Target half the limit to allow for sampling error.
    samples_per_box = max(1.0, sample_rate * limit / 2)

    def split_cell(sample: pa.Table) -> pa.Table:
        points = unpack(sample.sort_by("id")["point"])
        unbounded = np.full(points.shape[1], np.inf)
        boxes = _bisect_box(
            points, -unbounded, unbounded, samples_per_box, _SPLIT_DEPTH_PER_LEVEL
        )
        lows, highs, splits = (
            matrix_to_list_array(np.array(parts)) for parts in zip(*boxes)
        )
        parent = pa.repeat(sample["cell"][0], len(boxes))
        positions = np.arange(len(boxes))
        return pa.table(
            {
                "parent": parent,
                "place": positions,
                "low": lows,
                "high": highs,
                "wall": splits,
            }
        )

    boxes_df = (
        points_df.filter(
            random_fraction(level_index, "cell sample", "id") < sample_rate
        )
        .groupBy("cell")
        .applyInArrow(split_cell, _BOX_SCHEMA)
    )
    return checkpoint(boxes_df.withColumn("child", xxhash64("parent", "low", "high")))


def _bisect_box(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    leaf_size: float,
    depth_left: int,
    split: tuple[int, int] = (0, 0),
) -> list[tuple[np.ndarray, np.ndarray, tuple[int, int]]]:
    """Recursively split a box near the median of its highest-spread axis until the boxes are small enough.

    Each box's ``split`` separates it from the previous box, and is stored as (remaining depth, axis).
    """
    if depth_left == 0 or len(points) <= leaf_size:
        return [(low, high, split)]
    spread = np.abs(points - np.median(points, axis=0)).sum(axis=0)
    if not spread.any():
        return [(low, high, split)]
    axis = spread.argmax()
    values, counts = np.unique(points[:, axis], return_counts=True)
    median_index = np.abs(counts.cumsum()[:-1] - len(points) / 2).argmin()
    below = values[median_index]
    above = values[median_index + 1]
    threshold = min(below / 2 + above / 2, np.nextafter(above, -np.inf))
    upper_low, lower_high = low.copy(), high.copy()
    lower_high[axis], upper_low[axis] = threshold, np.nextafter(threshold, np.inf)
    is_lower = points[:, axis] <= threshold
    lower = _bisect_box(
        points[is_lower], low, lower_high, leaf_size, depth_left - 1, split
    )
    return lower + _bisect_box(
        points[~is_lower],
        upper_low,
        high,
        leaf_size,
        depth_left - 1,
        (depth_left, axis),
    )


def _assign_to_boxes(rows: pa.Table, boxes: pa.Table) -> pa.Table:
    """Assign each point to its containing box, and each query to all boxes closer than its radius."""
    rows = rows.drop_columns("shard")
    if not rows.num_rows or not boxes.num_rows:
        return rows
    boxes, points = boxes.sort_by("place"), unpack(rows["point"])
    low, high, splits = (to_matrix(boxes[name]) for name in ("low", "high", "wall"))
    is_query = "radius" in rows.column_names
    radii = rows["radius"].to_numpy() if is_query else np.zeros(len(points))
    row_indices, box_indices = _traverse_splits(points, radii, high, splits)

    distances = np.zeros(len(row_indices))
    for axis in np.flatnonzero(np.isfinite(low).any(axis=0)):
        coords = points[row_indices, axis]
        axis_distance = np.maximum(
            low[box_indices, axis] - coords, coords - high[box_indices, axis]
        ).clip(min=0)
        distances += axis_distance * axis_distance if is_query else axis_distance
    is_match = distances < radii[row_indices] ** 2 if is_query else distances == 0
    cells = boxes["child"].take(box_indices[is_match])
    return rows.take(row_indices[is_match]).set_column(
        rows.column_names.index("cell"), "cell", cells
    )


def _traverse_splits(
    points: np.ndarray, radii: np.ndarray, high: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splits top-down and return the (point, box) index pairs that no single split excludes."""
    by_box = {}
    stack = [(0, len(splits), np.arange(len(points)))]
    while stack:
        start, end, indices = stack.pop()
        if end - start == 1 or not len(indices):
            by_box[start] = indices
            continue
        pivot = start + 1 + splits[start + 1 : end, 0].argmax()
        axis = splits[pivot, 1]
        offset = points[indices, axis] - high[pivot - 1, axis]
        radius = radii[indices]
        stack += [
            (start, pivot, indices[offset <= radius]),
            (pivot, end, indices[offset >= -radius]),
        ]
    return np.concatenate(list(by_box.values())), np.repeat(
        list(by_box), list(map(len, by_box.values()))
    )
