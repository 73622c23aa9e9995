"""K-nearest-neighbour search by Euclidean distance, without comparing all pairs.

Each point first searches its own cell. The distance to its k-th neighbour there bounds the search
radius, so it then probes only the cells within that radius and keeps only candidates that are at
least as close. Points are shuffled in packed binary form.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
)

from plimsoll.functions.arrays import matrix_to_list_array, register_pickle_by_value
from plimsoll.functions.draws import random_bits
from plimsoll.functions.packed import unpack, with_packed_array
from plimsoll.operators.cells import Cells
from plimsoll.operators.lookup import Lookup
from plimsoll.settings import CELL_POINTS
from plimsoll.storage import checkpoint, checkpoint_and_count

register_pickle_by_value(__name__)

EXACT = 1.0

# Shrinking the search radius avoids many cell probes and misses very few neighbours.
APPROXIMATE = 0.6

# Target number of queries per salt bucket, as a multiple of the cell capacity.
_CELL_SIZES_PER_SALT = 4

_QUERIES_PER_BLOCK = 128
_NEIGHBOURS_SCHEMA = "neighbour_id array<bigint>, distance array<double>"


def nearest_neighbours(
    df: DataFrame,
    key: str,
    point_col: str,
    count: int = 5,
    radius_factor: float = EXACT,
) -> DataFrame:
    """Find each row's nearest other rows, returning ``neighbour_rank``, ``neighbour_id`` and ``distance``.

    ``key`` is a unique integer and ``point_col`` a packed or unpacked array of non-null doubles. With a
    ``radius_factor`` below 1, only cells within that fraction of the search radius are probed. Returned
    distances are still true distances, at most ``1 / radius_factor`` times those of the exact search.

    Any number of rows may have the same point. Only ``count + 1`` of them take part in the search, which
    is enough for any query. The remaining duplicates get these as their neighbours at distance 0.
    """
    # Identify each point by two independent 64-bit hashes to keep sort and join keys narrow.
    hash_cols = ["_site_a", "_site_b"]
    points_df = df.select(
        col(key).cast("bigint").alias("id"), col(point_col).alias("point")
    )
    points_df = with_packed_array(points_df, "point").withColumns(
        {c: random_bits(0, c, "point") for c in hash_cols}
    )
    duplicate_rank = row_number().over(Window.partitionBy(*hash_cols).orderBy("id"))
    search_df, row_count = checkpoint_and_count(
        points_df.withColumn("_arrival", duplicate_rank).filter(
            col("_arrival") <= count + 1
        )
    )

    ids_by_point_df = search_df.groupBy(*hash_cols).agg(
        sort_array(collect_list("id")).alias("_ids")
    )
    duplicate_neighbours_df = (
        Lookup.of(ids_by_point_df.filter(size("_ids") > count), hash_cols, row_weight=2)
        .attach(points_df.select("id", *hash_cols), how="inner")
        .filter(~array_contains("_ids", col("id")))
        .select(
            "id", posexplode(F.slice("_ids", 1, count)).alias("pos", "neighbour_id")
        )
        .selectExpr("id", "pos + 1 AS neighbour_rank", "neighbour_id", "0D AS distance")
    )

    cells = Cells.of(
        search_df, row_count, limit=max(CELL_POINTS.get(df.sparkSession), count + 1)
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    nearest_df = (
        _find_candidates(cells, count, radius_factor)
        .withColumn("neighbour_rank", rank)
        .filter(col("neighbour_rank") <= count)
    )
    return duplicate_neighbours_df.unionByName(nearest_df).withColumnRenamed("id", key)


def _find_candidates(cells: Cells, count: int, radius_factor: float) -> DataFrame:
    """Return each point's nearest neighbours in its own cell, plus competing candidates from other cells."""

    def search_own_cell(cell: pa.Table) -> pa.Table:
        k = min(count, cell.num_rows - 1)
        neighbours = _find_nearest_in_cell(
            cell, cell, k, np.full(cell.num_rows, np.inf)
        )
        list_arrays = {
            name: matrix_to_list_array(
                neighbours[name].to_numpy().reshape(cell.num_rows, k)
            )
            for name in ("neighbour_id", "distance")
        }
        return pa.table(
            {
                "id": cell["id"],
                **list_arrays,
                "point": cell["point"],
                "home": cell["cell"],
            }
        )

    def search_probed_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        return _find_nearest_in_cell(
            queries, cell, min(count, cell.num_rows), queries["furthest"].to_numpy()
        )

    def explode_neighbours(df: DataFrame) -> DataFrame:
        return df.select("id", inline(arrays_zip("neighbour_id", "distance")))

    own_cell_df = cells.points.groupBy("cell").applyInArrow(
        search_own_cell, f"id bigint, {_NEIGHBOURS_SCHEMA}, point binary, home bigint"
    )
    if not cells.levels:
        return explode_neighbours(own_cell_df)

    own_cell_df = checkpoint(own_cell_df)
    kth_distance = coalesce(get("distance", count - 1), lit(math.inf)).alias("furthest")
    probes_df = own_cell_df.select("id", "point", "home", kth_distance).withColumn(
        "radius", col("furthest") * radius_factor
    )
    queries_df = cells.within_reach(probes_df.filter("radius > 0")).filter(
        "cell != home"
    )
    queries_df, points_df = _salt_hot_cells(queries_df, cells.points)
    cogrouped = queries_df.groupBy("cell", "party").cogroup(
        points_df.groupBy("cell", "party")
    )
    other_cells_df = cogrouped.applyInArrow(
        search_probed_cell, "id bigint, neighbour_id bigint, distance double"
    )
    return explode_neighbours(own_cell_df).unionByName(other_cells_df)


def _salt_hot_cells(
    queries_df: DataFrame, points_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reduce skew by salting each hot cell's queries and replicating its points to every salt bucket."""
    bucket_size = _CELL_SIZES_PER_SALT * CELL_POINTS.get(queries_df.sparkSession)
    salt_counts_df = queries_df.groupBy("cell").agg(
        ceil(F.count("*") / bucket_size).alias("parties")
    )
    hot_cells = Lookup.of(salt_counts_df.filter("parties > 1"), ["cell"])
    num_salts = "coalesce(parties, 1L)"
    shared_cols = ["cell", "id", "point"]
    return (
        hot_cells.attach(queries_df).selectExpr(
            *shared_cols, "furthest", f"pmod(xxhash64(id), {num_salts}) AS party"
        ),
        hot_cells.attach(points_df).selectExpr(
            *shared_cols, f"explode(sequence(0L, {num_salts} - 1)) AS party"
        ),
    )


def _find_nearest_in_cell(
    queries: pa.Table, cell: pa.Table, count: int, limits: np.ndarray
) -> pa.Table:
    """Find each query's ``count`` nearest points in a cell within its distance limit; ties go to the lower id."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and count:
        query_ids = queries["id"].to_numpy()
        query_points = unpack(queries["point"])
        cell_ids = cell["id"].to_numpy()
        cell_points = unpack(cell["point"])
        # A dimension that is constant within the cell contributes equally to all of a query's distances.
        center = cell_points[0].copy()
        varying_dims = np.flatnonzero((cell_points != center).any(axis=0))
        center[varying_dims] = np.sort(cell_points[:, varying_dims], axis=0)[
            len(cell_ids) // 2
        ]
        centred_points = cell_points[:, varying_dims] - center[varying_dims]
        factors = np.vstack([-2 * centred_points.T, (centred_points**2).sum(axis=1)])
        is_in_cell = np.isin(query_ids, cell_ids)
        for start in range(0, len(query_ids), _QUERIES_PER_BLOCK):
            block = slice(start, start + _QUERIES_PER_BLOCK)
            centred_queries = query_points[block] - center
            query_sq_norms = np.einsum("ij,ij->i", centred_queries, centred_queries)

            # A matrix product gives squared distances minus the query's squared norm. This selects
            # candidates quickly but has rounding error, so their distances are recomputed directly.
            approx_scores = (
                np.column_stack(
                    [centred_queries[:, varying_dims], np.ones(len(centred_queries))]
                )
                @ factors
            )
            if is_in_cell[block].any():
                approx_scores[query_ids[block, None] == cell_ids] = np.inf
            bound = _add_tolerance(limits[block] ** 2 - query_sq_norms, query_sq_norms)
            active_queries = np.flatnonzero(approx_scores.min(axis=1) <= bound)
            approx_scores = approx_scores[active_queries]
            kth_scores = np.partition(approx_scores, count - 1, axis=1)[:, count - 1]
            bound = np.minimum(
                bound[active_queries],
                _add_tolerance(kth_scores, query_sq_norms[active_queries]),
            )
            query_idx, point_idx = np.divmod(
                np.flatnonzero(approx_scores <= bound[:, None]), len(cell_ids)
            )
            query_idx = start + active_queries[query_idx]
            distances = np.linalg.norm(
                query_points[query_idx] - cell_points[point_idx], axis=1
            )

            order = np.lexsort((cell_ids[point_idx], distances, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < count
            ]
            results.append(
                (
                    query_ids[query_idx[top_k]],
                    cell_ids[point_idx[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["id", "neighbour_id", "distance"]
    )


def _add_tolerance(approx_scores: np.ndarray, query_sq_norms: np.ndarray) -> np.ndarray:
    return approx_scores + 1e-12 * (
        query_sq_norms + np.abs(query_sq_norms + approx_scores)
    )
