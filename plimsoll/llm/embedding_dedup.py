"""Near-duplicate detection for embeddings using an exact range join on cosine similarity.

For unit vectors, a cosine of at least t equals a distance of at most r = sqrt(2 - 2t). Each vector is
assigned to the Voronoi cell of its nearest pivot, its home cell. For a matching pair in different cells,
consider how much further each vector is from the other's pivot than from its own. By the triangle
inequality these margins sum to at most 2r, so one is at most r, and a vector only needs to be replicated
to cells within that margin. Cells are joined independently in tiles of bounded size, and each tile emits
neighbour counts and a spanning forest rather than pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    xxhash64,
)

from plimsoll.functions.arrays import to_matrix
from plimsoll.llm.components import summarize_components, local_connected_components
from plimsoll.llm.ragged import from_lists, lengths_to_offsets, owners, to_lists
from plimsoll.llm.tasks import Columns, map_groups
from plimsoll.operators.lookup import Lookup
from plimsoll.storage import checkpoint, discarding_shuffles

# Widen the distance bounds so that rounding errors never exclude a vector from a cell.
_DISTANCE_TOLERANCE = 1e-6

# Cosines this close to the threshold are recomputed from the original, unnormalised vectors.
_COSINE_TOLERANCE = 1e-10

# Approximate number of index and query points per tile, as multiples of the average cell size.
_CELLS_PER_INDEX_BLOCK = 4
_CELLS_PER_QUERY_BLOCK = 8

_QUERY_BATCH_SIZE = 128

# Two independent 64-bit hashes of (label, vector) form the key for joining results back to duplicate rows.
_POINT_KEY_COLUMNS = ("site_a", "site_b")


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    cell_size: int = 1024,
    max_pivots: int = 4096,
) -> DataFrame:
    """Group vectors with the same ``label`` whose double-precision cosine is at least ``threshold``.

    Returns one row per input row: ``key``, ``n_links`` (number of other rows matched directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row has that id).
    If ``label`` is None, all vectors are compared. Each label gets one pivot per ``cell_size`` vectors,
    up to ``max_pivots``. Both settings affect only performance, as larger cells are split into more tiles.

    A row matches nothing if its label is null, or if its vector is null, empty or zero or has a null
    or non-finite element. Vectors of different dimensions never match. Duplicate rows match each other,
    and a null id is the minimum only if the component has no other id. Other columns are ignored, and
    empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    rows = embeddings.select(
        col(key).cast("long").alias("id"),
        (col(label) if label else lit(0)).alias("label"),
        col(vector).alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    ).eqNullSafe(True)

    with discarding_shuffles(embeddings.sparkSession):
        # Collapse identical vectors into one point, weighted by their count.
        points = checkpoint(
            rows.filter(is_valid)
            .groupBy("label", "vector")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        assignments = checkpoint(
            _assign_cells(points, math.sqrt(2 - 2 * threshold), cell_size, max_pivots)
        )
        tile_results = checkpoint(
            map_groups(
                _build_tiles(assignments, cell_size),
                ["cell", "block", "party"],
                partial(_join_tile, threshold),
                "node long, links long, root long",
            )
        )
        components = summarize_components(
            points, tile_results.selectExpr("node AS a", "root AS b")
        )

    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    join_keys = [
        xxhash64(lit(name), "label", "vector").alias(name)
        for name in _POINT_KEY_COLUMNS
    ]
    point_results = (
        points.select("node", "id", "copies", *join_keys)
        .join(degrees.join(components, "node"), "node", "left")
        .withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
        .withColumn("component_id", coalesce("component_id", "id"))
    )
    duplicates = Lookup.of(
        point_results.filter("copies > 1").select(
            *_POINT_KEY_COLUMNS, "n_links", "component_id"
        ),
        _POINT_KEY_COLUMNS,
    )
    valid_results = (
        point_results.filter("copies = 1")
        .select("id", "n_links", "component_id")
        .unionByName(
            duplicates.attach(
                rows.filter(is_valid).select("id", *join_keys), "inner"
            ).drop(*_POINT_KEY_COLUMNS)
        )
    )
    invalid_results = rows.filter(~is_valid).selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return valid_results.unionByName(invalid_results).select(
        col("id").alias(key),
        "n_links",
        "component_id",
        expr("id <=> component_id AS kept"),
    )


def _assign_cells(
    points: DataFrame, radius: float, cell_size: int, max_pivots: int
) -> DataFrame:
    """Assign each point a home cell (``own``) and the other cells it is replicated to (``visits``).

    A label's pivots are replicated to each chunk of its points, so this scales to any number of labels.
    """
    points = points.withColumn("width", size("vector"))
    spaces = points.groupBy("label", "width").agg(
        F.min("node").alias("space"), ceil(count("*") / cell_size).alias("chunks")
    )
    points = (
        Lookup.of(spaces, ["label", "width"])
        .attach(points)
        .withColumn("draw", xxhash64("vector"))
    )

    sample_interval = ceil(col("chunks") / max_pivots) * cell_size
    pivots = (
        points.filter((col("chunks") > 1) & (pmod("draw", sample_interval) == 0))
        .withColumn(
            "no", row_number().over(Window.partitionBy("space").orderBy("draw", "node"))
        )
        .filter(col("no") <= max_pivots)
    )
    common_columns = ["space", "node", "copies", "vector"]
    chunked_points = points.selectExpr(
        *common_columns, "false AS is_pivot", "pmod(xxhash64(draw), chunks) AS chunk"
    )
    replicated_pivots = pivots.selectExpr(
        *common_columns,
        "true AS is_pivot",
        "explode(sequence(0L, chunks - 1)) AS chunk",
    )
    return map_groups(
        chunked_points.unionByName(replicated_pivots),
        ["space", "chunk"],
        partial(_assign_chunk_cells, radius),
        f"node long, copies long, vector {points.schema['vector'].dataType.simpleString()}, "
        "own long, visits array<long>",
    )


def _assign_chunk_cells(radius: float, chunk: pa.RecordBatch) -> Columns:
    """Return each point's home cell and replica cells. A cell's id is the node id of its pivot."""
    is_pivot = chunk["is_pivot"].to_numpy(zero_copy_only=False)
    points = chunk.filter(~is_pivot)
    pivots = chunk.filter(is_pivot).sort_by("node")
    point_columns = points["node"], points["copies"], points["vector"]
    if not len(pivots) or not len(points):
        return *point_columns, points["space"], [[]] * len(points)

    centres = _normalize_vectors(pivots["vector"])
    cell_ids = pivots["node"].to_numpy()
    cosines = _normalize_vectors(points["vector"]) @ centres.T
    nearest = cosines.argmax(axis=1)
    distances = _cosine_to_euclidean(cosines)
    replica_mask = (
        distances <= distances.min(axis=1, keepdims=True) + radius + _DISTANCE_TOLERANCE
    )
    # Euclidean space gives a tighter bound: one point of a pair is within radius / 2 of the cell boundary.
    cosine_gap = cosines.max(axis=1, keepdims=True) - cosines
    replica_mask &= (
        cosine_gap
        <= radius / 2 * _cosine_to_euclidean(centres[nearest] @ centres.T)
        + _DISTANCE_TOLERANCE
    )
    replica_mask[np.arange(len(nearest)), nearest] = False
    return (
        *point_columns,
        cell_ids[nearest],
        to_lists(
            cell_ids[np.nonzero(replica_mask)[1]],
            lengths_to_offsets(replica_mask.sum(axis=1)),
        ),
    )


def _build_tiles(assignments: DataFrame, cell_size: int) -> DataFrame:
    """Split each cell into tiles, one per pair of index block (``block``) and query block (``party``).

    Index points (``is_host``) are the cell's home points; query points (``is_guest``) also include its
    replicas. Most cells fit in one tile. A point on both sides of a tile is sent to it only once.
    """
    cell_points = assignments.withColumn(
        "cell", explode(array_prepend("visits", col("own")))
    )
    block_counts = cell_points.groupBy("cell").agg(
        ceil(expr("count_if(cell = own)") / (_CELLS_PER_INDEX_BLOCK * cell_size)).alias(
            "blocks"
        ),
        ceil(count("*") / (_CELLS_PER_QUERY_BLOCK * cell_size)).alias("parties"),
    )
    block_points = (
        Lookup.of(block_counts.filter("blocks > 1 OR parties > 1"), ["cell"])
        .attach(cell_points)
        .withColumns({name: greatest(name, lit(1)) for name in ("blocks", "parties")})
        .withColumn(
            "own_block", expr("if(cell = own, pmod(xxhash64(node), blocks), NULL)")
        )
        .withColumn("own_party", expr("pmod(xxhash64(node, 1), parties)"))
    )
    query_tiles = "transform(sequence(0L, blocks - 1), no -> named_struct('block', no, 'party', own_party))"
    index_tiles = "transform(sequence(0L, parties - 1), no -> named_struct('block', own_block, 'party', no))"
    tile_points = block_points.selectExpr(
        "*",
        f"inline(if(cell = own, array_union({query_tiles}, {index_tiles}), {query_tiles}))",
    )
    return tile_points.selectExpr(
        "cell",
        "block",
        "party",
        "block <=> own_block AS is_host",
        "party = own_party AS is_guest",
        "own",
        "if(block = own_block, filter(visits, other -> other < cell), NULL) AS earlier_visits",
        "node",
        "copies",
        "vector",
    )


def _join_tile(threshold: float, tile: pa.RecordBatch) -> Columns:
    """Return each matched point in the tile with its number of matching rows and its component root.

    A pair may be found twice but must be counted once. Within a cell, it is counted when the index
    point has the lower node id. If each point is replicated to the other's cell, it is counted in the
    cell with the lower id.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cells, cell_idx = np.unique(tile["own"].to_numpy(), return_inverse=True)
    replica_cells, offsets = from_lists(tile["earlier_visits"])
    in_tile = np.isin(replica_cells, cells)
    is_replicated = np.zeros((len(nodes), len(cells)), bool)
    is_replicated[
        owners(offsets)[in_tile], cells.searchsorted(replica_cells[in_tile])
    ] = True

    degrees = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for left, right in _find_similar_pairs(threshold, tile):
        should_count = np.where(
            cell_idx[left] == cell_idx[right],
            left < right,
            ~is_replicated[left, cell_idx[right]],
        )
        left = left[should_count]
        right = right[should_count]
        degrees += np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = local_connected_components(len(nodes), roots[left], roots[right])[roots]
    has_matches = degrees > 0
    return (
        nodes[has_matches],
        degrees[has_matches].astype(np.int64),
        nodes[roots[has_matches]],
    )


def _find_similar_pairs(
    threshold: float, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row positions of (index, query) pairs that meet the threshold, one query batch at a time."""
    index_rows, query_rows = (
        np.flatnonzero(tile[x].to_numpy(zero_copy_only=False))
        for x in ("is_host", "is_guest")
    )
    if not len(index_rows):
        return
    vectors = tile["vector"]
    index_vectors = _normalize_vectors(vectors.take(index_rows))
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        query_batch = query_rows[start : start + _QUERY_BATCH_SIZE]
        cosines = (
            _normalize_vectors(vectors.take(query_batch)) @ index_vectors.T
        ).ravel()
        candidates = np.flatnonzero(cosines >= threshold - _COSINE_TOLERANCE)
        left = index_rows[candidates % len(index_rows)]
        right = query_batch[candidates // len(index_rows)]
        is_match = cosines[candidates] > threshold + _COSINE_TOLERANCE
        borderline = np.flatnonzero(~is_match)
        for offset in range(0, len(borderline), len(index_rows)):
            recheck = borderline[offset : offset + len(index_rows)]
            is_match[recheck] = (
                _cosine_similarities(
                    vectors.take(left[recheck]), vectors.take(right[recheck])
                )
                >= threshold
            )
        yield left[is_match], right[is_match]


def _cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    a = _rescale_vectors(left)
    b = _rescale_vectors(right)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two to avoid overflow or underflow when squaring."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
