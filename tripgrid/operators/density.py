"""Exact DBSCAN (Ester et al., 1996) that tolerates skew, e.g. a third of all points in one hotspot.

1. Thin dense cells to their boundary points, using many tasks each, and size blocks to fit a task.
2. Cluster each block together with a margin of points from neighbouring blocks.
3. Merge clusters that meet in those margins using connected components.
4. Assign each point the label of its location or, in a dense cell, of its cell.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripgrid.functions.planar import Point
from tripgrid.kernels import dbscan as kernel
from tripgrid.kernels.ragged import to_numpy
from tripgrid.operators.components import connected_components, label_nodes
from tripgrid.operators.grid import CELL, Grid
from tripgrid.runtime import (
    ROWS_PER_TASK_KEY,
    checkpoint,
    checkpoint_and_count,
    limit,
    apply_join_hint,
    get_num_partitions,
)
from tripgrid.schemas import get_columns_ddl

# Just above the square root of 2, so that a cell's diagonal is shorter than the radius.
_CELLS_PER_RADIUS = 1.42
# A block is 16 to 128 cells wide. Its margin covers the two-hop neighbourhood of its points.
_MIN_BLOCK_BITS, _MAX_BLOCK_BITS = 4, 7
_MARGIN_CELLS = 2 * kernel.NEIGHBOUR_RADIUS_CELLS
# Below this count, nearly all of a cell's points are boundary points.
_THINNING_THRESHOLD = 400

_BLOCK_KEY = ("block_x", "block_y")


def dbscan(
    points: DataFrame, radius_deg: float, min_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``role``, ``anchor_lng``, ``anchor_lat`` and ``cluster_id`` to rows with lng and lat.

    A cluster's anchor is its minimum core point, and a border point joins the neighbouring cluster
    with the smallest anchor, so the result does not depend on row order. Rows that differ in the
    non-null ``by`` columns are never neighbours.
    """
    spark = points.sparkSession
    grid = Grid(_CELLS_PER_RADIUS / radius_deg)
    cell_key = [*by, *CELL]
    gridded, n_points = checkpoint_and_count(
        points.selectExpr("*", *grid.cell_of(Point()))
    )
    locations = gridded.select(*cell_key, "lng", "lat")
    thinned, block_bits = _thin_and_size_blocks(locations, n_points, by, min_points)
    n_tasks = max(
        get_num_partitions(spark, n_points), spark.sparkContext.defaultParallelism
    )
    blocks = _replicate_to_blocks(thinned, block_bits).repartition(
        n_tasks, *by, *_BLOCK_KEY
    )
    local_labels = _cluster_blocks(blocks, block_bits, by, radius_deg, min_points)
    local_labels, n_labels = checkpoint_and_count(local_labels)
    labels = _merge_block_clusters(local_labels, by).selectExpr("struct(*) AS label")

    same_cell = " AND ".join(f"{name} = label.{name}" for name in cell_key)
    join_condition = (
        f"{same_cell} AND (label.is_dense OR lng = label.lng AND lat = label.lat)"
    )
    return gridded.join(
        apply_join_hint(labels, n_labels), expr(join_condition), "left"
    ).selectExpr(
        *points.columns,
        "IF(label IS NULL, 'noise', IF(label.is_core, 'core', 'border')) AS role",
        "label.anchor.lng AS anchor_lng",
        "label.anchor.lat AS anchor_lat",
        # No two clusters have core points in the same cell.
        f"{grid.cell_number(Point.named('label.anchor.'))} AS cluster_id",
    )


def _thin_and_size_blocks(
    points: DataFrame, n_points: int, by: Sequence[str], min_points: int
) -> tuple[DataFrame, int]:
    """Thin oversized blocks while effective, then choose a block size for the remaining points."""
    rows_per_task = limit(points.sparkSession, ROWS_PER_TASK_KEY)
    block_key = ", ".join([*by, *(f"{name} >> {_MAX_BLOCK_BITS}" for name in CELL)])
    needs_thinning = f"count >= {_THINNING_THRESHOLD}"
    max_block_rows, keep_thinning = n_points, True
    while max_block_rows > rows_per_task:
        cells = points.groupBy(*by, *CELL).count()
        cells = cells.selectExpr(
            "*", f"sum(count) OVER (PARTITION BY {block_key}) AS in_block"
        )
        oversized = checkpoint(cells.filter(f"in_block > {rows_per_task}"))
        max_block_rows, n_dense_cells, n_dense_points = oversized.selectExpr(
            "coalesce(max(in_block), 0)",
            f"count_if({needs_thinning})",
            f"sum(count) FILTER (WHERE {needs_thinning})",
        ).first()
        if not (n_dense_cells and keep_thinning):
            break
        dense_cells = apply_join_hint(oversized.filter(needs_thinning), n_dense_cells)
        points, n_remaining = checkpoint_and_count(
            _thin_dense_cells(points, dense_cells, [*by, *CELL], min_points)
        )
        keep_thinning = n_points - n_remaining > n_dense_points / 2
        n_points = n_remaining

    n_halvings = math.ceil(math.log(max(max_block_rows / rows_per_task, 1), 4))
    return points, max(_MAX_BLOCK_BITS - n_halvings, _MIN_BLOCK_BITS)


def _thin_dense_cells(
    points: DataFrame, dense_cells: DataFrame, cell_key: Sequence[str], depth: int
) -> DataFrame:
    """Reduce each dense cell to the boundary points that can affect other cells.

    The boundary of a union is contained in the boundaries of its parts, so each cell is
    hash-partitioned across as many tasks as its ``count`` requires.
    """

    def select_boundary_points(bucket: pa.Table) -> pa.Table:
        locations = to_numpy(bucket["lng"]) + 1j * to_numpy(bucket["lat"])
        return bucket.take(kernel.find_boundary_points(locations, depth)).drop_columns(
            "share"
        )

    rows_per_bucket = max(
        limit(points.sparkSession, ROWS_PER_TASK_KEY), 4 * _THINNING_THRESHOLD
    )
    # Duplicate points hash to the same bucket, and at most ``depth`` copies affect the result.
    locations = points.join(dense_cells, cell_key).groupBy(*points.columns, "count")
    buckets = locations.agg(expr(f"least(count(*), {depth}) AS copies")).selectExpr(
        *points.columns,
        f"pmod(xxhash64(lng, lat, count), ceil(count / {rows_per_bucket})) AS share",
        "explode(sequence(1, copies)) AS copy",
    )
    boundaries = (
        buckets.drop("copy")
        .groupBy(*cell_key, "share")
        .applyInArrow(select_boundary_points, points.schema)
    )
    return points.join(dense_cells, cell_key, "left_anti").union(boundaries)


def _replicate_to_blocks(points: DataFrame, block_bits: int) -> DataFrame:
    """Replicate each point to every block whose interior or margin contains it."""
    for cell_col, block_col in zip(CELL, _BLOCK_KEY):
        first, last = (
            f"({cell_col} {sign} {_MARGIN_CELLS}) >> {block_bits}" for sign in "-+"
        )
        points = points.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS {block_col}"
        )
    return points


def _cluster_blocks(
    blocks: DataFrame,
    block_bits: int,
    by: Sequence[str],
    radius_deg: float,
    min_points: int,
) -> DataFrame:
    """Run DBSCAN per block, labelling its own points and those shared with neighbouring blocks."""
    width = 2**block_bits
    passthrough_cols = (*by, *CELL, "lng", "lat")

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in (*CELL, "lng", "lat")])
        cell_x, cell_y, lng, lat = (
            to_numpy(block[name]) for name in (*CELL, "lng", "lat")
        )
        keys = kernel.cell_keys(cell_x, cell_y)
        labels = kernel.cluster_points(lng + 1j * lat, keys, radius_deg, min_points)

        origin = [[block[name][0].as_py() * width] for name in _BLOCK_KEY]
        offsets = np.array([cell_x, cell_y])[:, labels.point] - origin
        edge_dist = np.minimum(offsets, width - 1 - offsets).min(axis=0)
        near_edge = (edge_dist >= -kernel.NEIGHBOUR_RADIUS_CELLS) & (
            edge_dist < kernel.NEIGHBOUR_RADIUS_CELLS
        )
        return pa.table(
            {
                **{name: block[name].take(labels.point) for name in passthrough_cols},
                "anchor_lng": labels.anchor.real,
                "anchor_lat": labels.anchor.imag,
                "is_core": labels.is_core,
                "is_dense": labels.is_dense,
                "is_own": edge_dist >= 0,
                "is_shared": labels.leads_cell & near_edge,
            }
        )

    flags = ", ".join(
        f"is_{name} boolean" for name in ("core", "dense", "own", "shared")
    )
    schema = f"{get_columns_ddl(blocks, passthrough_cols)}, anchor_lng double, anchor_lat double, {flags}"
    return blocks.groupBy(*by, *_BLOCK_KEY).applyInArrow(cluster_block, schema)


def _merge_block_clusters(local_labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge clusters across blocks and assign the global ``anchor`` to each block's own labels."""
    location = f"struct({', '.join([*by, 'lng', 'lat'])})"
    local_anchor = (
        f"struct({', '.join([*by, 'anchor_lng AS lng', 'anchor_lat AS lat'])})"
    )
    edges = local_labels.filter("is_shared").selectExpr(
        f"{location} AS a", f"{local_anchor} AS b"
    )
    owned_labels = local_labels.filter("is_own").selectExpr(
        "*", f"{local_anchor} AS node"
    )
    return (
        label_nodes(owned_labels, connected_components(edges))
        .groupBy("lng", "lat", *by, *CELL, "is_core", "is_dense")
        .agg(expr("min(component) AS anchor"))
    )
