"""Sums over the features whose bounding boxes overlap each view, without a spatial join.

Thousands of views of one hotspot each overlap millions of trips, so a join would be quadratic.
A feature overlaps a view unless it lies entirely to one side, so inclusion-exclusion reduces each
view to four dominance sums (sums over all corners below and to the left of a point). These only
need a sort, regardless of view size or data skew.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripgrid.functions.planar import Box
from tripgrid.functions.sql import exprs
from tripgrid.kernels import dominance, ragged
from tripgrid.runtime import checkpoint, checkpoint_and_count, get_num_partitions

_CORNER_KEY = ["plane", "x", "x_tie", "y", "y_tie"]

# Count features that start at or before the view's upper bounds, minus those that end before its
# lower bounds. A tie-breaker of 1 sorts the view's corner after the feature's, and -1 before it.
_FEATURE_CORNERS = """stack(4,
    0, west, south,
    1, east, south,
    2, west, north,
    3, east, north) AS (corner, x, y)"""
_VIEW_CORNERS = """stack(4,
    0, east, 1, north, 1, 1,
    1, west, -1, north, 1, -1,
    2, east, 1, south, -1, -1,
    3, west, -1, south, -1, 1) AS (corner, x, x_tie, y, y_tie, sign)"""


def sum_in_views(
    views: DataFrame,
    features: DataFrame,
    weights: Mapping[str, str],
    feature_class: str = "0",
    view_classes: str = "array(0)",
) -> DataFrame:
    """Add to each view the sum of each integer expression in ``weights`` over overlapping features.

    Both inputs need bounds columns. Touching boxes overlap, and a view with an invalid box matches
    nothing. A feature matches only if its integer ``feature_class`` is in the view's
    ``view_classes`` array.
    """
    weight_cols = list(weights)
    view_key = f"struct(west, south, east, north, {view_classes} AS classes) AS view"
    keyed_views = views.selectExpr("*", view_key)
    view_corners = (
        keyed_views.filter(Box.named().is_proper())
        .select("view")
        .distinct()
        .selectExpr("view", "view.*", "explode(view.classes) AS class")
        .selectExpr("view", "class", _VIEW_CORNERS)
        .selectExpr("*", "4 * class + corner AS plane")
    )
    feature_corners = (
        features.selectExpr("*", _FEATURE_CORNERS)
        .selectExpr(
            f"4 * {feature_class} + corner AS plane",
            *("x", "0 AS x_tie", "y", "0 AS y_tie"),
            *(
                f"CAST({weight} AS BIGINT) AS {name}"
                for name, weight in weights.items()
            ),
        )
        .dropna(subset=["plane", "x", "y"])
    )
    corners = feature_corners.union(
        view_corners.selectExpr(*_CORNER_KEY, *("0L" for _ in weight_cols))
    )
    # Planes sort ascending in x and descending in y, so no corner dominates one in another plane.
    corner_sums = _add_dominance_sums(
        _sum_by_key(corners, _CORNER_KEY, weight_cols).selectExpr(
            "*", "-plane AS minus_plane"
        ),
        ["plane", "x", "x_tie", "y", "y_tie"],
        ["minus_plane", "y", "y_tie", "x", "x_tie"],
        weight_cols,
    )
    totals = (
        view_corners.join(corner_sums.filter("x_tie != 0"), _CORNER_KEY)
        .groupBy("view")
        .agg(*exprs(*(f"sum(sign * below_{name}) AS {name}" for name in weight_cols)))
    )
    return keyed_views.join(totals, "view", "left").selectExpr(
        *views.columns, *(f"coalesce({name}, 0) AS {name}" for name in weight_cols)
    )


def _sum_by_key(
    points: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    return points.groupBy(*keys).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in weights))
    )


def _add_dominance_sums(
    points: DataFrame,
    x_order: Sequence[str],
    y_order: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``below_<weight>``, the sum over the distinct points that sort earlier in both orders.

    Inputs too large for one task are range-partitioned into equally sized x and y slabs. A
    dominated point is then in the same x slab, in the same y slab and an earlier x slab, or in a
    cell that is earlier on both axes. The last case is solved recursively on the much smaller grid
    of cells.
    """
    zeros = (f"0L AS below_{name}" for name in weights)
    points, n_points = checkpoint_and_count(points.selectExpr("*", *zeros))
    n_tasks = get_num_partitions(points.sparkSession, n_points)
    if n_tasks == 1:
        return _add_local_sums(points.coalesce(1), x_order, y_order, weights)

    def partition_into_slabs(
        df: DataFrame, order: Sequence[str], slab_col: str
    ) -> DataFrame:
        # The cap guarantees fewer cells than points, so the recursion terminates.
        n_slabs = min(n_tasks, max(1, int((n_points / 2) ** 0.5)))
        slabs = df.repartitionByRange(n_slabs, *order)
        return slabs.selectExpr("*", f"spark_partition_id() AS {slab_col}")

    x_slabs = partition_into_slabs(points, x_order, "slab_x")
    x_slabs = checkpoint(_add_local_sums(x_slabs, x_order, y_order, weights))
    y_slabs = partition_into_slabs(x_slabs, y_order, "slab_y")
    y_slabs = checkpoint(_add_local_sums(y_slabs, ["slab_x"], y_order, weights))
    # The two sort orders are opposite within a slab, which excludes cells in the same slab.
    cells = _sum_by_key(y_slabs, ["slab_x", "slab_y"], weights).selectExpr(
        "slab_x AS x",
        "slab_y AS y",
        "-slab_x AS minus_x",
        "-slab_y AS minus_y",
        *weights,
    )
    cell_sums = _add_dominance_sums(
        cells, ["x", "minus_y"], ["y", "minus_x"], weights
    ).selectExpr(
        "x AS slab_x",
        "y AS slab_y",
        *(f"below_{name} AS earlier_{name}" for name in weights),
    )
    return y_slabs.join(cell_sums, ["slab_x", "slab_y"]).withColumns(
        {f"below_{name}": expr(f"below_{name} + earlier_{name}") for name in weights}
    )


def _add_local_sums(
    points: DataFrame,
    x_order: Sequence[str],
    y_order: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Increment ``below_<weight>`` by each point's dominance sum within its partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            table = pa.Table.from_batches(partition)
            values = {name: ragged.to_numpy(table[name]) for name in table.column_names}
            x, y = (
                ragged.dense_ranks([values[n] for n in order])[0]
                for order in (x_order, y_order)
            )
            sums = dominance.dominance_sums(
                x, y, np.column_stack([values[n] for n in weights])
            )
            for name, local_sums in zip(weights, sums.T):
                values[f"below_{name}"] = values[f"below_{name}"] + local_sums
            yield pa.record_batch(values, schema=table.schema)

    return points.mapInArrow(sum_partition, points.schema)
