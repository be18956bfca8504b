"""Sums and maxima over the small features whose bounding boxes overlap each view.

Max is not an invertible aggregate, so ``box_sums`` does not apply. Features are pre-aggregated in a
hierarchical grid instead. A view uses a cell's aggregate if it overlaps all of the cell's features,
and descends only along its own boundary, so a global view costs no more than a town-sized one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.planar import Box, Point
from tripgrid.functions.sql import exprs
from tripgrid.operators.grid import CELL, Grid
from tripgrid.runtime import checkpoint_and_count, apply_join_hint
from tripgrid.schemas import BOUNDS_COLUMNS

# Leaf cells are about 200 m wide, and each higher level merges 32 by 32 cells of the level below.
_LEAF_GRID = Grid(per_degree=512)
_LEVEL_BITS = 5
_TOP_LEVEL = 2
_ROOT_GRID = Grid(per_degree=1 / 16)

# A view that overlaps a cell's outer box may overlap some of its features. A view that overlaps
# the inner box overlaps all of them.
_VIEW = Box.named("view.")
_OUTER = Box.named()
_INNER = Box.named("inner_")


def summarise_in_views(
    views: DataFrame,
    features: DataFrame,
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
) -> DataFrame:
    """Add the ``sums`` (0 if empty) and ``maxima`` (null if empty) of each view's features.

    Both inputs need bounds columns. Touching boxes overlap, and a view with an invalid box matches
    nothing. ``features`` is scanned more than once, so pass a stored table or a checkpoint.
    """
    measures = [*sums, *maxima]
    agg_exprs = [
        *(f"sum({n}) AS {n}" for n in sums),
        *(f"max({n}) AS {n}" for n in maxima),
    ]
    leaves = features.filter(_OUTER.is_proper()).selectExpr(
        *BOUNDS_COLUMNS,
        *_OUTER.columns("inner_"),
        *_LEAF_GRID.cell_of(Point("west", "south")),
        *(f"{expr} AS {name}" for name, expr in {**sums, **maxima}.items()),
    )
    nodes, n_nodes = checkpoint_and_count(_build_pyramid(leaves, agg_exprs))

    keyed_views = views.selectExpr("*", f"struct({', '.join(BOUNDS_COLUMNS)}) AS view")
    distinct_views = keyed_views.filter(_OUTER.is_proper()).select("view").distinct()
    clamped_box = Box(*(f"least(greatest({side}, -180D), 180D)" for side in _VIEW))
    top_nodes = _ROOT_GRID.cover_boxes(nodes.filter(f"height = {_TOP_LEVEL}"), _OUTER)
    matches = (
        _ROOT_GRID.cover_boxes(distinct_views, clamped_box)
        .join(apply_join_hint(top_nodes, n_nodes), CELL)
        .filter(_ROOT_GRID.overlap_here(_VIEW, _OUTER))
        .selectExpr(
            "view",
            "node_x",
            "node_y",
            f"{_VIEW.overlaps(_INNER)} AS is_whole",
            *measures,
        )
    )
    for height in reversed(range(_TOP_LEVEL)):
        children = nodes.filter(f"height = {height}").selectExpr(
            "*",
            f"node_x >> {_LEVEL_BITS} AS cell_x",
            f"node_y >> {_LEVEL_BITS} AS cell_y",
        )
        matches = _expand_partial_cells(
            matches, apply_join_hint(children, n_nodes), measures
        )
    leaf_nodes = leaves.selectExpr("*", "0 AS node_x", "0 AS node_y")
    matches = _expand_partial_cells(
        matches, apply_join_hint(leaf_nodes, features.count()), measures
    )

    return keyed_views.join(
        matches.groupBy("view").agg(*exprs(*agg_exprs)), "view", "left"
    ).selectExpr(
        *views.columns, *(f"coalesce({name}, 0) AS {name}" for name in sums), *maxima
    )


def _build_pyramid(leaves: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Aggregate the leaves into cells at every ``height``, with their boxes and measures."""
    inner = Box(
        "max(inner_west)", "max(inner_south)", "min(inner_east)", "min(inner_north)"
    )
    aggregates = exprs(*inner.columns("inner_"), *_OUTER.union().columns(), *agg_exprs)
    node_keys = (
        f"cell_{axis} >> ({_LEVEL_BITS} * height) AS node_{axis}" for axis in "xy"
    )
    exploded = leaves.selectExpr("*", f"explode(sequence(0, {_TOP_LEVEL})) AS height")
    return exploded.groupBy(*exprs("height", *node_keys)).agg(*aggregates)


def _expand_partial_cells(
    matches: DataFrame, children: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Replace each partially matched cell with those of its children that overlap the view."""
    node_cols = ("node_x", "node_y", *measures)
    join_condition = f"""parent.node_x = child.cell_x AND parent.node_y = child.cell_y
        AND NOT is_whole AND {_VIEW.overlaps(_OUTER)}"""
    return (
        matches.alias("parent")
        .join(children.alias("child"), F.expr(join_condition), "left")
        .filter("is_whole OR child.cell_x IS NOT NULL")
        .selectExpr(
            "view",
            *(
                f"IF(is_whole, parent.{name}, child.{name}) AS {name}"
                for name in node_cols
            ),
            f"is_whole OR {_VIEW.overlaps(_INNER)} AS is_whole",
        )
    )
