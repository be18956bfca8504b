"""Spatial partitioning of track legs and street lines into districts for cogrouped joins.

A segment is near about five road pieces. A row-level join would produce more data than the whole
input and need another shuffle to aggregate. Instead, Spark shuffles compact legs and lines into
groups of bounded size, and a task matches and aggregates each group without emitting the pairs.

One side is assigned to exactly one home district, and the other is replicated to every district it
may overlap. To handle skew, each district is salted into splits (``share``) according to its
measured load. Both sides are read twice, so pass stored tables or checkpoints.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tripgrid.functions.planar import Box, Point
from tripgrid.functions.sql import exprs
from tripgrid.operators.grid import CELL, TOLERANCE_DEG, Grid
from tripgrid.runtime import (
    ROWS_PER_TASK_KEY,
    checkpoint_and_count,
    limit,
    apply_join_hint,
)
from tripgrid.schemas import BOUNDS_COLUMNS, TRIP_KEY

_GRID = Grid(per_degree=50)
_HOME_CELL = _GRID.cell_of(Point("west", "south"))
_REACH_BOX = Box.named("reach_")
_GROUP_KEY = ("district_x", "district_y", "lot", "share")
_LEG_HASH = f"xxhash64({', '.join(TRIP_KEY)}, first_sid)"
_ID_HASH = "hash(trip_id)"

# Typical distance that lines extend beyond their district. Used only to estimate its load.
_TYPICAL_REACH_DEG = 0.001


def around_lines(
    legs: DataFrame,
    lines: DataFrame,
    carried: Sequence[str],
    radius_deg: float,
    unread: Sequence[str] = (),
) -> PandasCogroupedOps:
    """Cogroup (legs, lines) so that a line and all nearby segments of a trip id share a group.

    The exception is a skewed id, one that exceeds a quarter of the target split size. Its legs are
    hashed individually across all splits, with the id in ``scattered_id`` (otherwise null). Legs
    with a null id are distributed the same way. Load is measured per id hash, so a collision at
    worst treats one more id as skewed. The legs' ``unread`` columns are used only for partitioning
    and are dropped before the shuffle.
    """
    split_size = _target_split_size(legs)
    lines_with_cell = lines.selectExpr("*", *_HOME_CELL)
    leg_loads = _GRID.cover_boxes(
        legs, Box.named().grown(_TYPICAL_REACH_DEG)
    ).selectExpr(*CELL, f"{_ID_HASH} AS id_hash", f"{_n_fixes(legs)} AS n_segments")
    line_extents = lines_with_cell.selectExpr(
        *CELL, *BOUNDS_COLUMNS, "size(geom) AS n_vertices"
    )
    subtotals = ("sum(n_segments) AS n_segments", "sum(n_vertices) AS n_vertices")
    district_aggs = exprs(
        f"ceil(sum(n_segments) / {split_size}) AS n_shares",
        f"ceil(sum(n_vertices) / {split_size}) AS n_lots",
        f"collect_list(IF(n_segments > {split_size // 4}, id_hash, NULL)) AS heavy_ids",
        *Box.named().union().grown(radius_deg + TOLERANCE_DEG).columns("reach_"),
    )
    districts = _Districts(
        leg_loads.unionByName(line_extents, allowMissingColumns=True)
        .groupBy(*CELL, "id_hash")
        .agg(*exprs(*subtotals, *Box.named().union().columns()))
        .groupBy(*CELL)
        .agg(*district_aggs)
        .where("n_shares > 0 AND n_lots > 0")
    )

    is_skewed = f"array_contains(heavy_ids, {_ID_HASH})"
    salt_hash = f"IF(trip_id IS NULL OR {is_skewed}, {_LEG_HASH}, xxhash64(trip_id))"
    keyed_legs = districts.visited_by(legs).selectExpr(
        *_GROUP_KEY[:2],
        "explode(sequence(0, n_lots - 1)) AS lot",
        f"pmod({salt_hash}, n_shares) AS share",
        f"IF({is_skewed}, trip_id, NULL) AS scattered_id",
        *legs.drop(*BOUNDS_COLUMNS, *unread).columns,
    )
    keyed_lines = districts.home_of(lines_with_cell).selectExpr(
        *_GROUP_KEY[:2],
        f"pmod(xxhash64({', '.join(carried)}), n_lots) AS lot",
        "explode(sequence(0, n_shares - 1)) AS share",
        *carried,
        "geom",
    )
    return keyed_legs.groupBy(*_GROUP_KEY).cogroup(keyed_lines.groupBy(*_GROUP_KEY))


def around_legs(
    legs: DataFrame, lines: DataFrame, carried: Sequence[str], radius_deg: float
) -> PandasCogroupedOps:
    """Cogroup (legs, lines) so that each leg is in exactly one group, with all nearby lines."""
    legs_with_cell = legs.selectExpr("*", *_HOME_CELL)
    district_aggs = exprs(
        f"ceil(sum({_n_fixes(legs)}) / {_target_split_size(legs)}) AS n_shares",
        *Box.named().union().grown(radius_deg + TOLERANCE_DEG).columns("reach_"),
    )
    districts = _Districts(legs_with_cell.groupBy(*CELL).agg(*district_aggs))
    group_key = (*_GROUP_KEY[:2], "share")
    keyed_legs = districts.home_of(legs_with_cell).selectExpr(
        *group_key[:2],
        f"pmod({_LEG_HASH}, n_shares) AS share",
        *legs.drop(*BOUNDS_COLUMNS).columns,
    )
    keyed_lines = districts.visited_by(lines).selectExpr(
        *group_key[:2], "explode(sequence(0, n_shares - 1)) AS share", *carried, "geom"
    )
    return keyed_legs.groupBy(*group_key).cogroup(keyed_lines.groupBy(*group_key))


def _n_fixes(legs: DataFrame) -> str:
    return "n_fixes" if "n_fixes" in legs.columns else "size(lngs)"


def _target_split_size(df: DataFrame) -> int:
    """Return a size well below the task row limit, as a segment yields several candidate pairs."""
    return max(1, limit(df.sparkSession, ROWS_PER_TASK_KEY) // 8)


class _Districts:
    """Join lookup table with one row per district, holding its ``_REACH_BOX`` and split counts."""

    def __init__(self, districts: DataFrame):
        self._rows, self._n_cells = checkpoint_and_count(
            districts, _GRID.count_cells(_REACH_BOX)
        )

    def home_of(self, df: DataFrame) -> DataFrame:
        return df.join(apply_join_hint(self._named(), self._n_cells), CELL)

    def visited_by(self, df: DataFrame) -> DataFrame:
        district_cells = _GRID.cover_boxes(self._named().drop(*CELL), _REACH_BOX)
        candidates = _GRID.cover_boxes(df, Box.named()).join(
            apply_join_hint(district_cells, self._n_cells), CELL
        )
        return candidates.where(_GRID.overlap_here(Box.named(), _REACH_BOX))

    def _named(self) -> DataFrame:
        return self._rows.selectExpr(
            "*", "cell_x AS district_x", "cell_y AS district_y"
        )
