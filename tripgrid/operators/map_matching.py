"""Map matching: each trip's most likely connected path through the road network.

Tracks with nearby start points form groups of bounded size. A grid join sends each group, once, all
edges reachable by a search along its tracks, and Viterbi then runs on each track's own corridor of
edges. No task holds a whole city's network, and parallelism scales with a city's trip count.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tripgrid.functions.mercator import z_order
from tripgrid.functions.planar import Box, Edge, Point
from tripgrid.functions.sql import double, exprs
from tripgrid.kernels import viterbi
from tripgrid.operators import tracks
from tripgrid.operators.grid import CELL, Grid
from tripgrid.operators.matching import MATCH_RADIUS_DEG
from tripgrid.operators.network import distinct_edges
from tripgrid.operators.tracks import JUMP_M
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint
from tripgrid.schemas import (
    BOUNDS_COLUMNS,
    EDGE_ENDPOINT_COLUMNS,
    TRIP_KEY,
    get_columns_ddl,
)

_GRID = Grid(per_degree=1000)
_STEP_SCHEMA = (
    "first_fix int, last_fix int, status string, step_no int, fix_no int, way_id bigint,"
    " lng1 double, lat1 double, lng2 double, lat2 double"
)


def match_routes(
    stretches: DataFrame,
    roads: DataFrame,
    max_gap_m: float = 200,
    fixes_per_group: int = 100_000,
) -> DataFrame:
    """Map-match each trip into consecutive legs, each spanning ``first_fix`` to ``last_fix``.

    A leg with ``status`` ``matched`` has one row per road edge traversed, in travel direction. Each
    edge starts where the previous one ended, and ``fix_no`` is the first fix on or after it. Any
    other leg is a single row between its two fixes, with no way. Its status is ``jump`` for a GPS
    jump; ``off_road`` if each segment has an endpoint with no nearby road; or ``unconnected`` if
    roads are nearby but no path links consecutive fixes within twice their distance plus the GPS
    error. A jump shorter than ``max_gap_m`` may be signal loss, and is matched if a path exists.
    """

    def match_group(routes: pa.Table, nearby: pa.Table) -> pa.Table:
        routes = routes.sort_by("stretch")
        corridors = viterbi.build_corridors(
            routes["stretch"],
            nearby.select(["owner", *BOUNDS_COLUMNS]).drop_null(),
            nearby.filter(nearby["owner"].is_null()).select(
                [*CELL, "way_id", *EDGE_ENDPOINT_COLUMNS]
            ),
        )
        track_array = routes["track"].combine_chunks()
        steps = viterbi.match_tracks(
            track_array, corridors, MATCH_RADIUS_DEG, JUMP_M, max_gap_m
        )
        trip_columns = (
            routes.select(TRIP_KEY).take(steps.value_parent_indices()).columns
        )
        field_names = [field.name for field in steps.type.value_type]
        return pa.table(
            [*trip_columns, *steps.flatten().flatten()], [*TRIP_KEY, *field_names]
        )

    grouped = _assign_spatial_groups(stretches, fixes_per_group)
    exploded = grouped.selectExpr(
        "group_no",
        "stretch",
        "track.geom",
        "posexplode(track.lengths) AS (i, segment_length)",
    )
    endpoint_exprs = (
        f"geom[{i}].{axis}" for i in ("i", "i + 1") for axis in ("lng", "lat")
    )
    segments = exploded.withColumns(
        dict(zip(EDGE_ENDPOINT_COLUMNS, exprs(*endpoint_exprs)))
    )
    track_bounds = (
        tracks.drop_jumps(segments, max_gap_m)
        .groupBy(*exprs("group_no", "stretch", *_GRID.cell_of(Edge().start)))
        .agg(*exprs("max(segment_length) AS gap_m", *Edge().box.union().columns()))
    )
    # A transition stays within half its search range of the track, plus the maximum offset of a fix.
    radius_m = double(MATCH_RADIUS_DEG * viterbi.METRES_PER_DEGREE)
    margin_m = f"{viterbi.MAX_DETOUR_RATIO} * (gap_m + {radius_m}) / 2 + {radius_m}"
    cell_box = Box(*map(_GRID.index, Box.named().grown_by_metres(margin_m)))
    cell_ranges = track_bounds.selectExpr(
        "group_no AS near_group", "stretch AS owner", *cell_box.columns()
    )
    cell_ranges = checkpoint(cell_ranges.repartition("near_group"))

    edges = _GRID.cover_edges(distinct_edges(roads), Edge(), 0)
    candidate_edges = (
        cell_ranges.selectExpr("*", "explode(sequence(west, east)) AS cell_x")
        .selectExpr("near_group", "cell_x", "explode(sequence(south, north)) AS cell_y")
        .distinct()
        .join(apply_join_hint(*checkpoint_and_count(edges)), CELL)
    )
    nearby = cell_ranges.unionByName(candidate_edges, allowMissingColumns=True)
    cogrouped = grouped.groupBy("group_no").cogroup(nearby.groupBy("near_group"))
    return cogrouped.applyInArrow(
        match_group, f"{get_columns_ddl(stretches, TRIP_KEY)}, {_STEP_SCHEMA}"
    )


def _assign_spatial_groups(stretches: DataFrame, fixes_per_group: int) -> DataFrame:
    """Add a unique ``stretch`` id and a spatial ``group_no`` of about ``fixes_per_group`` fixes.

    Tiles of about 2.5 km are sorted in Z-order within each region and split into ranges of equal
    load, so sparse tiles share a group and a dense tile is hashed across several.
    """
    track = col("track").dropFields("speeds").alias("track")
    with_id = stretches.select(
        *TRIP_KEY, track, monotonically_increasing_id().alias("stretch")
    )
    tile = f"{z_order(Point.named('track.geom[0].'))} >> 12 AS square"
    with_tile = checkpoint(with_id).filter("size(track.geom) > 1").selectExpr("*", tile)
    load = "sum(size(track.geom))"
    region = "(square >> 20)"
    tile_offset = (
        f"sum({load}) OVER (PARTITION BY {region} ORDER BY square) - {load} AS before"
    )
    tile_loads = checkpoint_and_count(
        with_tile.groupBy("square").agg(*exprs(f"{load} AS load", tile_offset))
    )
    salted_offset = (
        f"before + pmod(xxhash64({', '.join(TRIP_KEY)}, track.first_sid), load)"
    )
    group_no = f"({region} << 40) + ({salted_offset}) div {fixes_per_group} AS group_no"
    return with_tile.join(apply_join_hint(*tile_loads), "square").selectExpr(
        *with_id.columns, group_no
    )
