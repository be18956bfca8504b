"""Display geometry for routes: merge non-jump segments into lines, then simplify the lines.

Both steps are recursive, so they run as vectorised kernels over batches of trips. They need no
shuffle and run in a single pass when both are required. Only trips too large for one task are
merged with joins instead, after which each of their lines is processed independently.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tripgrid.functions.mercator import to_metres
from tripgrid.functions.planar import Box, Point
from tripgrid.functions.sql import exprs
from tripgrid.kernels import tracks as kernel
from tripgrid.operators import tracks
from tripgrid.operators.components import connected_components, label_nodes
from tripgrid.operators.ordering import number_rows, sorted_by
from tripgrid.operators.stretches import TRIP_NAME, Stretches
from tripgrid.operators.tracks import JUMP_M
from tripgrid.runtime import checkpoint, explode_with_position
from tripgrid.schemas import EDGE_ENDPOINT_COLUMNS, LINE_TYPE, TRIP_KEY

SIMPLIFY_TOLERANCE_DEG = 0.00002
# Tolerance at zoom 0; it halves with each zoom level.
ZOOM_TOLERANCE_DEG = 0.5

_PARTS = f"array<struct<part_no:int,first_sid:int,geom:{LINE_TYPE}>>"
_PARTS_PER_ROW = 1000


def merge_lines(routes: Stretches, jump_m: float = JUMP_M) -> DataFrame:
    """Merge each trip's non-jump segments into maximal unbranched lines.

    Returns one row per line, with part_no, first_sid and geom.
    """

    @arrow_udf(_PARTS)
    def merge_segments(track: pa.Array) -> pa.Array:
        return kernel.merge_track_segments(track, jump_m)[0].to_arrow()

    parts = explode_with_position(
        routes.whole, TRIP_KEY, merge_segments("track")
    ).selectExpr(*TRIP_KEY, "item.*")
    return (
        parts
        if routes.split is None
        else parts.union(_merge_lines_by_joins(routes.split, jump_m))
    )


def simplify_routes(
    routes: Stretches,
    tolerance_deg: float = SIMPLIFY_TOLERANCE_DEG,
    jump_m: float = JUMP_M,
    one_row_per_trip: bool = False,
) -> DataFrame:
    """Build the route layer: each clean trip's merged, simplified ``parts`` and their bounds.

    Parts that collapse to a point are dropped. Trips without parts are kept, with null bounds.
    Oversized trips produce one row per thousand parts unless ``one_row_per_trip`` is set.
    """
    simplified = _simplify_at_tolerances(
        routes, [tolerance_deg], jump_m, one_row_per_trip
    )
    bounds = Box.around("flatten(item.geom)").columns()
    return simplified.selectExpr(
        *TRIP_KEY, "hour(started_at) AS hour", "item AS parts", *bounds
    )


def simplify_by_zoom(
    routes: Stretches, zooms: Sequence[int], jump_m: float = JUMP_M
) -> DataFrame:
    """Simplify routes as in ``simplify_routes``, with a separate tolerance per zoom level ``z``."""
    tolerances = [ZOOM_TOLERANCE_DEG / 2**z for z in zooms]
    simplified = _simplify_at_tolerances(
        routes, tolerances, jump_m, one_row_per_trip=False
    )
    zoom_expr = f"array({', '.join(map(str, zooms))})[position] AS z"
    return simplified.selectExpr(*TRIP_KEY, zoom_expr, "item AS parts")


def route_vertices(simplified: DataFrame) -> DataFrame:
    """Explode the route layer into one row per vertex, with 1-based part_no and vertex_no."""
    parts = simplified.selectExpr(*TRIP_KEY, "hour", "inline(parts)")
    vertices = parts.selectExpr("*", "posexplode(geom) AS (i, vertex)")
    return vertices.selectExpr(
        *TRIP_KEY, "hour", "part_no", "i + 1 AS vertex_no", "vertex.*"
    )


def to_web_mercator(points: DataFrame) -> DataFrame:
    """Replace ``lng`` and ``lat`` with the Web Mercator coordinates ``x_m`` and ``y_m``."""
    x, y = to_metres(Point())
    return points.selectExpr("* EXCEPT (lng, lat)", f"{x} AS x_m", f"{y} AS y_m")


def _simplify_at_tolerances(
    routes: Stretches, tolerances: list[float], jump_m: float, one_row_per_trip: bool
) -> DataFrame:
    """Simplify each trip's parts with Douglas-Peucker at every tolerance.

    In the result, ``item`` holds the parts and ``position`` is the index into ``tolerances``.
    """

    @arrow_udf(f"array<{_PARTS}>")
    def merge_and_simplify(track: pa.Array) -> pa.Array:
        return kernel.simplify(*kernel.merge_track_segments(track, jump_m), tolerances)

    @arrow_udf(f"array<{_PARTS}>")
    def simplify(parts: pa.Array) -> pa.Array:
        merged_parts = kernel.Parts.from_arrow(parts)
        return kernel.simplify(merged_parts, merged_parts.counts >= 0, tolerances)

    simplified = explode_with_position(
        routes.whole, TRIP_KEY, merge_and_simplify("track")
    )
    if routes.split is None:
        return simplified
    parts = _merge_lines_by_joins(routes.split, jump_m).selectExpr(
        *TRIP_KEY,
        f"part_no div {_PARTS_PER_ROW} AS lot",
        "struct(part_no, first_sid, geom) AS part",
    )
    # Stationary trips have no parts, so add placeholder rows to keep them in the output.
    placeholders = tracks.clean_routes(routes.split, jump_m).selectExpr(
        *TRIP_KEY, "0L", "NULL"
    )
    sorted_parts = expr("sort_array(collect_list(part)) AS parts")
    chunks = explode_with_position(
        parts.union(placeholders).groupBy(*TRIP_KEY, "lot").agg(sorted_parts),
        TRIP_KEY,
        simplify("parts"),
    )
    if one_row_per_trip:
        flattened_parts = expr("flatten(sort_array(collect_list(item)))")
        chunks = chunks.groupBy(*TRIP_KEY, "position").agg(flattened_parts)
    return simplified.union(chunks)


def _merge_lines_by_joins(stretches: DataFrame, jump_m: float) -> DataFrame:
    """Implement ``merge_lines`` for split trips.

    Each line is a connected component of segments that meet at degree-2 vertices.
    """
    valid_segments = tracks.drop_jumps(tracks.split_segments(stretches), jump_m)
    moving_segments = valid_segments.filter("lng1 != lng2 OR lat1 != lat2").selectExpr(
        *TRIP_KEY,
        "sid",
        *EDGE_ENDPOINT_COLUMNS,
        f"struct({TRIP_NAME} AS trip, sid) AS node",
    )
    # ``joined`` is a bitmask of a segment's connected endpoints: 1 for the start, 2 for the end.
    endpoints = moving_segments.selectExpr(
        "node", "stack(2, 1, lng1, lat1, 2, lng2, lat2) AS (side, lng, lat)"
    )
    pair_exprs = exprs(
        "count(*) AS n", "min(struct(node, side)) AS a", "max(struct(node, side)) AS b"
    )
    connections = checkpoint(
        endpoints.groupBy("node.trip", "lng", "lat").agg(*pair_exprs).filter("n = 2")
    )
    sides_by_node = connections.selectExpr("inline(array(a, b))").groupBy("node")
    flagged_segments = moving_segments.join(
        sides_by_node.agg(expr("sum(side) AS joined")), "node", "left"
    )
    components = connected_components(
        connections.selectExpr("a.node AS a", "b.node AS b")
    )

    segment_expr = (
        f"struct(sid, {', '.join(EDGE_ENDPOINT_COLUMNS)}, coalesce(joined, 0))"
    )
    line = arrow_udf(kernel.sew_chains, LINE_TYPE)(
        expr(f"sort_array(collect_list({segment_expr}))")
    )
    chains = label_nodes(flagged_segments, components).groupBy(
        *TRIP_KEY, expr("component.sid AS first_sid")
    )
    lines = checkpoint(chains.agg(line.alias("geom")))
    numbered_lines = number_rows(sorted_by(lines, *TRIP_KEY, "first_sid"), TRIP_KEY)
    return numbered_lines.selectExpr(
        *TRIP_KEY, "INT(row_no) AS part_no", "first_sid", "geom"
    )
