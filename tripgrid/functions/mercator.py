"""Web Mercator projection, tile indexing and Z-order sort keys for spatial locality."""

import math

from tripgrid.functions.planar import Box, Point
from tripgrid.functions.sql import double

# The EPSG:3857 sphere radius in metres, and the latitude limit of its square extent.
RADIUS_M = 6378137
MAX_LATITUDE = 85.0511
MAX_ZOOM = 22

IS_VALID_TILE = f"""coalesce(z BETWEEN 0 AND {MAX_ZOOM}
    AND x >= 0 AND x < shiftleft(1, z) AND y >= 0 AND y < shiftleft(1, z), false)"""


def to_metres(point: Point) -> Point:
    """EPSG:3857 coordinates; both are null beyond the edge of the map."""
    in_bounds = f"abs({point.y}) <= {double(MAX_LATITUDE)}"
    angles = (f"radians({point.x})", _isometric_latitude(point.y))
    return Point(*(f"IF({in_bounds}, {RADIUS_M} * {angle}, NULL)" for angle in angles))


def to_world(point: Point) -> Point:
    """Project to world coordinates (0 to 1, y pointing south). Multiply by 2^z for tile units."""
    return Point(
        f"(({point.x} + 180) / 360)",
        f"((1 - {_isometric_latitude(point.y)} / pi()) / 2)",
    )


def box_to_world(box: Box) -> Box:
    """Project a box to world coordinates. ``south`` remains the minimum y, now the top edge."""
    return Box(
        *to_world(Point(box.west, box.north)), *to_world(Point(box.east, box.south))
    )


def box_from_world(
    left: float, top: float, right: float, bottom: float
) -> tuple[float, ...]:
    """Convert numeric world coordinates to (west, south, east, north) in degrees."""
    south, north = (math.atan(math.sinh(math.pi * (1 - 2 * y))) for y in (bottom, top))
    return left * 360 - 180, math.degrees(south), right * 360 - 180, math.degrees(north)


def tile_index(world_coordinate: str, zoom: str | int = "z") -> str:
    """Return the tile column or row for a world coordinate. The index may be out of bounds."""
    return f"CAST(floor({world_coordinate} * shiftleft(1, {zoom})) AS INT)"


def z_order(point: Point) -> str:
    """Return the point's Z-order (Morton) code on a grid with cells of about 40 metres."""
    x, y = (f"CAST(({coordinate} + 180) * 2900 AS BIGINT)" for coordinate in point)
    return interleave_bits(x, y)


def interleave_bits(x: str, y: str) -> str:
    """Interleave the bits of two non-negative integers."""
    # Parsing binary digits as base 4 inserts a zero bit next to each original bit.
    return f"(CAST(conv(bin({x}), 4, 10) AS BIGINT) * 2 + CAST(conv(bin({y}), 4, 10) AS BIGINT))"


def _isometric_latitude(latitude: str) -> str:
    """Compute asinh(tan(latitude)) by symmetry, as Spark's asinh loses precision on negatives."""
    return f"(sign({latitude}) * asinh(tan(radians(abs({latitude})))))"
