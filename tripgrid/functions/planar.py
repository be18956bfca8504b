"""Planar geometry. Longitude and latitude are treated as x and y, so distances are in degrees."""

from typing import NamedTuple

from tripgrid.functions.sql import double
from tripgrid.schemas import BOUNDS_COLUMNS, EDGE_ENDPOINT_COLUMNS

# The length of a degree of latitude at the equator, where it is shortest, rounded down.
_MIN_METRES_PER_DEGREE = 110_500


class Point(NamedTuple):
    """A point whose coordinates are SQL expressions."""

    x: str = "lng"
    y: str = "lat"

    @classmethod
    def named(cls, prefix: str) -> "Point":
        """Create a point from the columns or struct fields ``<prefix>lng`` and ``<prefix>lat``."""
        return cls(f"{prefix}lng", f"{prefix}lat")

    @property
    def box(self) -> "Box":
        return Box(*self, *self)

    def is_on_globe(self) -> str:
        """Check that longitude and latitude are non-null and within their valid ranges."""
        return f"(abs({self.x}) <= 180 AND abs({self.y}) <= 90)"


class Box(NamedTuple):
    """A bounding box whose bounds are SQL expressions. All bounds are inclusive."""

    west: str
    south: str
    east: str
    north: str

    @classmethod
    def named(cls, prefix: str = "") -> "Box":
        """Create a box from the columns ``<prefix>west`` to ``<prefix>north``."""
        return cls(*(prefix + name for name in BOUNDS_COLUMNS))

    @classmethod
    def around(cls, line: str, x: str = "lng", y: str = "lat") -> "Box":
        """Return the bounding box of a vertex array. The bounds are null if the array is empty."""
        xs, ys = f"{line}.{x}", f"{line}.{y}"
        return cls(
            f"array_min({xs})",
            f"array_min({ys})",
            f"array_max({xs})",
            f"array_max({ys})",
        )

    def columns(self, prefix: str = "") -> list[str]:
        """Return the bounds aliased to the column names that ``Box.named(prefix)`` reads."""
        return [
            f"{bound} AS {prefix}{name}" for bound, name in zip(self, BOUNDS_COLUMNS)
        ]

    def grown(self, margin: float) -> "Box":
        """Return the box buffered by ``margin`` on every side."""
        return Box(
            *(f"({bound} {sign} {double(margin)})" for bound, sign in zip(self, "--++"))
        )

    def grown_by_metres(self, metres: str) -> "Box":
        """Return the box buffered by at least ``metres``, except within one degree of a pole."""
        dy = f"({metres}) / {double(_MIN_METRES_PER_DEGREE)}"
        max_abs_lat = (
            f"least(greatest(abs({self.south}), abs({self.north})) + {dy}, 89)"
        )
        dx = f"{dy} / cos(radians({max_abs_lat}))"
        margins = (f"- {dx}", f"- {dy}", f"+ {dx}", f"+ {dy}")
        return Box(*(f"({bound} {margin})" for bound, margin in zip(self, margins)))

    def union(self) -> "Box":
        """Return aggregate expressions for the bounding box of all boxes in a group."""
        return Box(
            *(
                f"{agg}({bound})"
                for bound, agg in zip(self, ("min", "min", "max", "max"))
            )
        )

    def is_proper(self) -> str:
        """Check that no bound is null or NaN and that opposite bounds are not swapped."""
        is_ordered = f"{self.west} <= {self.east} AND {self.south} <= {self.north}"
        return f"({is_ordered} AND NOT isnan({self.east}) AND NOT isnan({self.north}))"

    def overlaps(self, other: "Box") -> str:
        """Check whether the boxes intersect, including at their boundaries."""
        return (
            f"({self.west} <= {other.east} AND {self.east} >= {other.west}"
            f" AND {self.south} <= {other.north} AND {self.north} >= {other.south})"
        )

    def holds(self, point: Point) -> str:
        """Check whether the point is inside the box or on its boundary."""
        return self.overlaps(point.box)


class Edge(NamedTuple):
    """A line segment in the columns or struct fields ``<prefix>lng1`` to ``<prefix>lat2``."""

    prefix: str = ""

    @property
    def start(self) -> Point:
        return Point(f"{self.prefix}lng1", f"{self.prefix}lat1")

    @property
    def end(self) -> Point:
        return Point(f"{self.prefix}lng2", f"{self.prefix}lat2")

    @property
    def vector(self) -> Point:
        return Point(
            f"({self.end.x} - {self.start.x})", f"({self.end.y} - {self.start.y})"
        )

    @property
    def length(self) -> str:
        dx, dy = self.vector
        return f"sqrt({dx} * {dx} + {dy} * {dy})"

    @property
    def box(self) -> Box:
        xs = f"{self.start.x}, {self.end.x}"
        ys = f"{self.start.y}, {self.end.y}"
        return Box(f"least({xs})", f"least({ys})", f"greatest({xs})", f"greatest({ys})")

    def side(self, point: Point) -> str:
        """Return a cross product: positive right of the edge's infinite line, negative left."""
        (x, y), (dx, dy) = self.start, self.vector
        return f"(({point.x} - {x}) * {dy} - ({point.y} - {y}) * {dx})"

    def nearest_to(self, point: Point) -> Point:
        """Return the point on the edge nearest to ``point``."""
        fraction = self._share_at(point)
        return Point(
            *(
                f"({origin} + {fraction} * {delta})"
                for origin, delta in zip(self.start, self.vector)
            )
        )

    def distance_to_point(self, point: Point) -> str:
        """Return the distance from ``point`` to the nearest point on the edge."""
        offset = Point(f"({point.x} - {self.start.x})", f"({point.y} - {self.start.y})")
        return distance(
            offset, Point(*(f"{self._share_at(point)} * {d}" for d in self.vector))
        )

    def touches(self, box: Box) -> str:
        """Check for intersection: the bounds overlap and the line passes between box corners."""
        corners = (
            Point(x, y) for x in (box.west, box.east) for y in (box.south, box.north)
        )
        sides = ", ".join(map(self.side, corners))
        return f"({self.box.overlaps(box)} AND least({sides}) <= 0 AND greatest({sides}) >= 0)"

    def _share_at(self, point: Point) -> str:
        x = f"({point.x} - {self.start.x})"
        y = f"({point.y} - {self.start.y})"
        dx, dy = self.vector
        fraction = f"try_divide({x} * {dx} + {y} * {dy}, {dx} * {dx} + {dy} * {dy})"
        return f"least(greatest({fraction}, 0D), 1D)"


def distance(a: Point, b: Point) -> str:
    """Return the Euclidean distance between two points."""
    return f"sqrt(pow({a.x} - {b.x}, 2) + pow({a.y} - {b.y}, 2))"


def line_to_edges(line: str, x: str = "lng", y: str = "lat") -> str:
    """Return the consecutive vertex pairs of ``line`` as an array of (lng1, lat1, lng2, lat2)."""
    n_edges = f"greatest(size({line}) - 1, 0)"
    coords = [
        f"slice({line}.{axis}, {start}, {n_edges})"
        for start in (1, 2)
        for axis in (x, y)
    ]
    fields = ",".join(f"{name}:double" for name in EDGE_ENDPOINT_COLUMNS)
    return f"CAST(arrays_zip({', '.join(coords)}) AS array<struct<{fields}>>)"


def line_endpoints(line: str) -> list[str]:
    """Return a line's first and last vertex coordinates, aliased as lng1, lat1, lng2 and lat2."""
    coords = (*Point.named(f"{line}[0]."), *Point.named(f"element_at({line}, -1)."))
    return [f"{coord} AS {name}" for coord, name in zip(coords, EDGE_ENDPOINT_COLUMNS)]
