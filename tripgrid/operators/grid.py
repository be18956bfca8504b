"""Spatial joins as equi-joins on grid cells (Patel and DeWitt, 1996)."""

from pyspark.sql import DataFrame

from tripgrid.functions.planar import Box, Edge, Point
from tripgrid.functions.sql import double

CELL = ["cell_x", "cell_y"]

# Added to search radii when selecting cells, so that rounding never drops a pair on the boundary.
TOLERANCE_DEG = 1e-10


class Grid:
    """A uniform square grid with ``per_degree`` cells per degree."""

    def __init__(self, per_degree: float):
        self._per_degree = double(per_degree)
        self._n_rows = int(180 * per_degree) + 4

    def index(self, coordinate: str) -> str:
        """Return SQL for the grid column or row index of a coordinate."""
        return f"CAST(floor({coordinate} * {self._per_degree}) AS INT)"

    def cell_of(self, point: Point) -> list[str]:
        """Return select expressions for the cell containing ``point``."""
        return [
            f"{self.index(coordinate)} AS {name}"
            for coordinate, name in zip(point, CELL)
        ]

    def cell_number(self, point: Point) -> str:
        """Return SQL for the non-negative integer cell id of a point with valid coordinates."""
        column, row = map(self.index, point)
        return f"(({column} + {self._n_rows}L) * {self._n_rows} + {row} + {self._n_rows // 2})"

    def cover_boxes(self, df: DataFrame, box: Box) -> DataFrame:
        """Explode each row into one row per cell that its bounding box overlaps."""
        with_cell_x = df.selectExpr("*", f"{self._each(box.west, box.east)} AS cell_x")
        return with_cell_x.selectExpr(
            "*", f"{self._each(box.south, box.north)} AS cell_y"
        )

    def count_cells(self, box: Box) -> str:
        """Return SQL for the number of rows that ``cover_boxes`` emits per input row."""
        west, south, east, north = map(self.index, box)
        return f"(({east} - {west} + 1L) * ({north} - {south} + 1L))"

    def cover_edges(self, df: DataFrame, edge: Edge, radius_deg: float) -> DataFrame:
        """Explode each row into one row per cell within ``radius_deg`` of its edge.

        The edge is rasterised one grid column at a time, so the cost of a long diagonal scales
        with its length rather than the area of its bounding box.
        """
        margin = double(radius_deg + TOLERANCE_DEG)
        search_box = edge.box.grown(radius_deg + TOLERANCE_DEG)
        (x, y), (dx, dy) = edge.start, edge.vector

        def interpolate_y(at_x: str, vertical_fraction: str) -> str:
            fraction = f"coalesce(try_divide({at_x} - {x}, {dx}), {vertical_fraction})"
            return f"{y} + {dy} * greatest(least({fraction}, 1D), 0D)"

        left_y = interpolate_y(f"cell_x / {self._per_degree} - {margin}", "0D")
        right_y = interpolate_y(f"(cell_x + 1) / {self._per_degree} + {margin}", "1D")
        min_y = f"(least({left_y}, {right_y}) - {margin})"
        max_y = f"(greatest({left_y}, {right_y}) + {margin})"
        with_cell_x = df.selectExpr(
            "*", f"{self._each(search_box.west, search_box.east)} AS cell_x"
        )
        return with_cell_x.selectExpr("*", f"{self._each(min_y, max_y)} AS cell_y")

    def overlap_here(self, a: Box, b: Box) -> str:
        """Return SQL testing that the boxes' intersection has its south-west corner in this cell.

        Two boxes can overlap in several cells. The reference point method keeps the pair in exactly
        one, deduplicating without the shuffle of ``distinct`` (Dittrich and Seeger, 2000).
        """
        corner_x = self.index(f"greatest({a.west}, {b.west})")
        corner_y = self.index(f"greatest({a.south}, {b.south})")
        return f"({a.overlaps(b)} AND cell_x = {corner_x} AND cell_y = {corner_y})"

    def _each(self, low: str, high: str) -> str:
        return f"explode(sequence({self.index(low)}, {self.index(high)}))"


# Cells of about 50 metres, for street-level lookups.
STREET_GRID = Grid(per_degree=2000)
