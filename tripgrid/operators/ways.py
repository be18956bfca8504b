"""Build the roads table from OpenStreetMap elements by filtering tags and assigning cities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripgrid.functions.geodesy import length_m
from tripgrid.functions.planar import Box, Edge, Point, line_to_edges
from tripgrid.functions.sql import exprs
from tripgrid.operators.grid import CELL, Grid
from tripgrid.schemas import ROAD_KEY

# OpenStreetMap tag rules that mark a way as not rideable. The first match is the reported reason.
EXCLUSION_RULES = {
    "no_highway": "tags['highway'] IS NULL",
    "highway": "tags['highway'] IN ('motorway', 'motorway_link', 'steps')",
    "indoor": "tags['indoor'] = 'yes'",
    "level": "tags['level'] != ''",
    "subway": "tags['subway'] != ''",
    "layer": "tags['layer'] RLIKE '-2|-3|-4|-5'",
}

TAG_CLASSIFICATION = "CASE {} ELSE 'rideable' END".format(
    " ".join(f"WHEN {rule} THEN '{name}'" for name, rule in EXCLUSION_RULES.items())
)
IS_RIDEABLE = f"{TAG_CLASSIFICATION} = 'rideable'"
HAS_VALID_LINE = """coalesce(size(geometry) >= 2
    AND forall(geometry, vertex -> abs(vertex.lon) <= 180 AND abs(vertex.lat) <= 90), false)"""

CITY_GRID = Grid(per_degree=1)


def filter_ways(elements: DataFrame) -> DataFrame:
    """Filter OSM elements to ways and rename ``id`` to ``way_id``. Duplicates are kept."""
    return (
        elements.filter("type = 'way'").drop("type").withColumnRenamed("id", "way_id")
    )


def classify_ways(ways: DataFrame) -> DataFrame:
    """Label each way with ``rideable`` or the name of the first matching exclusion rule."""
    return ways.selectExpr(
        "way_id", "tags['highway'] AS highway", f"{TAG_CLASSIFICATION} AS verdict"
    ).distinct()


def city_cells(cities: DataFrame) -> DataFrame:
    """Clip valid city boxes to the world bounds and emit one row per ``CITY_GRID`` cell covered."""
    box = Box.named()
    clipped_box = Box(
        "greatest(west, -180)",
        "greatest(south, -90)",
        "least(east, 180)",
        "least(north, 90)",
    )
    clipped_cities = cities.filter(box.is_proper()).selectExpr(
        "city", *clipped_box.columns()
    )
    return CITY_GRID.cover_boxes(clipped_cities.filter(box.is_proper()), box)


def assign_cities(ways: DataFrame, cities: DataFrame) -> DataFrame:
    """Spatially join ways with valid geometry to each city whose bounding box they intersect.

    Returns one row per way and city, with the geometry unclipped. ``n_inside`` counts the way's
    vertices inside the box.
    """
    city_box, way_box = Box.named(), Box.named("way_")
    ways_with_bounds = ways.filter(HAS_VALID_LINE).selectExpr(
        "*", *Box.around("geometry", x="lon").columns("way_")
    )
    intersects = f"exists({line_to_edges('geometry', x='lon')}, edge -> {Edge('edge.').touches(city_box)})"
    vertices_inside = f"filter(geometry, vertex -> {city_box.holds(Point('vertex.lon', 'vertex.lat'))})"
    return (
        CITY_GRID.cover_boxes(ways_with_bounds, way_box)
        .join(city_cells(cities), CELL)
        .filter(f"{CITY_GRID.overlap_here(way_box, city_box)} AND {intersects}")
        .selectExpr("city", *ways.columns, f"size({vertices_inside}) AS n_inside")
        .dropDuplicates(list(ROAD_KEY))
    )


def as_roads(city_ways: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert city-assigned ways to the roads schema, rounding coordinates to 6 decimals.

    ``road_id`` combines the way ID and the city, so it is unique and deterministic.
    """
    rounded_geom = """transform(geometry, vertex -> named_struct(
        'lng', rint(vertex.lon * 1e6) / 1e6 + 0D, 'lat', rint(vertex.lat * 1e6) / 1e6 + 0D))"""
    roads = city_ways.selectExpr(
        "concat(way_id, '@', city) AS road_id",
        *ROAD_KEY,
        "coalesce(tags['highway'], 'unknown') AS highway",
        "tags['name'] AS name",
        f"{rounded_geom} AS geom",
        *extra_cols,
    )
    return roads.selectExpr("*", *Box.around("geom").columns())


def build_roads(ways: DataFrame, cities: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the roads table, with one row per rideable way and intersecting city."""
    return as_roads(assign_cities(ways.filter(IS_RIDEABLE), cities), *extra_cols)


def totals_by_city(roads: DataFrame, cities: DataFrame) -> DataFrame:
    """Return road count and length for every city, plus a grand total row with a null city."""
    metrics = roads.select(
        "city", expr("1L AS n_roads"), length_m("geom").alias("length_m")
    )
    return sum_by_city(metrics.union(cities.selectExpr("city", "0L", "0D")))


def sum_by_city(metrics: DataFrame) -> DataFrame:
    """Sum each metric per city and overall. Unlike a rollup, empty input still yields a total."""
    cols = metrics.drop("city").columns
    exploded = metrics.selectExpr("explode(array(city, NULL)) AS city", *cols)
    zero_row = metrics.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", *["0"] * len(cols)
    )
    return (
        exploded.union(zero_row)
        .groupBy("city")
        .agg(*exprs(*(f"sum({c}) AS {c}" for c in cols)))
    )
