"""Trip geometry queries: GPS fixes, routes, segments, display geometry and related reports."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.functions.planar import Edge, line_to_edges, line_endpoints
from tripgrid.functions.sql import exprs
from tripgrid.operators import matching, route_lines, styles, tracks, trip_reports
from tripgrid.operators.stretches import Stretches, summarise_trips
from tripgrid.operators.tiles import ZOOMS
from tripgrid.plans.layers import Layers
from tripgrid.plans.warehouse import Warehouse
from tripgrid.schemas import BOUNDS_COLUMNS, TRIP_KEY
from tripgrid.sources.inputs import read_input


def track_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into numbered GPS fixes, each labelled ok, zero or unusable."""
    return tracks.explode_fixes(read_input(spark, data_dir, "routes_raw"))


def build_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each trip's valid GPS fixes as one ordered line."""
    stored = Warehouse(spark, output).store(
        "routes", Layers(spark, data_dir).routes.as_table()
    )
    return Stretches.of_table(stored).whole_lines()


def build_route_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the segments between consecutive fixes, with their length and estimated speed."""
    return Warehouse(spark, output).store(
        "route_segments", Layers(spark, data_dir).segments
    )


def segments_with_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each segment to the timestamps of every raw record with the same trip ID."""
    layers = Layers(spark, data_dir)
    return tracks.attach_recorded_times(layers.segments, layers.input("routes_raw"))


def build_clean_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each route with GPS jumps removed; return its start hour, length and bounds."""
    stored = Warehouse(spark, output).store(
        "routes_clean", Layers(spark, data_dir).clean_routes
    )
    return summarise_trips(stored).select(
        *TRIP_KEY, "hour", "n_segments", "length_filtered", *BOUNDS_COLUMNS
    )


def merge_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each trip's valid segments into maximal non-branching lines; return their endpoints."""
    parts = route_lines.merge_lines(Layers(spark, data_dir).routes)
    return parts.selectExpr(
        *TRIP_KEY,
        "part_no",
        "first_sid",
        "size(geom) AS n_vertices",
        *line_endpoints("geom"),
    )


def build_simplified_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the route layer, with lines merged and simplified for display; return its vertices."""
    simplified = route_lines.simplify_routes(Layers(spark, data_dir).routes)
    stored = Warehouse(spark, output).store("routes_simplified", simplified)
    return route_lines.route_vertices(stored)


def routes_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the route layer's vertices to Web Mercator metres."""
    simplified = route_lines.simplify_routes(Layers(spark, data_dir).routes)
    return route_lines.to_web_mercator(
        route_lines.route_vertices(simplified).drop("hour")
    )


def simplify_routes_by_zoom(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each route simplified per zoom level; return its part count, vertex count and length."""
    routes_by_zoom = route_lines.simplify_by_zoom(Layers(spark, data_dir).routes, ZOOMS)
    edges = f"flatten(transform(parts.geom, line -> {line_to_edges('line')}))"
    length = f"aggregate({edges}, 0D, (total, edge) -> total + {Edge('edge.').length})"
    agg_exprs = exprs(
        "INT(sum(size(parts))) AS n_parts",
        "INT(sum(size(flatten(parts.geom)))) AS n_vertices",
        f"sum({length}) AS length_deg",
    )
    stored = Warehouse(spark, output).store("routes_by_zoom", routes_by_zoom)
    return stored.groupBy(*TRIP_KEY, "z").agg(*agg_exprs)


def route_hour_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's position on the time-of-day colour scale and its period of the day."""
    return styles.style_routes(
        Layers(spark, data_dir).clean_trips.select(*TRIP_KEY, "hour")
    )


def routes_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route count and total length in metres for each time slider position."""
    return trip_reports.slider_totals(Layers(spark, data_dir).clean_trips)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing timestamps and invalid data in each city's raw export."""
    return trip_reports.quality_by_city(read_input(spark, data_dir, "routes_raw"))


def city_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, distance and median trip metrics per city and day."""
    return trip_reports.daily_summary(Layers(spark, data_dir).clean_trips)


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops where speed stayed below 2 km/h for at least 20 seconds."""
    return trip_reports.find_stops(Layers(spark, data_dir).routes)


def gps_jump_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells where GPS jumps start, indicating poor reception."""
    return trip_reports.jump_cells(Layers(spark, data_dir).segments)


def off_road_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where at least five trips went off-road, indicating shortcuts or map gaps."""
    off_road = matching.unmatched_segments(*Layers(spark, data_dir).legs_and_pieces())
    return trip_reports.busy_cells(off_road)
