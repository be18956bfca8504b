"""Queries for the road network and its usage."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.functions.planar import line_endpoints
from tripgrid.operators import (
    detours,
    map_matching,
    matching,
    network,
    overviews,
    road_pieces,
    road_reports,
    road_stats,
    sketches,
    styles,
    ways,
)
from tripgrid.plans import incremental, publishing, trip_imports
from tripgrid.plans.layers import Layers
from tripgrid.plans.warehouse import Warehouse
from tripgrid.runtime import checkpoint
from tripgrid.schemas import EDGE_ENDPOINT_COLUMNS, PIECE_KEY, ROAD_KEY


def way_tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each way by its tags, returning ``rideable`` or the matching exclusion rule."""
    return ways.classify_ways(Layers(spark, data_dir).ways)


def ways_in_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each way to the city bounding boxes it intersects and count the vertices inside."""
    layers = Layers(spark, data_dir)
    city_ways = ways.assign_cities(layers.ways.drop("tags"), layers.input("city_boxes"))
    return city_ways.selectExpr(*ROAD_KEY, "size(geometry) AS n_vertices", "n_inside")


def road_import_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road count and length per city, plus a grand total row with a null city."""
    layers = Layers(spark, data_dir)
    return ways.totals_by_city(layers.roads, layers.input("city_boxes"))


def road_segments_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split roads into pieces of about 20 metres, write them and return their endpoints."""
    pieces = road_pieces.split_roads(Layers(spark, data_dir).roads)
    stored = Warehouse(spark, output).store("road_segments", pieces)
    return stored.selectExpr(
        *ROAD_KEY,
        "segment_id",
        "highway",
        "name",
        *line_endpoints("geom"),
        "size(geom) AS n_vertices"
    )


def segment_road_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trips to road pieces. An unmatched piece gets one row with no trip."""
    return matching.trips_by_piece(*Layers(spark, data_dir).legs_and_pieces())


def roads_stat_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the distinct trip count and median speed for every road piece."""
    stats = Warehouse(spark, output).store(
        "roads_stat", Layers(spark, data_dir).road_stats
    )
    return stats.select(*PIECE_KEY, "city", "name", "trip_count", "med_speed")


def update_road_stats_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write road statistics, apply ``route_updates`` incrementally and return old and new values."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output)
    trip_imports.store_trips(layers.input("routes_raw"), warehouse)
    incremental.update_road_stats(layers.pieces, warehouse)
    initial = warehouse["roads_stat"].read()
    trip_imports.merge_delivery(layers.input("route_updates"), warehouse)
    incremental.update_road_stats(layers.pieces, warehouse)
    new_stats = (
        warehouse["roads_stat"].read().select(*PIECE_KEY, "trip_count", "med_speed")
    )
    old_stats = initial.selectExpr(
        *PIECE_KEY, "trip_count AS old_trip_count", "med_speed AS old_med_speed"
    )
    return old_stats.join(new_stats, list(PIECE_KEY))


def road_style_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's band and ramp position on the usage and speed colour scales."""
    styled = styles.style_roads(Layers(spark, data_dir).road_stats)
    return styled.select(
        *PIECE_KEY, "usage_band", "usage_ramp", "speed_band", "speed_ramp"
    )


def road_piece_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected road pieces by trip count and, separately, by usage bucket."""
    return overviews.group_pieces(Layers(spark, data_dir).road_stats).drop("geom")


def build_road_overviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write road usage at three levels of detail; return each group's size, length and bounds."""
    stats = Layers(spark, data_dir).road_stats
    return publishing.publish_overviews(stats, Warehouse(spark, output))


def road_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and median speed per piece and hour of the day."""
    return road_reports.stats_by_hour(*Layers(spark, data_dir).legs_and_pieces())


def road_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per day and the peak day for each road piece."""
    legs, pieces = Layers(spark, data_dir).legs_and_pieces()
    return road_reports.trips_per_day(
        road_reports.daily_passes(legs, pieces), pieces, legs
    )


def road_usage_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in trip count for each way."""
    layers = Layers(spark, data_dir)
    passes = matching.passes(*layers.legs_and_pieces(), ["way_id"])
    return road_reports.weekly_change(passes, layers.input("routes_raw"))


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten named streets by trip count in each city."""
    return road_reports.busiest_streets(*Layers(spark, data_dir).legs_and_pieces())


def speed_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riding speed quantiles per city and highway type."""
    return road_reports.speeds_by_road_kind(*Layers(spark, data_dir).legs_and_pieces())


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's road length by usage: unused, lightly used or busy."""
    return road_reports.coverage(Layers(spark, data_dir).road_stats)


def slow_road_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous, frequently used road sections with a median speed of 7 km/h or less."""
    partial_stats = road_stats.compute_partial_stats(
        *Layers(spark, data_dir).legs_and_pieces()
    )
    return road_reports.slow_stretches(road_stats.usage_and_speed(partial_stats))


def segment_nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ridden segment to the piece nearest its midpoint, if one is within range."""
    legs, pieces = Layers(spark, data_dir).legs_and_pieces()
    return matching.nearest_pieces(legs, pieces, "highway").drop(*EDGE_ENDPOINT_COLUMNS)


def trip_map_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each trip to its most likely connected road path and report unmatched parts."""
    layers = Layers(spark, data_dir)
    return map_matching.match_routes(layers.stretches, layers.roads)


def trip_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip with the shortest road network path between its endpoints."""
    layers = Layers(spark, data_dir)
    return detours.compare_with_shortest(layers.clean_trips, checkpoint(layers.roads))


def road_direction_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and segments on each piece by direction of travel."""
    return road_reports.direction_flows(*Layers(spark, data_dir).legs_and_pieces())


def excluded_way_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find excluded ways (motorways, steps, indoor and underground ways) that match trips."""
    layers = Layers(spark, data_dir)
    return road_reports.excluded_way_contacts(layers.legs, layers.ways)


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each way with its connected component to identify isolated subnetworks."""
    return network.way_components(Layers(spark, data_dir).roads)


def road_usage_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a trip cardinality sketch per piece and day, and estimate each piece's total."""
    layers = Layers(spark, data_dir)
    daily_sketches = sketches.daily_usage_sketches(layers.passes)
    stored = Warehouse(spark, output).store("road_usage_sketches", daily_sketches)
    return road_stats.with_stats(
        layers.pieces.select(*PIECE_KEY), sketches.estimate_usage(stored)
    )


def road_speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate speed quantiles for every piece with speed data."""
    return road_reports.speed_quantiles(*Layers(spark, data_dir).legs_and_pieces())
