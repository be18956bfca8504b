"""Hotspot detection: clusters of trip starts and ends, and the scooter flows between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripgrid.functions.planar import Point, distance
from tripgrid.functions.scales import marker_radius
from tripgrid.functions.sql import double, exprs
from tripgrid.functions.times import week_start
from tripgrid.operators.density import dbscan
from tripgrid.operators.grid import CELL, TOLERANCE_DEG, Grid
from tripgrid.operators.trip_reports import summarise_rides
from tripgrid.runtime import checkpoint
from tripgrid.schemas import TRIP_KEY

# DBSCAN radius (in planar degrees) and core point threshold, and the minimum trips per hotspot.
CLUSTER_RADIUS_DEG = 0.00025
CLUSTER_MIN_POINTS = 5
HOTSPOT_MIN_TRIPS = 5

ANCHOR = ("anchor_lng", "anchor_lat")
HOTSPOT = (*ANCHOR, "point_type")


def cluster_endpoints(endpoints: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cluster start and end points together with DBSCAN, and label every point."""
    return dbscan(endpoints, CLUSTER_RADIUS_DEG, CLUSTER_MIN_POINTS, by)


def find_hotspots(
    clustered: DataFrame, min_trips: int = HOTSPOT_MIN_TRIPS, by: Sequence[str] = ()
) -> DataFrame:
    """Split each cluster into starts and ends, and keep the groups with enough distinct trips."""
    aggs = (
        "count(DISTINCT trip_id) AS trip_count",
        "avg(lng) AS lng",
        "avg(lat) AS lat",
    )
    return (
        clustered.filter("cluster_id IS NOT NULL")
        .groupBy(*by, *HOTSPOT, "cluster_id")
        .agg(*exprs(*aggs))
        .filter(f"trip_count >= {min_trips}")
    )


def rank_markers(hotspots: DataFrame) -> DataFrame:
    """Add a global ``trip_rank``, with gaps after ties, and the marker ``radius``.

    To avoid an unpartitioned window, distinct counts are ranked within log2 buckets. Each hotspot
    is also replicated to every lower bucket with a null count, which sorts first and offsets ranks.
    """
    hotspots = checkpoint(hotspots)
    bucket = "INT(log2(trip_count + 1))"
    n_preceding = "sum(count) OVER (PARTITION BY band ORDER BY trip_count DESC NULLS FIRST) - count"
    ranks = (
        hotspots.selectExpr("trip_count", f"explode(sequence(0, {bucket})) AS band")
        .groupBy(*exprs("band", f"IF(band = {bucket}, trip_count, NULL) AS trip_count"))
        .count()
        .selectExpr("trip_count", f"{n_preceding} + 1 AS trip_rank")
    )
    return hotspots.join(ranks, "trip_count").selectExpr(
        *hotspots.columns, "trip_rank", f"{marker_radius('trip_count')} AS radius"
    )


def cluster_flows(clustered: DataFrame) -> DataFrame:
    """Aggregate trips by origin and destination cluster. Requires a ``length_filtered`` column."""
    endpoint_aggs = [
        f"max(IF(point_type = '{point_type}', anchor_{axis}, NULL)) AS {prefix}_{axis}"
        for point_type, prefix in (("start", "from"), ("end", "to"))
        for axis in ("lng", "lat")
    ]
    trips = clustered.groupBy(*TRIP_KEY, "length_filtered").agg(*exprs(*endpoint_aggs))
    clustered_trips = trips.filter("from_lng IS NOT NULL AND to_lng IS NOT NULL")
    flow_key = ("from_lng", "from_lat", "to_lng", "to_lat")
    return summarise_rides(clustered_trips, flow_key).drop("length_m")


def hourly_balance(clustered: DataFrame) -> DataFrame:
    """Return departures, arrivals and cumulative net arrivals per cluster and hour of day."""
    event_hour = "hour(IF(point_type = 'start', started_at, finished_at)) AS own_hour"
    n_starts = "count_if(point_type = 'start')"
    n_ends = "count_if(point_type = 'end')"
    counts = (
        clustered.filter("cluster_id IS NOT NULL")
        .groupBy(*exprs(*ANCHOR, event_hour))
        .agg(expr(f"array({n_starts}, {n_ends}) AS counts"))
    )
    by_hour = "map_from_entries(collect_list(struct(coalesce(own_hour, -1), counts))) AS by_hour"
    hourly_counts = (
        counts.groupBy(*ANCHOR)
        .agg(expr(by_hour))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            *ANCHOR,
            "hour",
            "coalesce(by_hour[hour][0], 0) AS n_starts",
            "coalesce(by_hour[hour][1], 0) AS n_ends",
        )
    )
    window_spec = f"PARTITION BY {', '.join(ANCHOR)} ORDER BY hour"
    return hourly_counts.selectExpr(
        "*",
        "n_ends - n_starts AS net_arrivals",
        f"sum(n_ends - n_starts) OVER ({window_spec}) AS running_net",
    )


def weekly_hotspots(endpoints: DataFrame) -> DataFrame:
    """Find hotspots per week, with ``is_new`` if the previous week had none of that type nearby."""
    by = ["week_start"]
    with_week = endpoints.filter("started_at IS NOT NULL").selectExpr(
        "*", f"{week_start('started_at')} AS week_start"
    )
    hotspots = checkpoint(find_hotspots(cluster_endpoints(with_week, by), by=by))

    grid = Grid(0.5 / CLUSTER_RADIUS_DEG)
    prev_centre = Point.named("old_")
    prev_hotspots = hotspots.selectExpr(
        "date_add(week_start, 7) AS week_start",
        "point_type",
        "lng AS old_lng",
        "lat AS old_lat",
    )
    prev_cells = grid.cover_boxes(
        prev_hotspots, prev_centre.box.grown(CLUSTER_RADIUS_DEG + TOLERANCE_DEG)
    )
    is_near = f"{distance(Point(), prev_centre)} <= {double(CLUSTER_RADIUS_DEG)}"
    return (
        hotspots.selectExpr("*", *grid.cell_of(Point()))
        .join(prev_cells, [*by, "point_type", *CELL], "left")
        .groupBy(*hotspots.columns)
        .agg(expr(f"count_if({is_near}) = 0 AS is_new"))
    )
