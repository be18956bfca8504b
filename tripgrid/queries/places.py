"""Queries for trip endpoints, their clusters and hotspots."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators import hotspots, network, tracks
from tripgrid.operators.hotspots import HOTSPOT
from tripgrid.plans.layers import Layers
from tripgrid.plans.warehouse import Warehouse


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end points of every clean trip."""
    return Layers(spark, data_dir).endpoints


def endpoint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint with its density-based cluster and a core, border or noise label."""
    return Layers(spark, data_dir).clustered_endpoints.drop("lng", "lat")


def hotspots_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hotspots with at least five trip starts or five trip ends, by descending trip count."""
    return Warehouse(spark, output).store("clusters", Layers(spark, data_dir).hotspots)


def hotspot_markers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hotspots by trip count and compute each map marker's radius."""
    ranked = hotspots.rank_markers(Layers(spark, data_dir).hotspots)
    return ranked.select(*HOTSPOT, "trip_count", "trip_rank", "radius")


def hotspot_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and median length and duration per origin-destination cluster pair."""
    endpoints = tracks.endpoints(Layers(spark, data_dir).clean_trips, "length_filtered")
    return hotspots.cluster_flows(hotspots.cluster_endpoints(endpoints))


def hotspot_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of scooters per cluster and hour of the day."""
    return hotspots.hourly_balance(Layers(spark, data_dir).clustered_endpoints)


def hotspots_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hotspots separately for each week and flag those absent in the previous week."""
    return hotspots.weekly_hotspots(Layers(spark, data_dir).endpoints).drop(
        "cluster_id"
    )


def hotspot_road_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way's network distance from a start hotspot, up to 500 metres."""
    layers = Layers(spark, data_dir)
    return network.reach_from(
        layers.hotspots.filter("point_type = 'start'"), layers.roads
    )
