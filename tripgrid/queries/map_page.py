"""Map page queries: viewport aggregates and feature lookups for clicks."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators import probes, viewports
from tripgrid.plans.layers import Layers
from tripgrid.plans.warehouse import Warehouse
from tripgrid.sources import city_catalog

_IS_ROAD_LAYER = "layer IN ('usage', 'speed')"
_CLICK_COLUMNS = ("layer", "slider_hour", "lng", "lat")


def viewport_road_pieces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write spatially sorted road statistics and aggregate them for each road viewport."""
    layers = Layers(spark, data_dir)
    stats = Warehouse(spark, output).store("roads_stat", layers.road_stats)
    summaries = viewports.summarise_roads(
        layers.input("map_views").filter(_IS_ROAD_LAYER), stats
    )
    return summaries.select("view_id", "layer", "n_pieces", "n_with_data", "max_value")


def visible_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each route viewport that match its time filter."""
    layers = Layers(spark, data_dir)
    views = layers.input("map_views").filter("layer = 'routes'")
    return viewports.count_trips(views, layers.simplified_routes).select(
        "view_id", "n_trips"
    )


def visible_hotspot_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hotspots in each hotspot viewport and sum their trip counts."""
    layers = Layers(spark, data_dir)
    views = layers.input("map_views").filter("layer = 'clusters'")
    totals = viewports.total_hotspots(views, layers.hotspots)
    return totals.select("view_id", "n_hotspots", "total_trips")


def city_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes, road pieces and hotspots within the bounds of each city in the catalog."""
    layers = Layers(spark, data_dir).with_saved_routes()
    cities = city_catalog.flatten_groups(layers.input("city_groups"))
    map_layers = layers.side_by_side("simplified_routes", "pieces", "hotspots")
    totals = viewports.count_layers(cities, *map_layers)
    return totals.select("city_id", "city_name", "n_routes", "n_pieces", "n_hotspots")


def probe_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road piece at each road layer click, with its name, trip count and speed."""
    layers = Layers(spark, data_dir)
    clicks = layers.input("map_probes").filter(_IS_ROAD_LAYER)
    return probes.roads_at(clicks, layers.road_stats).drop(*_CLICK_COLUMNS)


def probe_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of visible trips at each route layer click, and the nearest one."""
    layers = Layers(spark, data_dir)
    clicks = layers.input("map_probes").filter("layer = 'routes'")
    return probes.routes_at(clicks, layers.simplified_routes).drop(*_CLICK_COLUMNS)


def probe_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot at each hotspot layer click, with its type and trip count."""
    layers = Layers(spark, data_dir)
    clicks = layers.input("map_probes").filter("layer = 'clusters'")
    return probes.hotspots_at(clicks, layers.hotspots).drop(*_CLICK_COLUMNS)
