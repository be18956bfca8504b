"""Streaming jobs that process all available input and then stop."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.functions.sql import exprs
from tripgrid.operators.road_pieces import split_roads, deduplicate_pieces
from tripgrid.operators.stretches import summarise_trips
from tripgrid.plans.layers import Layers
from tripgrid.plans.warehouse import Warehouse
from tripgrid.schemas import PIECE_KEY, TRIP_KEY
from tripgrid.sources.inputs import read_input_stream
from tripgrid.streaming import counters, tile_requests, trips


def stream_trips_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate records; return stored and quarantined counts per city and day."""
    warehouse = Warehouse(spark, output)
    trips.ingest_trips(
        read_input_stream(spark, data_dir, "routes_raw"), warehouse
    ).awaitTermination()
    stored = warehouse["routes_raw"].read().selectExpr("*", "true AS is_stored")
    quarantined = warehouse["broken_trips"].read().selectExpr("*", "false AS is_stored")
    agg_exprs = exprs(
        "count_if(is_stored) AS n_stored",
        "count_if(NOT is_stored) AS n_quarantined",
        "coalesce(sum(IF(is_stored, length(path), 0)), 0) AS path_chars",
    )
    return stored.union(quarantined).groupBy("city", "start_date").agg(*agg_exprs)


def stream_routes_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the clean routes and return a summary of each trip."""
    warehouse = Warehouse(spark, output)
    records = read_input_stream(spark, data_dir, "routes_raw")
    trips.maintain_clean_routes(records, warehouse).awaitTermination()
    clean_trips = summarise_trips(warehouse["routes_clean"].read())
    return clean_trips.select(*TRIP_KEY, "hour", "n_segments", "length_filtered")


def stream_roads_stat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update and return exact trip counts and median speeds per road piece."""
    warehouse = Warehouse(spark, output)
    records = read_input_stream(spark, data_dir, "routes_raw")
    pieces = _load_or_snapshot_pieces(data_dir, warehouse)
    trips.maintain_road_stats(records, pieces, warehouse).awaitTermination()
    return warehouse["roads_stat"].read().select(*PIECE_KEY, "trip_count", "med_speed")


def stream_hourly_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return trip counts per city for each hour and its centred five-hour window."""
    warehouse = Warehouse(spark, output)
    records = read_input_stream(spark, data_dir, "routes_raw")
    counters.count_hourly_trips(records, warehouse).awaitTermination()
    return warehouse["hourly_trips"].read()


def stream_endpoint_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return daily counts of trip starts and ends per grid cell."""
    warehouse = Warehouse(spark, output)
    records = read_input_stream(spark, data_dir, "routes_raw")
    counters.count_endpoint_cells(records, warehouse).awaitTermination()
    return warehouse["endpoint_cells"].read()


def stream_road_tile_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve each road tile request once from stored pieces, at any zoom; return the responses."""
    warehouse = Warehouse(spark, output)
    pieces = _load_or_snapshot_pieces(data_dir, warehouse)
    requests = read_input_stream(spark, data_dir, "tile_requests").filter(
        "layer = 'roads_stat'"
    )
    tile_requests.process_road_tile_requests(
        requests, pieces, warehouse
    ).awaitTermination()
    return warehouse["tile_answers"].read().drop("request_date")


def _load_or_snapshot_pieces(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load the road pieces, snapshotted on the first run so a resumed stream sees the same roads."""
    if warehouse["road_pieces"].version() == 0:
        roads = Layers(warehouse.spark, data_dir).roads
        warehouse.store("road_pieces", deduplicate_pieces(split_roads(roads)))
    return warehouse["road_pieces"].read()
