"""Viewport aggregations for the map, computed in batch for a table of viewports."""

from pyspark.sql import DataFrame

from tripgrid.functions.planar import Box, Point
from tripgrid.functions.scales import hours_around
from tripgrid.functions.sql import double, exprs
from tripgrid.operators.box_pyramid import summarise_in_views
from tripgrid.operators.box_sums import sum_in_views
from tripgrid.operators.grid import CELL
from tripgrid.operators.ways import CITY_GRID, city_cells
from tripgrid.schemas import BOUNDS_COLUMNS


def filter_viewport(
    layer: DataFrame, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Return features whose bounds overlap the viewport, using Parquet predicate pushdown."""
    view_box = Box(*map(double, (west, south, east, north)))
    feature_box = Box.named() if "west" in layer.columns else Point().box
    return layer.filter(f"{view_box.is_proper()} AND {feature_box.overlaps(view_box)}")


def filter_city(layer: DataFrame, catalog: DataFrame, city_id: str) -> DataFrame:
    """Apply ``filter_viewport`` using the catalog's bounding box for ``city_id``."""
    entries = catalog.filter(catalog.city_id == city_id).filter(Box.named().is_proper())
    bounds = entries.select(*BOUNDS_COLUMNS).orderBy(*BOUNDS_COLUMNS).first()
    if bounds is None:
        raise LookupError(f"the menu has no bounds for city {city_id!r}")
    return filter_viewport(layer, *bounds)


def count_trips(views: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``n_trips``, the number of routes in each viewport matching its ``slider_hour`` filter."""
    return sum_in_views(
        views, routes, {"n_trips": "1"}, "hour", hours_around("slider_hour")
    )


def total_hotspots(views: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Add ``n_hotspots`` and ``total_trips`` per viewport, combining start and end hotspots."""
    centres = hotspots.selectExpr("trip_count", *Point().box.columns())
    return sum_in_views(
        views, centres, {"n_hotspots": "1", "total_trips": "trip_count"}
    )


def count_layers(
    cities: DataFrame, routes: DataFrame, pieces: DataFrame, hotspots: DataFrame
) -> DataFrame:
    """Add ``n_routes``, ``n_pieces`` and ``n_hotspots`` within each city's bounds.

    Unlike viewports, cities have little overlap, so a plain grid join scales linearly.
    """
    count_cols = ("n_routes", "n_pieces", "n_hotspots")
    feature_box = Box.named("feature_")
    features = (
        routes.selectExpr(*Box.named().columns("feature_"), "'n_routes' AS counter")
        .union(pieces.selectExpr(*BOUNDS_COLUMNS, "'n_pieces'"))
        .union(hotspots.selectExpr(*Point().box, "'n_hotspots'"))
    )
    keyed_cities = cities.selectExpr(
        "*", f"struct({', '.join(BOUNDS_COLUMNS)}) AS city"
    )
    counts = (
        CITY_GRID.cover_boxes(features, feature_box)
        .join(city_cells(keyed_cities.select("city", *BOUNDS_COLUMNS).distinct()), CELL)
        .filter(CITY_GRID.overlap_here(feature_box, Box.named()))
        .groupBy("city")
        .agg(
            *exprs(*(f"count_if(counter = '{name}') AS {name}" for name in count_cols))
        )
    )
    return keyed_cities.join(counts, "city", "left").fillna(0, count_cols).drop("city")


def summarise_roads(views: DataFrame, road_stats: DataFrame) -> DataFrame:
    """Add each viewport's piece count, plus the non-zero count and max of its ``layer`` metric."""
    metric_cols = {"usage": "trip_count", "speed": "med_speed"}
    sums = {
        f"n_{layer}": f"INT({column} != 0)" for layer, column in metric_cols.items()
    }
    maxima = {f"max_{layer}": column for layer, column in metric_cols.items()}
    return summarise_in_views(
        views, road_stats, {"n_pieces": "1", **sums}, maxima
    ).selectExpr(
        *views.columns,
        "n_pieces",
        "IF(layer = 'usage', n_usage, n_speed) AS n_with_data",
        "IF(layer = 'usage', max_usage, max_speed) AS max_value",
    )
