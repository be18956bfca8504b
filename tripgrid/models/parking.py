"""Parking site selection by k-means on trip start and end points, for all cities at once.

Centroids are initialized from a grid aggregation of each city's points. Lloyd's algorithm then runs
on the points themselves, with one aggregation per iteration, so even the largest city is
distributed across executors.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tripgrid.functions.planar import Box, Point
from tripgrid.functions.sql import double, exprs
from tripgrid.kernels import kmeans, ragged
from tripgrid.operators.grid import CELL
from tripgrid.operators.ways import CITY_GRID, city_cells
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint
from tripgrid.schemas import LINE_TYPE

_SEED_GRID_SIDE = 256
# A city has converged once another iteration would reduce its cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 200


def fit_sites(
    points: DataFrame, cities: DataFrame, sites_per_city: int = 20
) -> DataFrame:
    """Fit up to ``sites_per_city`` sites per city bounding box and count each site's points."""
    locations = checkpoint(
        points.selectExpr("lng", "lat", *CITY_GRID.cell_of(Point()))
        .join(city_cells(cities), CELL)
        .filter(Box.named().holds(Point()))
        .groupBy("city", "lng", "lat")
        .agg(expr("count(*) AS weight"))
    )
    sites, n_cities = checkpoint_and_count(_seed(locations, sites_per_city))
    converged = []
    for _ in range(_MAX_ITERATIONS):
        site_stats = _aggregate_by_nearest_site(
            locations, apply_join_hint(sites, n_cities * sites_per_city)
        )
        site_stats, n_unconverged = checkpoint_and_count(site_stats, "NOT is_settled")
        converged.append(site_stats.filter("is_settled"))
        if n_unconverged == 0:
            return reduce(DataFrame.union, converged).selectExpr(
                "city", "site_no", "city_points", "site.lng", "site.lat", "n_points"
            )
        sites = _update_centroids(site_stats.filter("NOT is_settled"))
    raise RuntimeError(f"parking sites did not settle in {_MAX_ITERATIONS} steps")


def _seed(locations: DataFrame, sites_per_city: int) -> DataFrame:
    """Compute each city's initial ``sites`` from a grid aggregation of its locations.

    Each cell is represented by its highest-weight location and carries the cell's total weight. If
    there are fewer cells than sites, some sites start as duplicates, which ``_update_centroids``
    later relocates.
    """

    @arrow_udf(LINE_TYPE)
    def init_sites(cells_by_city: pa.Array) -> pa.Array:
        site_arrays = []
        for cells in cells_by_city:
            lng, lat, weight = map(ragged.to_numpy, cells.values.flatten())
            sites = kmeans.init_centroids(lng + 1j * lat, weight, sites_per_city)
            site_arrays.append(
                ragged.Lines([len(sites)], sites.real, sites.imag).to_arrow()
            )
        return pa.concat_arrays(site_arrays)

    n_sites = f"INT(least(count(*), {sites_per_city})) AS n_sites"
    extents = locations.groupBy("city").agg(
        *exprs(n_sites, *Point().box.union().columns())
    )
    cell_exprs = (
        f"floor(try_divide({axis} - {low}, {high} - {low}) * {_SEED_GRID_SIDE})"
        for axis, low, high in (("lng", "west", "east"), ("lat", "south", "north"))
    )
    cells = (
        locations.join(apply_join_hint(*checkpoint_and_count(extents)), "city")
        .groupBy(*exprs("city", "n_sites", *cell_exprs))
        .agg(
            *exprs("max(struct(weight, lng, lat)) AS heaviest", "sum(weight) AS weight")
        )
    )
    cells_agg = (
        "sort_array(collect_list(struct(heaviest.lng, heaviest.lat, weight))) AS cells"
    )
    seeded = (
        cells.groupBy("city", "n_sites")
        .agg(expr(cells_agg))
        .withColumn("few", init_sites("cells"))
    )
    return seeded.selectExpr(
        "city", "slice(flatten(array_repeat(few, n_sites)), 1, n_sites) sites"
    )


def _aggregate_by_nearest_site(locations: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per non-empty cluster, with statistics to test convergence and update it."""
    squared_distances = (
        "transform(sites, site -> pow(lng - site.lng, 2) + pow(lat - site.lat, 2))"
    )
    assigned = (
        locations.join(sites.selectExpr("city", "sort_array(sites) AS sites"), "city")
        .selectExpr("*", f"{squared_distances} AS costs")
        .selectExpr("*", "array_min(costs) AS cost")
        .selectExpr(
            "*", "INT(array_position(costs, cost)) AS site_no", "size(sites) AS n_sites"
        )
        .selectExpr("*", "element_at(sites, site_no) AS site")
    )
    totals = assigned.groupBy("city", "n_sites", "site_no", "site").agg(
        *exprs(
            "sum(weight) AS n_points",
            "sum(weight * cost) AS cost",
            "sum(weight * (lng - site.lng)) / sum(weight) AS d_lng",
            "sum(weight * (lat - site.lat)) / sum(weight) AS d_lat",
            "max(struct(cost, struct(lng, lat) AS place)) AS farthest",
        )
    )
    city_window = "OVER (PARTITION BY city)"
    cost_reduction = f"sum(n_points * (d_lng * d_lng + d_lat * d_lat)) {city_window}"
    all_sites_used = f"count(*) {city_window} = n_sites"
    return totals.selectExpr(
        "*",
        f"sum(n_points) {city_window} AS city_points",
        f"{all_sites_used} AND {cost_reduction} <= {double(_CONVERGENCE_TOLERANCE)} * sum(cost) {city_window} AS is_settled",
    )


def _update_centroids(site_stats: DataFrame) -> DataFrame:
    """Move each site to the mean of its points and reseed empty clusters at the farthest points."""
    means = "collect_list(struct(site.lng + d_lng AS lng, site.lat + d_lat AS lat))"
    farthest_points = "sort_array(collect_list(farthest), false).place"
    replacements = f"flatten(array_repeat({farthest_points}, n_sites))"
    return site_stats.groupBy("city", "n_sites").agg(
        expr(f"slice(concat({means}, {replacements}), 1, n_sites) AS sites")
    )
