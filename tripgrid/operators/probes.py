"""Nearest-feature lookups for map clicks. Locations are deduplicated before the lookup."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripgrid.functions.planar import Box, Edge, Point, line_to_edges
from tripgrid.functions.scales import SLIDER_RADIUS_HOURS
from tripgrid.functions.sql import double, exprs
from tripgrid.kernels import clicks, proximity, ragged
from tripgrid.operators import districts
from tripgrid.operators.grid import CELL, STREET_GRID
from tripgrid.operators.hotspots import HOTSPOT
from tripgrid.operators.matching import MATCH_RADIUS_DEG, TIE_TOLERANCE_DEG
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint
from tripgrid.schemas import PIECE_KEY, TRIP_KEY, get_columns_ddl

_LOCATION_COLUMNS = ["lng", "lat"]
_TIES_FOR_NEAREST = f"distance <= least + {double(TIE_TOLERANCE_DEG)}"


def roads_at(probes: DataFrame, road_stats: DataFrame) -> DataFrame:
    """Add the nearest piece, its name, trip count and speed. Empty names and 0 speeds are null."""
    attributes = (*PIECE_KEY, "name", "trip_count", "med_speed")
    normalised = road_stats.withColumns(
        {"name": expr("nullif(name, '')"), "med_speed": expr("nullif(med_speed, 0)")}
    )
    return _join_nearest_line(
        probes, normalised.select(*attributes, "geom"), attributes
    )


def hotspots_at(probes: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Add the hotspot whose centre is nearest, with its type and trip count."""
    attributes = (*HOTSPOT, "trip_count")
    centres = hotspots.selectExpr(
        *attributes, "array_repeat(struct(lng, lat), 2) AS geom"
    )
    return _join_nearest_line(probes, centres, attributes)


def routes_at(probes: DataFrame, simplified_routes: DataFrame) -> DataFrame:
    """Add ``n_candidates``, the count of nearby trips in the time window, and the nearest one.

    A third of all trips may pass one location. They are split across tasks, and each task returns
    only a partial count and its nearest trips, so the candidates are never materialised as rows.
    """
    click_key = [*_LOCATION_COLUMNS, "slider_hour"]

    def find_nearest_trips(leg_table: pa.Table, click_table: pa.Table) -> pa.Table:
        leg_table = leg_table.sort_by(
            [(name, "ascending") for name in TRIP_KEY], null_placement="at_start"
        )
        lng, lat, hour = (ragged.to_numpy(click_table[name]) for name in click_key)
        leg_idx, _, edges = proximity.Segments.of(leg_table)
        hour_bounds = (
            hour.astype("int64") + sign * SLIDER_RADIUS_HOURS for sign in (-1, 1)
        )
        hour_filter = proximity.RankFilter(
            *hour_bounds, ragged.to_numpy(leg_table["hour"])[leg_idx]
        )
        trip_idx = ragged.group_ids(leg_table, TRIP_KEY)[0][leg_idx]
        matches = clicks.search(
            (lng, lat),
            edges,
            trip_idx,
            hour_filter,
            MATCH_RADIUS_DEG,
            TIE_TOLERANCE_DEG,
        )
        return pa.table(
            {
                **{name: click_table[name].take(matches.click) for name in click_key},
                "trip": leg_table.select(TRIP_KEY)
                .take(leg_idx[matches.edge])
                .to_struct_array(),
                "distance": matches.distance,
                "n": matches.n_trips,
            }
        )

    route_parts = simplified_routes.filter("hour IS NOT NULL").selectExpr(
        "*", "explode(parts.geom) AS line"
    )
    leg_exprs = ("1 AS first_sid", "line.lng AS lngs", "line.lat AS lats")
    legs = route_parts.selectExpr(
        *TRIP_KEY, "hour", *leg_exprs, *Box.around("line").columns()
    )
    click_points = _distinct_locations(
        probes.filter("slider_hour IS NOT NULL"), click_key
    ).selectExpr("*", "array(struct(lng, lat)) AS geom", *Point().box.columns())
    match_fields = (
        f"trip struct<{get_columns_ddl(legs, TRIP_KEY)}>, distance double, n bigint"
    )
    cogrouped = districts.around_lines(
        checkpoint(legs), click_points, click_key, MATCH_RADIUS_DEG
    )
    nearest_trips = (
        cogrouped.applyInArrow(
            find_nearest_trips,
            f"{get_columns_ddl(click_points, click_key)}, {match_fields}",
        )
        .selectExpr(
            "*", f"min(distance) OVER (PARTITION BY {', '.join(click_key)}) AS least"
        )
        .groupBy(*click_key)
        .agg(
            *exprs(
                "sum(n) AS n", f"min(trip) FILTER (WHERE {_TIES_FOR_NEAREST}) AS trip"
            )
        )
    )
    return probes.join(nearest_trips, click_key, "left").selectExpr(
        *probes.columns, "coalesce(n, 0) AS n_candidates", "trip.*"
    )


def _distinct_locations(probes: DataFrame, columns: Sequence[str]) -> DataFrame:
    return probes.filter(Point().is_on_globe()).select(*columns).distinct()


def _join_nearest_line(
    probes: DataFrame, lines: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Left-join the nearest line's ``attributes``, breaking ties by their ascending sort order."""
    edges = lines.selectExpr(*attributes, f"inline({line_to_edges('geom')})")
    locations = _distinct_locations(probes, _LOCATION_COLUMNS).selectExpr(
        "*", *STREET_GRID.cell_of(Point())
    )
    nearest_lines = (
        STREET_GRID.cover_edges(edges, Edge(), MATCH_RADIUS_DEG)
        .join(apply_join_hint(*checkpoint_and_count(locations)), CELL)
        .selectExpr("*", f"{Edge().distance_to_point(Point())} AS distance")
        .filter(f"distance <= {double(MATCH_RADIUS_DEG)}")
        .selectExpr("*", "min(distance) OVER (PARTITION BY lng, lat) AS least")
        .filter(_TIES_FOR_NEAREST)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(expr(f"min(struct({', '.join(attributes)})) AS nearest"))
    )
    return probes.join(nearest_lines, _LOCATION_COLUMNS, "left").select(
        *probes.columns, "nearest.*"
    )
