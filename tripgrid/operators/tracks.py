"""Transform raw trip records into routes, segments, legs, clean routes and endpoints.

``build_routes`` shuffles once, to group records by trip. After that, each trip is one row and every
step is a projection or a generator. The whole ``track`` is a single column so that Spark chains the
parser with the next kernel, without serialising the fixes to the JVM in between.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode

from tripgrid.functions.sql import exprs, to_tenths
from tripgrid.functions.times import TRIP_DURATION_MICROS
from tripgrid.kernels import paths, ragged
from tripgrid.kernels import tracks as kernel
from tripgrid.runtime import (
    GEOMETRY_BATCH_SIZE,
    with_columns_no_pushdown,
    explode_with_position,
    configure_arrow_batch_size,
)
from tripgrid.schemas import BOUNDS_DDL, EDGE_ENDPOINT_COLUMNS, LINE_TYPE, TRIP_KEY

# Segments with a rounded length of at least this many metres are treated as GPS jumps.
JUMP_M = 30

_MEASURE_FIELDS = "lengths array<double>, speeds array<double>"
TRACK_FIELDS = f"n_points int, first_sid int, geom {LINE_TYPE}, {_MEASURE_FIELDS}"

_SEGMENTS_PER_LEG = 64
_LEG_FIELDS = f"first_sid int, lngs array<double>, lats array<double>, {_MEASURE_FIELDS}, {BOUNDS_DDL}"
_PACKED_LEG_FIELDS = (
    "first_sid int, lngs binary, lats binary, lengths array<double>, speeds binary,"
    f" {BOUNDS_DDL}, n_fixes int"
)
# Expressions that select the segment at index ``i`` of a track.
_SEGMENT_EXPRS = (
    "first_sid + i AS sid",
    "geom[i].lng AS lng1",
    "geom[i].lat AS lat1",
    "geom[i + 1].lng AS lng2",
    "geom[i + 1].lat AS lat2",
)


def parse_fixes(path_column: str) -> Column:
    """Parse a JSON-encoded path into (lng, lat, status) structs; status is ok, zero or unusable."""

    @arrow_udf("array<struct<lng:double,lat:double,status:string>>")
    def read_fixes(json_strings: pa.Array) -> pa.Array:
        fixes = paths.read_fixes(json_strings)
        status_codes = np.select([fixes.is_ok(), fixes.is_zero], [0, 1], 2)
        fix_structs = ragged.to_structs(
            lng=pa.array(fixes.lng, from_pandas=True),
            lat=pa.array(fixes.lat, from_pandas=True),
            status=pa.array(["ok", "zero", "unusable"]).take(status_codes),
        )
        return ragged.to_lists(
            np.bincount(fixes.path_no, minlength=len(json_strings)), fix_structs
        )

    return read_fixes(path_column)


def explode_fixes(records: DataFrame) -> DataFrame:
    """Explode each record's path into one row per fix, with its 1-based index and status."""
    configure_arrow_batch_size(records.sparkSession, GEOMETRY_BATCH_SIZE)
    fixes = records.select(
        *TRIP_KEY, posexplode(parse_fixes("path")).alias("position", "fix")
    )
    return fixes.selectExpr(*TRIP_KEY, "position + 1 AS idx", "fix.*")


def build_routes(records: DataFrame) -> DataFrame:
    """Build one row per trip, with its ``track`` and the minimum ``city`` among its records.

    A track holds the valid fixes as ``geom``, which may be empty, and the segment ``lengths`` and
    ``speeds``, rounded to 0.1 m and 0.1 km/h. Records are deduplicated before the shuffle and
    parsed once. Fixes from different paths of the same trip are merged. Jobs call this through
    ``stretches.Stretches``, which first separates out trips too large to collect into one row.
    """
    configure_arrow_batch_size(records.sparkSession, GEOMETRY_BATCH_SIZE)
    trips = records.groupBy(*TRIP_KEY).agg(
        *exprs("collect_set(path) AS paths", "min(city) AS city")
    )
    return trips.select(*TRIP_KEY, "city", _parse_track("paths"))


def routes_by_record(records: DataFrame) -> DataFrame:
    """Build one route per record. A stateless, shuffle-free variant of ``build_routes``."""
    configure_arrow_batch_size(records.sparkSession, GEOMETRY_BATCH_SIZE)
    return records.select(*TRIP_KEY, "city", _parse_track("array(path)"))


def drop_empty(routes: DataFrame) -> DataFrame:
    """Drop routes with no valid fixes and add an ``n_points`` column."""
    return with_columns_no_pushdown(routes, n_points=expr("track.n_points")).where(
        "n_points > 0"
    )


def split_segments(routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per pair of consecutive fixes, including jumps, with its length and speed."""
    exploded = _flatten_track(routes).selectExpr(
        "*", "posexplode_outer(lengths) AS (i, segment_length)"
    )
    return exploded.where("i IS NOT NULL").selectExpr(
        *TRIP_KEY,
        *_SEGMENT_EXPRS,
        "segment_length",
        "speeds[i] AS segment_speed_kmh",
        *extra_columns,
    )


def drop_jumps(segments: DataFrame, jump_m: float = JUMP_M) -> DataFrame:
    """Filter out GPS jumps, keeping only segments shorter than ``jump_m`` metres."""
    return segments.where(f"segment_length < {jump_m}")


def split_legs(routes: DataFrame, jump_m: float = JUMP_M) -> DataFrame:
    """Split routes into legs: one row per short, contiguous run of non-jump segments, with bounds.

    A leg holds arrays of ``lngs``, ``lats``, ``lengths`` and ``speeds``, starting at ``first_sid``.
    It is a quarter of the size of the equivalent segment rows, so spatial joins shuffle legs.
    """

    @arrow_udf(f"array<struct<{_LEG_FIELDS}>>")
    def build_legs(tracks: pa.Array) -> pa.Array:
        return kernel.split_legs(tracks, jump_m, _SEGMENTS_PER_LEG)

    configure_arrow_batch_size(routes.sparkSession, GEOMETRY_BATCH_SIZE)
    return explode_with_position(routes, TRIP_KEY, build_legs("track")).selectExpr(
        *TRIP_KEY, "item.*"
    )


def packed_legs(routes: DataFrame, jump_m: float = JUMP_M) -> DataFrame:
    """Return ``split_legs`` rows with packed coordinates and speeds, for distance joins only."""

    @arrow_udf(f"array<struct<{_PACKED_LEG_FIELDS}>>")
    def build_packed_legs(tracks: pa.Array) -> pa.Array:
        return kernel.pack_legs(kernel.split_legs(tracks, jump_m, _SEGMENTS_PER_LEG))

    configure_arrow_batch_size(routes.sparkSession, GEOMETRY_BATCH_SIZE)
    return explode_with_position(
        routes, TRIP_KEY, build_packed_legs("track")
    ).selectExpr(*TRIP_KEY, "item.*")


def clean_routes(routes: DataFrame, jump_m: float = JUMP_M) -> DataFrame:
    """Remove GPS jumps and return each route's ordered ``segments``, start hour, length and bounds.

    Trips with no remaining segments are dropped. Building ``segments`` is expensive, so only the
    bounds depend on it, and queries that select neither avoid the cost.
    """
    valid_indices = (
        f"filter(sequence(0, size(lengths)), i -> get(lengths, i) < {jump_m})"
    )
    length_tenths = (
        f"aggregate(kept, 0L, (total, i) -> total + {to_tenths('lengths[i]')})"
    )
    cleaned = (
        with_columns_no_pushdown(_flatten_track(routes), kept=expr(valid_indices))
        .where("size(kept) > 0")
        .selectExpr(
            *TRIP_KEY,
            "city",
            "hour(started_at) AS hour",
            "n_points",
            "size(kept) AS n_segments",
            f"{length_tenths} / 10D AS length_filtered",
            "geom[kept[0]] AS start_point",
            "geom[element_at(kept, -1) + 1] AS end_point",
            f"transform(kept, i -> struct({', '.join(_SEGMENT_EXPRS)})) AS segments",
            "first_sid + kept[0] AS first_sid",
        )
    )
    lng1, lat1, lng2, lat2 = (f"segments.{name}" for name in EDGE_ENDPOINT_COLUMNS)
    return cleaned.selectExpr(
        "*",
        f"least(array_min({lng1}), array_min({lng2})) AS west",
        f"least(array_min({lat1}), array_min({lat2})) AS south",
        f"greatest(array_max({lng1}), array_max({lng2})) AS east",
        f"greatest(array_max({lat1}), array_max({lat2})) AS north",
    )


def endpoints(cleaned_routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a ``start`` and an ``end`` row per clean route, passing through ``extra_columns``."""
    stack_args = (
        "'start', start_point.lng, start_point.lat, 'end', end_point.lng, end_point.lat"
    )
    return cleaned_routes.selectExpr(
        *TRIP_KEY, *extra_columns, f"stack(2, {stack_args}) AS (point_type, lng, lat)"
    )


def attach_recorded_times(segments: DataFrame, records: DataFrame) -> DataFrame:
    """Left join record timestamps onto segments by trip id, with one row per matching record.

    Duplicate records are collapsed to one row with a count before the join and exploded after it.
    """
    record_counts = records.groupBy(*TRIP_KEY).count().selectExpr("*", "0 AS spread")
    # Segments with a null trip id never match, so salt their join key to avoid skew.
    salt_expr = "IF(trip_id IS NULL, hash(started_at, finished_at, sid), 0) AS spread"
    joined = segments.selectExpr("trip_id", "sid", "segment_length", salt_expr).join(
        record_counts, ["trip_id", "spread"], "left"
    )
    exploded = joined.selectExpr(
        "*", "explode(sequence(1, coalesce(count, 1))) AS copy"
    )
    return exploded.selectExpr(
        "trip_id", "sid", "segment_length", "started_at", "finished_at"
    )


def _parse_track(paths_expr: str) -> Column:
    @arrow_udf(TRACK_FIELDS)
    def read_track(paths_by_trip: pa.Array, duration_micros: pa.Array) -> pa.Array:
        return kernel.read(paths_by_trip, ragged.to_numpy(duration_micros.fill_null(0)))

    return read_track(*exprs(paths_expr, TRIP_DURATION_MICROS)).alias("track")


def _flatten_track(routes: DataFrame) -> DataFrame:
    return routes.selectExpr(*TRIP_KEY, "city", "track.*")
