"""Keys, geometry types and the schemas of the input tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Operators reuse trip ids, so the key includes both timestamps. Any key column may be null.
TRIP_KEY = ("trip_id", "started_at", "finished_at")
ROAD_KEY = ("city", "way_id")
PIECE_KEY = ("way_id", "segment_id")
TILE_KEY = ("z", "x", "y")
BOUNDS_COLUMNS = ("west", "south", "east", "north")
EDGE_ENDPOINT_COLUMNS = ("lng1", "lat1", "lng2", "lat2")

LINE_TYPE = "array<struct<lng:double,lat:double>>"
BOUNDS_DDL = "west double, south double, east double, north double"

TRIP_RECORD_DDL = (
    "trip_id string, path string, started_at timestamp_ntz, finished_at timestamp_ntz"
)
_WAY_STATE_DDL = (
    "tags map<string,string>, geometry array<struct<lat:double,lon:double>>"
)

INPUT_SCHEMAS = {
    "routes_raw": f"{TRIP_RECORD_DDL}, city string",
    "route_updates": f"{TRIP_RECORD_DDL}, city string, delivered_at timestamp_ntz",
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
    "osm_elements": f"id bigint, type string, {_WAY_STATE_DDL}",
    "osm_changes": (
        "way_id bigint, way_version int, change_kind string, changed_at timestamp_ntz, "
        f"{_WAY_STATE_DDL}"
    ),
    "osm_files": "file_path string, body string",
    "city_boxes": f"city string, {BOUNDS_DDL}",
    "city_groups": (
        "name string, cities array<struct<id:string,name:string,bounds:array<array<double>>>>"
    ),
    "map_views": f"view_id bigint, layer string, slider_hour int, {BOUNDS_DDL}",
    "map_probes": "probe_id bigint, layer string, slider_hour int, lng double, lat double",
    "tile_requests": (
        "request_id bigint, requested_at timestamp_ntz, layer string, z int, x int, y int"
    ),
}


class SchemaError(ValueError):
    """Raised when an input table is missing a column or a column has the wrong type."""


def get_columns_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the DDL for ``columns``, for use in an output schema that passes them through."""
    types = dict(df.dtypes)
    return ", ".join(f"{name} {types[name]}" for name in columns)


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each column in ``types`` that is missing from ``df`` as a typed null."""
    missing = (name for name in types if name not in df.columns)
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {types[name]}) AS {name}" for name in missing)
    )


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table``, or raise ``SchemaError`` listing all mismatches."""
    expected_schema = StructType.fromDDL(INPUT_SCHEMAS[table])
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(*expected_schema.names)
