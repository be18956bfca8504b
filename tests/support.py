"""Helpers for building rows and comparing results."""

import datetime
import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripgrid.schemas import INPUT_SCHEMAS

BASE_LNG, BASE_LAT = 37.6, 55.75
BASE_TIMESTAMP = datetime.datetime(2024, 6, 3, 10)


def offset_point(east, north):
    """Return a (lng, lat) point offset from the base point, with offsets in 1e-4 degrees."""
    return round(BASE_LNG + east / 1e4, 9), round(BASE_LAT + north / 1e4, 9)


def northward_points(*offsets, east=0):
    return [offset_point(east, offset) for offset in offsets]


def to_path_json(points):
    return json.dumps(
        {"coordinates": [{"lat": lat, "lng": lng} for lng, lat in points]}
    )


def make_trip_record(
    trip_id,
    points,
    seconds=9,
    started_at=BASE_TIMESTAMP,
    city="Testville",
    **extra_fields,
):
    """Build a raw trip record. ``points`` may be a list of points, a raw path string or None."""
    has_timing = started_at is not None and seconds is not None
    return {
        "trip_id": trip_id,
        "path": to_path_json(points) if isinstance(points, list) else points,
        "started_at": started_at,
        "finished_at": (
            started_at + datetime.timedelta(seconds=seconds) if has_timing else None
        ),
        "city": city,
        **extra_fields,
    }


def way(way_id, points, highway="residential", **tags):
    geometry = points and [
        point and {"lon": point[0], "lat": point[1]} for point in points
    ]
    return {
        "id": way_id,
        "type": "way",
        "tags": {"highway": highway, **tags},
        "geometry": geometry,
    }


def make_way_edit(way_id, version, points=None, **tags):
    """Build an OSM way change record: a modification, or a deletion if there are no points."""
    state = way(way_id, points, **tags) if points else {}
    return {
        "way_id": way_id,
        "way_version": version,
        "change_kind": "modify" if points else "delete",
        "changed_at": BASE_TIMESTAMP,
        "tags": state.get("tags"),
        "geometry": state.get("geometry"),
    }


def box(south_west, north_east, **extra_fields):
    return dict(
        zip(("west", "south", "east", "north"), (*south_west, *north_east)),
        **extra_fields,
    )


def create_arrow_table(table, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    )


def create_input_df(spark, table, rows):
    """Create a DataFrame from rows using the given input table's schema."""
    return spark.createDataFrame(create_arrow_table(table, rows), INPUT_SCHEMAS[table])


def append_parquet_file(data_dir, table, rows):
    """Write rows as a new Parquet part file in an input table's directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()


def rows_of(df):
    """Collect a DataFrame's rows as plain tuples, converting nested values to tuples too."""
    return [_normalise_value(row) for row in df.toArrow().to_pylist()]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing for float rounding error."""
    actual, expected = (
        sorted(
            rows_of(rows) if hasattr(rows, "toArrow") else map(_normalise_value, rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert len(actual) == len(
        expected
    ), f"first difference (actual, expected): {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as (actual, expected): {mismatches[:3]}"


def _normalise_value(value):
    if isinstance(value, (dict, list, tuple)):
        return tuple(
            map(_normalise_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def _order(row):
    exact_values = [
        str(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [round(value, 8) for value in row if isinstance(value, float)]


def _is_close(a, b):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    is_float = isinstance(a, float) and isinstance(b, float)
    return is_float and math.isclose(a, b, rel_tol=1e-9, abs_tol=3e-8)
