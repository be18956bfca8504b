"""Test that streaming results match batch results regardless of arrival order, batching and restarts."""

import datetime
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force.answers import EXPECTED_RESULTS
from tests.brute_force.world import ReferenceDataset
from tests.odd_rows import make_edge_case_rows
from tests.support import (
    BASE_TIMESTAMP,
    append_parquet_file,
    assert_same_rows,
    offset_point,
    northward_points,
    make_trip_record,
)
from tripgrid.queries import live
from tripgrid.sources.locations import Location


@pytest.mark.parametrize(
    "query, source",
    [
        (live.stream_trips_ingest, "routes_raw"),
        (live.stream_routes_clean, "routes_raw"),
        (live.stream_roads_stat, "routes_raw"),
        (live.stream_hourly_trips, "routes_raw"),
        (live.stream_endpoint_cells, "routes_raw"),
        (live.stream_road_tile_requests, "tile_requests"),
    ],
)
def test_stream_handles_out_of_order_rows_duplicates_and_crash(
    spark, tmp_path, monkeypatch, query, source
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    tables = make_edge_case_rows()
    for table in ("osm_elements", "city_boxes"):
        append_parquet_file(input_dir, table, tables[table])
    rows = random.Random(5).sample(tables[source], len(tables[source]))
    first_batch = rows[: 2 * len(rows) // 3]
    second_batch = rows[len(rows) // 3 :]
    if source == "routes_raw":
        # Late-arriving paths turn every segment of "undone" into a GPS jump and change the geometry of "bent".
        first_batch += [
            make_trip_record("undone", northward_points(0, 1)),
            make_trip_record("bent", northward_points(0, 1, 2)),
        ]
        second_batch += [
            make_trip_record("undone", [offset_point(90, 0), offset_point(90, 1)]),
            make_trip_record("bent", northward_points(1, east=1)),
        ]

    append_parquet_file(input_dir, source, first_batch)
    assert_same_rows(
        query(spark, input_dir, output_dir),
        EXPECTED_RESULTS[query.__name__](ReferenceDataset(input_dir)),
    )

    def commit_then_crash(location, text, commit=Location.create_text):
        commit(location, text)
        raise InterruptedError

    append_parquet_file(input_dir, source, second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "create_text", commit_then_crash)
        query(spark, input_dir, output_dir)
    assert_same_rows(
        query(spark, input_dir, output_dir),
        EXPECTED_RESULTS[query.__name__](ReferenceDataset(input_dir)),
    )


def test_micro_batch_prunes_unaffected_date_partitions(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    days = [BASE_TIMESTAMP - datetime.timedelta(days_ago) for days_ago in range(10)]
    append_parquet_file(
        input_dir,
        "routes_raw",
        [make_trip_record("old", northward_points(0, 1), 9, day) for day in days],
    )
    live.stream_routes_clean(spark, input_dir, output_dir)
    unaffected_files = list(
        tmp_path.glob("out/routes_raw/*/start_date=2024-05-*/*.parquet")
    )
    for file in unaffected_files:
        file.write_bytes(b"spoiled on purpose, so that reading it fails")

    append_parquet_file(
        input_dir,
        "routes_raw",
        [
            make_trip_record(trip_id, northward_points(0, 1))
            for trip_id in ("old", "new")
        ],
    )
    assert (
        len(unaffected_files) == 7
        and live.stream_routes_clean(spark, input_dir, output_dir).count() == 11
    )
