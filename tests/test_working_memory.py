"""A worker's arrays stay small, however crowded its district or large its batch."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    offset_point,
    northward_points,
    to_path_json,
    make_trip_record,
    way,
)
from tripgrid.kernels import proximity, tallies
from tripgrid.kernels.histograms import Histograms
from tripgrid.kernels.ragged import Lines
from tripgrid.kernels.tracks import measure
from tripgrid.operators import (
    districts,
    matching,
    road_pieces,
    road_reports,
    road_stats,
    tracks,
)
from tripgrid.plans.layers import Layers
from tripgrid.queries import roads

N_TRIPS, N_SEGMENTS, N_WAYS = 80, 200, 400
CITY = {"city": "Testville", "west": 37, "south": 55, "east": 38, "north": 56}


def measure_peak_memory_mb(function, *arguments):
    tracemalloc.start()
    try:
        return function(*arguments), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def one_group(legs, lines, *_, **__):
    """Stands in for a grouping: runs the kernel here, and returns its rows with its peak."""
    legs = legs.selectExpr("*", "IF(trip_id = 'heavy', trip_id, NULL) AS scattered_id")
    sides = legs.toArrow(), lines.toArrow()
    return SimpleNamespace(
        applyInArrow=lambda kernel, _: measure_peak_memory_mb(kernel, *sides)
    )


@pytest.fixture(scope="module")
def square(spark, tmp_path_factory):
    """Legs and pieces of a made-up square where every segment is near every way, and one stray."""
    folder = tmp_path_factory.mktemp("square")
    pacing = [offset_point(1, 1 + step % 2 / 5) for step in range(N_SEGMENTS + 1)]
    trips = [
        make_trip_record(f"t{i}", pacing, seconds=N_SEGMENTS) for i in range(N_TRIPS)
    ]
    append_parquet_file(
        folder,
        "routes_raw",
        [*trips, make_trip_record("stray", [offset_point(50, 0), offset_point(50, 1)])],
    )
    ways = [
        way(i, [offset_point(1 + i % 20 / 50, 1), offset_point(1 + i // 20 / 50, 1.5)])
        for i in range(N_WAYS)
    ]
    append_parquet_file(folder, "osm_elements", ways)
    append_parquet_file(folder, "city_boxes", [CITY])
    return Layers(spark, str(folder)).legs_and_pieces()


@pytest.fixture
def street(tmp_path):
    """An input folder with one made-up way of many pieces, which one id rides twice in a day."""
    points = northward_points(*range(20))
    append_parquet_file(
        tmp_path,
        "routes_raw",
        [make_trip_record("t", points, seconds) for seconds in (60, 90)],
    )
    append_parquet_file(tmp_path, "osm_elements", [way(1, points)])
    append_parquet_file(tmp_path, "city_boxes", [CITY])
    return str(tmp_path)


@pytest.fixture
def kernels(monkeypatch):
    """The functions behind the Arrow UDFs that a test's operators define, by name."""
    found, arrow_udf = {}, F.arrow_udf

    def remember(kernel):
        found[kernel.__name__] = kernel
        return kernel

    monkeypatch.setattr(
        F, "arrow_udf", lambda kind: lambda f: arrow_udf(remember(f), kind)
    )
    return found


def test_finding_unmatched_segments_keeps_no_pairs(square, monkeypatch):
    monkeypatch.setattr(districts, "around_legs", one_group)
    found, peak_mb = matching.unmatched_segments(*square)
    assert found["trip_id"].to_pylist() == ["stray"]
    assert peak_mb < 30


def test_passes_are_reduced_block_by_block_and_stay_whole(square):
    found, peak_mb = matching.passes(*square, grouping=one_group)
    assert len(found) == N_TRIPS * N_WAYS
    for name, value in (
        ("n_segments", N_SEGMENTS),
        ("first_sid", 1),
        ("last_sid", N_SEGMENTS),
    ):
        assert found[name].unique().to_pylist() == [value]
    assert peak_mb < 80


@pytest.mark.parametrize(
    "trip_id, n_ids", [("trip_id", N_TRIPS), ("'heavy'", 1), ("NULL", 0)]
)
def test_tallies_are_made_block_by_block_and_add_up(
    spark, square, monkeypatch, trip_id, n_ids
):
    monkeypatch.setattr(districts, "around_lines", one_group)
    legs = square[0].selectExpr("* EXCEPT (trip_id)", f"STRING({trip_id}) AS trip_id")
    partial, peak_mb = road_stats.compute_partial_stats(legs, square[1])
    summary = road_stats.merge_partial_stats(
        spark.createDataFrame(partial), {"median": 0.5}
    )
    assert_same_rows(
        summary, [(i, 1, n_ids, N_TRIPS * N_SEGMENTS, 7.9) for i in range(N_WAYS)]
    )
    assert peak_mb < 80


def test_long_histograms_are_added_up_a_few_at_a_time():
    n_rows, n_bins = 3000, 300
    bins = np.tile(np.arange(n_bins), n_rows)
    speeds, counts = Histograms(
        np.full(n_rows, n_bins), bins, np.ones_like(bins)
    ).to_arrow()
    labels = {
        "key": np.arange(n_rows) // 1000,
        "scattered_id": pa.nulls(n_rows, pa.string()),
    }
    batch = pa.record_batch(
        {**labels, "n_trips": [1] * n_rows, "speeds": speeds, "counts": counts}
    )
    batches, peak_mb = measure_peak_memory_mb(list, tallies.add_up([batch], ["key"]))
    added = pa.concat_batches(batches)
    assert added["n_trips"].to_pylist() == [1000] * 3
    assert tallies.get_speed_histograms(added).counts.tolist() == [1000] * 3 * n_bins
    assert peak_mb < 20


def test_weekly_usage_gets_a_pass_per_way_and_not_per_piece(spark, street, monkeypatch):
    assert_same_rows(
        roads.road_usage_weekly_change(spark, street).select("trip_count"), [(1,)]
    )
    monkeypatch.setattr(road_reports, "weekly_change", lambda passes, _: passes)
    passes = roads.road_usage_weekly_change(spark, street)
    assert_same_rows(passes.select("way_id", "n_segments"), [(1, 19), (1, 19)])


def test_long_roads_are_cut_a_few_at_a_time(spark, street, kernels):
    road_pieces.split_roads(Layers(spark, street).roads)
    geoms = pa.array(
        [[{"lng": lng, "lat": lat} for lng, lat in northward_points(0, 40, 90)]]
        * 10_000
    )
    pieces, peak_mb = measure_peak_memory_mb(kernels["cut"], geoms)
    assert pieces.equals(pa.concat_arrays([kernels["cut"](geoms[:1])] * len(geoms)))
    assert peak_mb < 2 * pieces.nbytes / 2**20


def test_daily_usage_gets_a_pass_per_id_and_day(spark, street, monkeypatch):
    days = roads.road_trips_per_day(spark, street).select("trips_per_day", "peak_trips")
    assert_same_rows(days, [(1.0, 1)] * 11)
    monkeypatch.setattr(road_reports, "trips_per_day", lambda passes, *_: passes)
    assert roads.road_trips_per_day(spark, street).count() == 11


def test_one_very_long_track_is_measured_in_slices():
    sizes, one = np.array([400_000]), np.array([1])
    line = Lines(sizes, *np.tile(np.transpose(northward_points(0, 1)), 200_000))
    track, peak_mb = measure_peak_memory_mb(
        measure, line, (sizes - 1) * 3_000_000, one, sizes
    )
    assert track.field("lengths").flatten().to_pylist() == [11.1] * 399_999
    assert peak_mb < 30


def test_a_large_batch_of_trips_is_parsed_a_few_at_a_time(spark, street, kernels):
    tracks.build_routes(Layers(spark, street).input("routes_raw"))
    paths = pa.array([[to_path_json(northward_points(*range(400)))], [], [None]] * 3000)
    micros = pa.array([60_000_000, None, 1] * 3000)
    found, peak_mb = measure_peak_memory_mb(kernels["read_track"], paths, micros)
    assert found.equals(
        pa.concat_arrays([kernels["read_track"](paths[:3], micros[:3])] * 3000)
    )
    assert peak_mb < 2 * found.nbytes / 2**20


def test_links_between_crossing_lines_do_not_pile_up():
    n_lines = 2500
    sides = np.outer(np.arange(1, n_lines + 1), [1e-8, -1e-8]).ravel()
    star = Lines(np.full(n_lines, 2), sides, np.tile([1e-4, -1e-4], n_lines))
    level = np.arange(n_lines) // 2400
    least, peak_mb = measure_peak_memory_mb(proximity.connected, star, level, 1e-12)
    assert least.tolist() == (level * 2400).tolist()
    assert peak_mb < 70
