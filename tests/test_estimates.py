"""Test approximate queries and models against their accuracy bounds and invariants."""

import datetime
import math
import os
import random
import statistics
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.ml import PipelineModel

from tests.brute_force import geometry
from tests.brute_force.world import (
    ZOOMS,
    box_of,
    group_by_key,
    duration_seconds,
    non_null_speeds,
)
from tests.support import (
    create_input_df,
    assert_same_rows,
    offset_point,
    box,
    make_trip_record,
    rows_of,
    way,
)
from tripgrid.models import demand, parking
from tripgrid.operators import map_matching, sketches, tracks, ways
from tripgrid.plans.warehouse import Warehouse
from tripgrid.queries import estimates, roads


def assert_close_counts(result_df, exact_counts):
    estimated_counts = {row[:-1]: row[-1] for row in rows_of(result_df)}
    assert estimated_counts.keys() == exact_counts.keys()
    for key, n in exact_counts.items():
        assert abs(estimated_counts[key] - n) <= (max(0.05 * n, 1) if n else 0)


def error_relative_to_baseline(rows):
    """Return the test MAE of (split, observed, predicted) rows relative to a training-median baseline."""
    assert all(0 < predicted < math.inf for _, _, predicted in rows)
    median = statistics.median(
        observed for split, observed, _ in rows if split == "train"
    )
    test_rows = [row[1:] for row in rows if row[0] == "test"]
    assert len(test_rows) >= 500
    return sum(abs(o - p) for o, p in test_rows) / sum(
        abs(o - median) for o, _ in test_rows
    )


def test_usage_sketches_merge_over_date_range(spark, data_dir, world, tmp_path):
    estimated_df = roads.road_usage_approx(spark, data_dir, tmp_path)
    assert_close_counts(
        estimated_df, {piece[:2]: count for piece, (count, _) in world.stats.items()}
    )

    june = datetime.date(2024, 6, 1), datetime.date(2024, 6, 30)
    sketches_df = Warehouse(spark, tmp_path)["road_usage_sketches"].read()
    june_trips = {
        trip for trip in world.clean if trip[1] and june[0] <= trip[1].date() <= june[1]
    }
    exact_counts = {
        piece[:2]: len(ids)
        for piece, matched in world.matches.items()
        if (ids := {trip[0] for trip, *_ in matched if trip in june_trips} - {None})
    }
    assert_close_counts(sketches.estimate_usage(sketches_df, june), exact_counts)


def test_speed_quantiles(spark, data_dir, world):
    speeds_by_piece = {
        piece[:2]: non_null_speeds(matched) for piece, matched in world.matches.items()
    }
    assert_same_rows(
        roads.road_speed_quantiles_approx(spark, data_dir),
        [
            (*k, len(v), *np.quantile(v, (0.15, 0.5, 0.85)) / 10)
            for k, v in speeds_by_piece.items()
            if v
        ],
    )


def test_speed_model_beats_median_baseline_and_is_saved(
    spark, data_dir, world, tmp_path
):
    rows = rows_of(estimates.road_speed_model(spark, data_dir, tmp_path))
    observed = {
        p[:2]: kmh if kmh > 0 and n >= 5 else None
        for p, (n, kmh) in world.stats.items()
    }
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (
                *piece,
                ("train" if piece[0] % 5 else "test") if speed else "unlabelled",
                speed,
            )
            for piece, speed in observed.items()
        ],
    )
    assert error_relative_to_baseline([row[2:] for row in rows]) <= 0.85
    report = Warehouse(spark, tmp_path)["road_speed_model_report"].read().first()
    assert (
        report.model_mae < report.median_mae
        and PipelineModel.load(report.model_path).stages
    )


def test_duration_model_halves_median_baseline_error(spark, data_dir, world, tmp_path):
    rows = rows_of(estimates.trip_duration_model(spark, data_dir, tmp_path))
    assert Counter(row[:3] for row in rows) == Counter(world.clean.keys())
    for *trip, split, observed, _ in rows:
        if 0 < (duration_seconds(trip) or 0) <= 3600:
            assert (split == "train") == (trip[1] < datetime.datetime(2024, 6, 17))
            assert observed == float(duration_seconds(trip))
        else:
            assert (split, observed) == ("unlabelled", None)
    assert error_relative_to_baseline([row[3:] for row in rows]) <= 0.5
    median = statistics.median(row[4] for row in rows if row[3] == "train")
    baseline_mae = statistics.fmean(
        abs(row[4] - median) for row in rows if row[3] == "test"
    )
    report = Warehouse(spark, tmp_path)["trip_duration_model_report"].read().first()
    assert math.isclose(report.median_mae, baseline_mae)


def test_forecast_beats_both_baselines_without_data_leakage(
    spark, data_dir, world, tmp_path
):
    rows = rows_of(estimates.city_demand_forecast(spark, data_dir, tmp_path))
    start = datetime.datetime(2024, 6, 24)
    one_hour = datetime.timedelta(hours=1)
    required_columns = ("trip_id", "city", "started_at")
    records = [
        row
        for row in world.table("routes_raw")
        if None not in map(row.get, required_columns)
    ]
    hourly_trips = {
        (r["city"], (r["started_at"] - start) // one_hour, r["trip_id"])
        for r in records
    }
    counts = Counter(trip[:2] for trip in hourly_trips)
    cities = {city for city, hour in counts if -7 * 168 <= hour < 0}
    expected = [
        (c, start + h * one_hour, counts[c, h]) for c in cities for h in range(168)
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    report = Warehouse(spark, tmp_path)["demand_forecast_report"].read().first()
    assert math.isclose(
        report.predicted_sse, sum((row[2] - row[3]) ** 2 for row in rows)
    )
    assert report.predicted_sse < report.mean_sse < report.last_week_sse

    history_df = create_input_df(
        spark, "routes_raw", [r for r in records if r["started_at"] < start]
    )
    forecast_df = demand.forecast_week(history_df, start.date(), 7)
    forecast_df = forecast_df.select("city", "hour_start", "predicted_trips")
    assert_same_rows(forecast_df, [(*row[:2], row[3]) for row in rows])


def test_forecast_beats_mean_baseline_by_margin_on_larger_dataset(spark, tmp_path):
    large_data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    rows = rows_of(estimates.city_demand_forecast(spark, str(large_data_dir), tmp_path))
    report = Warehouse(spark, tmp_path)["demand_forecast_report"].read().first()
    assert (
        sum(row[2] for row in rows) >= 2000
        and report.predicted_sse <= 0.97 * report.mean_sse
    )


def assert_converged(sites, points):
    site_numbers, totals, lng, lat, cluster_sizes = zip(*sorted(sites))
    centroids, points = np.array(lng) + 1j * np.array(lat), np.array(points) @ [1, 1j]
    assert site_numbers == tuple(range(1, min(20, len(set(points))) + 1))
    assert set(totals) == {len(points)} and np.array_equal(
        centroids, np.unique(centroids)
    )
    nearest = np.abs(points[:, None] - centroids).argmin(axis=1)
    assert tuple(np.bincount(nearest)) == cluster_sizes and min(cluster_sizes) >= 1
    means = np.array([points[nearest == i].mean() for i in range(len(centroids))])
    current_sse, next_sse = (
        (np.abs(points - centres[nearest]) ** 2).sum() for centres in (centroids, means)
    )
    assert next_sse >= 0.98 * current_sse


def test_parking_sites_converge_in_every_city(spark, data_dir, world):
    rows = rows_of(estimates.parking_sites_fit(spark, data_dir))
    sites_by_city = group_by_key(rows, lambda row: row[0], lambda row: row[1:])
    all_points = [endpoint.point for endpoint in world.endpoints]
    for city in world.table("city_boxes"):
        if points := [
            point
            for point in all_points
            if geometry.intersects_viewport(point * 2, box_of(city))
        ]:
            assert_converged(sites_by_city.pop(city["city"]), points)
    assert not sites_by_city


def test_parking_sites_converge_on_dense_cluster_with_sparse_points(spark):
    rng = np.random.default_rng(6)
    points = np.vstack(
        [rng.normal(0, 1e-4, (6000, 2)), rng.normal(0, 0.05, (300, 2))]
    ).tolist()
    city_df = create_input_df(
        spark, "city_boxes", [box((-1.0, -1.0), (1.0, 1.0), city="Origin")]
    )
    sites_df = parking.fit_sites(
        spark.createDataFrame(points, "lng double, lat double"), city_df
    )
    assert_converged([row[1:] for row in rows_of(sites_df)], points)


def test_outliers_get_their_own_parking_sites(spark):
    outliers = [[0.9, 0.9], [0.9, 0.8], [0.8, 0.9]]
    points = np.random.default_rng(7).normal(0, 1e-4, (20_000, 2)).tolist() + outliers
    city_df = create_input_df(
        spark, "city_boxes", [box((-1.0, -1.0), (1.0, 1.0), city="Origin")]
    )
    sites_df = parking.fit_sites(
        spark.createDataFrame(points, "lng double, lat double"), city_df
    )
    sites = [row[1:] for row in rows_of(sites_df)]
    assert_converged(sites, points)
    assert {site[2:4] for site in sites} > set(map(tuple, outliers))


def test_matched_paths_are_connected_and_lie_on_roads(spark, data_dir, world):
    lines = {road.way_id: road.line for road in world.roads}
    rows = rows_of(roads.trip_map_matching(spark, data_dir))
    ranges_by_trip = group_by_key(
        {row[:5] for row in rows}, lambda leg: leg[:3], lambda leg: leg[3:]
    )
    assert (
        ranges_by_trip.keys()
        == {segment.trip for segment in world.segments}
        >= world.clean.keys()
    )
    for trip, fix_ranges in ranges_by_trip.items():
        first_fixes, last_fixes = zip(*sorted(fix_ranges))
        assert (*first_fixes, len(world.routes[trip])) == (1, *last_fixes)

    matched = [row for row in rows if row[5] == "matched"]
    legs = group_by_key(matched, lambda row: row[:4], lambda row: row[6:])
    for steps in map(sorted, legs.values()):
        assert [step[0] for step in steps] == list(range(1, len(steps) + 1))
        assert all(a[5:] == b[3:5] and a[1] <= b[1] for a, b in pairwise(steps))
        for _, _, way_id, *endpoints in steps:
            assert geometry.point_to_line_distance(endpoints[:2], lines[way_id]) < 1e-9
            assert geometry.point_to_line_distance(endpoints[2:], lines[way_id]) < 1e-9
    on_road_trips = {
        segment.trip for matched in world.matches.values() for segment in matched
    }
    assert len(on_road_trips & {leg[:3] for leg in legs}) >= 0.97 * len(on_road_trips)


def test_map_matching_recovers_true_path_near_parallel_road(spark):
    streets = [
        way(
            1,
            [
                offset_point(0, 0),
                offset_point(0, 10),
                offset_point(0, 20),
                offset_point(0, 30),
            ],
        ),
        way(2, [offset_point(0, 20), offset_point(0.3, 20), offset_point(30, 20)]),
        way(3, [offset_point(0, 10), offset_point(-9, 10)]),
        way(4, [offset_point(1.5, 2), offset_point(1.5, 18)]),
    ]
    true_path = [(0, i) for i in range(1, 20)] + [(i, 20) for i in range(1, 29, 2)]
    noise = random.Random(7).gauss
    noisy_tracks = [
        [offset_point(x + noise(0, 0.6), y + noise(0, 0.3)) for x, y in true_path]
        for _ in range(20)
    ]
    records_df = create_input_df(
        spark,
        "routes_raw",
        [make_trip_record(str(i), t) for i, t in enumerate(noisy_tracks)],
    )
    elements_df = create_input_df(spark, "osm_elements", streets)
    city_ways_df = ways.filter_ways(elements_df).selectExpr("*", "'Testville' AS city")
    steps_df = map_matching.match_routes(
        tracks.build_routes(records_df), ways.as_roads(city_ways_df)
    )
    expected = [
        (str(i), 1, *step) for i in range(20) for step in enumerate([1, 1, 2, 2], 1)
    ]
    assert_same_rows(
        steps_df.select("trip_id", "first_fix", "step_no", "way_id"), expected
    )


def test_unmatched_legs_report_failure_reason(spark):
    streets = [
        way(1, [offset_point(0, 0), offset_point(0, 10)]),
        way(2, [offset_point(0, 14), offset_point(0, 20)]),
    ]
    track = [
        offset_point(0, north) for north in (7, 9, 11.5, 13, 15, 19, 21, 23, 25, 90)
    ]
    points_by_trip = {
        "ride": track,
        "parked": [offset_point(0, 5)] * 3,
        "far": [offset_point(90, 0)] * 2,
    }
    records = [
        make_trip_record(trip_id, points) for trip_id, points in points_by_trip.items()
    ]
    city_ways_df = ways.filter_ways(create_input_df(spark, "osm_elements", streets))
    steps_df = map_matching.match_routes(
        tracks.build_routes(create_input_df(spark, "routes_raw", records)),
        ways.as_roads(city_ways_df.selectExpr("*", "'Testville' AS city")),
    )
    assert_same_rows(
        steps_df.select("trip_id", "first_fix", "last_fix", "status", "way_id"),
        [
            ("ride", 1, 3, "matched", 1),
            ("ride", 3, 4, "unconnected", None),
            ("ride", 4, 7, "matched", 2),
            ("ride", 7, 9, "off_road", None),
            ("ride", 9, 10, "jump", None),
            ("parked", 1, 3, "matched", 1),
            ("far", 1, 2, "off_road", None),
        ],
    )
