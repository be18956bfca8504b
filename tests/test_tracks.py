"""Tests for segmentation and route cleaning, using small trips with hand-computed results."""

import datetime

import pytest

from tests.support import (
    create_input_df,
    assert_same_rows,
    offset_point,
    northward_points,
    make_trip_record,
    rows_of,
    settings,
)
from tripgrid.operators import route_lines, tracks, trip_reports
from tripgrid.operators.stretches import Stretches

STRAIGHT_PATH = northward_points(0, 1, 2, 3)

# Each case: the trip, its expected segments as (metres, km/h), and its cleaned length or None.
CASES = {
    "straight": (make_trip_record("straight", STRAIGHT_PATH), [(11.1, 13.3)] * 3, 33.3),
    "zero fix": (
        make_trip_record("zero fix", [*STRAIGHT_PATH, (0.0, 0.0)]),
        [(11.1, 13.3)] * 3,
        33.3,
    ),
    "jump": (
        make_trip_record("jump", northward_points(0, 1, 11, 12)),
        [(11.1, 13.3), (111.3, 133.6), (11.1, 13.3)],
        22.2,
    ),
    "under the cut": (
        make_trip_record("under the cut", northward_points(0, 2.68)),
        [(29.8, 11.9)],
        29.8,
    ),
    "rounds to the cut": (
        make_trip_record("rounds to the cut", northward_points(0, 2.692)),
        [(30.0, 12.0)],
        None,
    ),
    "parked": (make_trip_record("parked", northward_points(0, 0)), [(0.0, 0.0)], 0.0),
    "one fix": (make_trip_record("one fix", northward_points(0)), [], None),
    "no fixes": (make_trip_record("no fixes", []), [], None),
    "no duration": (
        make_trip_record("no duration", STRAIGHT_PATH, seconds=0),
        [(11.1, None)] * 3,
        33.3,
    ),
    "swapped times": (
        make_trip_record("swapped times", STRAIGHT_PATH, seconds=-9),
        [(11.1, -13.3)] * 3,
        33.3,
    ),
    "exact half": (
        make_trip_record("exact half", northward_points(0, 1), seconds=7.2),
        [(11.1, 5.6)],
        11.1,
    ),
    "clock change": (
        make_trip_record(
            "clock change",
            northward_points(0, 1),
            4,
            datetime.datetime(2024, 3, 31, 2, 59, 58),
        ),
        [(11.1, 10.0)],
        11.1,
    ),
}


def simplified(routes):
    return route_lines.simplify_routes(Stretches(routes))


@pytest.fixture(scope="module")
def routes(spark):
    raw_df = create_input_df(
        spark, "routes_raw", [case[0] for case in CASES.values()] * 2
    )
    return tracks.build_routes(raw_df).checkpoint()


@pytest.mark.parametrize("name", CASES)
def test_segments_and_clean_length(routes, name):
    _, expected_segments, expected_length = CASES[name]
    route_df = routes.filter(routes.trip_id == name)
    segments_df = tracks.split_segments(route_df).select(
        "segment_length", "segment_speed_kmh"
    )
    assert rows_of(segments_df) == expected_segments
    clean_df = tracks.clean_routes(route_df).select("length_filtered")
    assert rows_of(clean_df) == (
        [] if expected_length is None else [(expected_length,)]
    )


def test_simplify_splits_at_jumps_and_reduces_straight_lines_to_endpoints(routes):
    selected_df = routes.filter(
        "trip_id IN ('straight', 'jump', 'parked', 'rounds to the cut')"
    )
    assert_same_rows(
        simplified(selected_df).select("trip_id", "parts.geom"),
        [
            ("straight", [northward_points(0, 3)]),
            ("jump", [northward_points(0, 1), northward_points(11, 12)]),
            ("parked", []),
        ],
    )


def test_legs_match_segments_after_dropping_jumps(spark):
    jump_indices = [(), (0,), (1, 2), (63,), (64,), (65,), (128, 129), (199,)]
    records = [
        make_trip_record(
            str(jumps), [offset_point(50 * (i in jumps), i) for i in range(200)]
        )
        for jumps in jump_indices
    ]
    routes_df = tracks.build_routes(
        create_input_df(
            spark, "routes_raw", [*records, make_trip_record("", northward_points(0))]
        )
    )
    leg_segments_df = tracks.split_legs(routes_df).selectExpr(
        "*", "posexplode(lengths) AS (i, metres)"
    )
    valid_segments_df = tracks.drop_jumps(tracks.split_segments(routes_df))
    assert_same_rows(
        leg_segments_df.selectExpr(
            "trip_id", "first_sid + i", "lngs[i]", "lats[i + 1]", "speeds[i]"
        ),
        valid_segments_df.select("trip_id", "sid", "lng1", "lat2", "segment_speed_kmh"),
    )


def test_routes_do_not_depend_on_ansi_mode_or_batch_size(spark, routes):
    raw_df = create_input_df(spark, "routes_raw", [case[0] for case in CASES.values()])
    overrides = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    }
    for transform in (tracks.clean_routes, tracks.split_legs, simplified):
        expected = rows_of(transform(routes))
        with settings(spark, overrides):
            assert_same_rows(transform(tracks.build_routes(raw_df)), expected)


@pytest.mark.parametrize(
    "position, hours", [(12, range(10, 15)), (0, range(3)), (23, range(21, 24))]
)
def test_hour_window_does_not_wrap_at_midnight(spark, position, hours):
    all_hours_df = spark.range(24).toDF("hour")
    assert_same_rows(
        trip_reports.filter_hour_window(all_hours_df, position), zip(hours)
    )
