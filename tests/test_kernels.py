"""Compare the vectorised kernels with reference implementations on generated input."""

import json
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import geometry, world
from tripgrid.kernels import dbscan, dominance, geodesy, graphs, lines, paths, proximity
from tripgrid.kernels.histograms import Histograms
from tripgrid.kernels.ragged import Lines

property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

# A coarse lattice makes duplicate points, rings and branches common.
lattice_points = st.tuples(st.integers(0, 3), st.integers(0, 3)).map(
    lambda p: (p[0] / 4096, p[1] / 4096)
)
polyline = st.lists(lattice_points, min_size=2, max_size=12)
polylines = st.lists(polyline, max_size=6)
loose_segments = st.lists(st.tuples(lattice_points, lattice_points), max_size=8)
line_with_level = st.tuples(
    st.lists(lattice_points, min_size=2, max_size=3), st.integers(0, 1)
)
random_generators = st.integers(0, 10**6).map(np.random.default_rng)


def lists_to_lines(batch):
    points = np.array([point for line in batch for point in line]).reshape(-1, 2)
    return Lines(np.array([len(line) for line in batch], int), *points.T)


def lines_to_lists(batch):
    return [
        [tuple(vertex.values()) for vertex in line]
        for line in batch.to_arrow().to_pylist()
    ]


def make_random_walks(rng, n_lines):
    walks = (
        rng.normal(0, 2e-4, (rng.integers(2, 12), 2)).cumsum(0) for _ in range(n_lines)
    )
    return [list(map(tuple, walk.tolist())) for walk in walks]


@pytest.mark.parametrize(
    "ends, metres",
    [
        ((37.6, 55.75, 37.6, 55.751), 111.3373),
        ((37.6, 55.75, 37.601, 55.75), 62.7949),
        ((179.9999, 0, -179.9999, 0), 22.2639),
        ((0, 0, 90, 0), 10018754.1714),
        ((0, 0, 0, 90), 10001965.7293),
        ((0, 0, 180, 0), 20003931.4586),
        ((0, -30, 179.8, 29.9), 19989832.8276),
        ((10, 90, -60, 90), 0),
    ],
)
def test_geodesics_match_known_distances(ends, metres):
    assert geodesy.geodesic_m(*np.array([ends], float).T) == pytest.approx(
        [metres], abs=3e-4
    )


@property_test_settings
@given(st.floats(-80, 80), st.floats(0, 6.3), st.floats(-6, 0.9))
def test_geodesics_match_vincenty_across_scales(lat, heading, log_degrees):
    step = 10**log_degrees
    p = (20.0, lat)
    q = (20 + 9 * step * math.cos(heading), lat + step * math.sin(heading))
    actual = geodesy.geodesic_m(*np.array([[*p, *q]]).T)
    assert actual == pytest.approx([geometry.vincenty_distance(p, q)], abs=1e-4)


# Synthetic path JSON fragments: valid and malformed, flat and nested.
_JSON_VALUES = (
    '1.5 -0.0 0.0 0 0.00 10.0 200 "0.0" "7.25" "" "n/a" "e" 1e1 null true [0.0] "-" 01'
)
_JSON_VALUES += (
    r' {"lat":3} [{"lng":[]},2] "10:00:0.0Z" "a,\"b}" "\\" "0.0°" "é0.0" "+.5"'
)
_json_key = st.sampled_from(["lat", "lng", "Lat", "lat_", "v", r"l\u0061t"])
_json_member = st.builds(
    '"{}":{}'.format, _json_key, st.sampled_from(_JSON_VALUES.split())
)
_json_object = st.lists(_json_member, max_size=3).map(
    lambda members: "{" + ",".join(members) + "}"
)
_json_element = _json_object | st.sampled_from(["null", "3", "0.0", "[]", " "])
_path_json = st.builds(
    lambda prefix, elements, separator, suffix: f'{{{prefix}"coordinates":[{separator.join(elements)}]{suffix}}}',
    st.sampled_from(["", '"fw":"3.0.0",', '"lat":5, ', '"coordinates":1,']),
    st.lists(_json_element, max_size=4),
    st.sampled_from([",", ", ", " ,", ",\n\t"]),
    st.sampled_from(
        ["", " ", ',"more":[{"lat":1},0.0]', ',"coordinates":[{}]', ',"v":{"a":0}']
    ),
)


@settings(property_test_settings, max_examples=500)
@given(st.lists(_path_json | st.none(), max_size=8))
def test_path_reader_matches_json_parser(texts):
    fixes = paths.read_fixes(pa.array(texts, pa.string()))
    status = np.select([fixes.is_ok(), fixes.is_zero], ["ok", "zero"], "unusable")
    lng, lat = (
        pa.array(axis, from_pandas=True).to_pylist() for axis in (fixes.lng, fixes.lat)
    )
    expected = [
        (path_no, *fix)
        for path_no, text in enumerate(texts)
        for fix in world.parse_fixes(text)
    ]
    assert list(zip(fixes.path_no, fixes.position + 1, lng, lat, status)) == expected


@pytest.mark.parametrize("space", ["", " "])
def test_zero_under_duplicate_key_is_detected_regardless_of_whitespace(space):
    text = f'{{"coordinates":[{{{space}"lat":1,"lng":2,"speed":0.0,"speed":3}}]}}'
    assert paths.read_fixes(pa.array([text])).is_zero.tolist() == [True]


def test_timestamps_trailing_keys_and_indentation_avoid_json_fallback(monkeypatch):
    fix = {"time": "2024-06-03T10:00:00Z", "lat": 1.5, "lng": 2.5}
    text = json.dumps({"coordinates": [fix] * 3, "device": {"model": "x"}}, indent=2)
    monkeypatch.delattr(json, "loads")
    assert paths.read_fixes(pa.array([text])).lng.tolist() == [2.5] * 3


def test_large_path_is_read_without_truncation():
    text = json.dumps(
        {"coordinates": [{"lat": 1 + i / 1e6, "lng": 2} for i in range(100_000)]}
    )
    assert paths.read_fixes(pa.array([text, text + " "])).is_ok().sum() == 200_000


@property_test_settings
@given(st.lists(loose_segments | polyline.map(pairwise).map(list), max_size=4))
def test_segment_merging_matches_reference(trips):
    segments = [
        (trip, a, b)
        for trip, trip_segments in enumerate(trips)
        for a, b in trip_segments
        if a != b
    ]
    starts, ends = (
        np.array([complex(*s[end]) for s in segments], complex) for end in (1, 2)
    )
    first_indices, parts = lines.sew(
        np.array([s[0] for s in segments], int), starts, ends
    )
    segments_by_trip = world.group_by_key(
        enumerate(segments), lambda s: s[1][0], lambda s: (s[0], *s[1][1:])
    )
    expected = [
        part
        for trip_segments in segments_by_trip.values()
        for part in geometry.merge_segments(trip_segments)
    ]
    assert list(zip(first_indices, lines_to_lists(parts))) == expected


@property_test_settings
@given(random_generators, st.integers(0, 5), st.floats(2e-5, 1e-3))
def test_vertex_significance_matches_douglas_peucker_across_tolerances(
    rng, n_lines, tolerance
):
    batch = make_random_walks(rng, n_lines)
    significance = lines.vertex_significance(lists_to_lines(batch), 2e-5)
    _, simplified = lines.filter_vertices(
        lists_to_lines(batch), significance > tolerance
    )
    assert lines_to_lists(simplified) == [
        geometry.douglas_peucker(line, tolerance) for line in batch
    ]


@property_test_settings
@given(polylines)
def test_roads_are_split_independently_into_contiguous_pieces(batch):
    counts, _, pieces = lines.cut(lists_to_lines(batch), 20)
    pieces = iter(lines_to_lists(pieces))
    for road, count in zip(batch, counts):
        road_pieces = [next(pieces) for _ in range(count)]
        assert road_pieces == lines_to_lists(lines.cut(lists_to_lines([road]), 20)[2])
        assert count == geometry.metres(road) // 20 + 1
        assert [road[0], *(p[-1] for p in road_pieces)] == [
            *(p[0] for p in road_pieces),
            road[-1],
        ]
        assert sum(map(geometry.metres, road_pieces)) == pytest.approx(
            geometry.metres(road)
        )


@property_test_settings
@given(random_generators, st.integers(0, 6), st.integers(0, 6))
def test_finds_edges_within_radius_of_lines(rng, n_tracks, n_roads):
    tracks = make_random_walks(rng, n_tracks)
    roads = make_random_walks(rng, n_roads)
    tracks.append([(-179.0, 1e-4), (179.0, 2e-4)])
    table = pa.table(
        {"id": np.arange(n_roads), "geom": lists_to_lines(roads).to_arrow()}
    )
    actual = proximity.within(
        np.array(lists_to_lines(tracks).edges()), table, ["id"], 5e-5
    )
    edges = [edge for track in tracks for edge in pairwise(track)]
    assert list(zip(*actual)) == [
        (i, j)
        for i, road in enumerate(roads)
        for j, edge in enumerate(edges)
        if geometry.line_to_line_distance(road, edge) <= 5e-5
    ]


@property_test_settings
@given(st.lists(line_with_level, max_size=7))
def test_touching_lines_on_same_level_are_connected(rows):
    batch = [row[0] for row in rows]
    levels = np.array([row[1] for row in rows], int)
    pairs = (
        (i, j) for i in range(len(rows)) for j in range(i) if levels[i] == levels[j]
    )
    edges = [
        (i, j)
        for i, j in pairs
        if geometry.line_to_line_distance(batch[i], batch[j]) <= 1e-12
    ]
    labels = proximity.connected(lists_to_lines(batch), levels, 1e-12)
    assert dict(enumerate(labels)) == geometry.components(range(len(rows)), edges)


@property_test_settings
@given(random_generators)
def test_cell_boundary_points_preserve_capped_neighbour_counts(rng):
    cell = (rng.random((1500, 2)) * 0.7).round(rng.integers(1, 5)) @ [1, 1j]
    boundary = cell[dbscan.find_boundary_points(cell, 3)]
    query_points = rng.uniform(-1.1, 1.8, (400, 2)) @ [1, 1j]
    expected, actual = (
        (np.abs(query_points[:, None] - points) <= 1).sum(1).clip(0, 3)
        for points in (cell, boundary)
    )
    assert np.array_equal(expected, actual)
    assert cell.min() in boundary and len(boundary) < len(cell) / 2


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20))))
def test_connected_components_and_dominance_sums(pairs):
    a, b = np.array(pairs, int).reshape(-1, 2).T
    labels = graphs.least_connected(21, a, b)
    assert dict(enumerate(labels)) == geometry.components(range(21), pairs)
    weights = np.arange(2 * len(pairs)).reshape(-1, 2)
    is_dominated = (a < a[:, None]) & (b < b[:, None])
    assert np.array_equal(
        dominance.dominance_sums(a, b, weights), is_dominated @ weights
    )


@property_test_settings
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(-9, 9))),
    st.sampled_from([0, 0.15, 0.5, 1]),
)
def test_percentiles_of_merged_histograms(observations, quantile):
    histogram_ids, values = np.array(observations, int).reshape(-1, 2).T
    histograms = Histograms.count(
        6, histogram_ids, *np.unique(values, return_inverse=True)
    )
    groups = (values[histogram_ids % 3 == i] for i in range(3))
    expected = [
        np.quantile(group, quantile) if len(group) else np.nan for group in groups
    ]
    actual = histograms.add_up(3, np.arange(6) % 3).percentile(quantile)
    assert actual == pytest.approx(expected, nan_ok=True)
