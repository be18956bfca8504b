"""Test the code paths for large or skewed inputs by lowering the size thresholds."""

import datetime
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import geometry, world
from tests.brute_force.answers import EXPECTED_RESULTS
from tests.support import (
    BASE_TIMESTAMP,
    append_parquet_file,
    assert_same_rows,
    offset_point,
    box,
    to_path_json,
    get_query_plan,
    make_trip_record,
    rows_of,
    settings,
    way,
)
from tripgrid.cli import available_queries
from tripgrid.operators import districts
from tripgrid.operators.box_pyramid import summarise_in_views
from tripgrid.operators.box_sums import sum_in_views
from tripgrid.operators.components import connected_components
from tripgrid.operators.density import dbscan
from tripgrid.plans.layers import Layers
from tripgrid.runtime import ROWS_PER_TASK_KEY
from tripgrid.schemas import BOUNDS_DDL, PIECE_KEY

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module")
def busy_square(spark, tmp_path_factory):
    """Write skewed data where four districts meet: a hot trip ID, duplicate records and multi-path trips."""
    input_dir = tmp_path_factory.mktemp("square")
    rng = random.Random(1)

    def make_random_trip(index):
        east, north = rng.gauss(0, 2), rng.gauss(0, 2)
        dx, dy = rng.choice([(0, 1), (0, -1), (2, 0), (-2, 0)])
        track = [
            offset_point(east + dx * i, north + dy * i + rng.random()) for i in range(9)
        ]
        ids = ("shared", None if index % 2 else f"reused {index % 7}", f"trip {index}")
        started_at = BASE_TIMESTAMP + datetime.timedelta(minutes=index)
        return make_trip_record(ids[index % 3], track, rng.randint(20, 90), started_at)

    trips = [make_random_trip(index) for index in range(120)]
    paths = [make_random_trip(0)["path"] for _ in range(12)] + [
        to_path_json([offset_point(0, 0)] * n) for n in (2, 3)
    ]
    multi_path_records = [make_trip_record("pooled", path, 3600) for path in paths]
    multi_path_records += [
        make_trip_record(None, path, started_at=None) for path in paths[:7] * 2
    ]
    # A loop with a tail, a ring and a stationary trip, each duplicated enough to count as oversized.
    loop = [
        offset_point(0, 0),
        offset_point(1, 0.1),
        offset_point(2.1, 1),
        offset_point(1.2, 2),
        offset_point(0.3, 1.4),
        offset_point(1, 0.1),
        offset_point(1.1, -1),
    ]
    for trip_id, points in {
        "loop": loop,
        "ring": loop[1:-1],
        "stand": loop[:1] * 12,
    }.items():
        multi_path_records += [make_trip_record(trip_id, points, 600)] * 5
    lines = [[(offset, step) for step in range(-60, 61, 4)] for offset in (-8, 0, 12)]
    lines += [[point[::-1] for point in line] for line in lines]
    probes = [offset_point(rng.gauss(0, 3), rng.gauss(0, 3)) for _ in range(20)]
    tables = {
        "routes_raw": trips + trips[:1] * 60 + multi_path_records,
        "route_updates": [
            {**make_random_trip(n), "delivered_at": BASE_TIMESTAMP}
            for n in range(0, 24, 2)
        ],
        "osm_elements": [
            way(i, [offset_point(*point) for point in line])
            for i, line in enumerate(lines)
        ],
        "city_boxes": [
            box(offset_point(-99, -99), offset_point(99, 99), city="Testville")
        ],
        "map_probes": [
            {
                "probe_id": i,
                "layer": "routes",
                "slider_hour": 9 + i % 4,
                "lng": lng,
                "lat": lat,
            }
            for i, (lng, lat) in enumerate(probes * 2)
        ],
    }
    for table, rows in tables.items():
        append_parquet_file(input_dir, table, rows)
    return str(input_dir)


def test_vertex_projection_does_not_collect_oversized_trip_parts(spark, busy_square):
    vertices_df = available_queries()["routes_web_mercator"](spark, busy_square)
    plan = get_query_plan(vertices_df)
    assert "collect_list(part" in plan and "collect_list(item" not in plan
    assert_same_rows(
        vertices_df,
        EXPECTED_RESULTS["routes_web_mercator"](world.ReferenceDataset(busy_square)),
    )


@pytest.mark.parametrize("grouping", [districts.around_lines, districts.around_legs])
def test_skewed_district_groups_stay_within_task_limit(spark, busy_square, grouping):
    def count_segments(legs, pieces):
        return pa.table({"n": [sum(map(len, legs["lengths"].to_pylist()))]})

    groups = grouping(*Layers(spark, busy_square).legs_and_pieces(), PIECE_KEY, 0.0002)
    sizes = [n for n, in rows_of(groups.applyInArrow(count_segments, "n bigint"))]
    assert sum(sizes) > 900 and max(sizes) <= 150


def test_records_with_null_ids_and_timestamps_are_split_at_default_limits(
    spark, tmp_path
):
    rng = random.Random(8)
    tracks = [
        [offset_point(rng.random(), i + rng.random()) for i in range(30)]
        for _ in range(4200)
    ]
    append_parquet_file(
        tmp_path,
        "routes_raw",
        [make_trip_record(None, track, started_at=None) for track in tracks],
    )
    append_parquet_file(
        tmp_path, "osm_elements", [way(1, [offset_point(0, 0), offset_point(0, 30)])]
    )
    append_parquet_file(
        tmp_path,
        "city_boxes",
        [box(offset_point(-99, -99), offset_point(99, 99), city="Testville")],
    )

    def count_segments(legs, pieces):
        return pa.table({"n": [sum(map(len, legs["lengths"].to_pylist()))]})

    with settings(spark, {ROWS_PER_TASK_KEY: 400_000}):
        layers = Layers(spark, str(tmp_path))
        assert rows_of(layers.stretches.selectExpr("max(size(track.geom))")) == [
            (4001,)
        ]
        groups = districts.around_lines(*layers.legs_and_pieces(), PIECE_KEY, 0.0002)
        sizes = [n for n, in rows_of(groups.applyInArrow(count_segments, "n bigint"))]
    assert sum(sizes) == 4200 * 30 - 1 and max(sizes) <= 50_000


def test_multi_path_trip_is_not_collected_into_one_row(spark, busy_square):
    multi_path_df = Layers(spark, busy_square).stretches.filter("trip_id = 'pooled'")
    sizes = rows_of(
        multi_path_df.selectExpr("min(track.n_points)", "max(size(track.geom))")
    )
    assert sizes == [(12 * 9 + 5, 5)]


def test_connected_components_of_long_chains_stars_and_pairs(spark):
    shuffled_ids = random.Random(2).sample(range(1000, 1700), 700)
    edges = [*zip(range(400), range(1, 401)), *zip(shuffled_ids, shuffled_ids[1:])]
    edges += [(2500, leaf) for leaf in range(2000, 2600)] + [
        (n, -n) for n in range(3000, 3100)
    ]
    edge_rows = [((a,), (b,)) for a, b in edges]
    edges_df = spark.createDataFrame(edge_rows, "a struct<n:int>, b struct<n:int>")
    expected = geometry.components({node for edge in edges for node in edge}, edges)
    labels_df = connected_components(edges_df).selectExpr(
        "node.n AS node", "component.n"
    )
    assert_same_rows(labels_df, expected.items())


def test_dbscan_handles_dense_cells(spark):
    rng = np.random.default_rng(3)
    centres = ((0.9, 0.9), (3.1, 3.1), (-2.4, 0.9))
    dense_clusters = [rng.normal(centre, 0.1, (1500, 2)) for centre in centres]
    sparse_points = rng.uniform(-25, 25, (300, 2))
    coordinates = (
        np.vstack([*dense_clusters, sparse_points, np.full((600, 2), 9.0)]) / 1e4
    )
    points = list(map(tuple, coordinates.tolist()))
    points_df = spark.createDataFrame(points, "lng double, lat double")
    labelled_points = zip(points, world.dbscan(points))
    expected = [
        (*point, role, *(anchor or (None, None)))
        for point, (role, anchor) in labelled_points
    ]
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(dbscan(points_df, 0.00025, 5).drop("cluster_id"), expected)


@pytest.mark.parametrize("scale", [1 / 256, 8])
def test_viewport_sums_and_maxima_with_many_ties(spark, scale):
    rng = random.Random(4)

    def make_random_bbox(max_size):
        west = rng.randint(-9, 9)
        south = rng.randint(-9, 9)
        bounds = (
            west,
            south,
            west + rng.randint(0, max_size),
            south + rng.randint(0, max_size),
        )
        return tuple(float(bound * scale) for bound in bounds)

    features = [(*make_random_bbox(2), rng.randint(-5, 50)) for _ in range(400)]
    features += features[:1] * 200
    views = [(i, *make_random_bbox(12)) for i in range(150)]
    visible_values = [
        [f[4] for f in features if geometry.intersects_viewport(f[:4], view[1:])]
        for view in views
    ]
    features_df = spark.createDataFrame(features, f"{BOUNDS_DDL}, value int")
    views_df = spark.createDataFrame(views, f"view_id int, {BOUNDS_DDL}")

    with settings(spark, {ROWS_PER_TASK_KEY: 200}):
        sums_df = sum_in_views(views_df, features_df, {"total": "value"})
        assert_same_rows(
            sums_df,
            [(*view, sum(values)) for view, values in zip(views, visible_values)],
        )
    assert_same_rows(
        summarise_in_views(
            views_df, features_df, {"total": "value"}, {"most": "value"}
        ),
        [
            (*view, sum(values), max(values, default=None))
            for view, values in zip(views, visible_values)
        ],
    )
