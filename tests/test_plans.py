"""Check physical plans for shuffle counts, UDF evaluations and column pruning."""

import re

import pytest

from tests.support import get_query_plan
from tripgrid.operators import route_lines, tracks, trip_reports
from tripgrid.plans.layers import Layers
from tripgrid.queries import places, roads, routes


@pytest.mark.parametrize(
    "derive",
    [
        lambda routes: tracks.split_legs(routes.rows),
        route_lines.merge_lines,
        trip_reports.find_stops,
    ],
)
def test_trip_stages_use_one_shuffle_and_one_python_udf(spark, odd_dir, derive):
    plan = get_query_plan(derive(Layers(spark, odd_dir).routes))
    assert (
        plan.count("Exchange")
        == plan.count("ArrowEvalPython")
        == plan.count("read_track(")
        == 1
    )


@pytest.mark.parametrize(
    "query, unread",
    [
        (roads.way_tag_filter, "geometry"),
        (roads.ways_in_cities, "tags"),
        (routes.track_fixes, "city"),
        (places.trip_endpoints, "city"),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, query, unread):
    scanned_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", get_query_plan(query(spark, odd_dir))
    )
    assert scanned_columns and unread not in "".join(scanned_columns)
