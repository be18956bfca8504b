"""Compare every exact query with its brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.brute_force.answers import EXPECTED_RESULTS
from tests.support import assert_same_rows
from tripgrid.cli import available_queries


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a future per selected query, run concurrently because one query leaves most cores idle."""
    queries = available_queries()
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_brute_force(results, world, name):
    rows = results[name].result().to_pylist()
    if "cluster_id" in rows[0]:
        clusters = {
            (row.pop("cluster_id"), row["anchor_lng"], row["anchor_lat"])
            for row in rows
        }
        assert (
            len({c[0] for c in clusters})
            == len({c[1:] for c in clusters})
            == len(clusters)
        )
    assert_same_rows(rows, EXPECTED_RESULTS[name](world))
