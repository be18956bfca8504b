"""Test that shuffle, memory and disk optimisations take effect without changing results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tests.brute_force.world import ReferenceDataset
from tests.support import assert_same_rows, get_query_plan, settings
from tripgrid import runtime
from tripgrid.kernels import packing
from tripgrid.operators import map_matching, tracks
from tripgrid.operators.stretches import Stretches
from tripgrid.plans.layers import Layers
from tripgrid.sources.table import Table


def test_map_matching_avoids_corridor_shuffle_and_is_independent_of_group_size(
    spark, odd_dir
):
    layers = Layers(spark, odd_dir)
    default_groups_df = map_matching.match_routes(layers.stretches, layers.roads)
    small_groups_df = map_matching.match_routes(
        layers.stretches, layers.roads, fixes_per_group=1
    )
    assert "collect_set" not in get_query_plan(default_groups_df)
    assert_same_rows(small_groups_df, default_groups_df)


def test_upsert_with_few_distinct_keys_is_read_without_shuffle(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(100).selectExpr("id % 10 AS k", "0 AS v"))
    table.upsert(spark.range(50).selectExpr("id % 2 AS k", "1 AS v"), ["k"])
    with settings(spark, {runtime.BROADCAST_ROWS_KEY: 5}):
        result_df = table.read()
    assert "hashpartitioning" not in get_query_plan(result_df)
    assert_same_rows(result_df.groupBy("v").count(), [(0, 80), (1, 50)])


def test_packed_integers_round_trip_and_small_deltas_use_one_byte():
    sizes = np.array([0, 3, 0, 4, 0])
    values = np.array([5, 6, 4, 2**63 - 1, -(2**63), 0, -129])
    packed = packing.pack_integers(sizes, values)
    assert [len(item) for item in packed.to_pylist()[:3]] == [0, 3, 0]
    for offset in range(len(sizes) + 1):
        expected = sizes[offset:], values[sizes[:offset].sum() :]
        assert all(
            map(np.array_equal, packing.unpack_integers(packed[offset:]), expected)
        )


def test_packed_floats_round_trip_bit_for_bit():
    lists = [
        [37.123456, 37.1234567],
        [],
        [1 / 3, 0.5],
        [-0.0],
        [np.nan, 1.5],
        [1e300, -np.inf],
    ]
    packed = packing.pack_floats(pa.array(lists), 7)
    sizes, values = packing.unpack_floats(packed)
    assert sizes.tolist() == list(map(len, lists)) and len(packed[0].as_py()) < 8
    assert values.tobytes() == np.concatenate(lists).tobytes()


def test_single_record_trips_are_parsed_without_shuffle(spark, odd_dir):
    records_df = Layers(spark, odd_dir).input("routes_raw").distinct()
    with settings(spark, {runtime.ROWS_PER_TASK_KEY: 1}):
        routes = Stretches.of_records(records_df)
    assert "read_track(array(path" in get_query_plan(routes.rows)
    assert_same_rows(
        routes.whole_lines(), Stretches(tracks.build_routes(records_df)).whole_lines()
    )


def test_path_parsing_limits_session_arrow_batch_size(spark):
    time_exprs = (
        f"TIMESTAMP_NTZ'2024-05-06' AS {name}" for name in ("started_at", "finished_at")
    )
    column_exprs = (
        "STRING(id) AS trip_id",
        *time_exprs,
        "'' AS city",
        "lpad(STRING(id), 4000) AS path",
    )
    records_df = (
        spark.newSession().range(3000, numPartitions=1).selectExpr(*column_exprs)
    )
    tracks.build_routes(records_df)

    @arrow_udf("bigint")
    def batch_bytes(paths: pa.Array) -> pa.Array:
        return pa.repeat(paths.nbytes, len(paths))

    assert records_df.select(F.max(batch_bytes("path"))).first()[0] < 3 * 2**20
