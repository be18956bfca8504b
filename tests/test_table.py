"""Tests for stored tables: atomic commits, upserts, version history and file layout."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.brute_force.geometry import bounds, intersects_viewport
from tests.brute_force.world import box_of, group_by_key
from tests.support import assert_same_rows, get_query_plan, settings
from tripgrid.operators.viewports import filter_viewport
from tripgrid.plans.warehouse import Warehouse
from tripgrid.queries import roads
from tripgrid.sources.locations import Location
from tripgrid.sources.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table [1] {*}")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id string, value int"
    ).coalesce(1)


def test_reading_unwritten_table_raises(table):
    assert (table.version(), table.stamp()) == (0, None)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_leaves_table_unchanged(table, frame, tmp_path):
    table.replace(frame(("a", 1)), stamp="first")
    with pytest.raises(PySparkException):
        table.replace(
            frame(("b", 2)).filter("raise_error('stop') IS NULL"), stamp="second"
        )
    assert_same_rows(table.read(), [("a", 1)])
    assert table.stamp() == "first" and len(list(tmp_path.glob("*/commit=*"))) == 1


def test_replace_supports_self_referencing_query(table, frame):
    table.replace(frame(("a", 1)))
    table.replace(table.read().selectExpr("id", "value + 1 AS value"))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(table.read(version=1), [("a", 1)])
    assert [commit.kind for commit in table.changes_since(1)] == ["replace"]
    (superseded,) = table.unused_folders()
    assert "commit=00000001-" in superseded


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, frame):
    table = Table(spark, tmp_path, partition_by=["id"])
    assert table.replace(frame()).n_rows == 0
    assert table.read().dtypes == frame().dtypes and table.read().isEmpty()


def test_append_new_skips_existing_keys(table, frame):
    table.append_new(frame(("a", 1), (None, 2)), ["id"])
    table.append_new(frame(("a", 5), (None, 6), ("b", 7)), ["id"])
    assert_same_rows(table.read(), [("a", 1), (None, 2), ("b", 7)])


def test_upsert_replaces_inserts_and_deletes_by_key(table, frame, either_size):
    table.replace(frame(("a", 1), ("a", 2), (None, 3), ("b", 4), *[("c", 5)] * 200))
    table.upsert(
        frame((None, 6), ("d", 7), ("d", 8)), ["id"], removed=frame(("b", 0), ("c", 0))
    )
    table.upsert(frame(("b", 9), ("d", 10)), ["id"])
    table.append(frame(("d", 11)))
    assert_same_rows(
        table.read(), [("a", 1), ("a", 2), (None, 6), ("b", 9), ("d", 10), ("d", 11)]
    )
    keys_df = frame(("c", 0), ("d", 0)).selectExpr("id AS key")
    assert_same_rows(table.read_matching(keys_df, "id"), [("d", 10), ("d", 11)])
    assert_same_rows(table.read_matching(keys_df.limit(0), "id"), [])
    changed_df = table.rows_of(table.changes_since(1))
    assert_same_rows(changed_df.select("id").distinct(), zip([None, "b", "c", "d"]))


def test_many_upserts_are_compacted_into_one_snapshot(table, frame):
    for value in range(17):
        table.upsert(frame(("a", value)), ["id"])
    assert_same_rows(table.read(), [("a", 16)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_appends_are_compacted_without_rewriting_larger_base(table, frame):
    base = table.replace(frame(*[("base", 0)] * 100))
    for value in range(18):
        table.append(frame(("a", value)), stamp=f"batch {value}")
    assert_same_rows(
        table.read().filter("id = 'a'"), [("a", value) for value in range(18)]
    )
    folders = {file.rpartition("/")[0] for file in table.read().inputFiles()}
    assert len(folders) == 4 and any(base.name in folder for folder in folders)
    assert len(table.changes_since(1)) == 18 and len(table.unused_folders()) == 16


def test_unused_folders_excludes_versions_needed_downstream(
    spark, tmp_path, frame, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    first, second, _ = (warehouse["source"].replace(frame(("a", n))) for n in range(3))
    warehouse["derived"].replace(frame(), stamp="source@2")
    (tmp_path / "source/notes").mkdir()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Location, "create_text", None)
        warehouse["derived"].append(frame(("cut off", 0)))
    assert warehouse.unused_folders() == [f"{tmp_path}/source/commit={first.name}"]

    warehouse["derived"].append(frame(), stamp="source@3")
    uncommitted, *superseded = warehouse.unused_folders()
    assert spark.read.parquet(uncommitted).first().id == "cut off"
    assert [folder.rpartition("=")[2] for folder in superseded] == [
        first.name,
        second.name,
    ]


def test_road_stats_for_each_city_span_few_row_groups(spark, data_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        roads.roads_stat_build(spark, data_dir, tmp_path)
    stats_df = Warehouse(spark, tmp_path)["roads_stat"].read()
    plan = get_query_plan(
        filter_viewport(stats_df, 10.095, 50.095, 10.115, 50.105), "formatted"
    )
    assert "LessThanOrEqual(west,10.115)" in plan

    def get_extent(rows):
        return bounds(
            [box[offset : offset + 2] for box in map(box_of, rows) for offset in (0, 2)]
        )

    files = map(pq.ParquetFile, stats_df.inputFiles())
    row_groups = [
        f.read_row_group(i).to_pylist() for f in files for i in range(f.num_row_groups)
    ]
    extents = list(map(get_extent, row_groups))
    rows_by_city = group_by_key(sum(row_groups, []), lambda row: row["city"])
    overlap_counts = [
        sum(intersects_viewport(extent, get_extent(rows)) for extent in extents)
        for rows in rows_by_city.values()
    ]
    assert len(row_groups) == 8 and max(overlap_counts) < 4


def test_compacting_small_upserts_on_large_table_preserves_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripgrid.sources.table._COMMITS_BEFORE_FOLDING", 3)
    target = Table(spark, str(tmp_path))
    expected = dict.fromkeys(range(1000), 0)
    base = target.replace(spark.range(1000).selectExpr("id", "0 AS n"))
    for n in range(1, 8):
        updates_df = spark.range(2, numPartitions=1).selectExpr(
            f"id * {n} AS id", f"{n} AS n"
        )
        target.upsert(
            updates_df, ["id"], spark.range(2 * n, 2 * n + 1), stamp=f"batch {n}"
        )
        expected |= {0: n, n: n}
        del expected[2 * n]

    reopened = Table(spark, str(tmp_path))
    assert sorted(map(tuple, reopened.read().collect())) == sorted(expected.items())
    folders = {file.split("/")[-2] for file in reopened.read().inputFiles()}
    # Expect the unchanged base, one folder of five compacted upserts, and the last two upserts.
    assert len(folders) == 4 and f"commit={base.name}" in folders
    assert reopened.stamp() == "batch 7"
    assert [commit.kind for commit in reopened.changes_since(1)] == ["upsert"] * 7
