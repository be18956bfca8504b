"""Test that the road layers do not shuffle unnecessary columns or rows."""

import re

import pytest

from tests.support import assert_same_rows, get_query_plan, settings
from tripgrid.operators import overviews, road_stats
from tripgrid.plans.layers import Layers
from tripgrid.plans.warehouse import apply_table_order
from tripgrid.runtime import ROWS_PER_TASK_KEY, checkpoint
from tripgrid.schemas import BOUNDS_COLUMNS

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": 1}


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the query plan."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    return Layers(spark, odd_dir)


def test_partial_stats_do_not_shuffle_timestamps(layers):
    columns = set().union(
        *get_shuffled_columns(
            road_stats.compute_partial_stats(*layers.legs_and_pieces())
        )
    )
    assert "lngs" in columns and not columns & {"started_at", "finished_at"}


def test_overview_lines_are_assigned_to_levels_without_shuffle(spark, layers):
    lines_df = checkpoint(
        overviews.overview_lines(overviews.group_pieces(layers.road_stats))
    )
    levels_df = checkpoint(overviews.summarise_levels(lines_df))
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        result_df = overviews.lines_by_level(lines_df, levels_df)
        assert get_shuffled_columns(result_df) == []
    key = ("level", *overviews.GROUP)
    assert set(result_df.select(*key).collect()) == set(
        levels_df.dropna().select(*key).collect()
    )
    assert result_df.filter("level != 'low'").count() == lines_df.dropna().count()


@pytest.mark.parametrize("rows_per_task", [150, 400_000])
def test_bundled_partial_stats_have_fewer_rows_and_same_aggregates(
    spark, layers, rows_per_task
):
    legs_df = layers.legs.selectExpr("*", "explode(array(7, NULL, 23)) AS hour")
    limits = {
        ROWS_PER_TASK_KEY: rows_per_task,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, limits):
        unbundled_df, bundled_df = (
            checkpoint(
                road_stats.compute_partial_stats(
                    legs_df, layers.pieces, ["hour"], bundled=is_bundled
                )
            )
            for is_bundled in (False, True)
        )
        assert bundled_df.count() < unbundled_df.count()
        quantiles = {"slow": 0.1, "median": 0.5}
        assert_same_rows(
            road_stats.merge_partial_stats(bundled_df, quantiles),
            road_stats.merge_partial_stats(unbundled_df, quantiles),
        )


def test_road_stats_include_bounds_without_shuffling_them(spark, layers):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        stats_df = apply_table_order(
            "roads_stat", road_stats.build_road_stats(*layers.legs_and_pieces())
        )
        columns = set().union(*get_shuffled_columns(stats_df))
    assert "geom" in columns and not columns & set(BOUNDS_COLUMNS)
    assert_same_rows(stats_df.drop("trip_count", "med_speed"), layers.pieces)
