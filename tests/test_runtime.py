"""Test runtime helpers, including the shared checkpoint directory and broadcast thresholds."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tests.support import get_query_plan, settings
from tripgrid import runtime
from tripgrid.sources.scratch import scratch_copy


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = runtime.new_scratch_path(spark)
    second = runtime.new_scratch_path(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "allowed, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_join_respects_row_threshold(spark, allowed, join):
    with settings(spark, {runtime.BROADCAST_ROWS_KEY: allowed}):
        hinted_df = runtime.apply_join_hint(
            *runtime.checkpoint_and_count(spark.range(10))
        )
    assert join in get_query_plan(spark.range(3).join(hinted_df, "id"))


def test_filter_does_not_recompute_expensive_column(spark):
    digests_df = runtime.with_columns_no_pushdown(
        spark.range(3), digest=expr("sha1(STRING(id))")
    )
    assert get_query_plan(digests_df.filter("digest > '5'")).count("sha1") == 1


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_copy_cleans_up_only_its_own_files(spark):
    checkpointed_df = runtime.checkpoint(spark.range(3))
    checkpoint_dir = Path(runtime.get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_copy(checkpointed_df) as copy_df:
        assert copy_df.count() == 3 and set(checkpoint_dir.iterdir()) > paths_before
    assert (
        set(checkpoint_dir.iterdir()) == paths_before and checkpointed_df.count() == 3
    )
