"""Spark session utilities for shared storage, checkpointing and size limits."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_ROWS_KEY = "spark.tripgrid.broadcastRows"
ROWS_PER_TASK_KEY = "spark.tripgrid.rowsPerTask"

# Kernels that measure and split lines need many times their input size as working memory.
GEOMETRY_BATCH_SIZE = "2m"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LAST_BATCH_BYTES_KEY = "spark.tripgrid.lastBatchBytes"
_DEFAULT_LIMITS = {BROADCAST_ROWS_KEY: 1_000_000, ROWS_PER_TASK_KEY: 400_000}


def limit(spark: SparkSession, conf_key: str) -> int:
    """Return the size limit configured under ``conf_key``, or its default."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def configure_arrow_batch_size(spark: SparkSession, size: str = "8m") -> None:
    """Set the maximum Arrow batch size in bytes, unless the user has already configured it.

    The JVM and the Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) in (
        None,
        spark.conf.get(_LAST_BATCH_BYTES_KEY, None),
    ):
        spark.conf.set(_LAST_BATCH_BYTES_KEY, size)
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, size)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripgrid-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for jobs without an output path."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tripgrid-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make queries defined in this block delete their shuffle files as soon as they finish.

    Otherwise the files stay on executor disks until a later garbage collection. Only the thread
    that enabled the setting disables it, so overlapping blocks never leave it enabled.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so the result survives executor loss.

    Spark then cleans up the upstream shuffle files immediately.
    """
    get_checkpoint_dir(df.sparkSession)
    with releasing_shuffles(df.sparkSession):
        df = df.select("*")
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame, weight: str = "1") -> tuple[DataFrame, int]:
    """Checkpoint and count ``df`` in one pass, weighting rows by a numeric or boolean expression."""
    observation = Observation()
    total = expr(f"coalesce(sum(BIGINT({weight})), 0) AS n")
    checkpointed_df = checkpoint(df.observe(observation, total))
    return checkpointed_df, observation.get["n"]


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions needed to keep ``n_rows`` within the per-task row limit."""
    return max(1, -(-n_rows // limit(spark, ROWS_PER_TASK_KEY)))


def can_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether broadcast joins are enabled and ``n_rows`` is within the broadcast limit."""
    is_enabled = not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return is_enabled and n_rows <= limit(spark, BROADCAST_ROWS_KEY)


def apply_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint the smaller side of a join: broadcast if its row count allows, otherwise sort-merge.

    Spark estimates sizes from the input files and does not account for ``explode``, so without a
    hint it may broadcast the wrong side. Adaptive query execution handles skewed keys in the
    sort-merge join.
    """
    return broadcast(df) if can_broadcast(df.sparkSession, n_rows) else df.hint("merge")


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` behind a pushdown barrier so later filters do not recompute them.

    Catalyst pushes a filter below a projection by copying the projected expression into it. It
    does not push one through a generator, so the values pass through a one-row ``inline``.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    barrier = f"inline(array(struct({', '.join(columns)})))"
    return df.withColumns(columns).selectExpr(*passthrough_columns, barrier)


def explode_with_position(
    df: DataFrame, columns: Sequence[str], array_col: Column
) -> DataFrame:
    """Explode an expensive array into ``position`` and ``item``, keeping ``columns``.

    The array is projected first, so that Spark chains its kernel with the upstream one. An outer
    generator is used because Spark adds a filter for an inner one, evaluating the array twice.
    """
    projected_df = df.select(*columns, array_col.alias("items"))
    exploded_df = projected_df.selectExpr(
        *columns, "posexplode_outer(items) AS (position, item)"
    )
    return exploded_df.filter("position IS NOT NULL")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
