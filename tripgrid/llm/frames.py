"""DataFrame helpers shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Iterable, Sequence
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tripgrid.runtime import checkpoint, get_num_partitions

COPIES_PER_RUN = 4096

_Value = TypeVar("_Value")
_HASH_RANGE = 2**62


class CachedBroadcast(Generic[_Value]):
    """A broadcast value that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: _Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> _Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def text_column() -> Column:
    """Cast ``text`` to string, since an all-null column may have lost its type."""
    return col("text").cast("string").alias("text")


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as columns, replacing existing columns of the same name."""
    temp_name = f"result_{uuid.uuid4().hex}"
    fields = {name: col(temp_name)[name] for name in field_names}
    return df.withColumn(temp_name, struct_col).withColumns(fields).drop(temp_name)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows from the whole table by a hash of ``keys``.

    The sampled rows and their order are independent of the input partitioning.
    """
    hash_fraction = pmod(xxhash64(lit("sample"), *keys), lit(_HASH_RANGE)) / _HASH_RANGE
    sampled = df.filter(hash_fraction <= max_rows / max(df.count(), 1))
    return sampled.orderBy(xxhash64(*keys)).limit(max_rows)


def join_aggregates(df: DataFrame, aggregates: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to its own aggregates on a potentially skewed ``join_key``.

    A direct join sends all rows of a key to the single task that computes its final aggregate.
    Checkpointing the aggregates forces a new shuffle, which AQE needs to split a skewed key.
    """
    return df.join(checkpoint(aggregates).hint("merge"), join_key)


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, replacing that column with a 1-based ``copy`` number.

    Rows with many copies are first split into runs and repartitioned, so no single task generates
    or holds all of their copies.
    """
    single_run = df.filter(f"n_copies <= {COPIES_PER_RUN}").selectExpr("*", "1L AS run")
    multi_run = df.filter(f"n_copies > {COPIES_PER_RUN}").selectExpr(
        "*", f"explode(sequence(1L, n_copies, {COPIES_PER_RUN})) AS run"
    )
    runs = single_run.union(
        multi_run.repartition(slice_count(df.sparkSession, 0), *multi_run.columns)
    )
    copy_expr = (
        f"explode(sequence(run, least(run + {COPIES_PER_RUN - 1}, n_copies))) AS copy"
    )
    return runs.selectExpr("*", copy_expr).drop("n_copies", "run")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first ``row`` struct per ``key``, ordered by its non-``text`` fields as a string.

    Spark also applies the window limit before the shuffle, so each task emits one row per key.
    """
    sort_key = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(sort_key))
    return df.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of ``running_total`` slices for a group of up to ``n_rows`` rows."""
    return max(
        get_num_partitions(spark, n_rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def assign_slices(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a ``slice_no`` that is monotonic in the hash ``lot``, so slicing preserves the order."""
    n_slices = slice_count(df.sparkSession, n_rows)
    return df.selectExpr(
        "*", f"shiftright(shiftright(lot, 32) * {n_slices}, 32) AS slice_no"
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], of: str
) -> DataFrame:
    """Add ``before``: the sum of ``of`` over the preceding rows with the same non-null ``keys``.

    Rows are ordered by ``slice_no`` and then by ``order``. Each slice is summed independently and
    offset by the totals of the preceding slices, so no task processes a whole group.
    """
    slice_keys = [*keys, "slice_no"]
    slice_totals = df.groupBy(*slice_keys).agg(F.sum(expr(of)).alias("slice_total"))
    cumulative_total = F.sum("slice_total").over(
        Window.partitionBy(*keys).orderBy("slice_no")
    )
    offsets = slice_totals.select(
        *slice_keys, (cumulative_total - col("slice_total")).alias("shift")
    )
    window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = col("shift") + F.sum(expr(of)).over(window) - expr(of)
    return df.join(offsets.hint("merge"), slice_keys).select(
        *df.columns, preceding_sum.alias("before")
    )
