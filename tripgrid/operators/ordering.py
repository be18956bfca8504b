"""Sorting and row numbering with evenly sized partitions, regardless of key skew.

Sorting enables data skipping in place of indexes. Parquet stores min/max column statistics per row
group and page, so once similar rows are stored together, a filter skips nearly all of a table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripgrid.functions.sql import exprs
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint


def sorted_by(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Sort ``df`` globally by the given SQL expressions.

    A trailing hash key spreads tied rows, which may be a third of the data, over several files.
    Range sampling recomputes the last stage of ``df``, so checkpoint it if that is expensive.
    """
    scalar_columns = [name for name, dtype in df.dtypes if "<" not in dtype]
    keyed, key_columns = _with_sort_keys(
        df, (*sort_keys, f"hash({', '.join(scalar_columns)})")
    )
    return (
        keyed.repartitionByRange(*key_columns)
        .sortWithinPartitions(*key_columns)
        .select(*df.columns)
    )


def clustered_by(
    df: DataFrame, cluster_keys: Sequence[str], *sort_keys: str
) -> DataFrame:
    """Rebalance ``df`` by ``cluster_keys`` and sort each partition by ``sort_keys``.

    This needs one shuffle and no sampling. Adaptive query execution splits oversized clusters.
    """
    keyed, key_columns = _with_sort_keys(df, (*cluster_keys, *sort_keys))
    rebalanced = keyed.hint("rebalance", *key_columns[: len(cluster_keys)])
    return rebalanced.sortWithinPartitions(*key_columns[len(cluster_keys) :]).select(
        *df.columns
    )


def number_rows(
    sorted_df: DataFrame, keys: Sequence[str], slice_no: str = "spark_partition_id()"
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group of ``keys``, and the group size ``n_rows``.

    The input must already be ordered by ``slice_no``, then by row position within the partition.
    Each task numbers its own rows, and the sizes of preceding slices are then added as an offset.
    """
    indexed = checkpoint(
        sorted_df.selectExpr(
            "*",
            f"struct({', '.join(keys)}) AS group_key",
            f"{slice_no} AS slice_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    n_preceding = (
        "sum(count(*)) OVER (PARTITION BY group_key ORDER BY slice_no) - count(*)"
    )
    offsets = indexed.groupBy("group_key", "slice_no").agg(
        *exprs(
            f"{n_preceding} + 1 - min(serial) AS shift",
            "sum(count(*)) OVER (PARTITION BY group_key) AS n_rows",
        )
    )
    with_offsets = indexed.join(
        apply_join_hint(*checkpoint_and_count(offsets)), ["group_key", "slice_no"]
    )
    return with_offsets.selectExpr(
        *sorted_df.columns, "serial + shift AS row_no", "n_rows"
    )


def _with_sort_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    # Existing columns keep their names, so a partitioned write detects the order and skips its sort.
    names = [key if key in df.columns else f"order_{i}" for i, key in enumerate(keys)]
    derived_columns = {name: expr(key) for name, key in zip(names, keys) if name != key}
    return df.withColumns(derived_columns), names
