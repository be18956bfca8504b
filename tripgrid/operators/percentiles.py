"""Exact medians that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripgrid.functions.sql import exprs
from tripgrid.runtime import checkpoint

_BANDS_PER_DOUBLING = 1024


def medians(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Return ``n``, ``total`` and ``median`` of a non-negative integer per group, ignoring nulls.

    Spark's built-in ``median`` keeps all distinct values of a group in one task's memory. This
    first counts them in narrow logarithmic buckets, then sorts only those containing the median.
    """
    keyed = df.selectExpr(f"struct({', '.join(keys)}) AS key", f"{value_expr} AS value")
    value_counts = checkpoint(
        keyed.filter("value IS NOT NULL")
        .groupBy("key", "value")
        .count()
        .selectExpr("*", f"floor(log2(value + 1) * {_BANDS_PER_DOUBLING}) AS band")
    )
    bucket_aggs = (
        "sum(count) AS size",
        "sum(CAST(value AS DOUBLE) * count) AS subtotal",
    )
    median_buckets = (
        value_counts.groupBy("key", "band")
        .agg(*exprs(*bucket_aggs))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY key ORDER BY band) - size AS before",
            "sum(size) OVER (PARTITION BY key) AS n",
            "sum(subtotal) OVER (PARTITION BY key) AS total",
        )
        .filter("2 * before <= n AND n <= 2 * (before + size)")
    )
    ranked = value_counts.join(median_buckets, ["key", "band"]).selectExpr(
        "*",
        "before + sum(count) OVER (PARTITION BY key, band ORDER BY value) AS so_far",
    )
    lower = "min(IF(2 * so_far >= n, value, NULL))"
    upper = "min(IF(2 * so_far > n, value, NULL))"
    group_stats = ranked.groupBy("key", "n").agg(
        *exprs("max(total) AS total", f"({lower} + {upper}) / 2 AS median")
    )
    return group_stats.selectExpr("key.*", "n", "total", "median")
