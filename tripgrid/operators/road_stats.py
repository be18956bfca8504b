"""Exact distinct trip counts and median speeds per road piece.

Each task that matches a group of legs immediately aggregates it into *partial stats*: a trip id
count and a speed histogram per piece. Partial stats are additive, so a busy piece is aggregated
across many tasks and no single task holds all of its trips or speeds. They can also be subtracted,
which allows stored stats to be corrected.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr

from tripgrid.kernels import packing, tallies
from tripgrid.operators import districts
from tripgrid.operators.matching import MATCH_RADIUS_DEG
from tripgrid.operators.road_pieces import recompute_bounds
from tripgrid.schemas import PIECE_KEY, get_columns_ddl

# Speeds are in tenths of a km/h. Speeds and their counts are lists encoded by ``packing``.
PARTIAL_STATS_COLUMNS = ("scattered_id", "n_trips", "speeds", "counts")
_PARTIAL_STATS_FIELDS = (
    "scattered_id string, n_trips bigint, speeds binary, counts binary"
)
_PACKED_STATS_FIELDS = (
    "scattered_id string, n_trips binary, speeds binary, counts binary, n_bins binary"
)


def compute_partial_stats(
    legs: DataFrame,
    pieces: DataFrame,
    by: Sequence[str] = (),
    radius_deg: float = MATCH_RADIUS_DEG,
    bundled: bool = False,
) -> DataFrame:
    """Compute partial stats, grouped by matched piece and the legs' ``by`` columns.

    With ``bundled``, a piece's stats are packed into a single, much more compact row that only
    ``merge_partial_stats`` can read.
    """
    bundled = bundled and bool(by)

    def aggregate_group(group_legs: pa.Table, group_pieces: pa.Table) -> pa.Table:
        stats = tallies.aggregate_matches(
            group_legs, by, group_pieces, PIECE_KEY, radius_deg
        )
        return tallies.bundle_tallies(stats, PIECE_KEY, by) if bundled else stats

    schema_df = (
        legs.select(*(array(name).alias(name) for name in by)) if bundled else legs
    )
    keys_ddl = ", ".join(
        filter(
            None, (get_columns_ddl(pieces, PIECE_KEY), get_columns_ddl(schema_df, by))
        )
    )
    unused_columns = [name for name in ("started_at", "finished_at") if name not in by]
    groups = districts.around_lines(
        legs.drop("lengths"), pieces, PIECE_KEY, radius_deg, unused_columns
    )
    return groups.applyInArrow(
        aggregate_group,
        f"{keys_ddl}, {_PACKED_STATS_FIELDS if bundled else _PARTIAL_STATS_FIELDS}",
    )


def add_up(partial_stats: DataFrame) -> DataFrame:
    """Sum partial stats by key, where the key is every column not in ``PARTIAL_STATS_COLUMNS``."""
    keys, sorted_stats = _partition_by_key(partial_stats)
    return sorted_stats.mapInArrow(
        lambda batches: tallies.add_up(batches, keys), sorted_stats.schema
    )


def scale_partial_stats(factor: str, partial_stats: DataFrame) -> DataFrame:
    """Multiply trip and histogram counts by ``factor``. Use -1 to subtract the given stats."""

    @arrow_udf("binary")
    def scale_counts(counts: pa.Array, factors: pa.Array) -> pa.Array:
        sizes, values = packing.unpack_integers(counts)
        return packing.pack_integers(sizes, values * factors.to_numpy().repeat(sizes))

    scaled_counts = scale_counts("counts", expr(factor))
    return partial_stats.withColumns(
        {"n_trips": expr(f"{factor} * n_trips"), "counts": scaled_counts}
    )


def merge_partial_stats(
    partial_stats: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge partial stats into trip_count, n_speeds and the exact speed ``quantiles`` per key."""
    array_columns = [
        name for name, dtype in partial_stats.dtypes if dtype.startswith("array")
    ]
    sort_keys, sorted_stats = _partition_by_key(
        partial_stats, [*array_columns, "n_bins"] if array_columns else []
    )
    keys = [*sort_keys, *array_columns]

    def finalise_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tallies.add_up(batches, sort_keys, array_columns):
            histograms = tallies.get_speed_histograms(batch)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in keys},
                    "trip_count": batch["n_trips"],
                    "n_speeds": histograms.totals(),
                    **{
                        name: pa.array(
                            histograms.percentile(quantile) / 10, from_pandas=True
                        )
                        for name, quantile in quantiles.items()
                    },
                }
            )

    metrics_ddl = ", ".join(
        [
            "trip_count bigint, n_speeds bigint",
            *(f"{name} double" for name in quantiles),
        ]
    )
    schema_df = partial_stats.withColumns(
        {name: col(name)[0] for name in array_columns}
    )
    return sorted_stats.mapInArrow(
        finalise_stats, f"{get_columns_ddl(schema_df, keys)}, {metrics_ddl}"
    )


def usage_and_speed(partial_stats: DataFrame) -> DataFrame:
    """Compute ``trip_count`` and ``med_speed`` per key.

    The median is rounded half to even and defaults to 0 when there are no speeds.
    """
    int32_max = np.iinfo(np.int32).max
    median_expr = f"INT(least(greatest(coalesce(rint(median), 0), -{int32_max}), {int32_max})) AS med_speed"
    return merge_partial_stats(partial_stats, {"median": 0.5}).selectExpr(
        "* EXCEPT (n_speeds, median)", median_expr
    )


def with_stats(pieces: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join ``stats`` onto ``pieces``, filling missing statistics with 0."""
    metric_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in stats.columns
        if name not in PIECE_KEY
    ]
    joined = pieces.join(stats.hint("shuffle_hash"), list(PIECE_KEY), "left")
    return joined.selectExpr(*pieces.columns, *metric_exprs)


def build_road_stats(legs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return every piece with the distinct trip count and median speed of its nearby segments."""
    return recompute_bounds(
        with_stats(pieces, usage_and_speed(compute_partial_stats(legs, pieces)))
    )


def _partition_by_key(
    partial_stats: DataFrame, extra_columns: Sequence[str] = ()
) -> tuple[list[str], DataFrame]:
    keys = [
        name
        for name in partial_stats.columns
        if name not in (*PARTIAL_STATS_COLUMNS, *extra_columns)
    ]
    partitioned = partial_stats.select(
        *keys, *PARTIAL_STATS_COLUMNS, *extra_columns
    ).repartition(*keys)
    return keys, partitioned.sortWithinPartitions(*keys, "scattered_id")
