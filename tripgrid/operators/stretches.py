"""Routes stored in rows of bounded size, regardless of how many records a trip has.

An export with missing ids and timestamps causes severe skew: a third of all records become one
"trip" with millions of paths. Its fixes are therefore merged with a distributed sort, and its line
is split into *stretches*: rows like those of ``tracks.build_routes``, each starting where the
previous one ended.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    posexplode,
    struct,
    xxhash64,
)

from tripgrid.functions.planar import Box
from tripgrid.functions.sql import exprs, sum_of_tenths
from tripgrid.functions.times import TRIP_DURATION_MICROS
from tripgrid.kernels import ragged
from tripgrid.kernels import tracks as kernel
from tripgrid.operators import tracks
from tripgrid.operators.ordering import number_rows, sorted_by
from tripgrid.runtime import (
    ROWS_PER_TASK_KEY,
    checkpoint,
    checkpoint_and_count,
    can_broadcast,
    limit,
    apply_join_hint,
    get_num_partitions,
)
from tripgrid.schemas import TRIP_KEY

# The composite trip key as a single non-null string.
TRIP_NAME = f"STRING(struct(trip_id IS NULL, {', '.join(TRIP_KEY)}))"

# Estimated fixes per record, used to decide whether a trip fits in one task.
_FIXES_PER_RECORD = 100


class Stretches(NamedTuple):
    """Routes divided into single-row trips (``whole``) and any multi-row trips (``split``)."""

    whole: DataFrame
    split: DataFrame | None = None

    @classmethod
    def of_records(cls, records: DataFrame) -> "Stretches":
        """Build each trip's line from its records, shuffling only multi-record trips' paths."""
        single_records, remaining_records = split_single_record_trips(records)
        stretches = cls._gathered(remaining_records)
        if single_records is None:
            return stretches
        return stretches._replace(
            whole=tracks.routes_by_record(single_records).union(stretches.whole)
        )

    @classmethod
    def _gathered(cls, records: DataFrame) -> "Stretches":
        """Group records by trip, scanning the key columns to find trips too large for one row."""
        max_per_row = max(
            limit(records.sparkSession, ROWS_PER_TASK_KEY) // _FIXES_PER_RECORD, 4
        )
        keyed_records = records.selectExpr(
            f"struct({', '.join(TRIP_KEY)}) AS trip", *TRIP_KEY, "city", "path"
        )
        oversized_counts = (
            records.groupBy(*TRIP_KEY).count().filter(f"count > {max_per_row}")
        )
        oversized_keys, n_oversized = checkpoint_and_count(
            oversized_counts.select(struct(*TRIP_KEY).alias("trip"))
        )
        if n_oversized == 0:
            return cls(tracks.build_routes(records))

        oversized_records = keyed_records.join(
            apply_join_hint(oversized_keys, n_oversized), "trip", "left_semi"
        )
        cities = apply_join_hint(
            oversized_records.groupBy("trip").agg(expr("min(city) AS city")),
            n_oversized,
        )
        paths = oversized_records.drop("city").distinct().join(cities, "trip")
        regular_records = keyed_records.join(
            apply_join_hint(oversized_keys, n_oversized), "trip", "left_anti"
        )
        return cls(
            tracks.build_routes(regular_records),
            checkpoint(_merge_paths(paths, max_per_row)),
        )

    @classmethod
    def of_table(cls, routes: DataFrame) -> "Stretches":
        """Rebuild the stretches from the stored output of ``as_table``."""
        whole = routes.filter("NOT is_split")
        split = routes.filter("is_split")
        return cls(whole, None if split.isEmpty() else split)

    @property
    def rows(self) -> DataFrame:
        """All stretches, for steps that process each one independently."""
        return self.whole if self.split is None else self.whole.union(self.split)

    def saved(self) -> "Stretches":
        """Return a checkpointed copy, so that paths are parsed only once for all consumers."""
        return self._replace(whole=checkpoint(self.whole))

    def as_table(self) -> DataFrame:
        """Return the routes table: each stretch with its trip's ``n_points`` and ``is_split``."""
        routes = tracks.drop_empty(self.rows)
        return routes.selectExpr("*", "size(track.geom) < n_points AS is_split")

    def whole_lines(self) -> DataFrame:
        """Return one row per trip with ``n_points`` and ``geom``. Each row must fit in one task."""
        lines = self.whole.select(*TRIP_KEY, "track.n_points", "track.geom")
        if self.split is None:
            return lines
        non_overlapping_geom = (
            "slice(track.geom, IF(track.first_sid = 1, 1, 2), size(track.geom))"
        )
        sorted_stretches = f"sort_array(collect_list(struct(track.first_sid, {non_overlapping_geom} AS own)))"
        merged_lines = self.split.groupBy(*TRIP_KEY, "track.n_points").agg(
            expr(f"flatten({sorted_stretches}.own)")
        )
        return lines.union(merged_lines)


def split_single_record_trips(records: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Split records into single-record trips, which need no shuffle, and the remaining records.

    Hash collisions are harmless: those trips go with the remaining records. Returns
    ``(None, records)`` if there are too few records to use all cores without a shuffle, or too
    many multi-record trips to broadcast.
    """
    spark = records.sparkSession
    trip_hash = xxhash64(*TRIP_KEY)
    n_tasks = get_num_partitions(spark, records.count() * _FIXES_PER_RECORD)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return None, records
    record_counts = records.groupBy(trip_hash.alias("trip_hash")).count()
    duplicate_hashes, n_duplicate_hashes = checkpoint_and_count(
        record_counts.filter("count > 1").select("trip_hash")
    )
    if not can_broadcast(spark, n_duplicate_hashes):
        return None, records
    duplicate_hashes, join_condition = broadcast(duplicate_hashes), trip_hash == col(
        "trip_hash"
    )
    single_records, remaining_records = (
        records.join(duplicate_hashes, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return single_records, remaining_records


def summarise_trips(clean_routes: DataFrame) -> DataFrame:
    """Aggregate per-stretch ``tracks.clean_routes`` rows to one row per trip, without segments."""
    agg_exprs = exprs(
        *(f"min({name}) AS {name}" for name in ("city", "hour", "n_points")),
        "INT(sum(n_segments)) AS n_segments",
        f"{sum_of_tenths('length_filtered')} AS length_filtered",
        "min_by(start_point, first_sid) AS start_point",
        "max_by(end_point, first_sid) AS end_point",
        *Box.named().union().columns(),
    )
    return clean_routes.groupBy(*TRIP_KEY).agg(*agg_exprs)


def _merge_paths(paths: DataFrame, segments_per_stretch: int) -> DataFrame:
    @arrow_udf(tracks.TRACK_FIELDS)
    def measure_track(
        geom: pa.Array,
        duration_micros: pa.Array,
        first_sid: pa.Array,
        n_points: pa.Array,
    ) -> pa.Array:
        numpy_args = map(
            ragged.to_numpy, (duration_micros.fill_null(0), first_sid, n_points)
        )
        return kernel.measure(ragged.Lines.from_arrow(geom), *numpy_args)

    exploded_fixes = posexplode(tracks.parse_fixes("path")).alias("position", "fix")
    fixes = (
        paths.select(
            *TRIP_KEY, "city", xxhash64("path").alias("source"), exploded_fixes
        )
        .filter("fix.status = 'ok'")
        .selectExpr("* EXCEPT (fix)", "fix.lng", "fix.lat")
    )
    numbered_fixes = number_rows(
        sorted_by(checkpoint(fixes), *TRIP_KEY, "position", "lng", "lat"), TRIP_KEY
    )
    # A fix belongs to the stretches of both adjacent segments, which differ only at a boundary.
    stretch_before = f"greatest(row_no - 2, 0) div {segments_per_stretch}"
    stretch_after = (
        f"greatest(least(row_no, n_rows - 1) - 1, 0) div {segments_per_stretch}"
    )
    lines = (
        numbered_fixes.selectExpr(
            "*", f"explode(sequence({stretch_before}, {stretch_after})) AS stretch"
        )
        .groupBy(*TRIP_KEY, "city", "n_rows", "stretch")
        .agg(expr("sort_array(collect_list(struct(row_no, lng, lat))) AS geom"))
    )
    track = measure_track(
        *exprs("geom", TRIP_DURATION_MICROS, "INT(geom[0].row_no)", "INT(n_rows)")
    )
    return lines.select(*TRIP_KEY, "city", track.alias("track"))
