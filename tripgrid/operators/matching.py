"""Distance joins between the segments of track legs and the lines of the street map.

Legs come from ``tracks.split_legs``; lines have a ``geom`` and bounds. See ``districts`` for how
the two are partitioned and cogrouped.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tripgrid.functions.sql import exprs
from tripgrid.kernels import packing, proximity, ragged
from tripgrid.kernels.proximity import Segments
from tripgrid.kernels.ragged import Lines
from tripgrid.operators import districts
from tripgrid.runtime import checkpoint
from tripgrid.schemas import EDGE_ENDPOINT_COLUMNS, PIECE_KEY, TRIP_KEY, get_columns_ddl

# A segment matches every road piece within this distance, in planar degrees.
MATCH_RADIUS_DEG = 0.0002
# Distances that differ by no more than this are treated as ties.
TIE_TOLERANCE_DEG = 1e-12

_EDGE_FIELDS = ", ".join(f"{name} double" for name in EDGE_ENDPOINT_COLUMNS)


def passes(
    legs: DataFrame,
    lines: DataFrame,
    line_columns: Sequence[str] = PIECE_KEY,
    radius_deg: float = MATCH_RADIUS_DEG,
    grouping: Callable[..., PandasCogroupedOps] = districts.around_lines,
) -> DataFrame:
    """Match trips to lines within the radius, returning n_segments, first_sid, last_sid and length.

    Lines with equal ``line_columns`` values count as one. If those columns form a unique key, there
    is one row per line and trip, except that a pair may have several rows marked ``is_partial``.
    """

    def iter_match_blocks(
        leg_table: pa.Table, line_table: pa.Table
    ) -> Iterator[pa.Table]:
        leg_table = leg_table.sort_by(
            [(name, "ascending") for name in (*TRIP_KEY, "first_sid")]
        )
        leg_idx, sid, edges = Segments.of(leg_table)
        trip_idx = ragged.group_ids(leg_table, TRIP_KEY)[0][leg_idx]
        is_partial = _may_span_groups(leg_table)[leg_idx]
        lengths_m = ragged.flatten_lists(leg_table["lengths"])
        block_keys = np.where(is_partial, -1 - leg_idx, trip_idx)
        match_blocks = proximity.within_in_blocks(
            edges, block_keys, line_table, line_columns, radius_deg
        )
        for line_idx, segment_idx in match_blocks:
            run_starts = ragged.run_starts(line_idx, trip_idx[segment_idx])
            run_lengths = ragged.run_lengths(run_starts, len(segment_idx))
            first, last = (
                segment_idx[run_starts],
                segment_idx[run_starts + run_lengths - 1],
            )
            yield pa.table(
                {
                    **{
                        name: line_table[name].take(line_idx[run_starts])
                        for name in line_columns
                    },
                    **{name: leg_table[name].take(leg_idx[first]) for name in TRIP_KEY},
                    "n_segments": run_lengths.astype(np.int32),
                    "first_sid": sid[first],
                    "last_sid": sid[last],
                    "length": np.add.reduceat(lengths_m[segment_idx], run_starts),
                    "is_partial": is_partial[first],
                }
            )

    def match_group(leg_table: pa.Table, line_table: pa.Table) -> pa.Table:
        return pa.concat_tables(iter_match_blocks(leg_table, line_table))

    metric_fields = (
        "n_segments int, first_sid int, last_sid int, length double, is_partial boolean"
    )
    cogrouped = grouping(legs.drop("speeds"), lines, line_columns, radius_deg)
    schema = f"{get_columns_ddl(lines, line_columns)}, {get_columns_ddl(legs, TRIP_KEY)}, {metric_fields}"
    return cogrouped.applyInArrow(match_group, schema)


def trips_by_piece(legs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per piece and matching trip; an unmatched piece gets one with 0 segments."""
    matches = checkpoint(passes(legs, pieces).drop("length"))
    aggs = exprs("INT(sum(n_segments))", "min(first_sid)", "max(last_sid)")
    merged_partials = (
        matches.where("is_partial").groupBy(*PIECE_KEY, *TRIP_KEY).agg(*aggs)
    )
    piece_trips = (
        matches.where("NOT is_partial").drop("is_partial").union(merged_partials)
    )
    # An outer join would send all matches of a hot piece to one task; a union avoids that shuffle.
    unmatched = pieces.select(*PIECE_KEY).join(
        matches.select(*PIECE_KEY).distinct(), list(PIECE_KEY), "left_anti"
    )
    return piece_trips.unionByName(
        unmatched.selectExpr("*", "0 AS n_segments"), allowMissingColumns=True
    )


def speeds_along(
    legs: DataFrame,
    lines: DataFrame,
    group_columns: Sequence[str],
    radius_deg: float = MATCH_RADIUS_DEG,
) -> DataFrame:
    """Return partial segment counts ``n`` by ``speed_kmh`` and nearby lines' ``group_columns``.

    A segment is counted once per group, even if it is near several lines in that group.
    """

    def count_speeds(leg_table: pa.Table, line_table: pa.Table) -> pa.Table:
        line_idx, segment_idx = proximity.within(
            Segments.of(leg_table).edges, line_table, group_columns, radius_deg
        )
        speeds = pa.array(
            packing.unpack_floats(leg_table["speeds"])[1][segment_idx], from_pandas=True
        )
        pairs = pa.table({"line": line_idx, "speed_kmh": speeds}).drop_null()
        bins = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        group_values = {
            name: line_table[name].take(bins["line"]) for name in group_columns
        }
        return pa.table(
            {**group_values, "speed_kmh": bins["speed_kmh"], "n": bins["count_all"]}
        )

    cogrouped = districts.around_legs(legs, lines, group_columns, radius_deg)
    return cogrouped.applyInArrow(
        count_speeds,
        f"{get_columns_ddl(lines, group_columns)}, speed_kmh double, n bigint",
    )


def unmatched_segments(
    legs: DataFrame, lines: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """Return trip_id, endpoints and segment_length for segments with no line within the radius."""

    def find_unmatched(leg_table: pa.Table, line_table: pa.Table) -> pa.Table:
        segments = Segments.of(leg_table)
        geoms = Lines.from_arrow(line_table["geom"])
        is_unmatched = ~proximity.is_near_any(segments.edges, geoms, radius_deg)
        return pa.table(
            {
                "trip_id": leg_table["trip_id"].take(segments.leg[is_unmatched]),
                **dict(zip(EDGE_ENDPOINT_COLUMNS, segments.edges[:, is_unmatched])),
                "segment_length": ragged.flatten_lists(leg_table["lengths"])[
                    is_unmatched
                ],
            }
        )

    cogrouped = districts.around_legs(legs.drop("speeds"), lines, (), radius_deg)
    return cogrouped.applyInArrow(
        find_unmatched, f"trip_id string, {_EDGE_FIELDS}, segment_length double"
    )


def nearest_pieces(
    legs: DataFrame,
    pieces: DataFrame,
    *extra_columns: str,
    radius_deg: float = MATCH_RADIUS_DEG,
) -> DataFrame:
    """Match each segment to the one piece nearest its midpoint, to distinguish parallel roads.

    The piece key and ``extra_columns`` are null if no piece is within the radius. Ties are broken
    by the smallest piece key.
    """
    piece_columns = (*PIECE_KEY, *extra_columns)

    def assign_nearest(leg_table: pa.Table, piece_table: pa.Table) -> pa.Table:
        segments = Segments.of(leg_table)
        piece_table = piece_table.sort_by([(name, "ascending") for name in PIECE_KEY])
        midpoints = (segments.edges[:2] + segments.edges[2:]) / 2
        geoms = Lines.from_arrow(piece_table["geom"])
        nearest = proximity.find_nearest_lines(
            *midpoints, geoms, radius_deg, TIE_TOLERANCE_DEG
        )
        piece_idx = pa.array(nearest, mask=nearest < 0)
        return pa.table(
            {
                **{name: leg_table[name].take(segments.leg) for name in TRIP_KEY},
                "sid": segments.sid,
                **dict(zip(EDGE_ENDPOINT_COLUMNS, segments.edges)),
                **{name: piece_table[name].take(piece_idx) for name in piece_columns},
            }
        )

    schema = f"{get_columns_ddl(legs, TRIP_KEY)}, sid int, {_EDGE_FIELDS}, {get_columns_ddl(pieces, piece_columns)}"
    cogrouped = districts.around_legs(
        legs.drop("speeds"), pieces, piece_columns, radius_deg
    )
    return cogrouped.applyInArrow(assign_nearest, schema)


def _may_span_groups(legs: pa.Table) -> np.ndarray:
    """Return a mask of the legs whose trip may match the same lines in another group."""
    if "scattered_id" not in legs.column_names:
        return np.ones(len(legs), bool)
    has_null_id = legs["trip_id"].is_null()
    is_skewed = legs["scattered_id"].is_valid()
    return ragged.to_numpy(has_null_id) | ragged.to_numpy(is_skewed)
