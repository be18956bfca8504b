"""Splitting roads into short pieces, the unit of aggregation for road statistics."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline

from tripgrid.functions.planar import Box
from tripgrid.functions.sql import exprs, hash_prefixed_keys
from tripgrid.kernels import lines, ragged
from tripgrid.runtime import GEOMETRY_BATCH_SIZE, configure_arrow_batch_size
from tripgrid.schemas import BOUNDS_COLUMNS, LINE_TYPE, ROAD_KEY

PIECE_LENGTH_M = 20

_VERTICES_PER_BATCH = 2**12


def split_roads(roads: DataFrame, piece_length_m: float = PIECE_LENGTH_M) -> DataFrame:
    """Split roads into pieces of about ``piece_length_m`` metres, with a 0-based ``segment_id``.

    A road no longer than one piece is not split and gets ``segment_id`` 1. Each piece ends exactly
    where the next begins.
    """

    @arrow_udf(f"array<struct<segment_id:int,geom:{LINE_TYPE}>>")
    def split_into_pieces(geoms: pa.Array) -> pa.Array:
        batches = ragged.slice_by_size(ragged.list_lengths(geoms), _VERTICES_PER_BATCH)
        return pa.concat_arrays(
            [_split_geometries(geoms[batch], piece_length_m) for batch in batches]
        )

    configure_arrow_batch_size(roads.sparkSession, GEOMETRY_BATCH_SIZE)
    pieces = roads.select(
        *ROAD_KEY, "highway", "name", inline(split_into_pieces("geom"))
    )
    return pieces.selectExpr("*", *Box.around("geom").columns())


def deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces by ``segment_id`` and ``geom``, e.g. when a way appears in two cities.

    Attributes come from the row with the smallest way id, then city.
    """
    deduplicated = pieces.groupBy(*hash_prefixed_keys("segment_id", "geom")).agg(
        expr("min(struct(way_id, city, highway, name)) AS road")
    )
    return deduplicated.selectExpr(
        "road.*", "segment_id", "geom", *Box.around("geom").columns()
    )


def recompute_bounds(pieces: DataFrame) -> DataFrame:
    """Recompute the bounds from ``geom``, so that upstream shuffles can omit those columns."""
    return pieces.withColumns(dict(zip(BOUNDS_COLUMNS, exprs(*Box.around("geom")))))


def _split_geometries(geoms: pa.Array, piece_length_m: float) -> pa.Array:
    piece_counts, segment_ids, pieces = lines.cut(
        ragged.Lines.from_arrow(geoms), piece_length_m
    )
    piece_structs = ragged.to_structs(
        segment_id=segment_ids.astype("int32"), geom=pieces.to_arrow()
    )
    return ragged.to_lists(piece_counts, piece_structs)
