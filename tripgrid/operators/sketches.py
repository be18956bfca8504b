"""HyperLogLog sketches that can be stored and merged for approximate distinct trip counts."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripgrid.functions.times import START_DATE
from tripgrid.operators import tiles
from tripgrid.schemas import PIECE_KEY, TILE_KEY

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, and a standard error of 1.1%.
_REGISTER_BITS = 13

# Ids are hashed first because the sketch would skip an empty string.
_SKETCH_TRIPS = f"hll_sketch_agg(xxhash64(trip_id), {_REGISTER_BITS}) AS trips"


def daily_usage_sketches(passes: DataFrame) -> DataFrame:
    """Build one sketch of trip ids per matched piece and start date."""
    visits = passes.filter("trip_id IS NOT NULL").selectExpr(
        *PIECE_KEY, f"{START_DATE} AS start_date", "trip_id"
    )
    return visits.groupBy(*PIECE_KEY, "start_date").agg(expr(_SKETCH_TRIPS))


def estimate_usage(
    sketches: DataFrame, date_range: tuple[datetime.date, datetime.date] | None = None
) -> DataFrame:
    """Estimate ``approx_trips`` per piece from daily sketches, optionally within ``date_range``."""
    if date_range:
        sketches = sketches.filter(col("start_date").between(*date_range))
    estimate_expr = "hll_sketch_estimate(hll_union_agg(trips)) AS approx_trips"
    return sketches.groupBy(*PIECE_KEY).agg(expr(estimate_expr))


def tile_trip_sketches(
    routes: DataFrame, zooms: Sequence[int] = tiles.ZOOMS
) -> DataFrame:
    """Build one sketch of trip ids per tile, rolling up lower zoom levels from the highest one."""
    visits = tiles.fixes_by_tile(routes.filter("trip_id IS NOT NULL"), max(zooms))
    max_zoom_sketches = visits.groupBy(*TILE_KEY).agg(expr(_SKETCH_TRIPS))
    merged_sketch = expr("hll_union_agg(trips) AS trips")
    return (
        tiles.with_ancestors(max_zoom_sketches, zooms)
        .groupBy(*TILE_KEY)
        .agg(merged_sketch)
    )
