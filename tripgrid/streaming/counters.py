"""Streaming counts of distinct trips by hour and by grid cell.

Each stream deduplicates on (group, trip id) before counting, so its state is distributed by trip id
even when groups are skewed. Late records are always counted, so state is never evicted; run these
with Spark's RocksDB state store.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripgrid.functions.planar import Point
from tripgrid.functions.scales import SLIDER_RADIUS_HOURS
from tripgrid.functions.sql import exprs
from tripgrid.functions.times import hour_start
from tripgrid.kernels import ragged
from tripgrid.operators import tracks
from tripgrid.operators.grid import CELL, Grid
from tripgrid.plans.warehouse import Warehouse
from tripgrid.streaming import sinks


def count_hourly_trips(
    records_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_trips``: trips per city for each hour and its centered five-hour window."""
    key = ("city", "hour_start")
    # A trip counts toward each nearby hour's window. The null offset represents its own hour.
    offsets = (
        f"array_append(sequence({-SLIDER_RADIUS_HOURS}, {SLIDER_RADIUS_HOURS}), NULL)"
    )
    trip_hours_df = (
        records_df.filter("trip_id IS NOT NULL AND started_at IS NOT NULL")
        .selectExpr("city", "trip_id", "started_at", f"explode({offsets}) AS shift")
        .selectExpr(
            "city",
            f"{hour_start('started_at')} + make_dt_interval(0, coalesce(shift, 0)) AS hour_start",
            "shift IS NULL AS is_own_hour",
            "trip_id",
        )
    )
    counts = exprs(
        "count_if(is_own_hour) AS hour_trips",
        "count_if(NOT is_own_hour) AS window_trips",
    )
    totals_df = _deduplicate_stream(trip_hours_df).groupBy(*key).agg(*counts)
    return sinks.start_upsert_stream(
        totals_df, key, warehouse, "hourly_trips", interval
    )


def count_endpoint_cells(
    records_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    cells_per_degree: int = 2000,
) -> StreamingQuery:
    """Maintain ``endpoint_cells``: counts of trip starts and ends per date and grid cell."""
    key = ("event_date", *CELL)
    routes_df = tracks.routes_by_record(records_df.filter("trip_id IS NOT NULL"))
    events_df = tracks.endpoints(tracks.clean_routes(routes_df)).selectExpr(
        "CAST(IF(point_type = 'start', started_at, finished_at) AS DATE) AS event_date",
        *Grid(cells_per_degree).cell_of(Point()),
        "point_type",
        "trip_id",
    )
    counts = exprs(
        "count_if(point_type = 'start') n_starts", "count_if(point_type = 'end') n_ends"
    )
    totals_df = (
        _deduplicate_stream(events_df.filter("event_date IS NOT NULL"))
        .groupBy(*key)
        .agg(*counts)
    )
    return sinks.start_upsert_stream(
        totals_df, key, warehouse, "endpoint_cells", interval
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows, first within each Arrow batch, since streams shuffle every duplicate."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(ragged.group_ids(batch, batch.column_names)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
