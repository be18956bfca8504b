"""Streaming ingestion of trip records into the raw trip table and its derived tables.

A duplicate or a second path can arrive months after a trip, so state cannot be expired with a
watermark. These streams therefore deduplicate against the target table, which grows on cheap
storage, instead of a state store. Each micro-batch is checked only against its trips' start dates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripgrid.functions.json_text import is_json
from tripgrid.operators.stretches import split_single_record_trips
from tripgrid.plans import incremental
from tripgrid.plans.trip_imports import DAY_ORDER, RECORD_KEY, as_stored, by_day
from tripgrid.plans.warehouse import Warehouse
from tripgrid.runtime import checkpoint
from tripgrid.streaming import sinks


def ingest_trips(
    records: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append distinct records to ``routes_raw``, or ``broken_trips`` if the path is invalid JSON."""
    return _start_ingest_stream(
        lambda: None, "routes_raw", records, warehouse, trigger_interval
    )


def maintain_clean_routes(
    records: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest records and incrementally update ``routes_clean``."""
    update = partial(incremental.update_trip_tables, warehouse, ["routes_clean"])
    return _start_ingest_stream(
        update, "routes_clean", records, warehouse, trigger_interval
    )


def maintain_road_stats(
    records: DataFrame,
    segments: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest records and incrementally update ``roads_stat`` for a fixed set of road segments."""
    update = partial(incremental.update_road_stats, segments, warehouse)
    return _start_ingest_stream(
        update, "roads_stat", records, warehouse, trigger_interval
    )


def _start_ingest_stream(
    update_derived_tables: Callable[[], None],
    stream_name: str,
    records: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Catch up on data written by other jobs, then start a stream that tracks its own progress."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        single_record_df, remaining_df = split_single_record_trips(batch_df)
        deduplicated_df = as_stored(remaining_df).dropDuplicates(list(RECORD_KEY))
        if single_record_df is not None:
            deduplicated_df = as_stored(single_record_df).union(deduplicated_df)
        is_valid_expr = f"path IS NULL OR {is_json('path')} AS is_valid"
        flagged_df = checkpoint(deduplicated_df.selectExpr("*", is_valid_expr))
        for table_name, predicate in (
            ("broken_trips", "NOT is_valid"),
            ("routes_raw", "is_valid"),
        ):
            incoming_df = flagged_df.filter(predicate).drop("is_valid")
            new_df = warehouse[table_name].without_stored(incoming_df, RECORD_KEY)
            if table_name == "routes_raw":
                new_df = by_day(new_df).sortWithinPartitions(*DAY_ORDER)
            warehouse[table_name].append(new_df)
        update_derived_tables()

    if warehouse["routes_raw"].version():
        update_derived_tables()
    return sinks.start(records, process_batch, warehouse, stream_name, trigger_interval)
