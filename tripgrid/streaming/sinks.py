"""Streaming sinks that commit micro-batches to stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripgrid.plans.warehouse import Warehouse


def start(
    stream_df: DataFrame,
    commit_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``commit_batch`` for each micro-batch.

    ``interval`` is a trigger interval such as "1 minute". Without one, the query processes all
    available input and stops. The checkpoint is stored in the warehouse under ``name``. The last
    batch may be replayed after a restart, so ``commit_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"progress/{name}"))
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    totals_df: DataFrame,
    key: Sequence[str],
    warehouse: Warehouse,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the groups each batch changes."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse[table].upsert(batch_df, key, stamp=f"batch {batch_id}")

    return start(
        totals_df, upsert_batch, warehouse, table, interval, output_mode="update"
    )
