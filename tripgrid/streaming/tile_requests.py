"""Process a stream of tile requests against the stored road segments."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripgrid.functions.mercator import IS_VALID_TILE
from tripgrid.operators import tiles
from tripgrid.plans.warehouse import Warehouse, apply_table_order
from tripgrid.runtime import checkpoint_and_count, apply_join_hint
from tripgrid.schemas import TILE_KEY
from tripgrid.streaming import sinks


def process_road_tile_requests(
    requests: DataFrame,
    segments: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one row per request ID to ``tile_answers``: invalid, empty, or ok with a segment count.

    Each micro-batch clips a tile once, regardless of how many requests reference it. It reads only
    the existing responses for its request dates and the segments near the requested tiles.
    """
    responses_table = warehouse["tile_answers"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = batch_df.selectExpr(
            "request_id", *TILE_KEY, "DATE(requested_at) AS request_date"
        )
        unprocessed_df = responses_table.without_stored(
            requests_df.distinct(), ["request_id", "request_date"]
        )
        new_df, new_count = checkpoint_and_count(unprocessed_df)
        counts_df = tiles.count_visible(
            segments, new_df.filter(IS_VALID_TILE).select(*TILE_KEY).distinct()
        )
        responses_df = new_df.join(
            apply_join_hint(counts_df, new_count), list(TILE_KEY), "left"
        ).selectExpr(
            "request_id",
            *TILE_KEY,
            f"IF({IS_VALID_TILE}, IF(n_features IS NULL, 'empty', 'ok'), 'invalid') AS status",
            f"IF({IS_VALID_TILE}, coalesce(n_features, 0), NULL) AS n_features",
            "request_date",
        )
        responses_table.append(
            apply_table_order("tile_answers", responses_df), stamp=f"batch {batch_id}"
        )

    return sinks.start(
        requests, process_batch, warehouse, "tile_answers", trigger_interval
    )
