"""Table lineage for jobs that start from the raw inputs.

routes_raw -> stretches -+-> segments, simplified routes
                         +-> clean routes -> clean trips -> endpoints -> clusters -> hotspots
                         +-> legs ---+-> passes, road statistics
osm_elements -> roads -> pieces -----+
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators import (
    hotspots,
    matching,
    road_pieces,
    road_stats,
    route_lines,
    tracks,
    ways,
)
from tripgrid.operators.stretches import Stretches, summarise_trips
from tripgrid.runtime import checkpoint, run_concurrently
from tripgrid.sources.inputs import read_input


class Layers:
    """Derived tables for one input directory, built lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def input(self, table: str) -> DataFrame:
        return read_input(self.spark, self._data_dir, table)

    def with_saved_routes(self) -> "Layers":
        """Materialise the routes so that jobs deriving several tables parse the paths only once."""
        self.routes = self.routes.saved()
        return self

    def side_by_side(self, *names: str) -> list[DataFrame]:
        """Return the named tables, running the Spark jobs they require concurrently."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    @cached_property
    def routes(self) -> Stretches:
        return Stretches.of_records(self.input("routes_raw"))

    @property
    def stretches(self) -> DataFrame:
        """Route rows, with oversized trips split across multiple rows."""
        return self.routes.rows

    @cached_property
    def segments(self) -> DataFrame:
        return tracks.split_segments(self.stretches)

    @cached_property
    def clean_routes(self) -> DataFrame:
        return tracks.clean_routes(self.stretches)

    @cached_property
    def clean_trips(self) -> DataFrame:
        """One row per clean trip, without its geometry."""
        return summarise_trips(self.clean_routes)

    @cached_property
    def simplified_routes(self) -> DataFrame:
        """One row per clean trip, with its geometry simplified for display."""
        return route_lines.simplify_routes(self.routes, one_row_per_trip=True)

    @cached_property
    def endpoints(self) -> DataFrame:
        return tracks.endpoints(self.clean_trips)

    @cached_property
    def clustered_endpoints(self) -> DataFrame:
        return hotspots.cluster_endpoints(self.endpoints)

    @cached_property
    def hotspots(self) -> DataFrame:
        return hotspots.find_hotspots(self.clustered_endpoints)

    @cached_property
    def ways(self) -> DataFrame:
        return ways.filter_ways(self.input("osm_elements"))

    @cached_property
    def roads(self) -> DataFrame:
        return ways.build_roads(self.ways, self.input("city_boxes"))

    @cached_property
    def pieces(self) -> DataFrame:
        """Deduplicated road pieces, checkpointed because nearly every consumer reads them twice."""
        return checkpoint(
            road_pieces.deduplicate_pieces(road_pieces.split_roads(self.roads))
        )

    @cached_property
    def legs(self) -> DataFrame:
        """Ridden route sections, checkpointed because nearly every consumer reads them twice."""
        return checkpoint(tracks.packed_legs(self.stretches))

    def legs_and_pieces(self) -> list[DataFrame]:
        """Return both inputs of the road matching join, computed concurrently."""
        return self.side_by_side("legs", "pieces")

    @cached_property
    def passes(self) -> DataFrame:
        return matching.passes(*self.legs_and_pieces())

    @cached_property
    def road_stats(self) -> DataFrame:
        return road_stats.build_road_stats(*self.legs_and_pieces())
