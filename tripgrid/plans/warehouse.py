"""Tables in an output location, with their sort orders and partitioning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripgrid.functions.mercator import z_order
from tripgrid.functions.planar import Point
from tripgrid.functions.scales import SPEED_STOPS, band_index, usage_bucket
from tripgrid.operators.ordering import clustered_by, sorted_by
from tripgrid.operators.road_pieces import recompute_bounds
from tripgrid.runtime import new_scratch_path
from tripgrid.schemas import TILE_KEY
from tripgrid.sources.locations import Location
from tripgrid.sources.table import Table

# A row's Z-order key, and the key prefixes of its enclosing cells (about 2.5 km and 40 km wide).
_Z_ORDER_KEY = z_order(Point("west", "south"))
_DISTRICT = f"{_Z_ORDER_KEY} >> 12"
_REGION = f"{_Z_ORDER_KEY} >> 20"
_ROAD_STYLE = (usage_bucket("trip_count"), band_index("med_speed", SPEED_STOPS))

# Each table is sorted by its lookup keys. Tables that are only scanned in full are omitted.
_ROW_ORDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "routes_raw": lambda df: clustered_by(df, ["start_date"], "start_date", "trip_id"),
    "roads": lambda df: clustered_by(df, ["city"], "city", _Z_ORDER_KEY),
    "road_segments": lambda df: clustered_by(df, ["city"], "city", _Z_ORDER_KEY),
    "road_pieces": lambda df: sorted_by(df, _Z_ORDER_KEY),
    "routes_simplified": lambda df: clustered_by(df, [_REGION], _Z_ORDER_KEY),
    "roads_stat": lambda df: recompute_bounds(
        sorted_by(df, _DISTRICT, *_ROAD_STYLE, _Z_ORDER_KEY)
    ),
    "clusters": lambda df: sorted_by(df, "-trip_count", "cluster_id", "point_type"),
    "road_usage_sketches": lambda df: df.sortWithinPartitions("start_date"),
    "tile_answers": lambda df: clustered_by(df, ["request_date"], "request_date"),
    "tiles": lambda df: clustered_by(df, ["z", "x >> 4", "y >> 4"], *TILE_KEY),
}
_PARTITION_COLUMNS = {
    "routes_raw": ["start_date"],
    "tile_answers": ["request_date"],
    "tiles": ["z"],
    "routes_by_zoom": ["z"],
    "road_overviews": ["level"],
    "road_overview_lines": ["level"],
}


class Warehouse:
    """A directory of tables. Tile layers are named ``tiles/<layer>``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark)).rstrip("/")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            partition_cols = _PARTITION_COLUMNS.get(name.split("/")[0], ())
            self._tables[name] = Table(self.spark, self.path(name), partition_cols)
        return self._tables[name]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, name: str, df: DataFrame, stamp: str | None = None) -> DataFrame:
        """Overwrite a table with ``df`` in the table's configured sort order and read it back."""
        self[name].replace(apply_table_order(name, df), stamp)
        return self[name].read()

    def source_versions(self, name: str) -> dict[str, int]:
        """Return the upstream table versions recorded in the named table's commit stamp."""
        parts = (part.rpartition("@") for part in (self[name].stamp() or "").split())
        return {source: int(version) for source, _, version in parts if source}

    def unused_folders(self) -> list[str]:
        """List directories of old versions and aborted writes, removable once no reader is active.

        Versions that a derived table still needs for its next incremental update are excluded.
        """
        root = Location(self.spark, self.folder)
        candidates = [
            *root.names(),
            *(f"tiles/{layer}" for layer in (root / "tiles").names()),
        ]
        names = [name for name in candidates if self[name].version()]
        lineage = [self.source_versions(name) for name in names]
        min_versions = {
            n: min((deps[n] for deps in lineage if n in deps), default=None)
            for n in names
        }
        return [
            folder
            for name in names
            for folder in self[name].unused_folders(min_versions[name])
        ]


def apply_table_order(name: str, df: DataFrame) -> DataFrame:
    """Apply the named table's configured sort order, if it has one."""
    order_fn = _ROW_ORDERS.get(name.split("/")[0])
    return order_fn(df) if order_fn else df
