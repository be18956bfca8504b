"""Per-city OSM extracts, stored as UTF-8 JSON Lines in ``city=<name>`` partitions.

JSON Lines is splittable, so even the largest city is written and read in parallel. Each extract
also has one marker row of type ``extract``, so a city with no ways still gets an extract.
"""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.functions.sql import exprs
from tripgrid.operators import ways
from tripgrid.runtime import checkpoint_and_count
from tripgrid.sources.table import Table


class CityExtracts:
    """City extracts under one path. Output from an interrupted run is ignored and rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by=["city"], file_format="json")

    def write_missing(self, elements_df: DataFrame, cities_df: DataFrame) -> int:
        """Write rideable ways for cities with no extract and return the number of cities added."""
        is_first_run = self._table.version() == 0
        if not is_first_run:
            cities_df = cities_df.join(
                self.read().select("city").distinct(), "city", "left_anti"
            )
        missing_df, n_missing = checkpoint_and_count(cities_df)
        if n_missing or is_first_run:
            rideable_df = ways.filter_ways(elements_df).filter(ways.IS_RIDEABLE)
            city_ways_df = ways.assign_cities(rideable_df, missing_df).selectExpr(
                "city", "'way' AS type", "way_id AS id", "tags", "geometry"
            )
            markers_df = missing_df.selectExpr("city", "'extract' AS type")
            extracts_df = city_ways_df.unionByName(markers_df, allowMissingColumns=True)
            self._table.append(extracts_df.hint("rebalance", "city"))
        return n_missing

    def read(self) -> DataFrame:
        """Read the elements of all committed extracts, taking ``city`` from the partition path."""
        # Spark reads an empty partition value back as null.
        return self._table.read().fillna({"city": ""})

    def summary(self) -> DataFrame:
        """Return the way, vertex and tag counts and the way id range of each extract."""
        aggregations = exprs(
            "count(id) AS n_ways",
            "coalesce(sum(array_size(geometry)), 0) AS n_vertices",
            "coalesce(sum(array_size(map_keys(tags))), 0) AS n_tags",
            "min(id) AS min_way_id",
            "max(id) AS max_way_id",
        )
        return self.read().groupBy("city").agg(*aggregations)
