"""The map's city catalog: named groups of cities, each with an id, a name and bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripgrid.functions.planar import Box
from tripgrid.schemas import INPUT_SCHEMAS
from tripgrid.sources.locations import escape_glob


def read_city_groups(spark: SparkSession, path: str) -> DataFrame:
    """Read city groups from a JSON document ``{"groups": [{"name": .., "cities": [..]}, ..]}``."""
    schema = f"groups array<struct<{INPUT_SCHEMAS['city_groups']}>>"
    raw_df = spark.read.json(escape_glob(path), schema, multiLine=True, mode="FAILFAST")
    return raw_df.selectExpr("inline(groups)")


def flatten_groups(groups_df: DataFrame, city_id: str | None = None) -> DataFrame:
    """Return one row per city entry with its bounding box, optionally filtered by ``city_id``."""
    # Bounds are stored as [[west, south], [east, north]].
    box = Box(
        *(
            f"get(get(city.bounds, {corner}), {axis})"
            for corner in (0, 1)
            for axis in (0, 1)
        )
    )
    entries_df = groups_df.selectExpr(
        "name AS group_name", "posexplode(cities) AS (i, city)"
    )
    catalog_df = entries_df.filter("city IS NOT NULL").selectExpr(
        "group_name",
        "i + 1 AS entry_no",
        "city.id AS city_id",
        "city.name AS city_name",
        *box.columns(),
    )
    return (
        catalog_df if city_id is None else catalog_df.filter(col("city_id") == city_id)
    )
