"""OSM downloads, each a JSON document of ``elements`` stored at ``<folder>/<city>.json``."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, regexp_replace

from tripgrid.functions.json_text import is_json
from tripgrid.schemas import INPUT_SCHEMAS
from tripgrid.sources.locations import escape_glob

_NUM_CITY_BUCKETS = 16
_BYTE_ORDER_MARK = "\ufeff"


def read_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every JSON file under ``input_dir`` as file_path and body.

    Spark lists the zero-byte files left by failed downloads but produces no rows for them. They
    are added with an empty body so that they can be reported.
    """
    raw_df = spark.read.load(
        escape_glob(input_dir),
        "binaryFile",
        pathGlobFilter="*.json",
        recursiveFileLookup=True,
    )
    files_df = raw_df.selectExpr(
        _decode_path_expr("_metadata.file_path"), "STRING(content) AS body"
    )
    files_df = files_df.withColumn(
        "body", regexp_replace("body", f"\\A{_BYTE_ORDER_MARK}", "")
    )
    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(raw_df.inputFiles(), pa.string())})
    )
    empty_df = uris_df.selectExpr(_decode_path_expr("uri")).join(
        files_df, "file_path", "left_anti"
    )
    return files_df.union(empty_df.selectExpr("file_path", "'' AS body"))


def parse_downloads(files_df: DataFrame) -> DataFrame:
    """Parse each file into folder, city, ``status`` (ok, empty or unreadable) and raw elements."""
    elements_expr = "from_json(body, 'elements array<string>').elements"
    parsed_df = files_df.selectExpr(
        "file_path",
        r"regexp_extract(file_path, r'(?s)\A(.*)/') AS folder",
        r"regexp_substr(file_path, r'[^/]*(?=\.json\z)') AS city",
        f"IF({is_json('body')}, coalesce({elements_expr}, array()), NULL) AS elements",
    )
    status = "CASE WHEN elements IS NULL THEN 'unreadable' WHEN size(elements) = 0 THEN 'empty'"
    return parsed_df.selectExpr("*", f"{status} ELSE 'ok' END AS status")


def explode_elements(downloads_df: DataFrame) -> DataFrame:
    """Return one row per element with its file and position. Parse errors affect only that row."""
    raw_df = downloads_df.selectExpr(
        "city", "file_path", "posexplode(elements) AS (position, text)"
    )
    parsed_df = raw_df.withColumn(
        "element", from_json("text", INPUT_SCHEMAS["osm_elements"])
    )
    return parsed_df.selectExpr("city", "file_path", "position", "element.*")


def find_missing_downloads(files_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return, for each folder, the expected cities whose file is missing, unreadable or empty."""
    downloads_df = parse_downloads(files_df)
    # Every folder should have every city. Bucket the cross join to avoid collecting either side.
    folders_df = downloads_df.select("folder").distinct()
    return (
        folders_df.selectExpr(
            "folder", f"explode(sequence(0, {_NUM_CITY_BUCKETS - 1})) AS lot"
        )
        .join(
            cities_df.selectExpr(
                "city", f"pmod(hash(city), {_NUM_CITY_BUCKETS}) AS lot"
            ),
            "lot",
        )
        .join(
            downloads_df.select("folder", "city", "status"), ["folder", "city"], "left"
        )
        .selectExpr("folder", "city", "coalesce(status, 'missing') AS status")
        .filter("status != 'ok'")
    )


def _decode_path_expr(uri: str) -> str:
    return f"url_decode(replace(replace({uri}, ':///', ':/'), '+', '%2B')) AS file_path"
