"""Trip exports: CSV with a header and the fields trip_id, path, started_at, finished_at.

Spark's CSV reader cannot distinguish a quoted empty field from null, silently repairs unclosed
quotes and exposes no line numbers. Imports must report each error and its location, so they read
the files as text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripgrid.functions.json_text import is_json
from tripgrid.functions.sql import exprs, hash_prefixed_keys
from tripgrid.operators.ordering import number_rows
from tripgrid.runtime import (
    checkpoint_and_count,
    with_columns_no_pushdown,
    apply_join_hint,
)
from tripgrid.schemas import TRIP_RECORD_DDL
from tripgrid.sources.locations import escape_glob

FIELDS = ("trip_id", "path", "started_at", "finished_at")
LINE_KEY = ("file_name", "line_no")

_SPLIT_KEY = ["file_name", "split_start"]
_FIELD_PATTERN = r'\G((?:"[^"]*+"|[^",]++)*+),'
_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"'
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(\.\d{1,6})?\z"

# Splits ``line_text`` into raw fields, preserving quotes.
SPLIT_FIELDS_EXPR = f"regexp_extract_all(concat(line_text, ','), r'{_FIELD_PATTERN}')"


def read_trips_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read trusted exports with Spark's CSV reader, failing on the first malformed record.

    ``multi_line`` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    records_df = spark.read.csv(
        str(path),
        TRIP_RECORD_DDL,
        header=True,
        escape='"',
        mode="FAILFAST",
        multiLine=multi_line,
    )
    return records_df.selectExpr("*", "CAST(NULL AS STRING) AS city")


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under ``input_dir`` as file_name, line_no (1-based) and line_text.

    Large files are read in parallel splits and are never sorted.
    """
    lines_df = spark.read.text(
        escape_glob(input_dir), recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value",
    )
    numbered_df = number_rows(lines_df, ["file_name"], slice_no="split_start")
    return numbered_df.selectExpr(
        "file_name", "row_no AS line_no", "value AS line_text"
    )


def read_csv_records(
    spark: SparkSession, input_dir: str, max_lines: int = 1_000_000
) -> DataFrame:
    """Like ``read_csv_lines``, but support line breaks inside quoted fields.

    ``line_no`` refers to a record's first line. A line continues a record if an odd number of
    quotes precede it in its file, so large files are still read in splits. If a quote is never
    closed, or not within ``max_lines``, the affected lines are returned as separate records and
    validated individually.
    """
    lines_df = spark.read.text(
        escape_glob(input_dir), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 AS odd""",
        "value",
    )
    # The header is never parsed, so exclude its quotes from the count.
    n_odd_expr = "sum(odd) - IF(split_start = 0, min_by(odd, serial), 0) AS n_odd"
    cumulative_window = "OVER (PARTITION BY file_name ORDER BY split_start)"
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        *exprs("count(*) AS n_lines", n_odd_expr)
    )
    offsets_df = splits_df.selectExpr(
        *_SPLIT_KEY,
        f"sum(n_lines) {cumulative_window} - n_lines AS lines_before",
        f"sum(n_odd) {cumulative_window} AS odd_to_end",
        "sum(n_odd) OVER (PARTITION BY file_name) AS odd_in_file",
    )
    by_split = f"PARTITION BY {', '.join(_SPLIT_KEY)}"
    ranked_df = lines_df.selectExpr(
        "*",
        f"row_number() OVER ({by_split} ORDER BY serial) AS row_no",
        f"sum(odd) OVER ({by_split}) - sum(odd) OVER ({by_split} ORDER BY serial) + odd AS odd_from_here",
    )
    numbered_df = ranked_df.join(
        apply_join_hint(*checkpoint_and_count(offsets_df)), _SPLIT_KEY
    ).selectExpr(
        "*",
        "lines_before + row_no AS line_no",
        "odd_to_end - odd_from_here AS odd_before",
    )

    # Each pair of lines with an odd quote count marks the start and end of a multiline record.
    is_closed = "odd_before div 2 < odd_in_file div 2"
    is_multiline = f"line_no > 1 AND (odd = 1 OR odd_before % 2 = 1) AND {is_closed}"
    record_key = ["file_name", "record_no"]
    keyed_df = numbered_df.selectExpr(
        *LINE_KEY,
        "value",
        f"IF({is_multiline}, odd_before div 2, -line_no) AS record_no",
    )
    oversized_df = (
        keyed_df.filter("record_no >= 0")
        .groupBy(*record_key)
        .count()
        .filter(f"count > {max_lines}")
    )
    records_df = (
        keyed_df.join(
            apply_join_hint(*checkpoint_and_count(oversized_df)), record_key, "left"
        )
        .groupBy(
            *hash_prefixed_keys("file_name", "IF(count IS NULL, record_no, -line_no)")
        )
        .agg(expr("sort_array(collect_list(struct(line_no, value))) AS lines"))
    )
    text_expr = (
        r"regexp_replace(array_join(lines.value, '\n'), r'\r\z', '') AS line_text"
    )
    return records_df.selectExpr("file_name", "lines[0].line_no AS line_no", text_expr)


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-header line into the four trip fields and a validation ``status``.

    The status is the first match among bad_fields, bad_path, bad_time and loaded. Unquoted empty
    fields become null, and whitespace is not trimmed.
    """
    field_exprs = {
        name: expr(_unquote(f"get(cells, {i})")) for i, name in enumerate(FIELDS)
    }
    parsed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(
            lines_df.filter("line_no != 1"), cells=expr(SPLIT_FIELDS_EXPR)
        ),
        **field_exprs,
    )

    time_exprs = {
        name: f"IF({name} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({name} AS TIMESTAMP_NTZ), NULL)"
        for name in FIELDS[2:]
    }
    has_bad_time = " OR ".join(
        f"{name} IS NOT NULL AND {time_exprs[name]} IS NULL" for name in time_exprs
    )
    # Splitting stops at an unclosed quote, so the rejoined fields will not match the line.
    status = f"""CASE
        WHEN size(cells) != {len(FIELDS)} OR array_join(cells, ',') != line_text THEN 'bad_fields'
        WHEN path IS NOT NULL AND NOT {is_json('path')} THEN 'bad_path'
        WHEN {has_bad_time} THEN 'bad_time'
        ELSE 'loaded' END"""
    return parsed_df.selectExpr(
        *LINE_KEY,
        "line_text",
        f"{status} AS status",
        *FIELDS[:2],
        *(f"{time_expr} AS {name}" for name, time_expr in time_exprs.items()),
    )


def _unquote(field_expr: str) -> str:
    unquoted = (
        f"regexp_replace(nullif({field_expr}, ''), r'{_QUOTED_TEXT_PATTERN}', '$1')"
    )
    return f"""replace({unquoted}, '""', '"')"""
