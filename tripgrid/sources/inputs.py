"""Readers for input tables, stored as ``<table>.parquet`` files or directories under one path."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.schemas import INPUT_SCHEMAS, enforce_schema


def get_input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference from the file footers."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        get_input_path(data_dir, table)
    )


def read_validated_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, raising ``SchemaError`` if a declared column is missing or mistyped."""
    return enforce_schema(spark.read.parquet(get_input_path(data_dir, table)), table)


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of bounded size."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    # The file source requires a directory or a glob. This glob also matches a single file.
    pattern = get_input_path(data_dir, f"{{{table}}}")
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)
