"""Compare queries that have a SQL equivalent with DuckDB's results on the sample tables."""

import os
from importlib.resources import files

import duckdb
import pytest

from tests.support import assert_same_rows
from tripgrid.cli import available_queries
from tripgrid.schemas import INPUT_SCHEMAS
from tripgrid.sources.inputs import get_input_path

SQL_FILES = sorted(files("tripgrid.queries").joinpath("sql").iterdir(), key=str)


@pytest.mark.parametrize("file", SQL_FILES, ids=lambda file: file.name)
def test_query_matches_reference_sql(spark, file):
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    result_df = available_queries()[file.name.removesuffix(".sql")](spark, sample_dir)
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(get_input_path(sample_dir, table)).create_view(
                table
            )
        expected = connection.sql(file.read_text())
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
