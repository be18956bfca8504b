"""Check that every query runs on empty input tables and returns the schema consumers rely on."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import append_parquet_file, rows_of
from tripgrid.cli import available_queries
from tripgrid.schemas import INPUT_SCHEMAS


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run every query on empty inputs and map its name to (schema string, rows)."""
    data_dir = tmp_path_factory.mktemp("empty")
    queries = available_queries()
    for table in INPUT_SCHEMAS:
        append_parquet_file(data_dir, table, [])

    def run_query(query):
        result_df = query(spark, str(data_dir))
        return ", ".join(map(" ".join, result_df.dtypes)), rows_of(result_df)

    with ThreadPoolExecutor(6) as pool:
        return dict(zip(queries, pool.map(run_query, queries.values())))


def test_column_names_and_types(outcomes):
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    expected = dict(line.split(": ") for line in lines)
    assert {name: schema for name, (schema, _) in outcomes.items()} == expected
