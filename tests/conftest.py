"""Fixtures for the shared Spark session and the sample tables extended with edge-case rows."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.brute_force.world import ReferenceDataset
from tests.odd_rows import make_edge_case_rows
from tests.support import append_parquet_file, settings
from tripgrid.runtime import BROADCAST_ROWS_KEY, ROWS_PER_TASK_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a DST time zone, to expose unintended time zone conversions."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return an input folder containing only the edge-case rows."""
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in make_edge_case_rows().items():
        append_parquet_file(folder, table, rows)
    return str(folder)


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory):
    """Return an input folder containing the sample tables and the edge-case rows."""
    folder = tmp_path_factory.mktemp("inputs")
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    for table, rows in make_edge_case_rows().items():
        append_parquet_file(folder, table, rows)
        shutil.copyfile(
            sample_dir / f"{table}.parquet", folder / f"{table}.parquet/sample.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def world(data_dir):
    return ReferenceDataset(data_dir)


@pytest.fixture
def as_if_huge(spark):
    """Lower the broadcast and task size limits so small inputs take the large-input code paths."""
    limits = {
        BROADCAST_ROWS_KEY: 0,
        ROWS_PER_TASK_KEY: 150,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
