"""Fixtures for the sample corpora and for running small corpora through the large-input code paths."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support import settings
from tripgrid.llm.shards import FAN_OUT, SHARD_BYTES, Shards


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def many_shards(spark, as_if_huge):
    with settings(spark, {SHARD_BYTES: 3000, FAN_OUT: 5}):
        yield


@pytest.fixture
def fullest_shard(spark, monkeypatch):
    """Use small shards and yield a function returning the max shard row count of the latest ``Shards``."""
    instances, original_init = [], Shards.__init__

    def init_and_record(shards, *args):
        original_init(shards, *args)
        instances.append(shards)

    def get_max_shard_rows():
        row_counts = instances[-1].map(
            lambda rows: pa.table({"n": [len(rows)]}), "n bigint"
        )
        return max(row.n for row in row_counts.collect())

    monkeypatch.setattr(Shards, "__init__", init_and_record)
    with settings(spark, {SHARD_BYTES: 20_000}):
        yield get_max_shard_rows
