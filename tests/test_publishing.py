"""Test the tables written by the publishing jobs."""

import pyarrow.parquet as pq
from tests.brute_force.world import ReferenceDataset
from tests.support import rows_of
from tripgrid.operators.overviews import GROUP
from tripgrid.queries import places


def test_hotspots_are_stored_by_descending_trip_count(spark, data_dir):
    files = sorted(places.hotspots_build(spark, data_dir).inputFiles())
    counts = [
        n
        for file in files
        for n in pq.ParquetFile(file).read()["trip_count"].to_pylist()
    ]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)
