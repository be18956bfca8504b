"""Temporary on-disk storage for intermediate results, cleaned up after use."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tripgrid.runtime import releasing_shuffles, get_checkpoint_dir
from tripgrid.sources.locations import Location, escape_glob


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in the checkpoint directory. The copy is readable only in the block."""
    spark = rows.sparkSession
    with Location(spark, get_checkpoint_dir(spark)).scratch_folder() as scratch_dir:
        path = (scratch_dir / "rows").path
        with releasing_shuffles(spark):
            rows.write.parquet(path, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(escape_glob(path))
