"""Predefined jobs over a directory of input tables, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per table in ``schemas.INPUT_SCHEMAS``. Jobs that
write tables also take an ``output`` location, which defaults to a new path in the shared scratch
directory, and return rows read back from the written tables.
"""
