"""Helpers for building SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double(value: float) -> str:
    """Format a DOUBLE literal. Spark would parse a bare ``0.5`` as DECIMAL."""
    return f"{float(value)!r}D"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that don't accept strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def hash_prefixed_keys(*keys: str) -> list[Column]:
    """Prefix grouping keys with their hash to speed up sort-based aggregation.

    Spark's sorter compares an eight-byte prefix of the first key and decodes full rows only on ties.
    """
    return exprs(f"xxhash64({', '.join(keys)}) AS key_hash", *keys)


def to_tenths(value: str) -> str:
    """Convert a one-decimal value to integer tenths, so that sums do not depend on row order."""
    return f"CAST(rint(({value}) * 10) AS BIGINT)"


def sum_of_tenths(value: str) -> str:
    """Return an aggregate expression for the exact sum of values with one decimal place."""
    return f"(sum({to_tenths(value)}) / 10D)"
