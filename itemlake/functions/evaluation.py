"""Helpers to avoid repeated evaluation of expensive Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` to block predicate pushdown, which would re-evaluate it for each downstream filter."""
    return F.explode(F.array(column))
