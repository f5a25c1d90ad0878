"""Helpers for shuffles on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_join(
    df: DataFrame, key_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(key_cols).agg(...)`` without blocking skew handling in an adjacent join on the same key.

    Adaptive query execution only splits a skewed partition if the join has its own shuffles. The join would
    normally share one with the aggregation; grouping by a struct of the key columns prevents that.
    """
    grouped = df.groupBy(F.struct(*key_cols).alias("key")).agg(*aggregates)
    return grouped.selectExpr("key.*", "* EXCEPT (key)")


def distinct_for_join(df: DataFrame) -> DataFrame:
    """Compute ``df.distinct()`` without blocking skew join handling; see :func:`aggregate_for_join`."""
    return df.select(F.struct(*df.columns).alias("key")).distinct().select("key.*")
