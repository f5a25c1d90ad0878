"""Deduplication by key. Partial aggregation runs before the shuffle, so heavily duplicated keys do not cause skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``. Tied rows must be exact duplicates."""
    return _select_per_key(df, key_cols, order_cols, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``. Tied rows must be exact duplicates."""
    return _select_per_key(df, key_cols, order_cols, F.max_by)


def filter_new_keys(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``."""
    return df.join(existing.select(*key_cols), list(key_cols), "left_anti").select(
        df.columns
    )


def _select_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    selected = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_cols)).alias("picked")
    )
    return selected.select(
        *(name if name in key_cols else f"picked.{name}" for name in df.columns)
    )
