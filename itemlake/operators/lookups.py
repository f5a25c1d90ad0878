"""Lookups for items and their direct replies."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.operators.ordering import top_k
from itemlake.operators.skew import distinct_for_join

PAGE_SIZE = 500

# A small collection of ids, which is pushed down to the scan, or a single-column DataFrame of any size.
Ids = Collection[int] | DataFrame


def lookup_items(items: DataFrame, ids: Ids, only_with_kids: bool = False) -> DataFrame:
    """Look up items by id and add ``has_kids``, which is true when ``kids`` is non-null, even if it is empty."""
    matched = _filter_by_ids(items, "id", ids).withColumn(
        "has_kids", F.col("kids").isNotNull()
    )
    return matched.filter("has_kids") if only_with_kids else matched


def child_edges(items: DataFrame) -> DataFrame:
    """Explode ``kids`` into one row per element, with its 0-based ``position`` in display order."""
    return items.select(
        F.col("id").alias("parent_id"),
        F.posexplode("kids").alias("position", "child_id"),
    )


def children_by_kids(items: DataFrame, parent_ids: Ids) -> DataFrame:
    """Return the items listed in the given parents' ``kids`` arrays, without duplicates."""
    return _filter_by_ids(
        items,
        "id",
        child_edges(_filter_by_ids(items, "id", parent_ids)).select("child_id"),
    )


def children_by_parent(items: DataFrame, parent_ids: Ids) -> DataFrame:
    """Return the items whose ``parent`` is in ``parent_ids``, including replies newer than the parent's ``kids``."""
    return _filter_by_ids(items, "parent", parent_ids)


def page_after(items: DataFrame, cursor: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the next ``page_size`` items after ``cursor`` in id order, with a 1-based ``position``."""
    return top_k(
        items.filter(F.col("id") > cursor), page_size, [F.asc("id")]
    ).withColumnRenamed("rank", "position")


def _filter_by_ids(items: DataFrame, id_col: str, ids: Ids) -> DataFrame:
    if not isinstance(ids, DataFrame):
        return items.filter(F.col(id_col).isin(list(ids)))
    return items.join(
        distinct_for_join(ids.toDF("wanted")),
        F.col(id_col) == F.col("wanted"),
        "left_semi",
    )
