"""Validation and reconciliation of parent-child links, which are stored in both ``kids`` and ``parent``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import null_if_empty
from itemlake.operators.lookups import child_edges


def listed_links(items: DataFrame) -> DataFrame:
    """Return each distinct link in the ``kids`` arrays with its first ``position`` and occurrence count."""
    return (
        child_edges(items)
        .filter(F.col("child_id").isNotNull())
        .groupBy("parent_id", "child_id")
        .agg(F.min("position").alias("position"), F.count("*").alias("n_listed"))
    )


def find_invalid_links(items: DataFrame) -> DataFrame:
    """Return dangling, inconsistent or duplicate links, with the first ``problem`` that applies."""
    parents = items.select(
        F.col("id").alias("parent_id"), F.lit(True).alias("parent_stored")
    )
    invalid_links = _all_links(items).filter(
        ~(F.col("pointed") & F.col("n_listed").eqNullSafe(1))
    )
    problem = (
        F.when(F.col("child_stored").isNull(), "child_missing")
        .when(F.col("parent_stored").isNull(), "parent_missing")
        .when(~F.col("pointed"), "other_parent")
        .when(F.col("n_listed") == 0, "not_listed")
        .otherwise("listed_twice")
    )
    flagged_links = _with_child_stored(invalid_links, items).join(
        parents, "parent_id", "left"
    )
    return flagged_links.select("parent_id", "child_id", problem.alias("problem"))


def compute_kids_repairs(items: DataFrame) -> DataFrame:
    """Return the items whose ``kids`` array is stale, with the repaired array, ``n_added`` and ``n_removed``.

    The existing order is preserved. Duplicates, nulls and replies whose ``parent`` differs are dropped, while ids
    missing from ``items`` are kept. Unlisted replies are appended in id order. Only these differences are collected
    per parent, not all replies.
    """
    mismatched_links = _with_child_stored(
        _all_links(items).filter(~F.col("pointed") | (F.col("n_listed") == 0)), items
    )
    corrections = (
        mismatched_links.filter("child_stored")
        .groupBy(F.col("parent_id").alias("id"))
        .agg(
            F.collect_list(F.when(~F.col("pointed"), F.col("child_id"))).alias("moved"),
            F.sort_array(
                F.collect_list(F.when(F.col("pointed"), F.col("child_id")))
            ).alias("unlisted"),
        )
    )
    empty_array = F.array().cast("array<bigint>")
    original_kids, moved_kids, unlisted_kids = (
        F.coalesce(name, empty_array) for name in ("kids", "moved", "unlisted")
    )
    retained_kids = F.array_except(F.array_compact(original_kids), moved_kids)
    repaired_kids = null_if_empty(F.concat(retained_kids, unlisted_kids))
    return (
        items.join(corrections, "id", "left")
        .filter(~repaired_kids.eqNullSafe(F.col("kids")))
        .withColumns(
            {
                "kids": repaired_kids,
                "n_added": F.size(unlisted_kids).cast("long"),
                "n_removed": (F.size(original_kids) - F.size(retained_kids)).cast(
                    "long"
                ),
            }
        )
        .drop("moved", "unlisted")
    )


def _all_links(items: DataFrame) -> DataFrame:
    """Return all links from either column, with their count in ``kids`` and whether the child's ``parent`` matches."""
    kids_links = child_edges(items).select(
        "parent_id", "child_id", F.lit(False).alias("pointed")
    )
    return (
        kids_links.union(items.select("parent", "id", F.lit(True)))
        .dropna()
        .groupBy("parent_id", "child_id")
        .agg(
            F.count_if(~F.col("pointed")).alias("n_listed"),
            F.bool_or("pointed").alias("pointed"),
        )
    )


def _with_child_stored(links: DataFrame, items: DataFrame) -> DataFrame:
    children = items.select(
        F.col("id").alias("child_id"), F.lit(True).alias("child_stored")
    )
    return links.join(children, "child_id", "left")
