"""Read access to stored items through ad-hoc SQL and pagination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.operators.lookups import PAGE_SIZE, child_edges, lookup_items, page_after

ITEMS_VIEW = "items"


@dataclass(frozen=True)
class Page:
    items: DataFrame
    next_cursor: int


def register_items_view(items: DataFrame) -> None:
    """Register the DataFrame as the session's temporary view ``items``."""
    items.createOrReplaceTempView(ITEMS_VIEW)


def run_sql(items: DataFrame, statement: str, **parameters: object) -> DataFrame:
    """Run Spark SQL against the view created by :func:`register_items_view`."""
    register_items_view(items)
    return items.sparkSession.sql(statement, args=parameters)


def get_children(
    read_range: Callable[[int, int], DataFrame], parent_id: int
) -> DataFrame:
    """Return the stored items in a parent's ``kids`` list, using ``read_range`` to read inclusive id ranges.

    The parent is looked up first, so full rows are read only for the id range spanning its children.
    """
    child_ids = (
        read_range(parent_id, parent_id)
        .filter(F.col("id") == parent_id)
        .select(F.explode("kids").alias("id"))
    )
    min_id, max_id = child_ids.selectExpr(
        "ifnull(min(id), 1)", "ifnull(max(id), 0)"
    ).collect()[0]
    return read_range(min_id, max_id).join(child_ids, "id", "left_semi")


def get_children_for_parents(
    read_candidates: Callable[[DataFrame], DataFrame], parent_ids: DataFrame
) -> DataFrame:
    """Return the distinct children of ``parent_ids``, using ``read_candidates`` to read items that may match given ids."""
    child_ids = child_edges(
        lookup_items(read_candidates(parent_ids), parent_ids)
    ).select("child_id")
    return lookup_items(read_candidates(child_ids), child_ids).drop("has_kids")


def get_next_page(items: DataFrame, cursor: int | None, size: int = PAGE_SIZE) -> Page:
    """Return the next ``size`` items after ``cursor`` (0 if ``None``), along with the next cursor.

    The page boundary is computed from the id column alone, so full rows are read only from files covering the page.
    """
    cursor = cursor or 0
    last_id = page_after(items.select("id"), cursor, size).agg(F.max("id")).first()[0]
    next_cursor = cursor if last_id is None else last_id
    return Page(
        page_after(items.filter(F.col("id") <= next_cursor), cursor, size), next_cursor
    )
