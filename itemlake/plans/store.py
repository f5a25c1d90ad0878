"""Item store queries: lookups, children, pagination and parent-child links."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.jobs import browse, derive
from itemlake.operators import links, lookups
from itemlake.operators.normalize import with_default_flags, with_kids_text
from itemlake.scratch import scratch_path
from itemlake.sources import sql_dump
from itemlake.sources.dataset import load, load_id_range, load_near, create_working_copy


def story_children(
    spark: SparkSession, data_dir: str, parent_id: int = 363
) -> DataFrame:
    """Return the direct children of a story and register all items as the ``items`` view for ad hoc SQL."""
    browse.register_items_view(load(spark, data_dir, "forum_items"))
    return with_kids_text(
        browse.get_children(partial(load_id_range, spark, data_dir), parent_id)
    )


def children_by_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct children of all watched items, based on their ``kids`` arrays."""
    watched_ids = load(spark, data_dir, "watched_ids")
    return with_kids_text(
        browse.get_children_for_parents(
            partial(load_near, spark, data_dir), watched_ids
        )
    )


def children_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items whose ``parent`` is a watched item, including those missing from its ``kids`` array."""
    items = load(spark, data_dir, "forum_items")
    watched_ids = load(spark, data_dir, "watched_ids")
    return with_kids_text(lookups.children_by_parent(items, watched_ids))


def lookup_items(
    spark: SparkSession, data_dir: str, only_with_kids: bool = False
) -> DataFrame:
    """Return the watched items that exist in the store."""
    watched_ids = load(spark, data_dir, "watched_ids")
    return with_kids_text(
        lookups.lookup_items(
            load_near(spark, data_dir, watched_ids), watched_ids, only_with_kids
        )
    )


def child_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ``kids`` array into ordered parent-child edges."""
    return lookups.child_edges(load(spark, data_dir, "forum_items"))


def default_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with null ``deleted`` and ``dead`` flags defaulted to false."""
    return with_kids_text(with_default_flags(load(spark, data_dir, "forum_items")))


def next_items(spark: SparkSession, data_dir: str, cursor: int | None = 6) -> DataFrame:
    """Return the next page of 500 items after ``cursor``."""
    return with_kids_text(
        browse.get_next_page(load(spark, data_dir, "forum_items"), cursor).items
    )


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a range scan over the second quarter of the stored item table's id range."""
    table = create_working_copy(spark, data_dir).items
    min_id, max_id = table.read().agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return with_kids_text(table.read())
    return with_kids_text(
        table.read_range(
            min_id + (max_id - min_id) // 4, min_id + (max_id - min_id) // 2
        )
    )


def export_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the items as PostgreSQL load files and read back each item's line."""
    dump_dir = scratch_path(spark, "dump")
    sql_dump.export_dump(load(spark, data_dir, "forum_items"), dump_dir)
    return sql_dump.read_dump(spark, dump_dir)


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling or inconsistent ``kids`` and ``parent`` references."""
    return links.find_invalid_links(load(spark, data_dir, "forum_items"))


def rebuild_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair ``kids`` from the parent references and return each item's array with counts of added and removed ids."""
    lake = create_working_copy(spark, data_dir)
    repairs = derive.repair_kids(lake)
    return (
        with_kids_text(lake.items.read().select("id", "kids"))
        .join(repairs, "id", "left")
        .fillna(0)
    )
