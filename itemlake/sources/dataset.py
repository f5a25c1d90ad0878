"""Loaders for datasets: read-only directories with one Parquet file or directory, ``NAME.parquet``, per input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake import schemas
from itemlake.functions.items import is_visible
from itemlake.scratch import scratch_path
from itemlake.sources.files import SharedPath
from itemlake.sources.lake import Lake

TABLES = {
    "forum_items": schemas.ITEM_SCHEMA,
    "feed_responses": schemas.RESPONSE_SCHEMA,
    "incoming_items": schemas.INCOMING_ITEM_SCHEMA,
    "legacy_items": schemas.SQL_ITEM_SCHEMA,
    "job_chunks": schemas.JOB_CHUNK_SCHEMA,
    "watched_ids": schemas.WATCHED_ID_SCHEMA,
    "post_labels": schemas.POST_LABEL_SCHEMA,
    "mention_labels": schemas.MENTION_LABEL_SCHEMA,
    "key_terms": schemas.KEY_TERM_SCHEMA,
    "language_aliases": schemas.LANGUAGE_ALIAS_SCHEMA,
    "category_rules": schemas.CATEGORY_RULE_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. If ``data_dir`` is a lake, items and responses are read from the lake's tables."""
    path = f"{data_dir}/{name}.parquet"
    lake = Lake(spark, data_dir)
    lake_table = {"forum_items": lake.items, "feed_responses": lake.fetch_log}.get(name)
    if lake_table and SharedPath(spark, lake_table.path).exists():
        return lake_table.read().select(TABLES[name].names)
    return spark.read.schema(TABLES[name]).parquet(path)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return SharedPath(spark, f"{data_dir}/{name}.parquet").exists()


def load_id_range(spark: SparkSession, data_dir: str, low: int, high: int) -> DataFrame:
    """Read the items with ids from ``low`` to ``high`` inclusive, using bucket pruning if ``data_dir`` is a lake."""
    items_table = Lake(spark, data_dir).items
    if SharedPath(spark, items_table.path).exists():
        return items_table.read_range(low, high)
    return load(spark, data_dir, "forum_items").filter(F.col("id").between(low, high))


def load_near(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    """Read a superset of the items in the single-column ``ids``, using bucket pruning if ``data_dir`` is a lake."""
    items_table = Lake(spark, data_dir).items
    if SharedPath(spark, items_table.path).exists():
        return items_table.read_near(ids.toDF("id"))
    return load(spark, data_dir, "forum_items")


def load_visible_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the items that are neither deleted nor dead, as input for tokenisation."""
    return load(spark, data_dir, "forum_items").filter(is_visible())


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the scratch directory."""
    return Lake(spark, scratch_path(spark, "lake"))


def create_working_copy(spark: SparkSession, data_dir: str) -> Lake:
    """Copy the dataset's items into a scratch lake, so that jobs can run without modifying the dataset."""
    lake = create_scratch_lake(spark)
    lake.items.append(load(spark, data_dir, "forum_items"))
    return lake


def with_added_flag(working_copy: Lake) -> DataFrame:
    """Return a working copy's items, with ``added`` set to true for rows written after the initial load."""
    return (
        working_copy.items.read_versioned()
        .withColumn("added", F.col("version") > 1)
        .drop("version")
    )
