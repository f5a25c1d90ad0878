"""Ingestion queries: parsing, downloading and loading items into the store."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.functions.numbers import CHUNK_SIZE, chunk_start
from itemlake.jobs import download, reports, thread_download
from itemlake.jobs import load as loads
from itemlake.jobs import queued_download as queues
from itemlake.operators import changes, normalize
from itemlake.operators.keys import filter_new_keys
from itemlake.operators.normalize import with_kids_text
from itemlake.scratch import materialize
from itemlake.sources.dataset import (
    create_scratch_lake,
    load,
    with_added_flag,
    create_working_copy,
)
from itemlake.sources.feed import RecordedFeed
from itemlake.sources.lake import extract_logged_items
from itemlake.sources.sqlite import create_scratch_database, get_table_class


def fetch_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each id once and return the fetch log with a status of ok, empty or error."""
    feed = RecordedFeed(load(spark, data_dir, "feed_responses"), answers="first")
    return normalize.fetch_outcomes(
        download.fetch(create_scratch_lake(spark), feed)
    ).drop("response_id")


def parse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse response payloads into typed item columns, flagging corrupt records."""
    return with_kids_text(
        normalize.parse_responses(load(spark, data_dir, "feed_responses"))
    )


def valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response and return its item id if valid, or its rejection reason otherwise."""
    split = loads.split_responses(
        create_scratch_lake(spark), load(spark, data_dir, "feed_responses")
    )
    valid = split.added.select(
        "response_id", "request_id", F.col("id").alias("item_id")
    )
    return split.rejects.select("response_id", "request_id", "reason").unionByName(
        valid, allowMissingColumns=True
    )


def bulk_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the full feed history into an empty lake and return the item table."""
    lake = create_scratch_lake(spark)
    download.download(lake, _load_feed(spark, data_dir))
    return with_kids_text(lake.items.read())


def resume_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the pending and stale jobs of an interrupted download and return the item table."""
    lake = create_working_copy(spark, data_dir)
    download.resume(
        lake, _load_feed(spark, data_dir), load(spark, data_dir, "job_chunks")
    )
    return with_kids_text(with_added_flag(lake))


def reload_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the latest feed responses and return the item table."""
    lake = create_working_copy(spark, data_dir)
    download.download(
        lake,
        RecordedFeed(load(spark, data_dir, "feed_responses"), answers="latest"),
        reset=True,
    )
    return with_kids_text(lake.items.read())


def catch_up_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally download all ids above the highest stored id and return the added items."""
    return with_kids_text(
        download.catch_up(
            create_working_copy(spark, data_dir), _load_feed(spark, data_dir)
        ).added
    )


def backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing ids below the highest stored id and return the added items."""
    return with_kids_text(
        download.backfill(
            create_working_copy(spark, data_dir), _load_feed(spark, data_dir)
        ).added
    )


def queued_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items visible in each queued range when the download is stopped halfway and after it completes."""
    lake = create_scratch_lake(spark)
    feed = RecordedFeed(load(spark, data_dir, "feed_responses"), answers="first")
    span = feed.span()
    queues.download_by_queue(
        lake, feed, max_ranges=math.ceil(span.size / CHUNK_SIZE / 2)
    )
    ranges = (
        queues.queue_table(lake).read().withColumnRenamed("status", "status_at_stop")
    )
    stored_at_stop = lake.items.read()
    queues.download_by_queue(lake, feed)
    fetched_ids = extract_logged_items(lake.fetch_log.read()).selectExpr(
        "request_id AS id"
    )
    for name, ids in {
        "n_good": fetched_ids,
        "stored_at_stop": stored_at_stop,
        "stored_at_end": lake.items.read(),
    }.items():
        ids_by_range = ids.groupBy(
            chunk_start(F.col("id"), first_id=span.first).alias("start_id")
        )
        ranges = ranges.join(
            ids_by_range.agg(F.count("*").alias(name)), "start_id", "left"
        )
    return ranges.fillna(0)


def download_to_sql(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Download into a SQL table and return its rows, flagging those visible when the download was stopped halfway.

    If ``url`` is omitted, use an embedded database in the directory shared by the executors.
    """
    lake = create_scratch_lake(spark)
    feed = _load_feed(spark, data_dir)
    url = url or create_scratch_database(spark)
    target = get_table_class(url)(spark, url)
    queues.download_to_sql(
        lake, feed, target, max_ranges=math.ceil(feed.span().size / CHUNK_SIZE / 2)
    )
    stored_at_stop = materialize(
        target.read_rows().select("id", F.lit(True).alias("at_stop"))
    )
    queues.download_to_sql(lake, feed, target)
    return (
        target.read_rows().join(stored_at_stop, "id", "left").fillna(False, ["at_stop"])
    )


def download_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download threads by traversing ``kids`` and return each item with its depth from the nearest watched id."""
    watched_ids = load(spark, data_dir, "watched_ids").toDF("id")
    return with_kids_text(
        thread_download.download_threads(
            create_scratch_lake(spark), _load_feed(spark, data_dir), watched_ids
        ).items
    )


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top language, post and author per year, end to end from the raw responses."""
    aliases = load(spark, data_dir, "language_aliases")
    return reports.download_and_report(
        create_scratch_lake(spark), _load_feed(spark, data_dir), aliases
    )


def first_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming items by id, keeping the earliest arrival."""
    return with_kids_text(
        changes.first_arrivals(load(spark, data_dir, "incoming_items"))
    )


def new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an insert: return the earliest arrival of each incoming id that is not already stored."""
    deduplicated = changes.first_arrivals(load(spark, data_dir, "incoming_items"))
    return with_kids_text(
        filter_new_keys(deduplicated, load(spark, data_dir, "forum_items"), ["id"])
    )


def append_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming items whose ids are not already stored and return the item table."""
    lake = create_working_copy(spark, data_dir)
    loads.append_new_items(lake, load(spark, data_dir, "incoming_items"))
    return with_kids_text(with_added_flag(lake))


def append_items_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming batches under a primary key constraint and return the outcome of each batch."""
    incoming = load(spark, data_dir, "incoming_items")
    return loads.append_batches(
        create_working_copy(spark, data_dir), incoming, raise_on_reject=False
    )


def refresh_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest incoming snapshots and return the item table with the action applied to each row."""
    lake = create_working_copy(spark, data_dir)
    actions = loads.refresh_items(lake, load(spark, data_dir, "incoming_items"))
    return (
        with_kids_text(lake.items.read())
        .join(actions, "id", "left")
        .fillna("unchanged", ["action"])
    )


def merge_legacy_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in a legacy SQL table and return the item table with the origin of each row."""
    lake = create_working_copy(spark, data_dir)
    loads.merge_sql_rows(lake, load(spark, data_dir, "legacy_items"))
    origin = F.when(
        F.col("version") == lake.items.commit().version, "legacy"
    ).otherwise("store")
    return (
        with_kids_text(lake.items.read_versioned())
        .withColumn("origin", origin)
        .drop("version")
    )


def _load_feed(spark: SparkSession, data_dir: str) -> RecordedFeed:
    return RecordedFeed(load(spark, data_dir, "feed_responses"))
