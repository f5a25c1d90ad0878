"""Replay a dataset's history through the streaming jobs in several batches, restarting before each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.jobs.derive import term_counts_table
from itemlake.operators.coverage import resume_point
from itemlake.operators.normalize import fetch_outcomes, with_kids_text
from itemlake.sources.dataset import (
    create_scratch_lake,
    load,
    with_added_flag,
    create_working_copy,
)
from itemlake.streaming import analytics, ingest, monitoring
from itemlake.streaming.replay import replay


def stream_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed responses above the highest stored id and return the fetch log."""
    lake = create_scratch_lake(spark)
    next_id = resume_point(load(spark, data_dir, "forum_items")).first().next_id
    new_responses = load(spark, data_dir, "feed_responses").filter(
        F.col("request_id") >= next_id
    )
    replay(
        new_responses, "request_id", lambda stream: ingest.keep_fetch_log(stream, lake)
    )
    return fetch_outcomes(lake.fetch_log.read())


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed from the beginning, insert items not already stored and return the item table."""
    lake = create_working_copy(spark, data_dir)
    replay(
        load(spark, data_dir, "feed_responses"),
        "request_id",
        lambda stream: ingest.store_new_items(stream, lake),
    )
    return with_kids_text(with_added_flag(lake))


def stream_refresh_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refetched items that arrive out of order and return the latest version of each item."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "feed_responses")
    replay(
        responses, "response_id", lambda stream: ingest.keep_items_current(stream, lake)
    )
    return with_kids_text(ingest.current_items_table(lake).read()).drop("response_id")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures and items in five-minute windows."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "feed_responses")
    replay(
        responses,
        "response_id",
        lambda stream: monitoring.track_fetch_health(stream, lake),
    )
    return monitoring.fetch_health_table(lake).read()


def stream_chunk_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track download progress and completion time per chunk of 1,000 ids."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "feed_responses").drop("payload")
    replay(
        responses,
        "response_id",
        lambda stream: monitoring.track_chunk_progress(stream, lake),
    )
    return monitoring.chunk_progress_table(lake).read()


def stream_worker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each worker's activity, starting a new session after more than 15 minutes of inactivity."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "feed_responses").drop("payload")
    replay(
        responses,
        "response_id",
        lambda stream: monitoring.track_worker_runs(stream, lake),
    )
    return monitoring.worker_runs_table(lake).read()


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly key term counts over the deduplicated incoming items."""
    lake = create_scratch_lake(spark)
    key_terms = load(spark, data_dir, "key_terms")
    incoming = load(spark, data_dir, "incoming_items")
    replay(
        incoming,
        "arrival_id",
        lambda stream: analytics.track_term_counts(stream, lake, key_terms),
    )
    return term_counts_table(lake).read()


def stream_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each author's cumulative score as posts are rescored, marked dead or deleted."""
    lake = create_scratch_lake(spark)
    incoming = load(spark, data_dir, "incoming_items").drop("text")
    replay(
        incoming,
        "arrival_id",
        lambda stream: analytics.track_author_scores(stream, lake),
    )
    return analytics.author_scores(lake)


def stream_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming reply to its parent, which may be already stored or arrive before or after the reply."""
    lake = create_scratch_lake(spark)
    stored = load(spark, data_dir, "forum_items")
    incoming = load(spark, data_dir, "incoming_items").drop("text")
    replay(
        incoming,
        "arrival_id",
        lambda stream: analytics.pair_replies(stream, lake, stored),
    )
    return analytics.reply_pairs_table(lake).read()
