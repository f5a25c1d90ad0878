"""Download and feed monitoring queries: coverage, throughput, failures and changes."""

from pyspark.sql import DataFrame, SparkSession

from itemlake.operators import changes, coverage, fetch_stats, normalize, sketches
from itemlake.sources.dataset import create_scratch_lake, load
from itemlake.sources.feed import RecordedFeed


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id from which a download would resume."""
    return coverage.resume_point(load(spark, data_dir, "forum_items"))


def missing_ranges(
    spark: SparkSession, data_dir: str, retry_empty: bool = False
) -> DataFrame:
    """Return the contiguous id ranges still to fetch. With ``retry_empty``, include ids that had an empty response."""
    items = load(spark, data_dir, "forum_items")
    responses = load(spark, data_dir, "feed_responses")
    return coverage.missing_ranges(
        items, *RecordedFeed(responses).span(), None if retry_empty else responses
    )


def chunk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store completeness per chunk of 1,000 ids."""
    items = load(spark, data_dir, "forum_items")
    responses = load(spark, data_dir, "feed_responses")
    return coverage.chunk_coverage(items, *RecordedFeed(responses).span(), responses)


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overall download progress in a single row."""
    items = load(spark, data_dir, "forum_items")
    responses = load(spark, data_dir, "feed_responses")
    return coverage.overall_progress(items, *RecordedFeed(responses).span(), responses)


def completed_chunk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the job table with the data to detect silent data loss in completed jobs."""
    items = load(spark, data_dir, "forum_items")
    responses = load(spark, data_dir, "feed_responses")
    return coverage.audit_jobs(load(spark, data_dir, "job_chunks"), items, responses)


def lost_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested ids that are still missing, with a cause indicating whether to refetch or just reload."""
    return coverage.find_missing_items(
        load(spark, data_dir, "forum_items"), load(spark, data_dir, "feed_responses")
    )


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute download throughput and outcome counts per chunk of 1,000 ids."""
    return fetch_stats.throughput_by_chunk(load(spark, data_dir, "feed_responses"))


def worker_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute download throughput and outcome counts per worker to identify slow or failing workers."""
    return fetch_stats.throughput_by_worker(load(spark, data_dir, "feed_responses"))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles for concurrency tuning."""
    return sketches.latency_quantiles(load(spark, data_dir, "feed_responses"))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each failed request was successfully retried."""
    return fetch_stats.failure_recoveries(load(spark, data_dir, "feed_responses"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time intervals in which the feed's error rate was at least 50%."""
    return fetch_stats.outages(load(spark, data_dir, "feed_responses"))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in feed payloads, including keys that are not in the item schema."""
    return normalize.count_payload_keys(load(spark, data_dir, "feed_responses"))


def store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the store against the latest feed responses to show what a refresh would change."""
    return changes.store_drift(
        load(spark, data_dir, "forum_items"), load(spark, data_dir, "feed_responses")
    )


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history table with all item columns and return each item's versions and validity periods."""
    versions = changes.version_history(load(spark, data_dir, "feed_responses"))
    history = create_scratch_lake(spark).publish_report("item_history", versions)
    return history.select(
        "id",
        "version",
        "valid_from",
        "valid_to",
        "n_responses",
        "title",
        "score",
        "deleted",
        "dead",
    )
