"""Streaming ingestion of responses. Each batch is first written to the fetch log, which quarantines rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemlake.jobs.download import log_responses
from itemlake.operators.coverage import resume_point
from itemlake.operators.keys import first_per_key, last_per_key
from itemlake.operators.normalize import distinct_responses
from itemlake.schemas import (
    ITEM_SCHEMA,
    LONG,
    REQUEST_ORDER,
    RESPONSE_ORDER,
    TIMESTAMP,
    schema,
)
from itemlake.sources.commit import CommitMarker
from itemlake.sources.cursor import read_cursor, save_cursor
from itemlake.sources.feed import IdSpan
from itemlake.sources.feed_stream import read_feed_stream
from itemlake.sources.lake import Lake, extract_logged_items
from itemlake.sources.live_feed import LiveFeed
from itemlake.sources.table import Table
from itemlake.streaming.batches import start_job

# Commit metadata key for an upper bound on stored ids, saved with each streaming write to the item table.
ID_UPPER_BOUND_KEY = "id ceiling"


def feed_cursor(lake: Lake) -> int:
    """Return the highest request id processed by :func:`store_new_items`, or 0 if there is none."""
    return read_cursor(lake.spark, lake.path("feed_cursor"))


def keep_fetch_log(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated responses to the fetch log. Batches cover id ranges, so duplicates share a batch."""

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        log_responses(lake, distinct_responses(batch_df), "follow", marker)

    return start_job(responses, lake, "fetch_log", write_batch, every)


def store_new_items(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Insert the first valid response for each new id, from batches that cover ascending id ranges.

    The cursor advances only after a batch is written, so a failure at worst causes an idempotent retry. Once the stream
    has caught up, each batch lies above all stored ids, and files from earlier writes are neither listed nor opened.
    """

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        logged_df = log_responses(lake, batch_df, "follow", marker)
        max_request_id, min_id, max_id = logged_df.agg(
            F.max("request_id"), F.min("item.id"), F.max("item.id")
        ).first()
        if min_id is not None:
            items_df = extract_logged_items(logged_df)
            upper_bound = _get_id_upper_bound(lake.items)
            new_df = items_df if min_id > upper_bound else lake.items.absent(items_df)
            upper_bound_marker = CommitMarker(
                ID_UPPER_BOUND_KEY, max(upper_bound, max_id)
            )
            lake.items.append(
                first_per_key(new_df, ["id"], REQUEST_ORDER), note=upper_bound_marker
            )
        if max_request_id is not None and max_request_id > feed_cursor(lake):
            save_cursor(lake.spark, lake.path("feed_cursor"), max_request_id)

    return start_job(responses, lake, "new_items", write_batch, every)


def follow(
    lake: Lake,
    feed: LiveFeed,
    ids_per_write: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest items from a live feed, starting after the cursor or, on the first run, after the highest stored id.

    Batches are capped at ``ids_per_write`` ids regardless of stream or feed downtime, so a failure repeats at most
    that many requests. The backlog is processed in back-to-back batches before the trigger interval ``every`` applies.
    """
    last_id = feed.span().last
    if not feed_cursor(lake):
        save_cursor(
            lake.spark,
            lake.path("feed_cursor"),
            resume_point(lake.items.read()).first().next_id - 1,
        )

    def read_from_cursor() -> DataFrame:
        return read_feed_stream(feed, feed_cursor(lake), ids_per_batch=ids_per_write)

    for _ in IdSpan(feed_cursor(lake) + 1, last_id).portions(ids_per_write):
        store_new_items(read_from_cursor(), lake).awaitTermination()
    return store_new_items(read_from_cursor(), lake, every)


def current_items_table(lake: Lake) -> Table:
    return lake.table_by_id(
        "current_items", schema(ITEM_SCHEMA, fetched_at=TIMESTAMP, response_id=LONG)
    )


def keep_items_current(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert each item's latest valid response into ``current_items``, ignoring late-arriving older responses."""
    current_table = current_items_table(lake)

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        valid_df = extract_logged_items(
            log_responses(lake, batch_df, "refresh", marker)
        )
        latest_df = last_per_key(valid_df, ["id"], RESPONSE_ORDER)
        ordering_key = F.struct("fetched_at", "response_id")
        updates_df = (
            latest_df.withColumnRenamed("finished_at", "fetched_at")
            .join(
                current_table.read_near(valid_df).select(
                    "id", ordering_key.alias("stored")
                ),
                "id",
                "left",
            )
            .filter(F.col("stored").isNull() | (ordering_key > F.col("stored")))
        )
        current_table.upsert(updates_df, marker)

    return start_job(responses, lake, "current_items", write_batch, every)


def _get_id_upper_bound(items_table: Table) -> int:
    """Return an upper bound on stored ids, scanning the table only if the latest write was not from the stream."""
    commit = items_table.commit()
    if commit.versions.get(ID_UPPER_BOUND_KEY) == commit.version:
        return commit.positions[ID_UPPER_BOUND_KEY]
    return resume_point(items_table.read()).first().next_id - 1
