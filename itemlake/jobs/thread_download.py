"""Download complete threads by following ``kids`` through the feed, without waiting for the full history."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.jobs.download import JobRun, log_responses
from itemlake.operators.keys import filter_new_keys, first_per_key
from itemlake.operators.lookups import child_edges
from itemlake.operators.normalize import extract_valid_items
from itemlake.operators.reachability import block_start, traverse_from
from itemlake.schemas import RESPONSE_ORDER
from itemlake.scratch import materialize, release
from itemlake.sources.feed import Feed, RecordedFeed
from itemlake.sources.lake import Lake, extract_logged_items

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ThreadDownloadResult:
    """The reachable stored items and the reachable ids that have no item, each with its ``depth``."""

    items: DataFrame
    missing: DataFrame


def download_threads(lake: Lake, feed: Feed, ids: DataFrame) -> ThreadDownloadResult:
    """Download the items listed in the ``id`` column and all their descendants.

    Each id uses its earliest valid response whose item id matches the request. Ids without one are not expanded and
    are published in the ``missing_thread_items`` report. Stored items are traversed but never refetched. Traversal
    starts from the given ids, so its cost does not grow with the other threads in the lake or the feed.
    """
    run = JobRun(lake, "threads")
    lake.items.insert_absent(
        _get_earliest_matching_responses(extract_logged_items(run.logged()))
    )
    # A live feed returns one level per request. A recorded feed can be read ahead to fetch all levels at once.
    recording = feed.responses if isinstance(feed, RecordedFeed) else None
    reachable = traverse_from(ids, partial(_get_known_edges, lake, recording))
    # New items may link to stored items that have missing descendants of their own.
    while _fetch_with_descendants(run, feed, reachable) and recording is None:
        reachable = traverse_from(ids, partial(_get_known_edges, lake, None))
    run.finish()
    stored = lake.items.read_matching(reachable)
    missing = lake.publish_report(
        "missing_thread_items", filter_new_keys(reachable, stored, ["id"])
    )
    return ThreadDownloadResult(stored.join(reachable, "id"), missing)


def _get_known_edges(
    lake: Lake, recording: DataFrame | None, blocks: DataFrame, size: int
) -> DataFrame:
    """Return the child edges for ids in ``blocks``, preferring stored items over recorded responses.

    Payloads outside these blocks are not parsed.
    """

    def filter_to_blocks(df: DataFrame, id_col: str) -> DataFrame:
        return df.join(
            blocks.selectExpr("id AS block"),
            block_start(id_col, size) == F.col("block"),
            "left_semi",
        )

    block_bounds = blocks.selectExpr(
        f"explode(array(id, ifnull(try_add(id, {size - 1}), {2**63 - 1}))) AS id"
    )
    known_items = filter_to_blocks(
        lake.items.read_near(block_bounds).select("id", "kids"), "id"
    )
    if recording is not None:
        valid_items = extract_valid_items(
            filter_to_blocks(recording, "request_id"), "request_id", *RESPONSE_ORDER
        )
        recorded = _get_earliest_matching_responses(
            valid_items.select("id", "kids", "request_id", *RESPONSE_ORDER)
        )
        known_items = known_items.union(
            filter_new_keys(recorded.select("id", "kids"), known_items, ["id"])
        )
    return child_edges(known_items)


def _fetch_with_descendants(run: JobRun, feed: Feed, ids: DataFrame) -> int:
    """Fetch ids and their descendants breadth-first, skipping stored or logged ids. Return the count of added items."""
    items, n_added = run.lake.items, 0
    while True:
        frontier = materialize(
            filter_new_keys(items.absent(ids.dropna()), run.requested(), ["id"])
        )
        if frontier.isEmpty():
            return n_added
        added = items.append(
            _get_earliest_matching_responses(
                extract_logged_items(
                    log_responses(run.lake, feed.fetch_ids(frontier), run.job)
                )
            )
        )
        ids = added.select(F.explode("kids").alias("id"))
        n_added = n_added + added.count()
        release(frontier)
        log.info("stored %d items of the threads", n_added)


def _get_earliest_matching_responses(items: DataFrame) -> DataFrame:
    return first_per_key(
        items.filter(F.col("id") == F.col("request_id")), ["id"], RESPONSE_ORDER
    )
