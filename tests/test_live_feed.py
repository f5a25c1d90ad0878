import time
from dataclasses import replace
from http.client import HTTPSConnection

import pytest
from pyspark.errors import StreamingQueryException

from itemlake import schemas
from itemlake.jobs import download
from itemlake.operators.normalize import fetch_outcomes
from itemlake.sources.feed_stream import FeedStreamReader, read_feed_stream
from itemlake.sources.http_client import FeedClient
from itemlake.sources.live_feed import LiveFeed
from itemlake.streaming.ingest import feed_cursor, follow, store_new_items
from tests.builders import make_df, items, values
from tests.fake_feed import FakeFeedClient


@pytest.fixture
def client(tmp_path):
    return FakeFeedClient("https://feed.invalid/v0/", concurrency=3, folder=tmp_path)


@pytest.fixture
def feed(spark, client):
    return LiveFeed(spark, client, ids_per_task=4)


def test_rereading_fetch_log_does_not_repeat_requests(lake, client, feed):
    client.set_max_id(5)
    outcomes_df = fetch_outcomes(download.fetch(lake, feed))
    assert values(outcomes_df, "request_id", "status", "payload", "error") == [
        (1, "ok", '{"id":1}', None),
        (2, "error", None, "TimeoutError: timed out"),
        (3, "error", None, "HTTP 503"),
        (4, "empty", None, None),
        (5, "ok", '{"id":5}', None),
    ]
    assert len(set(values(outcomes_df, "response_id"))) == 5
    assert client.requested_ids() == [1, 2, 3, 4, 5]


def test_interrupted_download_keeps_items_and_reports_accurate_progress(
    lake, client, feed, crash_once
):
    client.set_max_id(9)
    crash_once("items", after=True)
    with pytest.raises(OSError):
        download.download(lake, feed, ids_per_write=6)
    assert values(lake.items.read(), "id") == [1, 5, 6]
    assert download.progress(lake, feed.span()).first().remaining_ids == 5
    assert download.download(lake, feed).progress.remaining_ids == 2
    assert client.requested_ids() == list(range(1, 10))


def test_overlapping_ranges_are_requested_once(spark, client, feed):
    ranges = [
        {"start_id": start, "end_id": end}
        for start, end in [(5, 9), (8, 11), (20, 20), (31, 30)]
    ]
    fetched_rows = feed.fetch_ranges(
        make_df(spark, schemas.ID_RANGE_SCHEMA, ranges)
    ).collect()
    assert (
        sorted(row.request_id for row in fetched_rows)
        == client.requested_ids()
        == [5, 6, 7, 8, 9, 10, 11, 20]
    )


def test_concurrency_and_delay_limit_request_rate(client):
    start_time = time.monotonic()
    batches = list(
        replace(client, concurrency=2, delay=0.1).fetch(range(10, 18), run_key=0)
    )
    assert time.monotonic() - start_time >= 0.4
    assert batches[0]["request_id"].to_pylist() == list(range(10, 18))


def test_connection_uses_feed_host_and_ten_second_timeout():
    connection = FeedClient("https://feed.invalid:8443/v0")._connect()
    assert isinstance(connection, HTTPSConnection)
    assert (connection.host, connection.port, connection.timeout) == (
        "feed.invalid",
        8443,
        10,
    )
    with pytest.raises(ValueError):
        FeedClient("feed.invalid")


def test_stream_resumes_from_checkpoint(lake, client, feed):
    for max_id in (6, 6, 10):
        client.set_max_id(max_id)
        store_new_items(read_feed_stream(feed), lake).awaitTermination()
        assert feed_cursor(lake) == max_id
    assert client.requested_ids() == list(range(1, 11))
    assert values(lake.items.read(), "id") == [1, 5, 6, 7, 8, 9, 10]


def test_backlog_is_ingested_in_bounded_batches_across_restart(
    spark, lake, client, feed, crash_once
):
    lake.items.append(items(spark, {"id": 5}))
    client.set_max_id(9)
    crash_once("items")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        follow(lake, feed, ids_per_write=3)
    client.set_max_id(13)
    follow(lake, feed, ids_per_write=3).awaitTermination()
    assert values(
        lake.fetch_log.read_versioned().groupBy("version").count(), "count"
    ) == [2, 3, 3]
    assert client.requested_ids() == list(range(6, 14))
    assert values(lake.items.read(), "id") == list(range(5, 14))
    assert feed_cursor(lake) == 13


def test_bounded_batches_resume_from_end_offset_of_replayed_batch(client):
    reader = FeedStreamReader(
        client, after_id=3, last_id=None, ids_per_task=4, ids_per_batch=5
    )
    reader.partitions({"id": 3}, {"id": 12})
    client.set_max_id(24)
    assert [reader.latestOffset()["id"] for _ in range(4)] == [17, 22, 24, 24]


def test_stream_fails_to_start_without_max_id(lake, feed):
    with pytest.raises(StreamingQueryException, match="maximum id"):
        store_new_items(read_feed_stream(feed), lake).awaitTermination()


def test_running_stream_tolerates_outages_and_stops_at_last_id(client):
    reader = FeedStreamReader(client, after_id=3, last_id=20, ids_per_task=4)
    offsets = []
    for max_id in (1, 9, "down", 8, 30):
        client.set_max_id(max_id)
        offsets.append(reader.latestOffset()["id"])
    assert offsets == [3, 9, 9, 9, 20]
    assert [
        list(partition.value) for partition in reader.partitions({"id": 3}, {"id": 9})
    ] == [[4, 5, 6, 7], [8, 9]]
