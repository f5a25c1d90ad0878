"""Tests for streaming job restarts, including crashes between a batch's writes and its checkpoint commit."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from itemlake import schemas
from itemlake.jobs.derive import term_counts_table
from itemlake.scratch import scratch_path
from itemlake.sources.table import Table
from itemlake.streaming import analytics, ingest, monitoring
from itemlake.streaming.replay import read_parquet_stream
from tests.builders import (
    make_ok_response,
    make_incoming_items,
    timestamp_at,
    make_df,
    items,
    responses,
    values,
)


@pytest.fixture
def deliver(spark, lake, tmp_path, crash_once):
    """Return a function that appends a batch to the stream source and runs a job on it.

    If ``crash_after`` is set, the job fails after writing that table and is then restarted.
    """
    source_dir = str(tmp_path / "inbox")

    def run_job(job, batch_df, crash_after=None, **options):
        batch_df.write.mode("append").parquet(source_dir)
        stream_df = read_parquet_stream(spark, source_dir, batch_df.schema)
        if crash_after:
            crash_once(crash_after, after=True)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                job(stream_df, lake, **options).awaitTermination()
        job(stream_df, lake, **options).awaitTermination()

    return run_job


def test_fetch_log_deduplicates_responses(spark, lake, deliver):
    first_batch_df = responses(
        spark,
        make_ok_response(1),
        {"request_id": 2, "error": "timeout"},
        make_ok_response(2),
    )
    deliver(
        ingest.keep_fetch_log,
        first_batch_df.union(first_batch_df),
        crash_after="fetch_log",
    )
    deliver(
        ingest.keep_fetch_log, responses(spark, make_ok_response(3), first_number=4)
    )
    assert values(lake.fetch_log.read(), "response_id") == [1, 2, 3, 4]


@pytest.mark.parametrize("crash_after", ["fetch_log", "items"])
def test_new_items_are_stored_exactly_once(spark, lake, deliver, crash_after):
    lake.items.append(items(spark, {"id": 1, "score": 1}))
    deliver(
        ingest.store_new_items,
        responses(spark, make_ok_response(1, score=2), make_ok_response(2, score=2)),
    )
    deliver(
        ingest.store_new_items,
        responses(
            spark, make_ok_response(3, score=3), {"request_id": 4}, first_number=3
        ),
        crash_after,
    )
    assert values(lake.items.read(), "id", "score") == [(1, 1), (2, 2), (3, 3)]
    assert values(lake.quarantine(), "request_id", "reason") == [(4, "empty")]
    assert ingest.feed_cursor(lake) == 4


def test_caught_up_stream_lists_only_current_batch_files(
    spark, lake, tmp_path, monkeypatch
):
    for response_id in range(1, 9):
        responses(
            spark, make_ok_response(response_id), first_number=response_id
        ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    file_counts, original_scan = [], Table._scan

    def scan_and_count_files(*args, **kwargs):
        file_counts.append(len((df := original_scan(*args, **kwargs)).inputFiles()))
        return df

    monkeypatch.setattr(Table, "_scan", scan_and_count_files)
    stream_df = (
        spark.readStream.schema(schemas.RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in")
    )
    ingest.store_new_items(stream_df, lake).awaitTermination()
    assert file_counts[3:] == [1, 1] * 7 and values(lake.items.read(), "id") == list(
        range(1, 9)
    )


def test_backlog_is_ingested_in_bounded_batches_with_one_commit_each(
    spark, lake, tmp_path, crash_once
):
    for response_id in (1, 2, 3):
        responses(
            spark, make_ok_response(response_id), first_number=response_id
        ).coalesce(1).write.parquet(f"{tmp_path}/in/{response_id}")
        for file in tmp_path.glob(f"in/{response_id}/*.parquet"):
            os.utime(file, (response_id, response_id))
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/in", schemas.RESPONSE_SCHEMA, bytes_per_batch=1
    )
    crash_once("items")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        ingest.store_new_items(stream_df, lake).awaitTermination()
    assert values(lake.fetch_log.read(), "request_id") == [1]
    ingest.store_new_items(stream_df, lake).awaitTermination()
    assert (
        values(lake.items.read(), "id")
        == values(lake.fetch_log.read(), "request_id")
        == [1, 2, 3]
    )
    assert lake.items.commit().number == 3 and ingest.feed_cursor(lake) == 3


def test_stream_preserves_items_already_stored_by_another_job(spark, lake, deliver):
    deliver(ingest.store_new_items, responses(spark, make_ok_response(1, score=2)))
    lake.items.append(items(spark, {"id": 3, "score": 1}))
    deliver(
        ingest.store_new_items,
        responses(
            spark,
            make_ok_response(2, score=2),
            make_ok_response(3, score=2),
            first_number=2,
        ),
    )
    assert values(lake.items.read(), "id", "score") == [(1, 2), (2, 2), (3, 1)]


def test_cursor_does_not_advance_when_batch_write_fails(
    spark, lake, deliver, crash_once
):
    crash_once("items")
    with pytest.raises(StreamingQueryException):
        deliver(ingest.store_new_items, responses(spark, make_ok_response(1)))
    assert ingest.feed_cursor(lake) == 0


def test_late_stale_response_does_not_overwrite_newer_version(spark, lake, deliver):
    deliver(
        ingest.keep_items_current,
        responses(
            spark,
            make_ok_response(1, score=2),
            make_ok_response(2, score=2),
            first_number=10,
        ),
    )
    late_batch_df = responses(
        spark,
        make_ok_response(1, score=1),
        make_ok_response(2) | {"finished_at": timestamp_at(hours=1)},
    )
    deliver(ingest.keep_items_current, late_batch_df, crash_after="current_items")
    assert values(ingest.current_items_table(lake).read(), "id", "score") == [
        (1, 2),
        (2, None),
    ]


def test_fetch_health_counts_late_rows_and_ignores_duplicates(spark, lake, deliver):
    first_batch_df = responses(
        spark,
        make_ok_response(1),
        {"error": "timeout"},
        make_ok_response(2) | {"finished_at": timestamp_at(days=9)},
    )
    deliver(monitoring.track_fetch_health, first_batch_df, crash_after="fetch_health")
    deliver(
        monitoring.track_fetch_health,
        first_batch_df.union(responses(spark, {"payload": "null"}, first_number=4)),
    )
    assert values(
        monitoring.fetch_health_table(lake).read(), "n_ok", "n_empty", "n_errors"
    ) == [(1, 0, 0), (1, 1, 1)]


@pytest.mark.parametrize(
    "job", [monitoring.track_fetch_health, monitoring.track_worker_runs]
)
def test_monitoring_jobs_leave_no_state_store_or_scratch_output(
    spark, lake, deliver, job
):
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())
    for response_id in (1, 2):
        deliver(job, responses(spark, make_ok_response(1), first_number=response_id))
    assert set(scratch_dir.iterdir()) == initial_paths and not list(
        Path(lake.root).glob("checkpoints/*/state/*")
    )


def test_late_response_merges_two_worker_runs(spark, lake, deliver):
    separate_runs_df = responses(
        spark,
        *(
            {"finished_at": finished_at}
            for finished_at in (
                timestamp_at(),
                timestamp_at(minutes=30),
                timestamp_at(minutes=45, microseconds=1),
            )
        ),
    )
    deliver(monitoring.track_worker_runs, separate_runs_df)
    assert values(monitoring.worker_runs_table(lake).read(), "n_responses") == [1, 1, 1]
    late_response_df = responses(
        spark,
        {"finished_at": timestamp_at(minutes=15), "error": "timeout"},
        first_number=4,
    )
    deliver(
        monitoring.track_worker_runs,
        late_response_df.union(separate_runs_df),
        crash_after="worker_runs_seen",
    )
    assert values(
        monitoring.worker_runs_table(lake).read(), "n_responses", "n_errors"
    ) == [(1, 0), (3, 1)]


def test_chunk_completion_time_is_max_of_earliest_answer_time_per_id(
    spark, lake, deliver
):
    def read_progress():
        progress_df = monitoring.chunk_progress_table(lake).read()
        return values(
            progress_df.selectExpr(
                "n_answered", "n_failing", "unix_seconds(completed_at) % 60"
            )
        )

    first_batch_df = responses(
        spark,
        make_ok_response(1),
        {"request_id": 2, "error": "timeout"},
        first_number=30,
    )
    deliver(monitoring.track_chunk_progress, first_batch_df, size=2)
    assert read_progress() == [(1, 1, None)]
    deliver(
        monitoring.track_chunk_progress,
        responses(spark, make_ok_response(2), make_ok_response(1)),
        crash_after="id_answers",
        size=2,
    )
    assert read_progress() == [(2, 0, 2)]


@pytest.mark.parametrize("crash_after", ["counted_items", "term_counts"])
def test_term_counts_include_each_item_exactly_once(spark, lake, deliver, crash_after):
    key_terms_df = make_df(spark, schemas.KEY_TERM_SCHEMA, [{"term": "rust"}])
    first_item, second_item = (
        {"id": item_id, "time": 0, "text": "Rust, rust"} for item_id in (1, 2)
    )
    deliver(
        analytics.track_term_counts,
        make_incoming_items(spark, first_item),
        key_terms=key_terms_df,
    )
    deliver(
        analytics.track_term_counts,
        make_incoming_items(spark, first_item, second_item),
        crash_after,
        key_terms=key_terms_df,
    )
    assert values(term_counts_table(lake).read(), "n_mentions", "n_items") == [(4, 2)]


def test_term_counts_ignore_stored_items_and_backfill_new_terms(spark, lake, deliver):
    first_item, second_item = (
        {"id": item_id, "time": 0, "text": "rust and java"} for item_id in (1, 2)
    )
    lake.items.append(items(spark, first_item, first_item | {"id": 9}))
    for item, terms in [(first_item, ["rust"]), (second_item, ["rust", "java"])]:
        key_terms_df = make_df(
            spark, schemas.KEY_TERM_SCHEMA, [{"term": term} for term in terms]
        )
        deliver(
            analytics.track_term_counts,
            make_incoming_items(spark, item),
            key_terms=key_terms_df,
        )
    assert values(term_counts_table(lake).read(), "term", "n_items") == [
        ("java", 2),
        ("rust", 2),
    ]
    assert values(lake.items.read(), "id") == [1, 9]


@pytest.mark.parametrize("crash_after", ["author_scores", "post_credits"])
def test_author_scores_use_latest_version_of_each_post(
    spark, lake, deliver, crash_after
):
    def make_post(arrival_id, item_id, author, score, **flags):
        return {
            "arrival_id": arrival_id,
            "id": item_id,
            "type": "story",
            "author": author,
            "score": score,
        } | flags

    deliver(
        analytics.track_author_scores,
        make_incoming_items(
            spark,
            make_post(5, 1, "ann", 10),
            make_post(6, 2, "bob", 7),
            make_post(7, 3, "cy", 1),
        ),
    )
    updates_df = make_incoming_items(
        spark,
        make_post(1, 1, "ann", 99),
        make_post(8, 2, "ann", 3),
        make_post(9, 3, "cy", 1, dead=True),
    )
    deliver(analytics.track_author_scores, updates_df, crash_after)
    assert values(analytics.author_scores(lake)) == [("ann", 13, 2)]


@pytest.mark.parametrize(
    "crash_after", ["known_items", "reply_pairs", "earlier_replies"]
)
def test_reply_is_joined_to_late_arriving_parent_across_restarts(
    spark, lake, deliver, crash_after
):
    stored_df = items(spark, {"id": 1, "time": 10})
    pairs_table = analytics.reply_pairs_table(lake)
    first_batch_df = make_incoming_items(
        spark,
        {"id": 2, "parent": 1, "time": 15},
        {"id": 4, "parent": 3, "time": 1},
        {"id": 1, "parent": 2},
    )
    deliver(analytics.pair_replies, first_batch_df, stored=stored_df)
    assert values(pairs_table.read(), "reply_id") == [2]
    deliver(
        analytics.pair_replies,
        make_incoming_items(spark, {"id": 3, "time": 2}, {"id": 2, "parent": 3}),
        crash_after,
        stored=stored_df,
    )
    assert values(pairs_table.read(), "reply_id", "parent_id", "delay_seconds") == [
        (2, 1, 5),
        (4, 3, -1),
    ]
