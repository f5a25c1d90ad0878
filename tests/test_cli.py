import pytest

from itemlake import cli, schemas
from itemlake.sources.http_client import FeedClient
from itemlake.sources.sql_dump import read_dump
from tests.builders import (
    make_ok_response,
    make_incoming_items,
    make_df,
    items,
    responses,
    values,
)


@pytest.fixture
def run(spark, lake):
    return lambda command, *args: cli.main([command, lake.root, *map(str, args)], spark)


@pytest.fixture
def saved(tmp_path):
    def write_parquet(name, df):
        df.write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_parquet


@pytest.fixture
def feed(spark, saved):
    story = make_ok_response(
        1, type="story", score=5, time=0, title="Rust news", by="ann", kids=[2]
    )
    return saved(
        "feed",
        responses(
            spark,
            story,
            make_ok_response(2, parent=1, text="a reply"),
            make_ok_response(3, parent=1),
            make_ok_response(4),
        ),
    )


def test_download_then_browse(spark, lake, run, feed, tmp_path, capsys):
    assert run("download", feed) == run("download", feed, "--reset") == 0
    for command in (
        ["children", 1],
        ["sql", "SELECT sum(id) * 111 FROM items"],
        ["progress", feed],
        ["vocabulary"],
    ):
        run(*command)
    stdout = capsys.readouterr().out
    assert all(expected in stdout for expected in ("a reply", "1110", "100.0", "news"))

    assert (
        run("repair-kids")
        == run("compact")
        == run("query", "child_edges", "--output", tmp_path / "edges")
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "edges"))) == [(1, 0, 2), (1, 1, 3)]

    run("page", tmp_path / "cursor", "--size", 3)
    run("page", tmp_path / "cursor", "--size", 3, "--output", tmp_path / "page")
    assert values(spark.read.parquet(str(tmp_path / "page")), "id") == [4]


def test_resume_backfill_and_catch_up_continue_download(spark, lake, run, feed, saved):
    lake.items.append(items(spark, {"id": 3}))
    jobs_path = saved(
        "jobs",
        make_df(
            spark,
            schemas.JOB_CHUNK_SCHEMA,
            [{"start_id": 2, "end_id": 2, "status": "pending"}],
        ),
    )
    for command, expected in [
        (["resume", feed, jobs_path], [2, 3]),
        (["backfill", feed], [1, 2, 3]),
        (["catch-up", feed], [1, 2, 3, 4]),
    ]:
        run(*command)
        assert values(lake.items.read(), "id") == expected


def test_threads_then_queue_then_export_dump(lake, run, feed, saved, tmp_path):
    run(
        "threads",
        feed,
        saved(
            "watched", make_df(lake.spark, schemas.WATCHED_ID_SCHEMA, [{"item_id": 1}])
        ),
    )
    assert values(lake.items.read(), "id") == [1, 2]
    assert run("queue", feed, "--size", 3) == run("export-dump", tmp_path / "dump") == 0
    assert values(read_dump(lake.spark, str(tmp_path / "dump")), "id") == [1, 2, 3, 4]


def test_fetch_follow_and_report(spark, lake, run, feed, saved, capsys):
    run("fetch", feed, "--first-id", 4)
    assert (values(lake.fetch_log.read(), "request_id"), lake.items.read().count()) == (
        [4],
        0,
    )
    run("follow", feed)
    assert lake.items.read().count() == 4
    run(
        "report",
        feed,
        saved(
            "aliases",
            make_df(
                spark,
                schemas.LANGUAGE_ALIAS_SCHEMA,
                [{"alias": "rust", "language": "Ferrous"}],
            ),
        ),
    )
    assert "Ferrous" in capsys.readouterr().out


def test_follow_directory_respects_bytes_per_batch(spark, lake, run, tmp_path):
    for item_id in (1, 2):
        responses(spark, make_ok_response(item_id), first_number=item_id).coalesce(
            1
        ).write.mode("append").parquet(f"{tmp_path}/in")
    run("follow", f"{tmp_path}/in", "--bytes-per-batch", "1")
    assert values(lake.items.read_versioned(), "version") == [1, 2]


def test_show_reads_streaming_output_table(spark, run, saved, tmp_path):
    saved(
        "lake/key_terms.parquet",
        make_df(spark, schemas.KEY_TERM_SCHEMA, [{"term": "rust"}]),
    )
    run(
        "stream",
        "term_counts",
        saved(
            "incoming",
            make_incoming_items(spark, {"id": 1, "time": 0, "text": "Rust and rust"}),
        ),
    )
    run("show", "term_counts", "--output", tmp_path / "shown")
    assert values(
        spark.read.parquet(str(tmp_path / "shown")), "term", "n_mentions"
    ) == [("rust", 2)]


def test_failures_return_nonzero_exit_status(spark, run, saved, monkeypatch):
    incoming_path = saved("incoming", make_incoming_items(spark, {"id": 1}))
    assert [
        run("load", incoming_path, "--mode", mode)
        for mode in ("insert", "upsert", "strict")
    ] == [0, 0, 1]
    monkeypatch.setattr(FeedClient, "max_id", lambda client: None)
    assert run("catch-up", "https://feed.invalid/v0") == 1
