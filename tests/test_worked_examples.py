"""Tests for reports on small synthetic datasets with manually computed results.

Each test covers ties, nulls or a boundary condition.
"""

from datetime import date

import pytest

from itemlake.plans import monitoring, rankings, store, text
from tests import odd_dataset
from tests.builders import START_TIME, make_ok_response, timestamp_at, values

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def dataset(tmp_path):
    def write_dataset(**tables):
        defaults = {"worker_id": 0, "started_at": START_TIME, "finished_at": START_TIME}
        response_rows = [
            defaults | {"response_id": n} | row
            for n, row in enumerate(tables.get("feed_responses", []))
        ]
        return odd_dataset.write(
            tmp_path, tables | {"feed_responses": response_rows + response_rows[:1]}
        )

    return write_dataset


def story(item_id, score, **columns):
    return {"id": item_id, "type": "story", "score": score} | columns


def empty(request_id, **columns):
    return {"request_id": request_id, "payload": " { } "} | columns


def make_failed_response(request_id, **columns):
    return {"request_id": request_id, "payload": "null", "error": "timeout"} | columns


def test_top_posts(spark, dataset):
    item_rows = [
        story(4, 7),
        story(2, 7, type="poll"),
        story(3, -1, dead=False),
        story(8, -1),
        story(5, None),
    ]
    data_dir = dataset(
        forum_items=[*item_rows, story(6, 99, deleted=True), story(7, 99, type="Story")]
    )
    assert values(rankings.top_posts(spark, data_dir, k=3), "rank", "id", "score") == [
        (1, 2, 7),
        (2, 4, 7),
        (3, 3, -1),
    ]


def test_top_post_categories(spark, dataset):
    rules = [
        (2, "site", "host", "A.example"),
        (1, "ask", "title", "ask "),
        (3, "work", "type", "JOB"),
    ]
    item_rows = [
        story(1, 10, title="ASK me", url="http://a.example", descendants=4),
        story(
            2,
            6,
            title="Asking",
            url="https://me@www.blog.a.example:80/x",
            descendants=1,
        ),
        story(3, 3, url="http://a.example", type="job"),
        story(4, 2, url="http://nota.example"),
        story(5, 2, type="job"),
    ]
    rule_columns = ("rule_id", "category", "field", "pattern")
    data_dir = dataset(
        forum_items=item_rows,
        category_rules=[dict(zip(rule_columns, rule)) for rule in rules],
    )
    assert values(rankings.top_post_categories(spark, data_dir, k=4)) == [
        ("ask", 1, 0.25, 10, 10.0, 4),
        ("site", 2, 0.5, 9, 4.5, 1),
        ("story", 1, 0.25, 2, 2.0, 0),
    ]


def test_user_influence_and_profiles(spark, dataset):
    item_rows = [
        story(n, score, author="ann", time=n)
        for n, score in enumerate([3, 2, 2, -2], 1)
    ]
    item_rows += [
        story(5, 5, author="Ann"),
        story(6, 50),
        story(7, 50, author="bob", dead=True),
    ]
    data_dir = dataset(
        forum_items=[*item_rows, story(8, 9, author="bob", type="comment", time=8)]
    )
    assert values(rankings.user_influence(spark, data_dir)) == [
        ("Ann", 1, 5, 1, 5),
        ("ann", 2, 5, 4, 3),
    ]
    assert values(rankings.user_profiles(spark, data_dir)) == [
        ("Ann", 1, 0, 1, 5, None, None, 1, 1),
        ("ann", 4, 0, 4, 5, 1, 4, 2, 1),
        ("bob", 1, 1, 0, 0, 8, 8, 0, 3),
    ]


def test_influence_concentration(spark, dataset):
    item_rows = [
        story(n, score, author=f"a{n}", time=SECONDS_PER_YEAR - 1)
        for n, score in enumerate([1, 1, 2, 4])
    ]
    item_rows += [
        story(7, 0, author="a0", time=SECONDS_PER_YEAR),
        story(8, 9, time=0),
        story(9, 9, author="x"),
    ]
    concentration_df = rankings.influence_concentration(
        spark, dataset(forum_items=item_rows)
    )
    assert values(concentration_df) == [
        (1970, 4, 8, 0.5, 10 / 32),
        (1971, 1, 0, None, None),
    ]


def test_chunk_coverage_and_progress(spark, dataset):
    item_rows = [{"id": item_id} for item_id in (4, 5, 1004, 2005, 2007)]
    data_dir = dataset(
        forum_items=item_rows,
        feed_responses=[empty(5), empty(6), make_failed_response(1005), empty(2006)],
    )
    assert values(monitoring.chunk_coverage(spark, data_dir)) == [
        (5, 1004, 1000, 2, 997, "in_progress"),
        (1005, 2004, 1000, 0, 1000, "pending"),
        (2005, 2006, 2, 1, 0, "completed"),
    ]
    assert values(monitoring.ingest_progress(spark, data_dir)) == [(3, 1, 33.33, 1997)]


def test_completed_chunk_audit(spark, dataset):
    chunks = [
        (1, 63, 65, "completed"),
        (2, 64, 66, "completed"),
        (3, 66, 66, "pending"),
        (4, 65, 63, "completed"),
    ]
    data_dir = dataset(
        forum_items=[{"id": 63}, {"id": 64}],
        feed_responses=[empty(64), empty(65), make_failed_response(66)],
        job_chunks=[
            dict(zip(("id", "start_id", "end_id", "status"), chunk)) for chunk in chunks
        ],
    )
    assert values(monitoring.completed_chunk_audit(spark, data_dir)) == [
        (1, "completed", 3, 2, 0, False),
        (2, "completed", 3, 1, 1, True),
        (3, "pending", 1, 0, 1, False),
        (4, "completed", 0, 0, 0, False),
    ]


def test_throughput_by_chunk_and_by_worker(spark, dataset):
    response_rows = [
        make_ok_response(1) | {"finished_at": timestamp_at(seconds=1.5)},
        {"request_id": 2, "payload": "<html>", "worker_id": 1},
        make_failed_response(1000),
        empty(1001),
    ]
    data_dir = dataset(feed_responses=response_rows)
    assert values(monitoring.ingest_throughput(spark, data_dir)) == [
        (1, 2, 0, 1, 1.5, 80.0),
        (1001, 0, 1, 0, 0.0, 0.0),
    ]
    assert values(monitoring.worker_throughput(spark, data_dir)) == [
        (0, 2, 1, 1, 1, 1.5, 40.0),
        (1, 1, 1, 0, 0, 0.0, 0.0),
    ]


def test_feed_outages(spark, dataset):
    failed_responses = [
        make_failed_response(7, finished_at=timestamp_at(seconds=second))
        for second in (0, 119.999, 180, 240)
    ]
    ok_responses = [
        make_ok_response(1) | {"finished_at": timestamp_at(seconds=second)}
        for second in (59, 241, 242)
    ]
    outages_df = monitoring.feed_outages(
        spark, dataset(feed_responses=failed_responses + ok_responses)
    )
    minute_exprs = (
        f"unix_seconds({column}) % 3600 DIV 60"
        for column in ("outage_start", "outage_end")
    )
    outages_df = outages_df.selectExpr(
        *minute_exprs, "n_responses", "n_errors", "n_ids"
    )
    assert values(outages_df) == [(0, 2, 3, 2, 1), (3, 4, 1, 1, 1)]


def test_store_drift(spark, dataset):
    item_rows = [
        {"id": 1, "kids": []},
        {"id": 2, "score": 5, "kids": [8, 9]},
        {"id": 3},
        {"id": 5},
    ]
    response_rows = [
        make_ok_response(1, dead=False),
        make_ok_response(2, score=99),
        make_ok_response(2, score=3, kids=[9, 8]),
    ]
    response_rows += [make_ok_response(4), make_ok_response(5, score=1)]
    assert values(
        monitoring.store_drift(
            spark, dataset(forum_items=item_rows, feed_responses=response_rows)
        )
    ) == [
        (2, "changed", "kids,score", -2),
        (3, "only_stored", None, None),
        (4, "only_feed", None, None),
        (5, "changed", "score", None),
    ]


def test_link_audit(spark, dataset):
    parents = {2: 1, 3: 1, 4: None, 5: 1, 6: 99}
    item_rows = [
        {"id": 1, "kids": [2, 3, 3, 4, None, 9, 9]},
        *(
            {"id": item_id, "parent": parent_id}
            for item_id, parent_id in parents.items()
        ),
    ]
    assert values(store.link_audit(spark, dataset(forum_items=item_rows))) == [
        (1, 3, "listed_twice"),
        (1, 4, "other_parent"),
        (1, 5, "not_listed"),
        (1, 9, "child_missing"),
        (99, 6, "parent_missing"),
    ]


def test_rising_terms(spark, dataset):
    texts = [
        (0, "old"),
        (SECONDS_PER_YEAR - 1, None),
        *[(SECONDS_PER_YEAR, "b a A old rare")] * 4,
        (SECONDS_PER_YEAR, "a b old"),
        *[(4 * SECONDS_PER_YEAR, "a")] * 5,
    ]
    item_rows = [
        {"id": n, "time": time, "text": item_text}
        for n, (time, item_text) in enumerate([*texts, (None, "rare")])
    ]
    assert values(text.rising_terms(spark, dataset(forum_items=item_rows))) == [
        (1971, 1, "a", 5, 0, 2.0),
        (1971, 2, "b", 5, 0, 2.0),
        (1971, 3, "old", 5, 1, 1.0),
    ]


def test_default_flags_and_child_edges(spark, dataset):
    data_dir = dataset(
        forum_items=[
            {"id": 1, "dead": True, "kids": [9, None, 9]},
            {"id": 2, "deleted": False, "kids": []},
        ]
    )
    assert values(store.default_flags(spark, data_dir), "id", "deleted", "dead") == [
        (1, False, True),
        (2, False, False),
    ]
    assert values(store.child_edges(spark, data_dir)) == [
        (1, 0, 9),
        (1, 1, None),
        (1, 2, 9),
    ]


@pytest.fixture
def languages(dataset):
    """Write a dataset where Rust and Java are mentioned in two items each in 1970, and in three and one in 1971."""
    item_rows = [
        story(1, 4, author="ann", time=0, title="Rust or Java, rust?"),
        story(2, 1, author="bob", time=SECONDS_PER_YEAR - 1, title="java"),
        {"id": 3, "parent": 2, "time": 5, "text": "rustlang"},
        story(4, 9, author="ann", time=SECONDS_PER_YEAR, title="Rust"),
        {
            "id": 5,
            "parent": 3,
            "author": "bob",
            "time": SECONDS_PER_YEAR,
            "text": "rust and java",
        },
        {
            "id": 6,
            "parent": 99,
            "author": "bob",
            "time": SECONDS_PER_YEAR,
            "text": "rust",
        },
        story(7, 2, time=SECONDS_PER_YEAR, title="trust javascript"),
        story(8, 50, author="ann", time=SECONDS_PER_YEAR, title="Java", dead=True),
    ]
    aliases = [
        ("rust", "Rust"),
        ("RustLang", "Rust"),
        ("java", "Java"),
        ("trust", None),
        (None, "Go"),
    ]
    return dataset(
        forum_items=item_rows,
        language_aliases=[
            {"alias": alias, "language": name} for alias, name in aliases
        ],
    )


def test_language_co_mentions_and_post_scores(spark, languages):
    assert values(text.language_co_mentions(spark, languages)) == [
        ("Java", "Rust", 2, 2 / 6)
    ]
    assert values(text.language_post_scores(spark, languages)) == [
        ("Java", "story", 2, 5, 2.5, 0.5),
        ("Rust", "story", 2, 13, 6.5, 0.5),
    ]


def test_yearly_language_trends(spark, languages):
    assert values(text.language_switches(spark, languages)) == [
        (1971, "Java", "Rust", 2)
    ]
    assert values(text.language_thread_reach(spark, languages)) == [
        (1970, "Java", 2, 0),
        (1970, "Rust", 2, 1),
        (1971, "Rust", 2, 0),
    ]
    assert values(text.language_share_forecast(spark, languages)) == [
        ("Java", pytest.approx(-0.25), pytest.approx(0, abs=1e-9)),
        ("Rust", pytest.approx(0.25), pytest.approx(1)),
    ]


def test_category_trends(spark, dataset):
    item_rows = [
        story(n, 1, time=0, title="Ask me" if n in (2, 3) else None)
        for n in range(1, 12)
    ]
    item_rows += [story(20, 0, time=SECONDS_PER_YEAR, type="job"), story(21, 99)]
    rule = {"rule_id": 1, "category": "ask", "field": "title", "pattern": "ASK"}
    assert values(
        rankings.category_trends(
            spark, dataset(forum_items=item_rows, category_rules=[rule])
        )
    ) == [
        (1970, "ask", 2, 1, pytest.approx(11 / 4)),
        (1970, "story", 9, 1, pytest.approx(11 / 18)),
        (1971, "job", 1, 1, 1.0),
    ]


def test_host_leaderboard(spark, dataset):
    item_rows = [
        story(2, 3, url="HTTP://www.a.example/x", author="ann"),
        story(1, 3, url="https://me@a.example:1"),
    ]
    item_rows += [
        story(3, 6, url="http://b.a.example"),
        story(4, 1, url="http://c"),
        story(5, 9, url=" http://c"),
    ]
    assert values(
        rankings.host_leaderboard(spark, dataset(forum_items=[*item_rows, story(6, 9)]))
    ) == [
        ("a.example", 1, 2, 1, 6, 1),
        ("b.a.example", 1, 1, 0, 6, 3),
        ("c", 3, 1, 0, 1, 4),
    ]


def test_authors_and_activity_over_time(spark, dataset):
    item_rows = [
        story(5, 4, author="bob", time=SECONDS_PER_YEAR - 1),
        story(1, 4, author="ann", time=SECONDS_PER_YEAR),
        story(2, 9, author="cy"),
    ]
    item_rows += [
        {"id": 3, "author": "bob", "time": SECONDS_PER_YEAR, "dead": True},
        {"id": 4, "time": SECONDS_PER_YEAR, "deleted": True},
    ]
    data_dir = dataset(
        forum_items=[
            *item_rows,
            {"id": 6, "author": "Bob", "time": SECONDS_PER_YEAR - 1, "type": "story"},
        ]
    )
    assert values(rankings.user_influence_by_year(spark, data_dir)) == [
        (1970, 1, "bob", 4, 4),
        (1971, 1, "ann", 4, 4),
        (1971, 2, "bob", 4, 0),
    ]
    expected_cohorts = [(1970, 1970, 2, 1), (1970, 1971, 1, 0.5), (1971, 1971, 1, 1)]
    assert values(rankings.author_cohorts(spark, data_dir)) == expected_cohorts
    assert values(rankings.activity_by_month(spark, data_dir)) == [
        (date(1970, 12, 1), "story", 2, 0, 0, 2),
        (date(1971, 1, 1), "story", 1, 0, 0, 1),
        (date(1971, 1, 1), "unknown", 2, 1, 1, 1),
    ]


def test_failure_recovery(spark, dataset):
    recovered_at = timestamp_at(seconds=1.5)
    response_rows = [
        make_ok_response(1),
        make_failed_response(1),
        make_failed_response(1, finished_at=recovered_at),
        empty(1, finished_at=recovered_at),
        make_failed_response(2),
    ]
    assert values(
        monitoring.failure_recovery(spark, dataset(feed_responses=response_rows))
    ) == [
        (1, 1, "timeout", 3, 1.5),
        (2, 1, "timeout", 3, 0.0),
        (4, 2, "timeout", None, None),
    ]


def test_item_version_history(spark, dataset):
    response_rows = [
        make_ok_response(1, score=5),
        make_ok_response(1, score=5, kids=[]),
        make_ok_response(1),
        make_failed_response(1),
    ]
    data_dir = dataset(
        feed_responses=[
            *response_rows,
            make_ok_response(1, score=5) | {"finished_at": timestamp_at(seconds=7)},
        ]
    )
    history_df = monitoring.item_version_history(spark, data_dir).selectExpr(
        "version",
        "score",
        "n_responses",
        "unix_seconds(valid_to) - unix_seconds(valid_from)",
    )
    assert values(history_df) == [(1, 5, 2, 0), (2, None, 1, 7), (3, 5, 1, None)]


def test_lost_items(spark, dataset):
    # The truncated payload is synthetic test data.
    response_rows = [
        make_failed_response(1),
        make_ok_response(1),
        make_ok_response(9) | {"request_id": 2},
        {"request_id": 3, "payload": "{"},
        make_failed_response(3),
    ]
    data_dir = dataset(
        forum_items=[{"id": 6}],
        feed_responses=[
            *response_rows,
            make_failed_response(4),
            empty(5),
            make_failed_response(6),
        ],
    )
    assert values(
        monitoring.lost_items(spark, data_dir), "id", "cause", "n_attempts"
    ) == [
        (1, "not_written", 2),
        (2, "misdirected", 1),
        (3, "unusable", 2),
        (4, "failed", 1),
    ]
