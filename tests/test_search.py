from math import log
from zlib import crc32

import pytest

from itemlake import schemas
from itemlake.jobs import load
from itemlake.jobs.search import TOKEN_BUCKETS, search_items, update_index
from itemlake.operators import search
from tests.builders import make_incoming_items, make_df, items, corrupt_bucket, values


@pytest.fixture
def indexed(spark, lake):
    """Return an indexed lake with five visible items containing ten tokens in total."""
    lake.items.append(
        items(
            spark,
            {"id": 1, "title": "Rust", "text": "rust <a href=java>and</a> C++"},
            {"id": 2, "text": "c++ rust"},
            {"id": 3, "text": "RUST, c++"},
            {"id": 4, "text": "trust c"},
            {"id": 5},
            {"id": 6, "text": "rust", "dead": True},
        )
    )
    update_index(lake)
    return lake


def test_search_requires_all_tokens_and_breaks_ties_by_lowest_id(spark, indexed):
    terms_df = make_df(
        spark,
        schemas.KEY_TERM_SCHEMA,
        [{"term": term} for term in ("Rust c++ rust", "java", "rust c", "?", None)],
    )
    idf = log(1 + 2.5 / 3.5)
    assert values(search_items(indexed, terms_df)) == [
        ("rust c++ rust", 1, 3, pytest.approx(idf * (4.4 / 4.1 + 2.2 / 3.1)), 3),
        ("rust c++ rust", 2, 1, pytest.approx(idf * 2), 3),
        ("rust c++ rust", 3, 2, pytest.approx(idf * 2), 3),
    ]


def test_search_skips_item_text_and_unrelated_postings_buckets(indexed):
    corrupt_bucket(indexed.items.path, bucket=0)
    corrupt_bucket(
        indexed.path("search_postings"),
        bucket=crc32(b"trust") // (2**32 // TOKEN_BUCKETS),
    )
    assert values(
        search_items(indexed, ["RUST", "rust"], n_results=1), "id", "n_matches"
    ) == [(1, 3)]
    assert values(search_items(indexed, [])) == []


def test_indexing_is_incremental_until_stored_items_change(
    spark, indexed, monkeypatch, crash_once
):
    indexed_ids = []
    original_postings = search.postings
    monkeypatch.setattr(
        search,
        "postings",
        lambda df: indexed_ids.extend(values(df, "id")) or original_postings(df),
    )
    load.append_new_items(
        indexed, make_incoming_items(spark, {"id": 7, "text": "zig zag"})
    )
    crash_once("search_totals")
    with pytest.raises(OSError):
        update_index(indexed)
    update_index(indexed)
    assert indexed_ids == [7]
    assert values(search_items(indexed, ["zig"]), "id", "relevance") == [
        (7, pytest.approx(log(1 + 5.5 / 1.5)))
    ]

    load.refresh_items(indexed, make_incoming_items(spark, {"id": 7, "deleted": True}))
    update_index(indexed)
    assert values(search_items(indexed, ["zig", "c"]), "id", "relevance") == [
        (4, pytest.approx(log(1 + 4.5 / 1.5)))
    ]
