"""Tests for the text and post reports, covering their options and manually verified cases."""

from datetime import date

import pytest

from itemlake import schemas
from itemlake.operators import languages, posts, terms
from tests.builders import make_df, items, values

SECONDS_PER_DAY = 86_400


def key_terms(spark, *raw_terms):
    return make_df(
        spark, schemas.KEY_TERM_SCHEMA, [{"term": term} for term in raw_terms]
    )


def test_terms_match_whole_tokens_outside_markup(spark):
    text = 'source: I trust <a href="java">JavaScript</a>, C++&amp;C#, very very very'
    items_df = items(spark, {"id": 1, "time": 0, "title": "Open", "text": text})
    counts_df = terms.term_frequency(
        items_df,
        key_terms(spark, "rust", "java", "c", "C++", "amp", "open-source", "very very"),
    )
    assert dict(values(counts_df, "term", "n_mentions")) == {
        "rust": 0,
        "java": 0,
        "c": 0,
        "c++": 1,
        "amp": 0,
        "open source": 1,
        "very very": 2,
    }


def test_long_text_is_counted_without_truncation(spark):
    items_df = items(
        spark, {"id": 1, "time": 0, "text": "filler < " * 200_000 + "big data"}
    )
    assert values(
        terms.count_terms(items_df, key_terms(spark, "big data")), "n_mentions"
    ) == [1]
    assert values(terms.count_tokens(items_df), "token", "n_mentions") == [
        ("big", 1),
        ("data", 1),
        ("filler", 200_000),
    ]


def test_term_bursts_use_previous_twelve_months_as_baseline(spark):
    texts_by_day = {
        0: ["calm"] * 50,
        40: ["rust"] * 5 + ["calm"] * 5,
        800: ["rust"] * 10,
    }
    rows = [
        {"id": day * 100 + n, "time": day * SECONDS_PER_DAY, "text": text}
        for day in texts_by_day
        for n, text in enumerate(texts_by_day[day])
    ]
    bursts_df = terms.term_bursts(
        terms.term_frequency(items(spark, *rows), key_terms(spark, "rust", "calm"))
    )
    assert values(bursts_df, "period", "term", "n_items") == [
        (date(1970, 2, 1), "rust", 5)
    ]


def test_share_change_compares_with_previous_calendar_period(spark):
    text_by_day = {0: "c", 40: "c rust", 130: "rust"}
    items_df = items(
        spark,
        *(
            {"id": day, "time": day * SECONDS_PER_DAY, "text": text}
            for day, text in text_by_day.items()
        ),
    )
    aliases_df = make_df(
        spark,
        schemas.LANGUAGE_ALIAS_SCHEMA,
        [{"alias": name, "language": name} for name in ("c", "rust")],
    )
    assert values(
        languages.language_popularity(items_df, aliases_df, "month"),
        "period",
        "language",
        "rank",
        "share_change",
    ) == [
        (date(1970, 1, 1), "c", 1, None),
        (date(1970, 2, 1), "c", 1, -0.5),
        (date(1970, 2, 1), "rust", 1, 0.5),
        (date(1970, 5, 1), "rust", 1, None),
    ]


def test_forecast_is_null_with_only_one_year_of_data(spark):
    aliases_df = make_df(
        spark, schemas.LANGUAGE_ALIAS_SCHEMA, [{"alias": "c", "language": "C"}]
    )
    assert values(
        languages.forecast_shares(
            items(spark, {"id": 1, "time": 0, "text": "c"}), aliases_df
        )
    ) == [("C", None, None)]


def test_select_posts_can_filter_by_type_and_include_hidden(spark):
    items_df = items(
        spark,
        {"id": 1, "type": "story", "score": 1, "dead": True},
        {"id": 2, "type": "job", "score": 1},
    )
    assert values(posts.select_posts(items_df), "id") == [2]
    assert values(
        posts.select_posts(items_df, ("story",), include_hidden=True), "id"
    ) == [1]


def test_top_posts_rejects_unknown_period(spark):
    with pytest.raises(ValueError):
        posts.top_posts(items(spark), 1, "fortnight")


def test_categorize_handles_large_rule_set(spark):
    rules_df = spark.range(5000).selectExpr(
        "id", "string(id)", "'host'", "id || '.test'"
    )
    rules_df = rules_df.toDF(*schemas.CATEGORY_RULE_SCHEMA.names)
    items_df = items(
        spark,
        {"id": 1, "url": "http://a.4999.test"},
        {"id": 2, "url": "http://5000.test", "type": "job"},
    )
    assert values(posts.categorize(items_df, rules_df), "category") == ["4999", "job"]
