"""Tests that sketch estimates stay within their documented error bounds."""

from collections import defaultdict
from itertools import combinations

import pytest

from itemlake.operators import sketches
from itemlake.plans import monitoring, rankings, rankings_sql, text, text_sql
from itemlake.plans.monitoring_sql import HOURLY_LATENCIES
from tests.builders import values
from tests.comparison import run_duckdb


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


def arrow_to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def test_active_authors(spark, data_dir):
    exact = sorted(arrow_to_tuples(run_duckdb(rankings_sql.ACTIVE_AUTHORS, data_dir)))
    estimated = values(rankings.approx_active_authors(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (rankings.approx_score_quantiles, rankings_sql.YEARLY_POST_SCORES),
        (monitoring.approx_fetch_latency, HOURLY_LATENCIES),
    ],
    ids=["scores", "latencies"],
)
def test_quantiles(spark, data_dir, query, statement):
    exact = {
        row[:-1]: row[-1] for row in arrow_to_tuples(run_duckdb(statement, data_dir))
    }
    estimates = defaultdict(list)
    for *group, percentile, size, estimate in sorted(
        arrow_to_tuples(query(spark, data_dir).toArrow())
    ):
        population, q = exact[tuple(group)], percentile / 100
        assert size == len(population) and estimate in population
        assert sum(value < estimate for value in population) <= (q + 0.01) * size + 1
        assert sum(value <= estimate for value in population) >= (q - 0.01) * size - 1
        estimates[tuple(group)].append(estimate)
    assert estimates.keys() == exact.keys()
    assert all(
        len(quantiles) == 3 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def test_shared_audiences(spark, data_dir):
    audiences = {
        language: set(authors)
        for language, authors in arrow_to_tuples(
            run_duckdb(text_sql.LANGUAGE_AUDIENCES, data_dir)
        )
    }
    estimated = values(text.approx_language_audiences(spark, data_dir))
    assert [row[:2] for row in estimated] == list(combinations(sorted(audiences), 2))
    for language_a, language_b, union_size, intersection_size in estimated:
        exact = len(audiences[language_a] | audiences[language_b]), len(
            audiences[language_a] & audiences[language_b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        ) and 0 <= intersection_size <= union_size


def assert_frequent_phrases(estimated, exact, support_denominator):
    threshold = sum(exact.values()) / support_denominator
    assert {phrase for phrase, n in exact.items() if n >= threshold} <= estimated.keys()
    assert all(
        exact[phrase] >= threshold / 2 >= abs(n - exact[phrase])
        for phrase, n in estimated.items()
    )


def test_frequent_phrases(spark, data_dir):
    exact = dict(arrow_to_tuples(run_duckdb(text_sql.PHRASE_COUNTS, data_dir)))
    assert_frequent_phrases(
        dict(values(text.approx_frequent_phrases(spark, data_dir))), exact, 2000
    )


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    texts_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "NULL AS title", "concat('a ', if(id % 100 < 3, id % 100, id)) AS text"
    )
    exact = dict(values(texts_df.groupBy("text").count()))
    assert_frequent_phrases(
        dict(values(sketches.frequent_phrases(texts_df, one_in=100))), exact, 100
    )


def test_distinct_author_counts_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(300_000).selectExpr(
        "string(id) AS author",
        "id % 3 * 3000000 AS time",
        "NULL AS title",
        "elt(int(id % 3) + 1, 'c', 'c rust', 'rust') AS text",
    )
    aliases_df = spark.sql(
        "SELECT col1 AS alias, col1 AS language FROM VALUES ('c'), ('rust')"
    )
    assert sketches.shared_audiences(items_df, aliases_df).first()[2:] == pytest.approx(
        (300_000, 100_000), abs=15_000
    )
    estimates = values(
        sketches.active_authors(sketches.monthly_author_sketches(items_df)),
        "approx_authors",
    )
    assert estimates == pytest.approx([100_000] * 3 + [300_000] * 2, rel=0.05)
