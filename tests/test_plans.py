"""Check that physical plans have the properties needed to scale to large inputs."""

import re

import pytest

from itemlake import schemas, scratch
from itemlake.jobs.download import download
from itemlake.operators import normalize, terms
from itemlake.operators.keys import first_per_key
from itemlake.plans import monitoring, rankings, store, text
from itemlake.scratch import materialize
from itemlake.sources.dataset import load
from itemlake.sources.table import Table
from tests.builders import make_df, items, corrupt_bucket, values


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def sample(datasets, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return datasets["sample"]


def test_story_children_pushes_down_id_filter_and_prunes_columns(spark, sample):
    plan = get_executed_plan(store.story_children(spark, sample))
    assert re.search(
        r"EqualTo\(id,363\).*ReadSchema: struct<id:bigint,kids:array<bigint>>", plan
    )


def test_story_children_reads_full_rows_only_within_child_id_range(spark, sample, lake):
    child_scan_pattern = r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(id,\d+\), LessThanOrEqual\(id,\d+\).*text:string"
    assert re.search(
        child_scan_pattern, get_executed_plan(store.story_children(spark, sample))
    )
    lake.items.append(
        items(
            spark,
            {"id": 363, "kids": [2_000_007, 2_000_005]},
            {"id": 2_000_005},
            {"id": 9_000_000},
        )
    )
    corrupt_bucket(lake.items.path, bucket=9)
    children_df = store.story_children(spark, lake.root)
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+L >= 2\).*" + child_scan_pattern,
        get_executed_plan(children_df),
    )
    assert values(children_df, "id") == [2_000_005]


def test_lookup_by_id_table_reads_only_buckets_of_requested_items_and_children(
    spark, lake
):
    lake.items.append(
        items(
            spark,
            {"id": 363, "kids": [2_000_005, 4]},
            {"id": 2_000_005},
            {"id": 1_000_000},
        )
    )
    make_df(spark, schemas.WATCHED_ID_SCHEMA, [{"item_id": 363}, {}]).write.parquet(
        lake.path("watched_ids.parquet")
    )
    corrupt_bucket(lake.items.path, bucket=1)
    assert values(store.lookup_items(spark, lake.root), "id") == [363]
    assert values(store.children_by_kids(spark, lake.root), "id") == [2_000_005]


def test_top_n_queries_limit_before_shuffle_and_prune_text_column(spark, sample):
    overall_plan, monthly_plan = (
        get_executed_plan(query(spark, sample))
        for query in (rankings.top_posts, rankings.top_posts_by_month)
    )
    assert "TakeOrderedAndProject" in overall_plan and "Exchange" not in overall_plan
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial", monthly_plan, re.DOTALL
    )
    assert "text:string" not in overall_plan + monthly_plan


def test_payloads_are_parsed_once_and_texts_tokenised_once(spark, sample):
    items_df = normalize.extract_valid_items(
        load(spark, sample, "feed_responses")
    ).where("score > 5")
    assert get_executed_plan(items_df).count("from_json") == 1
    assert (
        get_executed_plan(terms.count_tokens(load(spark, sample, "forum_items"))).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample):
    plan = get_executed_plan(
        first_per_key(
            load(spark, sample, "feed_responses"),
            ["request_id"],
            schemas.RESPONSE_ORDER,
        )
    )
    assert plan.index("Exchange") < plan.index("partial_min_by")


@pytest.mark.parametrize(
    "query", [text.language_popularity, rankings.top_post_categories]
)
def test_small_reports_do_not_write_scratch_data(spark, sample, monkeypatch, query):
    monkeypatch.setattr(
        scratch, "scratch_path", lambda *_: pytest.fail("wrote scratch data")
    )
    assert query(spark, sample).collect()


@pytest.mark.parametrize(
    "query",
    [
        text.term_frequency,
        text.approx_language_audiences,
        text.language_co_mentions,
        rankings.user_influence_by_year,
        rankings.top_post_categories,
        monitoring.completed_chunk_audit,
    ],
)
def test_grid_pair_and_range_queries_avoid_cross_joins_and_python_udfs(
    spark, sample, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow",
        get_executed_plan(query(spark, sample)),
    )


@pytest.fixture(scope="module")
def hot_items(spark):
    """Build skewed items: half reply to item 0, whose author has replied to every other author."""
    return materialize(
        spark.range(0, 60_000, 1, 8).selectExpr(
            "id",
            "if(id % 2 = 0, 0, id - 1) AS parent",
            "if(id % 2 = 1 OR id = 0, 'hub', md5(string(id))) AS author",
            "xxhash64(id) AS time",
            "CAST(NULL AS array<bigint>) AS kids",
        )
    )
