"""Check that every named query with a SQL equivalent returns the same result as its DuckDB statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from itemlake.cli import get_named_queries
from itemlake.plans import learning
from tests.comparison import assert_same_table, run_duckdb

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if query.__module__ != learning.__name__
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(spark, datasets, request):
    """Run the selected queries concurrently, since a single query on such small data leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark.newSession(), datasets[dataset]).toArrow()

    # Spark starts the callback server lazily for the first stream, but that startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    thread_pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): thread_pool.submit(run_query, **case)
        for case in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, datasets, name, dataset):
    assert_same_table(
        results[name, dataset].result(), run_duckdb(STATEMENTS[name], datasets[dataset])
    )
