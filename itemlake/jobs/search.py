"""Build and query an inverted index of a lake's visible items. A search reads its tokens' postings, not item text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import is_visible
from itemlake.jobs.derive import update_derived_table
from itemlake.operators import search
from itemlake.schemas import INT, LONG, TEXT, schema
from itemlake.sources.lake import Lake
from itemlake.sources.table import Table

TOKEN_BUCKETS = 32


def update_index(lake: Lake) -> None:
    """Index the items added since the last call, or rebuild the index if existing items have changed."""
    postings = _postings_table(lake)
    update_derived_table(
        lake.items,
        postings,
        lambda items: search.postings(items.filter(is_visible())),
        Table.append,
    )
    update_derived_table(
        postings, _totals_table(lake), search.corpus_totals, Table.append
    )


def search_items(
    lake: Lake, terms: DataFrame | Sequence[str], n_results: int = search.N_RESULTS
) -> DataFrame:
    """Return the top matches for ``terms``: a DataFrame of any size with a ``term`` column, or a short sequence.

    Only the query tokens' buckets are read. For a sequence, the token filter is also pushed down to the sorted files.
    """
    if isinstance(terms, DataFrame):
        tokens = search.term_tokens(terms)
        postings = _postings_table(lake).read_matching(tokens)
    else:
        term_col = F.explode(F.lit(list(terms)).cast("array<string>")).alias("term")
        tokens = search.term_tokens(lake.spark.range(1).select(term_col))
        postings = (
            _postings_table(lake)
            .read_near(tokens)
            .filter(F.col("token").isin([row.token for row in tokens.collect()]))
        )
    return search.rank_matches(tokens, postings, _totals_table(lake).read(), n_results)


def _postings_table(lake: Lake) -> Table:
    columns = schema(token=TEXT, id=LONG, n_occurrences=INT, length=INT)
    return lake.table(
        "search_postings",
        columns,
        ["token"],
        place="crc32(token)",
        bucket_size=2**32 // TOKEN_BUCKETS,
    )


def _totals_table(lake: Lake) -> Table:
    return lake.table("search_totals", schema(n_items=LONG, n_tokens=LONG))
