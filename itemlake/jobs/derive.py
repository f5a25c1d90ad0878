"""Jobs that build derived tables or repair stored items."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import is_visible
from itemlake.operators import links, terms
from itemlake.operators.mentions import term_phrases
from itemlake.schemas import DATE, LONG, TEXT, schema
from itemlake.scratch import materialize, release
from itemlake.sources.commit import CommitMarker
from itemlake.sources.lake import Lake
from itemlake.sources.table import Table

DERIVATION_CONFIG_KEY = "recipe"


def repair_kids(lake: Lake) -> DataFrame:
    """Reconcile ``kids`` lists with parent references and return the changed ids with added and removed counts."""
    repairs = materialize(links.compute_kids_repairs(lake.items.read()))
    lake.items.upsert(repairs)
    return repairs.select("id", "n_added", "n_removed")


def update_vocabulary(lake: Lake) -> Table:
    """Update the ``vocabulary`` table with monthly counts for every token in visible items."""
    vocabulary = _monthly_counts_table(lake, "vocabulary", "token")
    _update_counts(lake.items, vocabulary, terms.count_tokens)
    return vocabulary


def term_counts_table(lake: Lake) -> Table:
    return _monthly_counts_table(lake, "term_counts", "term")


def update_term_counts(lake: Lake, items: Table, key_terms: DataFrame) -> None:
    """Update monthly counts of the key terms in ``items``. Changing the terms triggers a full refresh."""
    terms_hash = (
        term_phrases(key_terms)
        .selectExpr("ifnull(bit_xor(xxhash64(term)), 0)")
        .collect()[0][0]
    )
    _update_counts(
        items,
        term_counts_table(lake),
        lambda df: terms.count_terms(df, key_terms),
        terms_hash,
    )


def add_to_totals(
    totals: Table, increments: DataFrame, mark: CommitMarker, **aggregates: Column
) -> None:
    """Merge ``increments`` into ``totals`` by key, once per commit marker, summing columns not in ``aggregates``."""
    if totals.commit().has_applied(mark):
        return
    increments = materialize(increments)
    measure_cols = (name for name in totals.columns.names if name not in totals.key)
    agg_exprs = (aggregates.get(name, F.sum(name)).alias(name) for name in measure_cols)
    combined_df = increments.union(
        totals.read_matching(increments).select(increments.columns)
    )
    totals.upsert(combined_df.groupBy(*totals.key).agg(*agg_exprs), mark)
    release(increments)


def update_derived_table(
    source: Table,
    target: Table,
    transform_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[Table, DataFrame, CommitMarker], object],
    config_hash: int = 0,
) -> None:
    """Incrementally update ``target`` from the rows written to ``source`` since the last call.

    Falls back to a full refresh if existing source rows or ``config_hash`` have changed.
    """
    commit = source.commit()
    positions = target.commit().positions
    mark = CommitMarker(source.name, commit.version)
    last_processed_version = positions.get(source.name, -1)

    def transform_since(after_version: int) -> DataFrame:
        return transform_fn(
            source.read_versioned(after_version)
            .filter(F.col("version") <= commit.version)
            .drop("version")
        )

    if (
        positions.get(DERIVATION_CONFIG_KEY) != config_hash
        or commit.last_rewrite > last_processed_version
    ):
        # Save the config hash last so that an interrupted run triggers another full refresh.
        target.save_positions({DERIVATION_CONFIG_KEY: None, source.name: None})
        target.replace(transform_since(0), mark)
        target.save_positions({DERIVATION_CONFIG_KEY: config_hash})
    elif last_processed_version < commit.version:
        merge_fn(target, transform_since(last_processed_version), mark)


def _monthly_counts_table(lake: Lake, name: str, key_col: str) -> Table:
    table_schema = schema(period=DATE, **{key_col: TEXT}, n_mentions=LONG, n_items=LONG)
    return lake.table(
        name, table_schema, [key_col, "period"], place="year(period)", bucket_size=1
    )


def _update_counts(
    items: Table,
    totals: Table,
    count_fn: Callable[[DataFrame], DataFrame],
    config_hash: int = 0,
) -> None:
    update_derived_table(
        items,
        totals,
        lambda df: count_fn(df.filter(is_visible())),
        add_to_totals,
        config_hash,
    )
