"""Extract the main text of web pages using a per-host wrapper inferred from all of that host's pages.

The wrapper records which text belongs to the site template, which slots hold most of the page-specific content, and
which containers repeat as records. Each page is matched against it, and :mod:`itemlake.llm.article` extracts the
article from the result.

Each task aligns its own pages into partial wrappers, and Spark aggregates their terms by host and path, so the pages
of a large host are never collected in one task. Terms found on only one page are dropped and re-inferred from that page.

A null or empty page produces empty text, and there is no limit on page length or nesting depth. Pages without a usable
URL share one wrapper. Each input row produces one output row, so duplicate rows and null ids are preserved. Ties
between equally weighted regions go to the first. Empty input produces empty output.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from itemlake.llm.article import main_text
from itemlake.llm.html_tokens import Node, parse
from itemlake.llm.texts import map_text_slices
from itemlake.llm.wrapper_match import match_page
from itemlake.llm.wrappers import COUNTS, Term, Wrapper, distinct_paths, tree_reduce
from itemlake.scratch import materialize, release

MERGE_SALTS = 64
# Maximum number of pages aligned sequentially into one partial wrapper.
PAGES_PER_BATCH = 64
# Up to this many terms per host, every page receives them all. Above it, each looks up its own, with the same result.
SHARED_TERMS = 128
ROWS_PER_BATCH = 4096

WRAPPERS_SCHEMA = pa.schema({"host": pa.string(), "wrapper": pa.string()})
_TERM_FIELDS = {
    "path": pa.int64(),
    **dict.fromkeys(COUNTS, pa.int64()),
    "constant": pa.int64(),
    "is_repeated": pa.bool_(),
}
# Each row is either a term of a partial wrapper, or a page digest with the paths that page needs.
_FINDINGS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **_TERM_FIELDS,
        "digest": pa.binary(),
        "paths": pa.list_(pa.int64()),
    }
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``wrapper`` for :func:`extract_main_text` and a human-readable ``pattern``.

    Partial wrappers are merged in two stages, with salting to spread skewed hosts across tasks. Each row holds all of
    a host's terms, so this is meant for storing or inspecting wrappers; extraction never collects full wrappers.
    """
    partial_wrappers = (
        _key_by_host(pages)
        .select("host", "text")
        .mapInArrow(_infer_partial_wrappers, from_arrow_schema(WRAPPERS_SCHEMA))
    )
    salt = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_SALTS))
    merged = partial_wrappers.groupBy("host", salt).applyInArrow(
        _merge_wrappers, "host string, wrapper string, pattern string"
    )
    return (
        merged.drop("pattern")
        .groupBy("host")
        .applyInArrow(_merge_wrappers, merged.schema)
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    shared_terms: int = SHARED_TERMS,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, with blocks in page order and separated by blank lines.

    Optional ``wrappers`` from a previous crawl are generalised with the current pages, which helps for hosts that now
    have few pages.
    """
    keyed_pages = _key_by_host(pages)
    digest = F.unhex(F.sha2("text", 256))
    hashed_pages = keyed_pages.select("host", "text", digest.alias("digest"))
    scan_results = materialize(
        hashed_pages.mapInArrow(_scan_pages, from_arrow_schema(_FINDINGS_SCHEMA))
    )
    terms = materialize(_aggregate_host_terms(scan_results, wrappers))
    term_counts = terms.groupBy("host").count()
    large_hosts = materialize(
        term_counts.where(F.col("count") > shared_terms).select(
            "host", F.lit(True).alias("is_large")
        )
    )
    keyed_pages = keyed_pages.withColumn("digest", F.lit(b""))
    required_terms = terms.join(large_hosts, "host", "left_anti").withColumn(
        "digest", F.lit(b"")
    )
    if not large_hosts.isEmpty():
        keyed_pages = keyed_pages.join(large_hosts, "host", "left").withColumn(
            "digest", F.when(F.col("is_large"), digest).otherwise(b"")
        )
        page_paths = scan_results.join(large_hosts, "host", "left_semi").select(
            "host", "digest", F.explode("paths").alias("path")
        )
        required_terms = required_terms.unionByName(
            page_paths.distinct().join(terms, ["host", "path"])
        )
    packed_term = F.array(*(F.col(name).cast("long") for name in _TERM_FIELDS))
    excerpts = materialize(
        required_terms.groupBy("host", "digest").agg(
            F.to_json(F.collect_list(packed_term)).alias("excerpt")
        )
    )
    release(scan_results, terms)
    joined = keyed_pages.join(excerpts, ["host", "digest"], "left")
    return joined.select(
        "page_id",
        "url",
        map_text_slices(_extract_texts, "string", F.col("excerpt")).alias("text"),
    )


def _key_by_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "url",
        _host(),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"),
    )


def _host() -> Column:
    host = F.regexp_extract(
        F.col("url").cast("string"), r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit("")).alias("host")


def _aggregate_host_terms(
    scan_results: DataFrame, wrappers: DataFrame | None
) -> DataFrame:
    """Merge terms by ``host`` and ``path`` as :meth:`Wrapper.merge` does, keeping those found on multiple pages."""
    partial_terms = scan_results.where("path IS NOT NULL")
    if wrappers is not None:
        partial_terms = partial_terms.union(
            wrappers.select(WRAPPERS_SCHEMA.names)
            .dropna()
            .mapInArrow(_list_terms, scan_results.schema)
        )
    is_constant = (F.count("constant") == F.count("*")) & (
        F.min("constant") == F.max("constant")
    )
    merged = partial_terms.groupBy("host", "path").agg(
        *(F.sum(name).alias(name) for name in COUNTS),
        F.when(is_constant, F.min("constant")).alias("constant"),
        F.max("is_repeated").alias("is_repeated"),
    )
    return merged.where("n_pages > 1")


def _batch_by_host(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        rows_by_host = defaultdict(list)
        for row, host in enumerate(batch["host"].to_pylist()):
            rows_by_host[host].append(row)
        for host, rows in rows_by_host.items():
            yield from (
                (host, batch.take(rows[i : i + PAGES_PER_BATCH]))
                for i in range(0, len(rows), PAGES_PER_BATCH)
            )


def _scan_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[dict]:
        for host, batch in _batch_by_host(batches):
            wrapper = Wrapper()
            for digest, page in zip(
                batch["digest"].to_pylist(), _parse_pages(batch["text"])
            ):
                wrapper.absorb(page)
                yield {"host": host, "digest": digest, "paths": distinct_paths(page)}
            yield from _term_rows(host, wrapper)

    return _to_record_batches(generate_rows(), _FINDINGS_SCHEMA)


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partial_wrappers = (
        (host, reduce(Wrapper.absorb, _parse_pages(batch["text"]), Wrapper()))
        for host, batch in _batch_by_host(batches)
    )
    return _to_record_batches(
        (
            {"host": host, "wrapper": wrapper.to_json()}
            for host, wrapper in partial_wrappers
        ),
        WRAPPERS_SCHEMA,
    )


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches)
    partial_wrappers = (
        Wrapper.from_json(text.as_py())
        for batch in chain([first_batch], batches)
        for text in batch["wrapper"]
    )
    wrapper = tree_reduce(Wrapper.merge, partial_wrappers)
    yield pa.record_batch(
        {
            "host": first_batch["host"][:1],
            "wrapper": [wrapper.to_json()],
            "pattern": [wrapper.pattern()],
        }
    )


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrapper_rows = (row.values() for batch in batches for row in batch.to_pylist())
    return _to_record_batches(
        (
            row
            for host, text in wrapper_rows
            for row in _term_rows(host, Wrapper.from_json(text))
        ),
        _FINDINGS_SCHEMA,
    )


def _term_rows(host: str, wrapper: Wrapper) -> Iterator[dict]:
    for path, term in wrapper.resolved_terms().items():
        yield {"host": host, "path": path} | {
            name: getattr(term, name) for name in _TERM_FIELDS if name != "path"
        }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _parse_pages(htmls: pa.Array) -> Iterable[Node]:
    return (
        parse(html.as_py().decode(errors="replace"))
        for html in htmls.cast(pa.large_binary())
    )


def _extract_texts(htmls: pa.Array, excerpts: pa.Array) -> pa.Array:
    encoded = excerpts.fill_null("[]").dictionary_encode()
    term_maps = [
        {path: Term(*fields) for path, *fields in json.loads(text)}
        for text in encoded.dictionary.to_pylist()
    ]
    pages = zip(_parse_pages(htmls), encoded.indices.to_pylist())
    return pa.array(
        [main_text(match_page(page, term_maps[index])) for page, index in pages],
        pa.string(),
    )
