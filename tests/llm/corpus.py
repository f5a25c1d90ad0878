"""DataFrame builders for the corpus tests. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï ÇÖDÉ 漢字 🙂 x y",
    "nul\x00in\x1cside",
    "a\vb\fc",
    "-- !! --",
]

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "hits",
    "copy",
    "shard",
    "others",
    "changed",
    "doc",
    "spans",
    "kept",
    "size",
    "label",
    "fingerprint",
    "a.b",
]


def random_text(seed: int, n_words: int) -> str:
    """Generate a reproducible sequence of random words that differs from seed to seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def documents(
    spark: SparkSession,
    texts: list,
    ids: Iterable | None = None,
    sources: list | None = None,
) -> DataFrame:
    return table(
        spark,
        doc_id=pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        text=pa.array(texts, pa.string()),
        source=pa.array(sources or [None] * len(texts), pa.string()),
        n_chars=pa.array([text and len(text) or 0 for text in texts], pa.int64()),
    )


def benchmark(
    spark: SparkSession, texts: list, ids: Iterable | None = None
) -> DataFrame:
    return documents(spark, texts, ids).selectExpr("doc_id AS item_id", "text")


def labels(
    spark: SparkSession, qualities: list, ids: Iterable | None = None
) -> DataFrame:
    doc_ids = pa.array(range(len(qualities)) if ids is None else ids, pa.int64())
    return table(spark, doc_id=doc_ids, quality=pa.array(qualities, pa.int32()))


def pages(
    spark: SparkSession,
    htmls: list,
    urls: list | None = None,
    ids: Iterable | None = None,
) -> DataFrame:
    urls = urls or [f"https://site.example/{i}" for i in range(len(htmls))]
    return documents(spark, htmls, ids, urls).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    struct_expr = (
        "struct(timestamp_seconds(0) AS at, map('a', array(1.5)) AS more) AS crawl"
    )
    return df.selectExpr(
        "*", struct_expr, *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted by repr for null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
