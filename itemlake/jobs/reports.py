"""End-to-end pipeline that downloads the feed and publishes the yearly reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import is_visible, utc_year
from itemlake.jobs.download import download
from itemlake.operators import authors, languages, posts
from itemlake.sources.feed import Feed
from itemlake.sources.lake import Lake


def download_and_report(
    lake: Lake, feed: Feed, aliases: DataFrame, ids_per_write: int | None = None
) -> DataFrame:
    """Download the items missing from the lake, then run :func:`publish_yearly_reports`."""
    download(lake, feed, ids_per_write=ids_per_write)
    return publish_yearly_reports(lake, aliases)


def publish_yearly_reports(lake: Lake, aliases: DataFrame) -> DataFrame:
    """Overwrite the yearly language, post and author reports, and return a digest of each year's top entries."""
    items = lake.items.read().filter(is_visible() & F.col("time").isNotNull())
    scored_posts = posts.select_posts(items)
    dated_posts = scored_posts.select(
        utc_year(), "id", "time", "author", "title", "url", "score"
    )
    by_language = lake.publish_report(
        "yearly_languages", languages.language_popularity(items, aliases)
    )
    by_post = lake.publish_report("yearly_posts", dated_posts)
    by_author = lake.publish_report(
        "yearly_authors", authors.yearly_scores(scored_posts)
    )
    by_language = by_language.withColumn("year", F.year("period"))
    digest = (
        items.groupBy(utc_year())
        .agg(F.count("*").alias("n_items"))
        .join(
            _get_top_per_year(by_language, "n_items", "language", "top_language"),
            "year",
            "left",
        )
        .join(_get_top_per_year(by_post, "score", "id", "top_post_id"), "year", "left")
        .join(
            _get_top_per_year(by_author, "year_score", "author", "top_author"),
            "year",
            "left",
        )
    )
    return lake.publish_report("yearly_digest", digest)


def _get_top_per_year(
    report: DataFrame, metric_col: str, key_col: str, output_col: str
) -> DataFrame:
    return report.groupBy("year").agg(
        F.expr(f"min_by({key_col}, (-bigint({metric_col}), {key_col})) AS {output_col}")
    )
