"""Ranking queries for posts, categories, hosts and authors."""

from pyspark.sql import DataFrame, SparkSession

from itemlake.functions.items import is_visible
from itemlake.operators import authors, posts, sketches
from itemlake.sources.dataset import create_scratch_lake, load

_POST_DETAILS = ("type", "author", "title", "url", "score")


def top_posts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the all-time top ``k`` posts by score."""
    return posts.top_posts(_load_posts(spark, data_dir), k).select(
        "id", "rank", *_POST_DETAILS
    )


def top_posts_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` posts by score for each month."""
    return posts.top_posts(_load_posts(spark, data_dir), k, "month").select(
        "period", "rank", "id", *_POST_DETAILS
    )


def top_post_categories(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Summarize the top ``k`` posts by category, assigned by ordered rules on type, title and URL host."""
    top_k_posts = posts.top_posts(_load_posts(spark, data_dir), k)
    return posts.summarize_categories(
        top_k_posts, load(spark, data_dir, "category_rules")
    )


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's lift in the top decile of each year's posts."""
    return posts.category_lift(
        _load_posts(spark, data_dir), load(spark, data_dir, "category_rules")
    )


def host_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URL hosts by total post score."""
    return posts.rank_hosts(_load_posts(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post score quantiles for each year."""
    return sketches.score_quantiles(_load_posts(spark, data_dir))


def user_influence(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` authors by cumulative post score."""
    top_k_authors = authors.top_authors(_load_posts(spark, data_dir), k)
    return top_k_authors.select(
        "author", "rank", "total_score", "n_posts", "best_score"
    )


def user_influence_by_year(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top ``k`` authors by cumulative score as of the end of each year."""
    return authors.top_authors_by_year(_load_posts(spark, data_dir), k)


def influence_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score concentration across authors for each year."""
    return authors.score_concentration(_load_posts(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and influence metrics and a site-wide rank for each author with a visible item."""
    return authors.author_profiles(
        load(spark, data_dir, "forum_items").filter(is_visible())
    )


def author_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly author retention, with cohorts defined by first active year."""
    return authors.cohort_retention(load(spark, data_dir, "forum_items"))


def activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items, distinct authors and moderated items per month and item type."""
    return authors.summarize_activity(load(spark, data_dir, "forum_items"))


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active authors per month, per year and overall from saved monthly sketches."""
    monthly_sketches = sketches.monthly_author_sketches(
        load(spark, data_dir, "forum_items").filter(is_visible())
    )
    return sketches.active_authors(
        create_scratch_lake(spark).publish_report(
            "monthly_author_sketches", monthly_sketches
        )
    )


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.select_posts(load(spark, data_dir, "forum_items"))
