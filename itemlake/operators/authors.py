"""Author activity and influence metrics. Author names are matched exactly.

Rows are pre-aggregated per author, or per author and year or score, before any window function is applied, so
prolific authors do not skew the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemlake.functions.items import is_post, utc_period, utc_year
from itemlake.operators.ordering import cumulative_counts, top_k, with_rank
from itemlake.scratch import materialize


def top_authors(posts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` authors by total score, breaking ties by ascending name."""
    totals = (
        _filter_has_author(posts)
        .groupBy("author")
        .agg(
            F.sum("score").alias("total_score"),
            F.count("*").alias("n_posts"),
            F.max("score").alias("best_score"),
        )
    )
    return top_k(totals, k, [F.desc("total_score"), F.asc("author")])


def yearly_scores(posts: DataFrame) -> DataFrame:
    """Return each author's ``year_score`` for every year in which they posted."""
    return (
        _filter_has_author_and_time(posts)
        .groupBy(utc_year(), "author")
        .agg(F.sum("score").alias("year_score"))
    )


def top_authors_by_year(posts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` authors by cumulative score per year with posts; inactive authors' scores carry forward."""
    author_window = Window.partitionBy("author").orderBy("active_year")
    running_totals = (
        yearly_scores(posts)
        .withColumnRenamed("year", "active_year")
        .withColumn("cumulative_score", F.sum("year_score").over(author_window))
        .withColumn("next_active_year", F.lead("active_year").over(author_window))
    )
    years = (
        _filter_has_author_and_time(posts)
        .agg(F.sort_array(F.collect_set(utc_year())))
        .scalar()
    )
    start_pos = F.array_position(years, F.col("active_year"))
    end_pos = F.coalesce(
        F.array_position(years, F.col("next_active_year")), F.size(years) + 1
    )
    yearly = running_totals.withColumn(
        "year", F.explode(F.slice(years, start_pos, end_pos - start_pos))
    ).withColumn(
        "year_score",
        F.when(F.col("year") == F.col("active_year"), F.col("year_score")).otherwise(0),
    )
    ranked = top_k(yearly, k, [F.desc("cumulative_score"), F.asc("author")], ["year"])
    return ranked.select("year", "rank", "author", "cumulative_score", "year_score")


def score_concentration(posts: DataFrame, n_quantiles: int = 100) -> DataFrame:
    """Compute, per year, the score share of the top ``1 / n_quantiles`` of authors and the Gini coefficient.

    Both are derived from a histogram of per-author totals: for a group of tied authors, the Gini weights 2i - n - 1
    average to the number of authors below them minus the number above.
    """
    histogram = (
        yearly_scores(posts).groupBy("year", "year_score").agg(F.count("*").alias("n"))
    )
    n, score = F.col("n"), F.col("year_score")
    n_top = F.greatest(
        F.least(F.ceil(F.col("n_total") / n_quantiles) - F.col("n_above"), n), F.lit(0)
    )
    weighted_score = (n * score).cast("decimal(19)") * (
        F.col("n_below") - F.col("n_above")
    ).cast("decimal(18)")
    positive_total = F.when(F.sum(n * score) > 0, F.sum(n * score))
    return (
        cumulative_counts(materialize(histogram), ["year"], "year_score")
        .groupBy("year")
        .agg(
            F.sum(n).alias("n_authors"),
            F.sum(n * score).alias("total_score"),
            (F.sum(n_top * score) / positive_total).alias("top_share"),
            (F.sum(weighted_score).cast("double") / F.sum(n) / positive_total).alias(
                "gini"
            ),
        )
    )


def author_profiles(items: DataFrame) -> DataFrame:
    """Return each author's activity, total score, h-index and site-wide rank by score."""
    by_score = (
        _filter_has_author(items)
        .groupBy("author", F.when(is_post(), F.col("score")).alias("score"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("type") == "comment").alias("n_comments"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    n, score = F.col("n"), F.col("score")
    score_desc_window = Window.partitionBy("author").orderBy(F.desc_nulls_last("score"))
    profiles = (
        by_score.withColumn("n_at_least", F.sum(n).over(score_desc_window))
        .groupBy("author")
        .agg(
            F.sum(n).alias("n_items"),
            F.sum("n_comments").alias("n_comments"),
            F.sum(F.when(score.isNotNull(), n).otherwise(0)).alias("n_posts"),
            F.coalesce(F.sum(n * score), F.lit(0)).alias("total_score"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max(F.when(score > 0, F.least(score, "n_at_least")).otherwise(0))
            .cast("int")
            .alias("h_index"),
        )
    )
    return with_rank(profiles, "total_score").select(*profiles.columns, "rank")


def cohort_retention(items: DataFrame) -> DataFrame:
    """Compute yearly retention for author cohorts defined by their first active year."""
    author_years = (
        _filter_has_author_and_time(items)
        .groupBy("author")
        .agg(F.collect_set(utc_year()).alias("years"))
    )
    cohort_size = F.max("n_authors").over(Window.partitionBy("cohort_year"))
    return (
        author_years.select(
            F.array_min("years").alias("cohort_year"),
            F.explode("years").alias("active_year"),
        )
        .groupBy("cohort_year", "active_year")
        .agg(F.count("*").alias("n_authors"))
        .withColumn("retention", F.col("n_authors") / cohort_size)
    )


def summarize_activity(items: DataFrame, grain: str = "month") -> DataFrame:
    """Count total, deleted and dead items and distinct authors per period and type; a null type is ``unknown``."""
    return (
        items.filter(F.col("time").isNotNull())
        .groupBy(utc_period(grain), F.coalesce("type", F.lit("unknown")).alias("type"))
        .agg(
            F.count("*").alias("n_items"),
            F.count_if("deleted").alias("n_deleted"),
            F.count_if("dead").alias("n_dead"),
            F.count_distinct("author").alias("n_authors"),
        )
    )


def _filter_has_author(items: DataFrame) -> DataFrame:
    return items.filter(F.col("author").isNotNull())


def _filter_has_author_and_time(items: DataFrame) -> DataFrame:
    return _filter_has_author(items).filter(F.col("time").isNotNull())
