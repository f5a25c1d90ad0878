"""Programming language popularity, measured by the number of items that mention each language.

Window functions run after aggregation, over one row per language and period rather than the item text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemlake.functions.items import is_visible, utc_period, utc_year
from itemlake.operators.mentions import find_mentions, item_languages, language_phrases
from itemlake.operators.ordering import cumulative_counts, histogram_median
from itemlake.operators.threads import thread_roots
from itemlake.scratch import materialize


def language_popularity(
    items: DataFrame, aliases: DataFrame, grain: str = "year"
) -> DataFrame:
    """Compute each language's item count, share, rank and change in share per period.

    The change is relative to the previous calendar period, and is null if that period has no language mentions.
    """
    period_window = Window.partitionBy("period")
    language_window = Window.partitionBy("language").orderBy("period")
    previous_period = F.trunc(F.date_sub("period", 1), grain)
    prior_periods_window = Window.orderBy(F.unix_date("period")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous_share = F.when(
        F.lag("period").over(language_window) == previous_period,
        F.lag("share").over(language_window),
    ).when(F.max("period").over(prior_periods_window) == previous_period, 0.0)
    return (
        _count_items(items, aliases, utc_period(grain))
        .withColumn("share", F.col("n_items") / F.sum("n_items").over(period_window))
        .withColumn("rank", F.rank().over(period_window.orderBy(F.desc("n_items"))))
        .withColumn("share_change", F.col("share") - previous_share)
        .select("period", "language", "n_items", "share", "rank", "share_change")
    )


def forecast_shares(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fit each language's yearly share trend by volume-weighted least squares and forecast the next year's share.

    A year's weight times a language's share equals its count, so years without a mention contribute nothing to the
    sums and do not need zero-filled rows.
    """
    counts = materialize(_count_items(items, aliases, utc_year()))
    global_stats = counts.selectExpr(
        "struct(sum(n_items) AS weight, sum(n_items * year) / sum(n_items) AS mean_year, max(year) AS last_year)"
    )
    moments = (
        counts.withColumn("overall", global_stats.scalar())
        .selectExpr(
            "language", "n_items", "overall.*", "year - overall.mean_year AS offset"
        )
        .groupBy("language", "weight", F.expr("last_year + 1 - mean_year AS horizon"))
        .agg(
            F.expr("sum(n_items) AS mentions"),
            F.expr("sum(n_items * offset) AS moment"),
            F.expr("sum(n_items * offset * offset) AS spread"),
        )
    )
    projected_share = F.col("mentions") / F.col("weight") + F.col("slope") * F.col(
        "horizon"
    )
    forecast = (
        F.when(projected_share < 0, 0.0)
        .when(projected_share > 1, 1.0)
        .otherwise(projected_share)
    )
    slope = F.expr("try_divide(moment, sum(spread) OVER ())")
    return moments.withColumn("slope", slope).select(
        "language", "slope", forecast.alias("forecast")
    )


def co_mentions(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count co-occurring language pairs and compute the Jaccard index of their item sets.

    Items are first counted per combination of languages. Pairs are generated from these combinations, so their
    number depends on the alias table rather than the number of items.
    """
    combinations = materialize(
        find_mentions(items, language_phrases(aliases), "id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("language")).alias("languages"))
        .groupBy("languages")
        .count()
    )
    language_counts = (
        combinations.select(F.explode("languages").alias("language"), "count")
        .groupBy("language")
        .sum("count")
    )
    pair_counts = (
        language_pairs(combinations)
        .groupBy("language_a", "language_b")
        .agg(F.sum("count").alias("n_items"))
    )
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_items")
    return (
        pair_counts.join(language_counts.toDF("language_a", "n_a"), "language_a")
        .join(language_counts.toDF("language_b", "n_b"), "language_b")
        .select(
            "language_a",
            "language_b",
            "n_items",
            (F.col("n_items") / union_size).alias("jaccard"),
        )
    )


def language_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted ``languages`` array into pairs, with ``language_a`` ordered before ``language_b``."""
    remaining_languages = F.slice("languages", F.col("offset") + 2, F.size("languages"))
    exploded = df.select("*", F.posexplode("languages").alias("offset", "language_a"))
    return exploded.withColumn("language_b", F.explode(remaining_languages)).drop(
        "languages", "offset"
    )


def post_scores(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the post count, total score and exact median score per mentioned language and post type."""
    group_cols = ["language", "type"]
    histogram = (
        item_languages(posts, aliases, "type", "score")
        .groupBy(*group_cols, "score")
        .agg(F.count("*").alias("n"))
    )
    return (
        cumulative_counts(materialize(histogram), group_cols, "score")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_posts"),
            F.sum(F.col("n") * F.col("score")).alias("total_score"),
            histogram_median("score").alias("median_score"),
        )
        .join(posts.groupBy("type").count(), "type")
        .withColumn("share_of_type", F.col("n_posts") / F.col("count"))
        .select(*group_cols, "n_posts", "total_score", "median_score", "share_of_type")
    )


def author_switches(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count authors per primary-language transition between consecutive years, including those who did not switch."""
    authored_items = items.filter(F.col("author").isNotNull())
    primary_languages = (
        _count_items(authored_items, aliases, utc_year(), F.col("author"))
        .groupBy("author", "year")
        .agg(
            F.min(F.struct(-F.col("n_items"), "language"))["language"].alias(
                "to_language"
            )
        )
    )
    author_window = Window.partitionBy("author").orderBy("year")
    is_consecutive = F.lag("year").over(author_window) == F.col("year") - 1
    return (
        primary_languages.withColumn(
            "from_language",
            F.when(is_consecutive, F.lag("to_language").over(author_window)),
        )
        .filter(F.col("from_language").isNotNull())
        .groupBy("year", "from_language", "to_language")
        .agg(F.count("*").alias("n_authors"))
    )


def thread_reach(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count the threads that mention each language, and those that do so only in replies, by the root item's year.

    Pass unfiltered items: deleted and dead items contribute no mentions, but are needed to resolve thread roots.
    """
    threads = (
        item_languages(items.filter(is_visible()), aliases)
        .join(thread_roots(items), "id")
        .groupBy("root_id", "language")
        .agg(F.min("depth").alias("depth"))
    )
    roots = items.filter(F.col("time").isNotNull()).select(
        F.col("id").alias("root_id"), utc_year()
    )
    return (
        threads.join(roots, "root_id")
        .groupBy("year", "language")
        .agg(
            F.count("*").alias("n_threads"),
            F.count_if(F.col("depth") > 0).alias("n_replies_only"),
        )
    )


def _count_items(
    items: DataFrame, aliases: DataFrame, *group_cols: Column
) -> DataFrame:
    mentions = item_languages(
        items.filter(F.col("time").isNotNull()), aliases, *group_cols
    ).drop("id")
    return mentions.groupBy(mentions.columns).agg(F.count("*").alias("n_items"))
