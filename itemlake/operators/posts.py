"""Post analytics: top posts, categories, linked hosts and time to first reply."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.evaluation import with_pushdown_barrier
from itemlake.functions.items import (
    POST_TYPES,
    SECONDS_PER_HOUR,
    is_post,
    is_visible,
    link_host,
    utc_period,
    utc_year,
)
from itemlake.operators.ordering import (
    cumulative_counts,
    histogram_median,
    with_running_aggregates,
    slice_by_sample,
    top_k,
    with_rank,
)
from itemlake.operators.skew import aggregate_for_join
from itemlake.scratch import materialize


def select_posts(
    items: DataFrame, types: tuple[str, ...] = POST_TYPES, include_hidden: bool = False
) -> DataFrame:
    """Return scored items of the given types, excluding deleted and dead items by default."""
    return items.filter(
        is_post(types) if include_hidden else is_post(types) & is_visible()
    )


def top_posts(posts: DataFrame, k: int, grain: str | None = None) -> DataFrame:
    """Return the top ``k`` posts by score, overall or per period, breaking ties by lowest id."""
    order_by = [F.desc("score"), F.asc("id")]
    if grain is None:
        return top_k(posts, k, order_by)
    return top_k(
        posts.filter(F.col("time").isNotNull()).select("*", utc_period(grain)),
        k,
        order_by,
        ["period"],
    )


def categorize(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``category`` of the matching rule with the lowest ``rule_id``, falling back to the post's type.

    Patterns are literal and case-insensitive: a ``title`` rule matches a prefix, a ``host`` rule a domain and its
    subdomains, and a ``type`` rule the exact type. Each post is exploded into one candidate prefix or suffix per
    distinct pattern length and equi-joined to the rules, so this scales to any number of rules.
    """
    pattern = F.lower(
        F.when(F.col("field") == "host", F.concat(F.lit("."), "pattern")).otherwise(
            F.col("pattern")
        )
    )
    lengths = rules.agg(
        F.collect_set(F.struct("field", F.length(pattern).alias("length")))
    ).scalar()
    rules = rules.groupBy("field", pattern.alias("pattern")).agg(
        F.min(F.struct("rule_id", "category")).alias("rule")
    )
    join_key = (
        F.when(F.col("field") == "title", F.left("compared.title", "length"))
        .when(F.col("field") == "host", F.right("compared.host", "length"))
        .when(F.col("field") == "type", F.col("compared.type"))
    )
    candidates = posts.select("id", _rule_match_values().alias("compared")).select(
        "*", F.inline(lengths)
    )
    matches = candidates.select("id", "field", join_key.alias("pattern")).join(
        rules, ["field", "pattern"]
    )
    first_matches = matches.groupBy("id").agg(
        F.min("rule")["category"].alias("category")
    )
    return posts.join(first_matches, "id", "left").withColumn(
        "category", F.coalesce("category", "type")
    )


def summarize_categories(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate post count, share of posts, total and average score, and reply count per category."""
    totals = (
        categorize(posts, rules)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_posts"),
            F.sum("score").alias("total_score"),
            F.avg("score").alias("avg_score"),
            F.coalesce(F.sum("descendants"), F.lit(0)).alias("total_descendants"),
        )
    )
    share = F.expr("n_posts / sum(n_posts) OVER ()").alias("share")
    return totals.select(
        "category", "n_posts", share, "total_score", "avg_score", "total_descendants"
    )


def category_lift(
    posts: DataFrame, rules: DataFrame, n_quantiles: int = 10
) -> DataFrame:
    """Compute each category's lift within the top ``1 / n_quantiles`` of each year's posts by score."""
    categorized = categorize(posts.filter(F.col("time").isNotNull()), rules)
    scores = categorized.select(
        utc_year(), (-F.col("score").cast("long")).alias("deficit"), "id", "category"
    )
    count = (F.sum, F.lit(1))
    ranked = with_running_aggregates(
        slice_by_sample(scores, "year", "deficit", "id"),
        ["year"],
        ["deficit", "id"],
        {"ahead": count},
        {"in_year": count},
    )
    n_top_in_year = F.ceil(F.col("in_year") / n_quantiles)
    lift = (F.col("n_top") / F.col("n_posts")) / (n_top_in_year / F.col("in_year"))
    return (
        ranked.fillna(0, ["ahead"])
        .groupBy("year", "category", "in_year")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("ahead") < n_top_in_year).alias("n_top"),
        )
        .select("year", "category", "n_posts", "n_top", lift.alias("lift"))
    )


def rank_hosts(posts: DataFrame) -> DataFrame:
    """Rank linked hosts by total score, with each host's post count, distinct author count and top post."""
    host_stats = (
        posts.withColumn("host", with_pushdown_barrier(link_host()))
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("author").alias("n_authors"),
            F.sum("score").alias("total_score"),
            F.min_by("id", F.struct(-F.col("score").cast("long"), "id")).alias(
                "best_post_id"
            ),
        )
    )
    return with_rank(host_stats, "total_score").select(
        "host", "rank", "n_posts", "n_authors", "total_score", "best_post_id"
    )


def first_reply_delays(items: DataFrame) -> DataFrame:
    """Count visible stories with a comment, ever and within an hour, and compute the exact median delay per year."""
    timestamped = items.filter(F.col("time").isNotNull())
    stories = timestamped.filter((F.col("type") == "story") & is_visible()).select(
        "id", "time", utc_year()
    )
    comments = timestamped.filter(F.col("type") == "comment").selectExpr(
        "parent", "time AS reply_time"
    )
    delay = F.try_subtract("reply_time", "time")
    replies = comments.join(stories, (F.col("parent") == F.col("id")) & (delay >= 0))
    first_replies = aggregate_for_join(
        replies, ["id", "year"], F.min(delay).alias("delay")
    )
    histogram = first_replies.groupBy("year", "delay").agg(F.count("*").alias("n"))
    reply_stats = (
        cumulative_counts(materialize(histogram), ["year"], "delay")
        .groupBy("year")
        .agg(
            F.sum("n").alias("n_answered"),
            F.sum(F.when(F.col("delay") <= SECONDS_PER_HOUR, F.col("n"))).alias(
                "n_within_hour"
            ),
            histogram_median("delay").alias("median_delay"),
        )
    )
    story_counts = stories.groupBy("year").agg(F.count("*").alias("n_stories"))
    return story_counts.join(reply_stats, "year", "left").fillna(
        0, ["n_answered", "n_within_hour"]
    )


def _rule_match_values() -> Column:
    """Return the values matched against rules. A leading dot lets one suffix match cover a host and its subdomains."""
    dotted_host = F.concat(F.lit("."), link_host())
    return F.struct(
        F.lower("title").alias("title"),
        dotted_host.alias("host"),
        F.lower("type").alias("type"),
    )
