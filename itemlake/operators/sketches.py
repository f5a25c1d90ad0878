"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import utc_period, utc_year
from itemlake.functions.numbers import (
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from itemlake.operators.fetch_stats import select_deduplicated
from itemlake.operators.languages import language_pairs
from itemlake.operators.mentions import find_mentions, language_phrases, explode_tokens
from itemlake.scratch import materialize

HOUR = timedelta(hours=1)
PERCENTILES = (50, 90, 99)

# 2**14 slots give distinct counts a standard error of about 0.8%.
LOG2_SKETCH_SLOTS = 14

# Bounds the rank error of an approximate percentile to 1/1000 of the group size.
QUANTILE_ACCURACY = 1000


def monthly_author_sketches(items: DataFrame) -> DataFrame:
    """Return the exact count of items with an author and a HyperLogLog sketch of those authors per month."""
    authored_items = items.filter(
        F.col("time").isNotNull() & F.col("author").isNotNull()
    )
    # Hash the author first because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), LOG2_SKETCH_SLOTS)
    return authored_items.groupBy(utc_period("month")).agg(
        F.count("*").alias("n_items"), sketch.alias("authors")
    )


def active_authors(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per month, per year and overall by merging the monthly sketches."""
    labelled = monthly_sketches.selectExpr(
        "n_items",
        "authors",
        "format_string('%04d', year(period)) AS year",
        "format_string('%04d-%02d', year(period), month(period)) AS month",
    )
    return (
        labelled.selectExpr(
            "*",
            "stack(3, 'month', month, 'year', year, 'all', 'all') AS (grain, period)",
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
        )
    )


def score_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate score percentiles per year and type."""
    scores = posts.filter(F.col("time").isNotNull()).select(utc_year(), "type", "score")
    return _quantiles(scores, ["year", "type"], "score", "n_posts", percentiles)


def latency_quantiles(
    responses: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate request latency percentiles, in microseconds, per UTC hour."""
    started_at = F.col("started_at")
    finished_at = F.col("finished_at")
    latencies = select_deduplicated(
        responses,
        time_bucket_start(time_bucket_index(finished_at, HOUR), HOUR).alias(
            "hour_start"
        ),
        micros_between(started_at, finished_at).alias("latency_us"),
    )
    return _quantiles(
        latencies, ["hour_start"], "latency_us", "n_responses", percentiles
    )


def shared_audiences(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Estimate how many authors mention either and both languages of each pair, using a theta sketch per language."""
    mentions = find_mentions(
        items.filter(F.col("author").isNotNull()), language_phrases(aliases), "author"
    )
    sketch = F.theta_sketch_agg(F.xxhash64("author"), LOG2_SKETCH_SLOTS)
    audiences = materialize(mentions.groupBy("language").agg(sketch.alias("audience")))
    pairs = language_pairs(
        audiences.agg(F.sort_array(F.collect_list("language")).alias("languages"))
    )
    n_union = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", LOG2_SKETCH_SLOTS)
    )
    n_overlap = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    return (
        pairs.join(audiences.toDF("language_a", "audience_a"), "language_a")
        .join(audiences.toDF("language_b", "audience_b"), "language_b")
        .select(
            "language_a",
            "language_b",
            n_union.alias("approx_either"),
            F.least(n_overlap, n_union).alias("approx_both"),
        )
    )


def frequent_phrases(items: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return all bigrams with a relative frequency of at least ``1 / one_in``, and none below half that threshold.

    The frequent-items sketch tracks ``16 * one_in`` bigrams, keeping the count error below a quarter of the
    threshold, so a cutoff at 75% of the threshold meets both guarantees. Individual bigrams are never shuffled.
    """
    tokens = explode_tokens(items).filter(F.col("offset") > 0)
    bigrams = tokens.select(
        F.concat_ws(" ", F.get("tokens", F.col("offset") - 1), "token").alias("phrase")
    )
    return (
        bigrams.selectExpr(
            f"approx_top_k(phrase, {2 * one_in}, {16 * one_in}) AS leaders",
            "count(*) AS n_phrases",
        )
        .select("n_phrases", F.inline("leaders"))
        .filter(F.col("count") >= 0.75 * F.col("n_phrases") / one_in)
        .select(F.col("item").alias("phrase"), F.col("count").alias("approx_count"))
    )


def _quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias(count_col), estimates.alias("estimates"))
        .select(
            *group_cols,
            count_col,
            F.explode(by_percentile).alias("percentile", value_col),
        )
        .select(*group_cols, "percentile", count_col, value_col)
    )
