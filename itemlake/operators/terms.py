"""Token and key term frequencies over time. Includes every input item with a non-null ``time``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemlake.functions.items import utc_period, utc_year
from itemlake.functions.text import item_tokens
from itemlake.operators.mentions import find_mentions, term_phrases
from itemlake.operators.ordering import top_k


def count_terms(
    items: DataFrame, key_terms: DataFrame, grain: str = "month"
) -> DataFrame:
    """Count mentions and distinct items per period and key term, omitting combinations with no mentions."""
    mentions = find_mentions(
        _filter_has_time(items), term_phrases(key_terms), "id", utc_period(grain)
    )
    return mentions.groupBy("period", "term").agg(
        F.count("*").alias("n_mentions"), F.count_distinct("id").alias("n_items")
    )


def term_frequency(
    items: DataFrame, key_terms: DataFrame, grain: str = "month"
) -> DataFrame:
    """Return each key term's counts and share of items per period, zero-filled across all periods that have items."""
    totals = (
        _filter_has_time(items)
        .groupBy(utc_period(grain))
        .agg(F.count("*").alias("total_items"))
    )
    # collect_list is safe here: its size is bounded by the number of periods, not the number of items.
    periods = totals.agg(F.collect_list(F.struct("period", "total_items"))).scalar()
    return (
        term_phrases(key_terms)
        .select("term", F.inline(periods))
        .join(count_terms(items, key_terms, grain), ["period", "term"], "left")
        .fillna(0, ["n_mentions", "n_items"])
        .select("period", "term", "n_mentions", "n_items", "total_items")
        .withColumn("frequency", F.col("n_items") / F.col("total_items"))
    )


def term_bursts(
    monthly_frequency: DataFrame,
    lookback_months: int = 12,
    min_z_score: float = 3.0,
    min_items: int = 5,
) -> DataFrame:
    """Detect monthly spikes in :func:`term_frequency` output relative to the preceding ``lookback_months``.

    ``surprise`` is the binomial z-score of ``n_items`` against ``expected_items``. The baseline is smoothed with a
    pseudocount of 0.5 so that a term's first appearance has a finite score.
    """
    month_index = F.year("period") * 12 + F.month("period")
    lookback_window = (
        Window.partitionBy("term")
        .orderBy(month_index)
        .rangeBetween(-lookback_months, -1)
    )
    smoothed_share = (F.sum("n_items").over(lookback_window) + 0.5) / (
        F.sum("total_items").over(lookback_window) + 1
    )
    baseline_share = F.col("usual_share")
    expected = F.col("expected_items")
    return (
        monthly_frequency.withColumn("usual_share", smoothed_share)
        .withColumn("expected_items", baseline_share * F.col("total_items"))
        .withColumn(
            "surprise",
            (F.col("n_items") - expected) / F.sqrt(expected * (1 - baseline_share)),
        )
        .filter((F.col("surprise") >= min_z_score) & (F.col("n_items") >= min_items))
        .select("period", "term", "n_items", "expected_items", "surprise")
    )


def count_tokens(items: DataFrame, grain: str = "month") -> DataFrame:
    """Count occurrences and distinct items per period and token.

    Sorting each item's tokens makes duplicates adjacent, so distinct items are counted without shuffling their ids.
    """
    tokenized = _filter_has_time(items).select(
        utc_period(grain), F.sort_array(item_tokens()).alias("tokens")
    )
    is_first_occurrence = ~F.col("token").eqNullSafe(
        F.get("tokens", F.col("offset") - 1)
    )
    return (
        tokenized.select("*", F.posexplode_outer("tokens").alias("offset", "token"))
        .filter(F.col("token").isNotNull())
        .groupBy("period", "token")
        .agg(
            F.count("*").alias("n_mentions"),
            F.count_if(is_first_occurrence).alias("n_items"),
        )
    )


def rising_terms(items: DataFrame, k: int = 20, min_items: int = 5) -> DataFrame:
    """Return the top ``k`` tokens per year by year-over-year growth in item count.

    Add-one smoothing of the previous year's count avoids division by zero for new tokens. ``growth`` normalizes
    the resulting ratio by the growth in total forum volume.
    """
    timestamped_items = _filter_has_time(items)
    token_rows = timestamped_items.select(
        utc_year(), F.explode(F.array_distinct(item_tokens())).alias("token")
    )
    counts = _with_previous_year(
        token_rows.groupBy("year", "token").count(), "token"
    ).filter(F.col("n_items") >= min_items)
    volumes = (
        _with_previous_year(timestamped_items.groupBy(utc_year()).count())
        .filter((F.col("n_items") > 0) & (F.col("prev_items") > 0))
        .toDF("year", "volume", "prev_volume")
    )
    ratio = F.col("n_items") / (F.col("prev_items") + 1)
    growth = ratio * F.col("prev_volume") / F.col("volume")
    return (
        top_k(counts, k, [ratio.desc(), F.asc("token")], ["year"])
        .join(volumes, "year")
        .select(
            "year", "rank", "token", "n_items", "prev_items", growth.alias("growth")
        )
    )


def _with_previous_year(counts: DataFrame, *group: str) -> DataFrame:
    """Derive ``n_items`` and ``prev_items`` from a yearly ``count`` in one scan; a self-join would need two."""
    stacked = counts.selectExpr(
        *group,
        "stack(2, year, count, 0L, year + 1, 0L, count) AS (year, own, previous)"
    )
    return stacked.groupBy("year", *group).agg(
        F.sum("own").alias("n_items"), F.sum("previous").alias("prev_items")
    )


def _filter_has_time(items: DataFrame) -> DataFrame:
    return items.filter(F.col("time").isNotNull())
