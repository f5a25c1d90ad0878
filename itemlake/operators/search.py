"""Full-text search: inverted index postings and BM25 ranking (Robertson and Zaragoza, 2009)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemlake.functions.text import item_tokens
from itemlake.operators.mentions import term_phrases
from itemlake.operators.skew import aggregate_for_join

N_RESULTS = 20
# BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Rank on relevance rounded to this many decimals, so floating-point summation order cannot affect the ranking.
RANKING_DECIMALS = 6
# Sentinel token with a posting for every item, including items without text. It cannot occur in a search term.
EVERY_ITEM = ""


def postings(items: DataFrame) -> DataFrame:
    """Return one row per item ``id`` and distinct ``token``, with its ``n_occurrences`` and the item's ``length``.

    Occurrences are counted within each row as run lengths of the sorted tokens, which avoids a shuffle.
    """
    tokens = F.sort_array(F.array_append(item_tokens(), EVERY_ITEM)).alias("tokens")
    run_ends = "filter(sequence(1, size(tokens)), end -> NOT tokens[end - 1] <=> get(tokens, end)) AS ends"
    return (
        items.select("id", tokens)
        .selectExpr("*", run_ends)
        .selectExpr("*", "posexplode_outer(ends) AS (run, end)")
        .selectExpr(
            "tokens[end - 1] AS token",
            "id",
            "end - ifnull(get(ends, run - 1), 0) AS n_occurrences",
            "size(tokens) - 1 AS length",
        )
    )


def corpus_totals(postings: DataFrame) -> DataFrame:
    """Return a single row with the total ``n_items`` and ``n_tokens`` of the indexed items."""
    items = postings.filter(F.col("token") == EVERY_ITEM)
    return items.agg(
        F.count("*").alias("n_items"), F.zeroifnull(F.sum("length")).alias("n_tokens")
    )


def term_tokens(terms: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` and ``token``, with the term's distinct token count as ``n_wanted``."""
    tokens = F.array_distinct("phrase")
    return term_phrases(terms).select(
        "term", F.size(tokens).alias("n_wanted"), F.explode(tokens).alias("token")
    )


def rank_matches(
    query_tokens: DataFrame,
    postings: DataFrame,
    totals: DataFrame,
    n_results: int = N_RESULTS,
) -> DataFrame:
    """Rank the items containing all tokens of each ``term`` by BM25, breaking ties by lowest id.

    Returns ``id``, ``rank`` and ``relevance`` for the top ``n_results`` items, with the term's total ``n_matches``.
    ``query_tokens`` comes from :func:`term_tokens`, ``postings`` only needs to cover those tokens, and the rows of
    ``totals`` must sum to the totals of the whole corpus.
    """
    n_items = totals.agg(F.sum("n_items")).scalar()
    mean_length = totals.agg(F.try_divide(F.sum("n_tokens"), F.sum("n_items"))).scalar()
    doc_freq = F.col("n_holders")
    term_freq = F.col("n_occurrences")
    idf = F.log(1 + (n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    token_stats = aggregate_for_join(
        postings, ["token"], F.count("*").alias("n_holders")
    ).join(query_tokens, "token")
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length
    )
    matches = (
        postings.join(token_stats.withColumn("rarity", idf), "token")
        .groupBy("term", "n_wanted", "id")
        .agg(
            F.sum(
                F.col("rarity")
                * (SATURATION + 1)
                * term_freq
                / (term_freq + length_norm)
            ).alias("relevance"),
            F.count("*").alias("n_found"),
        )
        .filter("n_found = n_wanted")
    )
    # Spark limits each partition to the top rows per term before shuffling for this window.
    rank_window = Window.partitionBy("term").orderBy(
        F.round("relevance", RANKING_DECIMALS).desc(), "id"
    )
    top_matches = matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n_results
    )
    match_counts = matches.groupBy("term").agg(F.count("relevance").alias("n_matches"))
    return top_matches.join(match_counts, "term").select(
        "term", "id", "rank", "relevance", "n_matches"
    )
