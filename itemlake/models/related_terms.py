"""Finds the words that are distributionally similar to each key term.

Each word is represented by a context vector: the words to its left, the words to its right, and its letter case when
it is not the first token. Contexts are weighted by positive pointwise mutual information (PPMI), and words are compared
by cosine similarity. Such count vectors are competitive with trained embeddings (Levy, Goldberg and Dagan, 2015) and
need only aggregations, so the vocabulary never has to fit on a single node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.functions.text import item_cased_tokens, letter_case
from itemlake.operators.mentions import find_mentions, term_phrases, explode_tokens
from itemlake.operators.ordering import top_k
from itemlake.operators.skew import aggregate_for_join
from itemlake.scratch import materialize, materialize_measured

CONTEXT_WINDOW = 4

# Pseudocount added to both the observed and the expected count to down-weight rare co-occurrences.
SMOOTHING = 2.0

# Added to each vector's squared norm to shrink similarities toward zero for words with little data.
SHRINKAGE = 10.0

# Number of salt buckets for the skewed join of words and key terms on context.
N_SALTS = 16

_WORD_KEY = ["is_term", "word"]


def related_terms(items: DataFrame, key_terms: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words by cosine ``similarity`` for each key term that occurs, excluding its own words."""
    vectors = materialize(_weight_contexts(_context_counts(items, key_terms)))
    norms = aggregate_for_join(
        vectors,
        _WORD_KEY,
        F.sqrt(F.sum(F.col("weight") ** 2) + SHRINKAGE).alias("length"),
    )
    similarities = (
        _dot_products(vectors)
        .filter(~F.array_contains(F.split("term", " "), F.col("word")))
        .join(norms.filter("NOT is_term"), "word")
        .join(
            norms.filter("is_term").selectExpr("word AS term", "length AS term_length"),
            "term",
        )
        .withColumn("similarity", F.expr("round(product / length / term_length, 9)"))
    )
    top_words = top_k(similarities, k, [F.desc("similarity"), F.asc("word")], ["term"])
    return top_words.select(
        "term",
        "rank",
        F.col("word").alias("related_term"),
        "similarity",
        "n_shared_contexts",
    )


def _context_counts(items: DataFrame, key_terms: DataFrame) -> DataFrame:
    """Count how often each token and each key term (possibly a phrase) occurs in each ``context``."""
    # Co-occurrence is symmetric, so pair each token only with the following tokens and then mirror the counts.
    token_pairs = explode_tokens(items).selectExpr(
        "token", f"explode(slice(tokens, offset + 2, {CONTEXT_WINDOW})) AS follower"
    )
    mirror_expr = "stack(2, token, 'before ' || follower, follower, 'after ' || token) AS (word, context)"
    word_contexts = (
        token_pairs.groupBy("token", "follower")
        .count()
        .selectExpr("false AS is_term", mirror_expr, "count")
    )

    tokenised = items.withColumn("spellings", item_cased_tokens())
    non_initial_words = tokenised.selectExpr(
        "posexplode_outer(spellings) AS (offset, spelling)"
    ).filter("offset > 0")
    word_cases = non_initial_words.select(
        F.lit(False), F.lower("spelling"), letter_case(F.col("spelling")), F.lit(1)
    )

    case = F.when(F.col("offset") > 0, letter_case(F.get("spellings", "offset"))).alias(
        "case"
    )
    contexts_expr = "concat(transform(before, w -> 'after ' || w), transform(after, w -> 'before ' || w), array(case))"
    mentions = find_mentions(
        tokenised, term_phrases(key_terms), case, context=CONTEXT_WINDOW
    )
    term_contexts = mentions.selectExpr(
        "true", "term", f"explode(array_compact({contexts_expr}))", "1L"
    )
    return (
        word_contexts.union(word_cases)
        .union(term_contexts)
        .groupBy(*_WORD_KEY, "context")
        .agg(F.sum("count").alias("n"))
    )


def _weight_contexts(counts: DataFrame) -> DataFrame:
    counts, metrics = materialize_measured(counts, total=F.sum("n"))
    expected = F.col("n_word") * (F.col("n_context") / (metrics["total"] or 1))
    return (
        counts.join(
            aggregate_for_join(counts, ["context"], F.sum("n").alias("n_context")),
            "context",
        )
        .join(
            aggregate_for_join(counts, _WORD_KEY, F.sum("n").alias("n_word")), _WORD_KEY
        )
        .select(
            *_WORD_KEY,
            "context",
            F.log((F.col("n") + SMOOTHING) / (expected + SMOOTHING)).alias("weight"),
        )
        .filter(F.col("weight") > 0)
    )


def _dot_products(vectors: DataFrame) -> DataFrame:
    """Compute dot products of key term and word vectors. Frequent contexts skew the join, so it is salted."""
    terms = (
        vectors.filter("is_term")
        .groupBy("context")
        .agg(F.expr("collect_list((word, weight)) AS terms"))
    )
    return (
        vectors.filter("NOT is_term")
        .withColumn("salt", F.pmod(F.hash("word"), F.lit(N_SALTS)))
        .join(
            terms.withColumn("salt", F.explode(F.lit(list(range(N_SALTS))))),
            ["context", "salt"],
        )
        .selectExpr("word", "weight", "inline(terms) AS (term, term_weight)")
        .groupBy("term", "word")
        .agg(
            F.expr("sum(weight * term_weight) AS product"),
            F.count("*").alias("n_shared_contexts"),
        )
    )
