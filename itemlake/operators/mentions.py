"""Dictionary-based phrase matching in item text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.text import item_tokens, tokens


def term_phrases(key_terms: DataFrame) -> DataFrame:
    """Return each distinct normalized ``term`` with its tokens as ``phrase``."""
    phrase = tokens(F.col("term"))
    return _build_phrase_lookup(
        key_terms, phrase, F.array_join(phrase, " ").alias("term")
    )


def language_phrases(aliases: DataFrame) -> DataFrame:
    """Return distinct pairs of ``language`` and tokenized alias (``phrase``)."""
    return _build_phrase_lookup(
        aliases.filter(F.col("language").isNotNull()),
        tokens(F.col("alias")),
        F.col("language"),
    )


def find_mentions(
    items: DataFrame, phrases: DataFrame, *item_cols: Column | str, context: int = 0
) -> DataFrame:
    """Return one row per phrase match, including overlaps, with ``item_cols`` and the phrase's other columns.

    ``item_cols`` may reference the match's token ``offset``. If ``context`` is set, up to that many surrounding
    tokens are included in each of ``before`` and ``after``.

    Each text is tokenized once, regardless of dictionary size, and joined on the hash of the phrase's first token.
    Each token row carries only the lookahead needed for the longest phrase and its context, not the full text.
    """
    max_phrase_length = phrases.agg(F.max(F.size("phrase"))).scalar()
    lookahead = F.slice("tokens", F.col("offset") + 1, max_phrase_length + context)
    left_context = F.expr(
        f"slice(tokens, greatest(offset - {context}, 0) + 1, least(offset, {context}))"
    )
    candidates = explode_tokens(items).select(
        *item_cols, "token", lookahead.alias("ahead"), left_context.alias("before")
    )
    first_token_matches = F.xxhash64("token") == F.xxhash64(F.col("phrase")[0])
    # With plain equality, Spark would infer a null check that computes the lookahead slice for every token.
    phrase_matches = F.slice("ahead", 1, F.size("phrase")).eqNullSafe(F.col("phrase"))
    mentions = candidates.join(phrases, first_token_matches & phrase_matches)
    mentions = mentions.withColumn(
        "after", F.slice("ahead", F.size("phrase") + 1, context)
    ).drop("token", "ahead", "phrase")
    return mentions if context else mentions.drop("before", "after")


def explode_tokens(items: DataFrame) -> DataFrame:
    """Explode each item into one row per ``token``, with its 0-based ``offset`` in the item's ``tokens``."""
    tokenized = items.withColumn("tokens", item_tokens())
    # With plain posexplode, Spark would infer a non-empty filter that tokenizes every text a second time.
    exploded = tokenized.select(
        "*", F.posexplode_outer("tokens").alias("offset", "token")
    )
    return exploded.filter(F.col("token").isNotNull())


def item_languages(
    items: DataFrame, aliases: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return one row per item ``id`` and mentioned ``language``, deduplicated across mentions and aliases."""
    return find_mentions(items, language_phrases(aliases), "id", *extra_cols).distinct()


def _build_phrase_lookup(
    entries: DataFrame, phrase: Column, label: Column
) -> DataFrame:
    return (
        entries.select(phrase.alias("phrase"), label)
        .filter(F.size("phrase") > 0)
        .distinct()
    )
