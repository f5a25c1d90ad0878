"""Queries that analyse key term and programming language mentions in visible items."""

from pyspark.sql import DataFrame, SparkSession

from itemlake.jobs import search
from itemlake.jobs.derive import update_vocabulary
from itemlake.jobs.load import append_new_items
from itemlake.operators import languages, sketches, terms
from itemlake.operators.posts import select_posts
from itemlake.sources.dataset import load, load_visible_texts, create_working_copy


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mention count, item count and share of all items for each key term."""
    return terms.term_frequency(
        load_visible_texts(spark, data_dir), load(spark, data_dir, "key_terms")
    )


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a key term's frequency spiked relative to the preceding 12 months."""
    return terms.term_bursts(term_frequency(spark, data_dir))


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 tokens by year-over-year growth."""
    return terms.rising_terms(load_visible_texts(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams as candidate key terms."""
    return sketches.frequent_phrases(load_visible_texts(spark, data_dir))


def vocabulary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly token counts for the existing items, then update them incrementally with the incoming items."""
    lake = create_working_copy(spark, data_dir)
    update_vocabulary(lake)
    append_new_items(lake, load(spark, data_dir, "incoming_items"))
    return update_vocabulary(lake).read()


def search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the full archive and return the 20 most relevant items for each key term."""
    lake = create_working_copy(spark, data_dir)
    search.update_index(lake)
    return search.search_items(lake, load(spark, data_dir, "key_terms"))


def language_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's yearly share of mentions, rank and year-over-year change in share."""
    return languages.language_popularity(
        load_visible_texts(spark, data_dir), _load_language_aliases(spark, data_dir)
    )


def language_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each language's share of mentions one year ahead from its trend."""
    return languages.forecast_shares(
        load_visible_texts(spark, data_dir), _load_language_aliases(spark, data_dir)
    )


def language_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence statistics for pairs of languages mentioned in the same item."""
    return languages.co_mentions(
        load_visible_texts(spark, data_dir), _load_language_aliases(spark, data_dir)
    )


def language_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scores of the stories, jobs and polls that mention each language."""
    return languages.post_scores(
        select_posts(load_visible_texts(spark, data_dir)),
        _load_language_aliases(spark, data_dir),
    )


def language_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-to-year transitions in authors' most-mentioned language."""
    return languages.author_switches(
        load_visible_texts(spark, data_dir), _load_language_aliases(spark, data_dir)
    )


def language_thread_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure language popularity by thread count, so that one long discussion does not skew the result."""
    return languages.thread_reach(
        load(spark, data_dir, "forum_items"), _load_language_aliases(spark, data_dir)
    )


def approx_language_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors that each pair of languages has in common."""
    return sketches.shared_audiences(
        load_visible_texts(spark, data_dir), _load_language_aliases(spark, data_dir)
    )


def _load_language_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "language_aliases")
