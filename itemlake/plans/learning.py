"""Queries that train models on visible items and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from itemlake.models import (
    ambiguous_mentions,
    popularity,
    topic_classifier,
    topic_discovery,
)
from itemlake.models import related_terms as word_usage
from itemlake.operators.posts import select_posts
from itemlake.scratch import scratch_path
from itemlake.sources.dataset import has_table, load, load_visible_texts


def post_topic_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on manual labels and predict a topic for each post. Pass ``model_path`` to keep the model."""
    posts = select_posts(load(spark, data_dir, "forum_items"))
    labels = load(spark, data_dir, "post_labels")
    return topic_classifier.classify_topics(
        posts, labels, model_path or scratch_path(spark, "model")
    ).predictions


def popular_post_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on pre-2019 posts and predict the probability that each later post is popular.

    Pass ``model_path`` to keep the model.
    """
    posts = select_posts(load(spark, data_dir, "forum_items"))
    return popularity.train_and_evaluate_popularity(
        posts, model_path or scratch_path(spark, "model")
    ).ratings


def post_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised topic discovery on popular posts and return each topic's top terms and score share."""
    return topic_discovery.discover_topics(load_visible_texts(spark, data_dir))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words most similar in usage to each key term, as candidates for new terms and aliases."""
    return word_usage.related_terms(
        load_visible_texts(spark, data_dir), load(spark, data_dir, "key_terms")
    )


def ambiguous_language_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each item mentioning Go, R or C refers to the language, using manual labels if available."""
    aliases = load(spark, data_dir, "language_aliases")
    labels = (
        load(spark, data_dir, "mention_labels")
        if has_table(spark, data_dir, "mention_labels")
        else None
    )
    return ambiguous_mentions.resolve_ambiguous_mentions(
        load_visible_texts(spark, data_dir), aliases, labels
    )
