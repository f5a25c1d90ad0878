"""Predicts a topic for every post with a classifier trained on manual labels.

Naive Bayes needs only counts, so it trains in one pass. The complement variant is robust to class imbalance.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.models.features import build_hashing_tf, host_feature, words
from itemlake.scratch import materialize_measured

log = logging.getLogger(__name__)

TEST_ONE_IN = 5


@dataclass(frozen=True)
class ClassificationResult:
    predictions: DataFrame
    test_accuracy: float | None


def classify_topics(
    posts: DataFrame, labels: DataFrame, model_path: str
) -> ClassificationResult:
    """Train on the labelled posts, save the model to a new ``model_path``, and predict a topic for every post.

    A post is labelled if it has exactly one distinct topic. Labelled posts with an id divisible by five are held out
    to measure accuracy. If the training set is empty, no model is trained and the predictions are null.
    """
    topic, split = F.col("topic"), F.col("split")
    examples, train_metrics = materialize_measured(
        _with_terms(_assign_splits(posts, labels)).select(
            "id", "split", "topic", "terms"
        ),
        topics=F.collect_set(F.when(split == "train", topic)),
    )
    if not train_metrics["topics"]:
        return ClassificationResult(
            examples.select(
                "id", "split", F.lit(None).cast("string").alias("predicted_topic")
            ),
            None,
        )
    model = _train(examples.filter(split == "train"), sorted(train_metrics["topics"]))
    model.save(model_path)
    predictions, test_metrics = materialize_measured(
        model.transform(examples).select("id", "split", "topic", "predicted_topic"),
        accuracy=F.avg(
            F.when(split == "test", (topic == F.col("predicted_topic")).cast("double"))
        ),
    )
    log.info("topic accuracy on the held-out posts: %s", test_metrics["accuracy"])
    return ClassificationResult(predictions.drop("topic"), test_metrics["accuracy"])


def predict_topics(posts: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to new posts."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_terms(posts))
        .select("id", "predicted_topic")
    )


def _assign_splits(posts: DataFrame, labels: DataFrame) -> DataFrame:
    unique_topic = F.when(F.min("topic") == F.max("topic"), F.min("topic"))
    topics = labels.groupBy(F.col("item_id").alias("id")).agg(
        unique_topic.alias("topic")
    )
    is_test = F.col("id") % TEST_ONE_IN == 0
    split = (
        F.when(F.col("topic").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return posts.join(topics, "id", "left").withColumn("split", split)


def _with_terms(posts: DataFrame) -> DataFrame:
    return posts.withColumn(
        "terms", F.concat(words("title"), words("text"), F.array(host_feature()))
    )


def _train(train_df: DataFrame, topics: list[str]) -> PipelineModel:
    stages = [
        build_hashing_tf(),
        NaiveBayes(modelType="complement", smoothing=0.05),
        IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=topics
        ),
    ]
    return Pipeline(stages=stages).fit(
        StringIndexerModel.from_labels(topics, "topic", "label").transform(train_df)
    )
