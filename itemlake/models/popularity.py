"""Predicts the probability that a post becomes popular, using features available at submission time."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from itemlake.models.features import (
    POPULAR_SCORE,
    fit_logistic_regression,
    host_feature,
    categorical_feature,
    words,
)
from itemlake.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

TRAIN_BEFORE = datetime(2019, 1, 1, tzinfo=timezone.utc)

# L2 regularization strength, relative to the summed loss. Its effect decreases as the training set grows.
L2_PENALTY = 10.0


@dataclass(frozen=True)
class PopularityResult:
    ratings: DataFrame
    area_under_roc: float | None


def train_and_evaluate_popularity(
    posts: DataFrame,
    model_path: str,
    train_before: datetime = TRAIN_BEFORE,
    popular_score: int = POPULAR_SCORE,
) -> PopularityResult:
    """Fit a logistic regression on posts before ``train_before``, save it to a new ``model_path``, and score the rest.

    If the training set does not contain both classes, no model is trained and every probability is 0.5.
    """
    is_train = F.col("older")
    is_popular = F.col("popular")
    examples, metrics = materialize_measured(
        _with_terms(posts.filter(F.col("time").isNotNull())).select(
            "id",
            "terms",
            (F.col("time") < int(train_before.timestamp())).alias("older"),
            (F.col("score") >= popular_score).alias("popular"),
        ),
        n_older=F.count_if(is_train),
        can_train=F.bool_or(is_train & is_popular) & F.bool_or(is_train & ~is_popular),
        can_evaluate=F.bool_or(~is_train & is_popular)
        & F.bool_or(~is_train & ~is_popular),
    )
    if not metrics["can_train"]:
        return PopularityResult(
            examples.filter(~is_train).select(
                "id", "popular", F.lit(0.5).alias("probability")
            ),
            None,
        )
    model = fit_logistic_regression(
        _with_label(examples.filter(is_train)), L2_PENALTY / metrics["n_older"]
    )
    model.save(model_path)
    predictions = materialize(
        _predict_probabilities(model, examples.filter(~is_train), "popular")
    )
    auc = _area_under_roc(predictions) if metrics["can_evaluate"] else None
    log.info("area under the ROC curve on the newer posts: %s", auc)
    return PopularityResult(predictions, auc)


def predict_popularity(posts: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to new posts; ``score`` is not required."""
    return _predict_probabilities(PipelineModel.load(model_path), _with_terms(posts))


def _with_terms(posts: DataFrame) -> DataFrame:
    metadata_features = F.array(
        host_feature(),
        categorical_feature("type", "type"),
        categorical_feature("author", "author"),
        categorical_feature("opening", F.get(words("title"), 0)),
        categorical_feature(
            "hour", F.floor(F.pmod("time", F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)
        ),
        categorical_feature("weekday", F.weekday(utc_date())),
        categorical_feature("has_text", F.col("text").isNotNull()),
    )
    return posts.withColumn("terms", F.concat(words("title"), metadata_features))


def _predict_probabilities(
    model: PipelineModel, examples: DataFrame, *extra_cols: str
) -> DataFrame:
    return model.transform(examples).select(
        "id", *extra_cols, vector_to_array("probability")[1].alias("probability")
    )


def _area_under_roc(predictions: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        _with_label(predictions)
    )


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("popular").cast("double"))
