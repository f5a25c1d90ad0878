"""Shared feature and training helpers. Terms are hashed, so no word, author or host is out of vocabulary."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import link_host
from itemlake.functions.text import tokens

N_FEATURES = 2**18
MAX_ITERATIONS = 1000
POPULAR_SCORE = 10


def words(column: str) -> Column:
    """Return the distinct tokens of a text column, or an empty array for null."""
    return F.array_distinct(tokens(F.coalesce(column, F.lit(""))))


def categorical_feature(name: str, value: Column | str) -> Column:
    """Encode a categorical value as a prefixed term that is distinct from any word; null is its own category."""
    return F.concat_ws(":", F.lit(f"#{name}"), value)


def host_feature() -> Column:
    return categorical_feature("host", link_host())


def build_hashing_tf(output_col: str = "features") -> HashingTF:
    """Build the pipeline stage that hashes the ``terms`` array into a binary feature vector."""
    return HashingTF(
        inputCol="terms", outputCol=output_col, numFeatures=N_FEATURES, binary=True
    )


def fit_logistic_regression(examples: DataFrame, reg_param: float) -> PipelineModel:
    """Fit ``label`` on ``terms`` with L2 penalty ``reg_param`` on the mean loss. Raise if the fit does not converge."""
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = Pipeline(stages=[build_hashing_tf(), regression]).fit(examples)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the regression did not converge in {MAX_ITERATIONS} iterations"
        )
    return model
