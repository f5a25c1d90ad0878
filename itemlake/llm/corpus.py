"""DataFrame helpers for document tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from itemlake.scratch import materialize

MAX_EXAMPLES = 50_000
# Duplicate rows are distributed across tasks in bundles of this size.
COPIES_PER_BUNDLE = 256


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a dataset table, such as ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_text(docs: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``condition`` holds, and update ``n_chars`` if that column exists and is numeric."""
    docs = docs.withColumn("text", F.when(condition, new_text).otherwise(F.col("text")))
    if "n_chars" not in docs.columns or not isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        return docs
    length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(condition, length).otherwise(F.col("n_chars"))
    )


def group_count(spark: SparkSession, total: int | None, per_group: int) -> int:
    """Return the group count for about ``per_group`` units of work each, and at least one per shuffle partition."""
    return max(
        math.ceil((total or 0) / per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def explode_copies(row_counts: DataFrame, key: str) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based ``copy`` index and its ``bundle`` number.

    Counting duplicates before the shuffle and exploding them per bundle afterwards avoids skewing a single task.
    """
    last_copy = F.col("count") - 1
    first_copy = F.col("bundle") * COPIES_PER_BUNDLE
    return (
        row_counts.withColumn(
            "bundle",
            F.explode(F.expr(f"sequence(0, (count - 1) DIV {COPIES_PER_BUNDLE})")),
        )
        .repartition(key, "bundle")
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    first_copy, F.least(first_copy + COPIES_PER_BUNDLE - 1, last_copy)
                )
            ),
        )
        .drop("count")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` documents, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality``. Values other than 0 and 1, ids with conflicting labels, and ids with no
    matching document are dropped. The limit lets the sampled labels be broadcast, which avoids shuffling the text.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.join(F.broadcast(materialize(sampled_labels)), "doc_id").select(
        "text", "label"
    )
