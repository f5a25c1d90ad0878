"""Build a training mix from raw documents: quality filtering, two deduplication passes, decontamination and mixing.

Each stage takes the session, the previous stage's output, and the dataset directory, which provides the labelled
examples and the benchmark. All stages except the last preserve the input schema.

The first stage drops null, empty and very short texts. Null ids and sources pass through, the second stage removes
duplicate rows, and empty input produces empty output. Ties are broken by the smallest id, then by text in ascending
order. Very long texts are processed without truncation and split into blocks during mixing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from itemlake.llm import (
    decontamination,
    mixing,
    quality_rules,
    simhash,
    substring_dedup,
)
from itemlake.llm.corpus import load
from itemlake.llm.queries import SOURCE_WEIGHTS
from itemlake.scratch import materialize, release
from itemlake.session import get_session

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the dataset's labelled documents and drop documents that fail them."""
    _bound_arrow_batches(spark)
    model = quality_rules.fit_quality_rules(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return quality_rules.drop_low_quality(docs, model)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per connected component (SimHash Hamming distance <= 3)."""
    _bound_arrow_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 50 bytes from all but the first document containing them.

    Only whole words are removed. Documents that become too short for the quality rules are dropped.
    """
    return substring_dedup.remove_repeats(
        docs, whole_words=True, min_words=quality_rules.MIN_WORDS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark, before or after substring deduplication."""
    _bound_arrow_batches(spark)
    originals = load(spark, sf_dir, "documents")
    return decontamination.drop_contaminated(
        docs, load(spark, sf_dir, "benchmark"), originals=originals
    )


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training stream, with one ``doc_id`` and ``text`` row per document segment in a shard slot."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).texts()


def _bound_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Executors and their workers retain the off-heap buffers of their largest batch for all later stages.
    Stage results are evaluated lazily, so :func:`run` is responsible for unsetting the config.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet for the next stage."""
    docs = load(spark, sf_dir, "documents")
    was_configured = spark.conf.get(ARROW_BATCH_SETTING, None) is not None
    try:
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
            release(previous_docs)
    finally:
        if not was_configured:
            spark.conf.unset(ARROW_BATCH_SETTING)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a dataset's documents into a training mix."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
