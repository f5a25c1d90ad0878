"""Data skew tests: tasks stay balanced when a third of the rows share the same text, line, source or host."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from itemlake.llm import html_extraction, mixing, simhash, substring_dedup
from itemlake.llm.text_shard import TextShard
from tests.llm.corpus import random_text, to_sorted_tuples

N_GROUPS = 32


@pytest.fixture
def many_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": str(N_GROUPS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. Hashing all columns prevents column pruning."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max(F.xxhash64(*df.columns))
    )
    counts = [partition.n for partition in partition_stats_df.collect()]
    return max(counts) / sum(counts)


def test_simhash_spreads_large_duplicate_group_across_tasks(spark, many_partitions):
    docs_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', md5(string(id))) AS text"
    )
    assert max_partition_fraction(simhash.find_near_duplicate_groups(docs_df)) < 0.15


def test_mixing_layout_spreads_hot_source_across_tasks(spark, many_partitions):
    source_expr = "if(id % 3 = 0, 'hot', string(id % 20)) AS source"
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "'a b c' AS text", source_expr
    )
    layout_df = mixing.mix_sources(docs_df, mixing.cyclic_weights(docs_df, (1,))).layout
    assert (
        max(
            row["count"]
            for row in layout_df.groupBy(F.input_file_name()).count().collect()
        )
        < 900
    )


def test_mixing_spreads_duplicate_rows_across_tasks(spark, many_partitions):
    docs_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, 'same', string(id)) AS text",
        "'web' AS source",
    )
    mix = mixing.mix_sources(docs_df, mixing.cyclic_weights(docs_df, (1,)), budget=1)
    assert (
        max(
            row["count"]
            for row in mix.layout.groupBy(F.input_file_name()).count().collect()
        )
        < 3000
    )
    mixed_rows = (
        mix.texts()
        .select("doc_id", "text", "slot", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert to_sorted_tuples(row[:2] for row in mixed_rows) == to_sorted_tuples(
        docs_df.select("doc_id", "text")
    )
    assert max(Counter(row.task for row in mixed_rows).values()) < 3000
    assert (
        max(Counter(row.slot for row in mixed_rows if row.text == "same").values())
        < 256
    )


def test_substring_dedup_spreads_null_id_duplicates_across_tasks(
    spark, many_partitions
):
    docs_df = spark.range(0, 3000, 1, 8).selectExpr(
        "if(id % 3 = 1, NULL, id) AS doc_id",
        "sha2(string(if(id % 3 = 1, -1, id)), 256) AS text",
        "map(1, id) AS crawl",
    )
    assert (
        max_partition_fraction(substring_dedup.remove_repeats(docs_df).drop("crawl"))
        < 0.15
    )


def test_substring_dedup_spreads_duplicate_rows_across_tasks(spark, many_partitions):
    ids_df = spark.range(0, 3000, 1, 8).selectExpr("if(id % 3 = 1, 5000, id) AS doc_id")
    docs_df = ids_df.selectExpr(
        "doc_id", "sha2(string(doc_id % 5000), 256) || doc_id AS text"
    )
    result_df = substring_dedup.remove_repeats(docs_df)
    assert max_partition_fraction(result_df) < 0.15
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        docs_df.selectExpr("doc_id", "if(doc_id = 5000, '5000', text)")
    )


def test_extraction_spreads_hot_host_across_tasks(spark, many_partitions):
    pages_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id AS page_id",
        "if(id % 3 = 0, 'hot', string(id % 200)) AS url",
        "'<p>' || md5(string(id)) AS html",
    )
    assert max_partition_fraction(html_extraction.extract_main_text(pages_df)) < 0.15


def test_extraction_spreads_hot_host_with_many_terms_across_tasks(
    spark, many_partitions
):
    pages_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id AS page_id",
        "if(id % 3 = 0, 'hot', string(id % 200)) AS url",
        "'<p id=x' || md5(string(id)) || '>' || md5(string(id)) AS html",
    )
    assert max_partition_fraction(html_extraction.extract_main_text(pages_df)) < 0.15


def test_suffixes_around_hot_line_are_spread_across_buckets():
    line = "a line that every one of these has"
    texts = [
        f"{random_text(seed, 5)} {line} {random_text(3000 + seed, 5)}".encode()
        for seed in range(3000)
    ]
    shard = TextShard(
        pa.table(
            {"shard": np.zeros(3000, int), "doc_id": np.arange(3000), "text": texts}
        ),
        50,
        N_GROUPS,
    )
    anchors = substring_dedup._count_anchors(shard)

    def compute_skew_ratio(hot_anchor):
        segments = substring_dedup._emit_segments(shard, anchors, hot_anchor)
        window_counts = [sum(counts) for counts in segments["counts"].to_pylist()]
        return max(window_counts) / np.mean(window_counts)

    assert (
        compute_skew_ratio(hot_anchor=100) < 1.3
        and compute_skew_ratio(hot_anchor=10**6) > 2
    )
