import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from itemlake.llm import queries, simhash
from itemlake.llm.components import connected_components
from itemlake.llm.hamming_join import find_spanning_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    component_ids = ids
    while not np.array_equal(
        component_ids,
        updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = updated_ids
    return dict(zip(fingerprints, component_ids.tolist()))


def compute_spark_components(spark, values, max_distance, **options):
    signed = np.array(values, np.uint64).view(np.int64)
    fingerprints_df = table(
        spark, id=pa.array(range(len(values))), fingerprint=pa.array(signed)
    )
    component_ids = dict(
        connected_components(
            find_spanning_edges(fingerprints_df, max_distance, **options)
        ).collect()
    )
    return {node: component_ids.get(node, node) for node in range(len(values))}


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_trie_join_finds_all_transitive_matches(spark, max_distance):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(1500):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = list(set(values))
    assert compute_spark_components(
        spark, values, max_distance
    ) == brute_force_components(dict(enumerate(values)), max_distance)


def test_skewed_trie_node_is_split_without_losing_edges(spark):
    rng, hot_prefix = random.Random(5), 0xABCD << 48
    values = [hot_prefix | rng.getrandbits(48) for _ in range(400)]
    # Each near-duplicate differs in all three other blocks, so it can only match through the skewed node.
    values += [value ^ 1 << rng.randrange(44, 48) ^ 1 << 20 ^ 1 for value in values]
    assert compute_spark_components(
        spark, values, 3, max_pair_size=160
    ) == brute_force_components(dict(enumerate(values)))


def test_dense_cluster_has_bounded_edge_count(spark):
    fingerprints_df = spark.range(4096).selectExpr("id", "id AS fingerprint")
    assert find_spanning_edges(fingerprints_df, 3).count() < 4 * 4096


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (5000, leaf) for leaf in range(1000, 2000)
    ]
    component_ids = dict(
        connected_components(
            spark.createDataFrame(edges, "high long, low long")
        ).collect()
    )
    assert component_ids == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 2000), 5000], 1000
    )


def test_fingerprints_match_reference_for_edge_cases_and_ties(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "just three words",
        "a b c d",
        "a a a a a b",
        random_text(1, 3000) * 60,
    ]
    actual = dict(simhash.compute_fingerprints(documents(spark, texts)).collect())
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == [
        fingerprint(text) for text in texts
    ]


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    texts = [
        text + " more",
        text.replace("a", "A"),
        text,
        other_text,
        other_text,
        None,
        "",
        other_text,
    ]
    ids = [3, 2, 9, 4, 4, 6, 7, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "copy")) == [
        (2, "mine"),
        (4, "mine"),
        (6, "mine"),
        (None, "mine"),
    ]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(fingerprints).items()
    ]
    assert to_sorted_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_ties_on_id_and_text_are_broken_by_remaining_columns(spark):
    for sources in (["b", "a", "c"], ["c", "b", "a"]):
        docs = documents(spark, ["same"] * 3, [1] * 3, sources).coalesce(1)
        assert to_sorted_tuples(
            simhash.drop_near_duplicates(docs).select("source")
        ) == [("a",)]
