import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from itemlake.llm import queries
from itemlake.llm.mixing import cyclic_weights, mix_sources, permute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


def compute_expected_targets(sizes):
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source, share in shares.items() if share > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        epochs = sampled_words[row.source] / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= np.ceil(epochs) * row.size
            <= 2 * row.size
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    texts = [random_text(seed, rng.randint(1, 120)) for seed in range(300)]
    return texts, rng.choices(
        ["a", "B", "é", "z", "tiny", None], [30, 20, 20, 10, 1, 10], k=300
    )


@pytest.fixture(scope="module")
def mix(spark, corpus):
    docs = documents(spark, corpus[0], sources=corpus[1])
    return mix_sources(
        docs, cyclic_weights(docs, (3, 1, 2)), block_words=16, shard_blocks=20
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 1000])
def test_permutation_covers_every_index(size):
    first, second = (
        permute(np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key))
        for key in (-7, 8)
    )
    assert sorted(first) == list(range(size + 1)) and first[size] == size
    assert size < 64 or np.mean(first == second) < 0.2


def test_sampled_word_counts_meet_targets(mix):
    assert_meets_targets(mix.usage().collect())


def test_shards_contain_full_blocks_from_multiple_sources(mix, corpus):
    blocks = defaultdict(list)
    sources = defaultdict(set)
    for piece in mix.texts().orderBy("position").collect():
        assert (
            piece.text.split()
            == corpus[0][piece.doc_id].split()[piece.first_word :][: piece.n_words]
        )
        assert piece.position == len(blocks[piece.shard, piece.slot])
        blocks[piece.shard, piece.slot] += piece.text.split()
        sources[piece.shard].add(piece.source)
    assert sum(len(words) != 16 for words in blocks.values()) <= 2 * 6
    assert sum(map(len, blocks.values())) == sum(
        row.taken for row in mix.usage().collect()
    )
    assert set(Counter(shard for shard, _ in blocks).values()) <= {19, 20, 21}
    assert len(sources) > 64 and min(map(len, sources.values())) >= 3


def test_corpus_sized_slot_table_is_not_broadcast(mix):
    assert "Broadcast" not in mix.pieces._jdf.queryExecution().executedPlan().toString()


def test_mix_depends_on_seed_but_not_partitioning(mix, configure):
    pieces = to_sorted_tuples(mix.texts())
    configure({"spark.sql.shuffle.partitions": "3"})
    docs = mix.docs.repartition(5)
    weights = cyclic_weights(mix.docs, (3, 1, 2))
    assert (
        to_sorted_tuples(
            mix_sources(docs, weights, block_words=16, shard_blocks=20).texts()
        )
        == pieces
    )
    assert (
        to_sorted_tuples(
            mix_sources(docs, weights, block_words=16, shard_blocks=20, seed=1).texts()
        )
        != pieces
    )


def test_source_without_weight_is_not_sampled(spark):
    docs = documents(spark, ["a b c d", "e f"], sources=["listed", "other"])
    usage = mix_sources(
        docs, spark.createDataFrame([("listed", 1.0)], "source string, weight double")
    ).usage()
    assert to_sorted_tuples(usage.select("source", "target", "taken")) == [
        ("listed", 8.0, 8),
        ("other", 0.0, 0),
    ]


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same row", "same row", "no id", random_text(1, 200_000)]
    docs = documents(
        spark, texts, [*range(8), 8, 8, None, 9], ["empty"] * 3 + [None] * 5 + ["x"] * 4
    )
    mix = mix_sources(with_conflicting_columns(docs), cyclic_weights(docs, (3, 1, 2)))
    rows = mix.usage().collect()
    assert sorted(row.size for row in rows) == sorted(
        len((text or "").encode().split()) for text in texts
    )
    assert_meets_targets(rows)
    assert sum(
        len(piece.text.encode().split()) for piece in mix.texts().collect()
    ) == sum(row.taken for row in rows)


def test_handles_empty_input(spark):
    mix = mix_sources(documents(spark, []), cyclic_weights(documents(spark, []), (1,)))
    assert mix.usage().collect() == mix.texts().collect() == []


def test_report_meets_targets(spark, sample_dir, sample_texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = {
        doc_id: len(text.encode().split()) for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert_meets_targets(rows)


def test_small_sources_are_evenly_distributed_across_shards(spark):
    docs = spark.range(16_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id < 4000, string(id), 'web') AS source"
    )
    weights = docs.groupBy("source").count().toDF("source", "weight")
    pieces = mix_sources(
        docs, weights, budget=1, block_words=2, shard_blocks=25
    ).pieces.select("shard", "source")
    shard_sizes, decile_counts = Counter(), Counter()
    for shard, source in pieces.collect():
        shard_sizes[shard] += 1
        decile_counts[shard // 64] += source != "web"
    assert len(shard_sizes) == 640 and set(shard_sizes.values()) <= {24, 25, 26}
    assert all(340 < n_small < 460 for n_small in decile_counts.values())


def test_source_blocks_follow_a_new_permutation_each_epoch(spark):
    docs = documents(spark, [random_text(1, 40)])
    mix = mix_sources(
        docs,
        cyclic_weights(docs, (1,)),
        budget=1.55,
        block_words=4,
        shard_blocks=1,
        seed=9,
    )
    keys = spark.sql("SELECT xxhash64(9, 1, 0L), xxhash64(9, 1, 1L)").first()
    blocks = np.concatenate(
        [permute(np.arange(10), np.full(10, 10), np.full(10, key)) for key in keys]
    )
    actual = mix.pieces.orderBy("shard").select("first_word", "n_words").collect()
    assert actual == list(zip(4 * blocks, [4] * 15 + [2]))
