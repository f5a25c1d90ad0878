import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from itemlake.llm import queries
from itemlake.llm.corpus import load
from itemlake.llm.quality_classifier import (
    ECHO,
    Ftrl,
    HashedNgrams,
    fit_quality_classifier,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


def test_ftrl_updates_match_per_coordinate_reference():
    ftrl = Ftrl(alpha=0.5, l1=0.3, l2=0.2, epochs=2)
    rng = np.random.default_rng(1)
    examples = [
        (rng.choice(30, 4, replace=False), rng.random(4), float(rng.integers(2)))
        for _ in range(40)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        thresholded_z = (
            0 if abs(z[i]) <= ftrl.l1 else z[i] - math.copysign(ftrl.l1, z[i])
        )
        return -thresholded_z / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for buckets, values, label in examples * ftrl.epochs:
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(buckets, values)))
            )
            - label
        )
        for i, gradient in zip(buckets, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += gradient**2
    weights = ftrl.run(examples, 30)
    assert (
        weights == pytest.approx([compute_weight(i) for i in range(30)])
        and 0 < np.count_nonzero(weights) < 30
    )


def test_vectors_contain_unigrams_and_bigrams_per_document():
    offsets, buckets, values = HashedNgrams().vectors(
        pa.array(["A b a b!!", None, "a"])
    )
    assert offsets.tolist() == [0, 8, 9, 11]
    assert (
        sorted(values[1:8] ** 2 * 9) == pytest.approx([1, 1, 1, 1, 1, 2, 2])
        and buckets[10] in buckets[1:8]
    )
    assert buckets.tolist().count(ECHO) == 1


def reference_feature_vector(text):
    def hash_to_bucket(value):
        for shift in (32, 29):
            value = (value ^ value >> shift) * 0x9E3779B97F4A7C15 % 2**64
        return max(value >> 44, 2)

    tokens = re.findall(
        rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", (text or "").encode().lower()
    )
    hashes = list(map(xxh64_intdigest, tokens))
    bigrams = list(zip(hashes, hashes[1:]))
    counts = Counter(map(hash_to_bucket, hashes))
    for i, (first, second) in enumerate(bigrams):
        is_repeat = first == second or (i > 1 and bigrams[i - 2] == bigrams[i])
        counts[
            (
                ECHO
                if is_repeat
                else hash_to_bucket((first * 0x9E3779B97F4A7C15 + second) % 2**64)
            )
        ] += 1
    return {0: 1.0} | {
        bucket: math.sqrt(count / counts.total()) for bucket, count in counts.items()
    }


def test_scores_match_python_reference_end_to_end(spark):
    texts = [
        random_text(seed, 12).replace(" ", " The the " if seed % 3 else "$$$ ")
        + " a b a b"
        for seed in range(30)
    ]
    quality_labels = [int(seed % 3 > 0) for seed in range(30)]
    ftrl = Ftrl()
    partitions = defaultdict(list)
    weights = Counter()
    for text, label in zip(texts, quality_labels):
        text_hash = (xxh64_intdigest(text.encode(), 42) + 2**63) % 2**64 - 2**63
        partitions[text_hash % 3].append(
            (text_hash, reference_feature_vector(text), label)
        )
    for partition in partitions.values():
        z, n = Counter(), Counter()

        def compute_weight(i):
            thresholded_z = math.copysign(max(abs(z[i]) - ftrl.l1, 0), z[i])
            return -thresholded_z / ((ftrl.beta + n[i] ** 0.5) / ftrl.alpha + ftrl.l2)

        for _, vector, label in sorted(partition) * ftrl.epochs:
            error = (
                1
                / (1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.items())))
                - label
            )
            for i, x in vector.items():
                z[i] += error * x - (
                    math.hypot(n[i] ** 0.5, error * x) - n[i] ** 0.5
                ) / ftrl.alpha * compute_weight(i)
                n[i] += (error * x) ** 2
        weights.update({i: compute_weight(i) * len(partition) / len(texts) for i in z})

    eval_texts = [*texts, *EDGE_CASE_TEXTS, random_text(99, 30)]
    part_bytes = len("".join(texts).encode()) // 3 + 1
    model = fit_quality_classifier(
        documents(spark, texts), labels(spark, quality_labels), part_bytes=part_bytes
    )
    margins = (
        sum(weights[i] * x for i, x in reference_feature_vector(text).items())
        for text in eval_texts
    )
    scores = [
        row.score
        for row in score_quality(documents(spark, eval_texts), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins], abs=1e-5
    )


def test_partitioned_training_is_deterministic_and_model_scores_edge_cases(spark):
    texts = [
        random_text(seed, 40).replace(" ", " the " if seed % 2 else "$$$ ")
        for seed in range(80)
    ] + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(documents(spark, texts))
    labels_df = labels(spark, [seed % 2 for seed in range(88)])
    model, retrained_model = (
        fit_quality_classifier(df, labels_df, part_bytes=9000)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(model.weights, retrained_model.weights)

    unseen_texts = [
        random_text(200, 200_000).replace(" ", " the "),
        random_text(201, 30).replace(" ", "$$$ "),
        None,
        "",
        "",
    ]
    scores = to_sorted_tuples(
        score_quality(documents(spark, unseen_texts, [1, 2, None, 3, 3]), model)
    )
    clean_score, noisy_score, *empty_scores = (score for _, score in scores)
    assert (
        noisy_score < 0.2
        and clean_score > 0.8
        and len(empty_scores) == 3
        and len(set(empty_scores)) == 1
        and 0 < empty_scores[0] < 1
    )


def test_handles_empty_labels_and_documents(spark):
    model = fit_quality_classifier(documents(spark, []), labels(spark, []))
    assert to_sorted_tuples(score_quality(documents(spark, ["any text"]), model)) == [
        (0, 0.5)
    ]
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = held_out.join(load(spark, data_dir, "labels"), "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert np.mean([row.predicted for row in rows if row.quality]) > 0.99
    assert np.mean([1 - row.predicted for row in rows if not row.quality]) > 0.95


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    load(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(queries.quality_scores(spark, sample_dir))
