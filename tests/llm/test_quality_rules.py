import random
from collections import Counter

import numpy as np

from itemlake.llm import queries
from itemlake.llm.boosted_trees import fit_boosted_trees
from itemlake.llm.corpus import sample_labelled_docs, load
from itemlake.llm.quality_rules import (
    drop_low_quality,
    fit_quality_rules,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_statistics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(data.count, b"#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(["a ", "a ", "é#\n", "a\r\n", " \n"], k=rng.randint(0, 70)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(1, 19),
        random_text(1, 20),
        random_text(2, 100_000) + "\n" + random_text(2, 100_000),
    ]
    texts += [
        f"{random_text(3, 9)} {random_text(4, gap_words)} {random_text(3, 9)}"
        for gap_words in (41, 42)
    ]
    docs = documents(spark, texts)
    quality_df = evaluate_quality(docs, fit_quality_rules(docs, labels(spark, [])))
    expected = [
        (doc_id, *reference_base_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert to_sorted_tuples(
        quality_df.select(*BASE_COLUMNS, "kept")
    ) == to_sorted_tuples((*row, not row[-1]) for row in expected)


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + 0.4 * np.sin(20 * features).sum(axis=1)
    eval_points = rng.random((50, 3))
    grid = np.linspace(0, 1, 40)

    def compute_deltas(model, feature):
        return np.diff(
            [
                model.predict(np.where(np.arange(3) == feature, value, eval_points))
                for value in grid
            ],
            axis=0,
        )

    constrained, unconstrained = (
        fit_boosted_trees(features, (signal > 0) * 1.0, np.array(signs))
        for signs in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(unconstrained, 0).min() < -0.1
        and compute_deltas(constrained, 2).min()
        < -0.05
        < 0.05
        < compute_deltas(constrained, 2).max()
    )
    assert np.mean((unconstrained.predict(features) > 0.5) == (signal > 0)) > 0.95


def test_learned_rules_drop_low_quality_docs_that_pass_base_rules(spark):
    texts = [
        random_text(seed, 60).replace(" ", " ### " if seed % 3 == 0 else " ")
        for seed in range(60)
    ]
    model = fit_quality_rules(
        documents(spark, texts),
        labels(spark, [int(seed % 3 > 0) for seed in range(60)]),
    )
    clean_text = random_text(100, 80)
    noisy_text = random_text(101, 80).replace(" ", "| ")
    docs = with_conflicting_columns(
        documents(
            spark,
            [clean_text, clean_text, noisy_text, None, clean_text],
            [1, 1, 2, 3, None],
        )
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and to_sorted_tuples(
        filtered_df.select("doc_id")
    ) == [(1,), (1,), (None,)]
    assert drop_low_quality(documents(spark, []), model).collect() == []


def test_sample_respects_max_examples_and_excludes_invalid_labels(spark):
    docs = documents(spark, list("abcdef"))
    labels_df = labels(
        spark, [1, 1, 0, 1, 0, None, 7, 1, 1], [0, 0, 1, 2, 2, 3, 4, 99, None]
    )
    assert to_sorted_tuples(sample_labelled_docs(docs, labels_df)) == [
        ("a", 1.0),
        ("b", 0.0),
    ]
    assert sample_labelled_docs(docs, labels_df, max_examples=1).count() == 1


def test_held_out_accuracy(spark, data_root):
    docs, labels_df = (
        load(spark, str(data_root / "sf0.1"), name) for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        docs, fit_quality_rules(docs, labels_df.filter("doc_id % 2 = 0"))
    )
    rows = (
        quality_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) > 0.995
    assert np.mean([not row.kept for row in rows if not row.quality]) > 0.97


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, *reference_base_statistics(text))
        for doc_id, text in sample_texts.items()
    ]
    assert to_sorted_tuples(
        queries.quality_verdicts(spark, sample_dir).select(BASE_COLUMNS)
    ) == to_sorted_tuples(expected)


def test_vectorized_prediction_matches_recursive_tree_traversal():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 6, (400, 3)).astype(float)
    trees = fit_boosted_trees(
        features,
        features @ [1, -1, 0.5] + rng.normal(size=400) > 1,
        np.array([1, -1, 0]),
    )

    def get_leaf_value(node, row):
        child = (
            trees.low[node]
            if row[trees.feature[node]] <= trees.threshold[node]
            else trees.high[node]
        )
        return trees.value[node] if child == node else get_leaf_value(child, row)

    margins = np.array(
        [sum(get_leaf_value(root, row) for root in trees.roots) for row in features]
    )
    assert (
        np.allclose(trees.predict(features), 1 / (1 + np.exp(-margins)))
        and margins.min() < 0 < margins.max()
    )
