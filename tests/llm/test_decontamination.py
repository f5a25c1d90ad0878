import random
import re

import numpy as np
import pytest

from itemlake.llm import decontamination, queries, queries_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, ngram_size):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        n = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 1200])
def test_hits_match_brute_force_with_one_or_multiple_broadcast_blocks(
    spark, max_broadcast_bytes
):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "B", "c,", "É", "d-e"], k=rng.randint(0, 30)))
        for _ in range(80)
    ] + EDGE_CASE_TEXTS
    items = [
        " ".join(rng.choices("abcÉde", k=size))
        for size in (2, 3, 3, 4, 4, 5, 6, 7, 8, 9, 9, 12)
    ] + EDGE_CASE_TEXTS
    result_df = decontamination.find_contamination(
        documents(spark, texts), benchmark(spark, items), 4, max_broadcast_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_sorted_tuples(expected)


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, ["x alpha beta", "gamma y"]).coalesce(1)
    assert (
        decontamination.drop_contaminated(
            docs_df, benchmark(spark, ["alpha beta gamma"])
        ).count()
        == 2
    )


def test_resolves_hash_collisions_by_comparing_words(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "hash_words", lambda words: np.zeros(len(words), np.uint64)
    )
    result_df = decontamination.find_contamination(
        documents(spark, ["a b c", "c d e"]), benchmark(spark, ["b c", "x y"])
    )
    assert to_sorted_tuples(result_df.select("doc_id", "n_hit", "item_ids")) == [
        (0, 2, ["0"]),
        (1, 0, []),
    ]


def test_removes_contaminated_spans_and_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["Émile: What is RED? So, what is red", "clean", None])
    )
    result_df = decontamination.remove_contaminated_spans(
        docs_df, benchmark(spark, ["what is red"])
    )
    assert result_df.columns == docs_df.columns
    assert to_sorted_tuples(result_df.select("doc_id", "text", "n_chars", "hits")) == [
        (0, "Émile: ? So, ", 13, "mine"),
        (1, "clean", 5, "mine"),
        (2, None, 0, "mine"),
    ]


def test_filters_edge_case_rows_independently(spark):
    leaked_text = random_text(1, 12)
    long_text = random_text(2, 300_000)
    docs_df = documents(
        spark,
        [f"{long_text} {leaked_text}", "kept", "kept", leaked_text, "nameless"],
        ids=[1, 2, 2, None, None],
    )
    null_id_items_df = benchmark(spark, [leaked_text, leaked_text], ids=[None, None])
    clean_df = decontamination.drop_contaminated(
        with_conflicting_columns(docs_df), null_id_items_df
    )
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == [
        (2, "kept"),
        (2, "kept"),
        (None, "nameless"),
    ]


def test_empty_tables(spark):
    assert (
        decontamination.drop_contaminated(
            documents(spark, ["a"]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        decontamination.find_contamination(
            documents(spark, []), benchmark(spark, ["a"])
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(report_df, queries_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert report_df.filter("contaminated").count() > 0
