import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from itemlake.llm import queries
from itemlake.llm.bucket_refinement import bucket_pointers
from itemlake.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_dedup(ids, texts, width=50):
    """Yield the ID, size in bytes, removed spans and retained bytes of each document."""
    docs = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in zip(ids, texts)
    ]
    min_rank_by_window = {}
    for rank, data in sorted(docs):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for doc_id, (rank, data) in zip(ids, docs):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                removal_mask[start : start + width] = b"\1" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def found(docs, **options):
    rows = find_repeats(docs, **options).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@given(
    st.lists(st.sampled_from([b"a", b"ab", b"aaaaaaaaab", b"\xffa" * 6]), max_size=40),
    st.integers(8, 40),
)
def test_bucket_pointers_match_suffix_sort_order(parts, depth):
    data = b"".join(parts)
    prefixes = [data[start : start + depth] for start in range(len(data))]
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist()
    full_prefix_starts = [
        start for start, prefix in enumerate(prefixes) if len(prefix) == depth
    ]
    assert sorted(full_prefix_starts, key=pointers.__getitem__) == sorted(
        full_prefix_starts, key=prefixes.__getitem__
    )
    assert len({pointers[start] for start in full_prefix_starts}) == len(
        {prefixes[start] for start in full_prefix_starts}
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 2000},
        {"hot_anchor": 3},
        {"min_bytes": 16, "hot_anchor": 20},
        {"min_bytes": 131},
    ],
)
def test_repeats_match_brute_force_regardless_of_sharding(spark, options):
    rng = random.Random(7)
    source_texts = [
        random_text(1, 150),
        random_text(2, 40),
        "a" * 300,
        "ab" * 150,
        "漢字🙂" * 40,
        "\0" * 200,
    ]

    def sample_fragment():
        source = rng.choice(source_texts)
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([10, 30, 49, 50, 51, 70, 200])
        ] * rng.choice([1, 1, 2])

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 6))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    ids = [rng.choice([None, rng.randint(-40, 40), rng.getrandbits(60)]) for _ in texts]
    expected = brute_force_dedup(ids, texts, options.get("min_bytes", 50))
    assert found(documents(spark, texts, ids), **options) == to_sorted_tuples(expected)


def test_removes_only_cross_document_repeats_of_at_least_50_bytes(spark):
    passage = "".join(map(chr, range(65, 115)))
    texts = [f"{passage} {passage}", f"1{passage[:49]}1", f"2{passage}2{passage}"]
    assert [spans for _, _, spans, _ in found(documents(spark, texts))] == [
        [],
        [],
        [(1, 51), (52, 102)],
    ]


def test_handles_very_long_texts(spark):
    text = random_text(1, 300_000)
    repeats_df = find_repeats(
        documents(spark, [text, f"<{text}>", "ha" * 500_000, "ah" * 400_000])
    )
    assert to_sorted_tuples(repeats_df.selectExpr("doc_id", "length(kept)")) == [
        (0, len(text.encode())),
        (1, 2),
        (2, 10**6),
        (3, 0),
    ]


def test_removal_returns_valid_documents(spark):
    passage = random_text(1, 20)
    # The two characters that follow the passage share the same UTF-8 leading byte.
    docs = with_conflicting_columns(
        documents(spark, [f"{passage}é", f"own: {passage}ü!", f" {passage}", None, ""])
    )
    result = remove_repeats(docs)
    assert result.dtypes == docs.dtypes
    assert to_sorted_tuples(
        result.select("doc_id", "text", "n_chars", "others", "changed")
    ) == [
        (0, f"{passage}é", len(passage) + 1, "mine", "mine"),
        (1, "own: !", 6, "mine", "mine"),
        (3, None, 0, "mine", "mine"),
        (4, "", 0, "mine", "mine"),
    ]


def test_rows_with_same_string_representation_preserve_column_values(spark):
    docs = documents(spark, [random_text(1, 20)] * 600, [7] * 600, [None, "null"] * 300)
    result = remove_repeats(docs.selectExpr("*", "map('a', 1) AS tags"))
    assert to_sorted_tuples(
        result.selectExpr("text", "source", "tags.a")
    ) == to_sorted_tuples(docs.selectExpr("text", "source", "1"))


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_brute_force_and_shuffles_texts_once(
    spark, sample_dir, sample_texts
):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            sample_texts, sample_texts.values()
        )
    ]
    report = queries.repeated_passages(spark, sample_dir)
    assert to_sorted_tuples(report) == to_sorted_tuples(expected)
    assert (
        report._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )


def test_whole_words_mode_removes_only_fully_covered_words(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["aé", "ab ", "é \n", " c "], k=rng.randint(0, 50)))
        for _ in range(400)
    ]
    expected = {}
    for (doc_id, _, spans, _), text in zip(
        brute_force_dedup(range(400), texts, width=16), texts
    ):
        words = list(re.finditer(rb"\S+", text.encode()))
        retained_words = [
            word[0]
            for word in words
            if not any(
                start <= word.start() and word.end() <= end for start, end in spans
            )
        ]
        if len(retained_words) >= 15 or len(retained_words) == len(words):
            expected[doc_id] = retained_words
    docs = documents(spark, texts).selectExpr("doc_id", "text", "array(1) AS n_chars")
    rows = remove_repeats(docs, min_bytes=16, whole_words=True, min_words=15).collect()
    assert {row.doc_id: row.text.encode().split() for row in rows} == expected and len(
        expected
    ) < 400
    assert all(row.n_chars == [1] for row in rows)
