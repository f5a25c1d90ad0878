from bisect import bisect_left, bisect_right
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from itemlake.llm import queries
from itemlake.llm.arrays import sizes_to_offsets
from itemlake.llm.galloping import mutual_ranks
from itemlake.llm.token_alignment import (
    align_tokens,
    pair_counts,
    score_links,
    summarise_alignments,
)
from itemlake.llm.tokenizer_files import ByteLevelTokenizer, SentencePieceTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def pair():
    return ByteLevelTokenizer.from_file(), SentencePieceTokenizer.from_file()


@pytest.fixture(scope="module")
def align_whole(pair):
    """Return a function that computes reference alignment columns from each library's encoding of the full text."""
    byte_level, processor = (tokenizer.library for tokenizer in pair)
    byte_level.encode_special_tokens = True
    a_pieces, b_pieces = (tokenizer.pieces.to_pylist() for tokenizer in pair)

    def align(text):
        a_ids = byte_level.encode(f" {text}", add_special_tokens=False).ids
        b_ids = processor.encode(text or "")
        token_bytes = [a_pieces[token_id] for token_id in a_ids], [
            b_pieces[token_id] for token_id in b_ids
        ]
        if not text or any(
            b"".join(pieces) != f" {text}".encode() for pieces in token_bytes
        ):
            return [], [], [], [], [], []
        a_ends, b_ends = (list(accumulate(map(len, pieces))) for pieces in token_bytes)
        common_ends = sorted(set(a_ends) & set(b_ends))
        boundaries = (
            [bisect_right(ends, end) for end in common_ends]
            for ends in (a_ends, b_ends)
        )
        first_b = [bisect_right(b_ends, start) for start in [0, *a_ends[:-1]]]
        return (
            a_ids,
            b_ids,
            *boundaries,
            first_b,
            [bisect_left(b_ends, end) for end in a_ends],
        )

    return align


def links_of(alignment):
    a_ids, b_ids, _, _, first_b, last_b = alignment
    return [
        (a_id, b_ids[i])
        for a_id, first, last in zip(a_ids, first_b, last_b)
        for i in range(first, last + 1)
    ]


def digest_of(alignment):
    a_ids, b_ids, a_boundaries, b_boundaries, *_ = alignment
    token_groups = (
        [
            ",".join(map(str, ids[start:end]))
            for start, end in pairwise([0, *boundaries])
        ]
        for ids, boundaries in ((a_ids, a_boundaries), (b_ids, b_boundaries))
    )
    return (
        sha256(";".join(map("|".join, zip(*token_groups))).encode()).hexdigest()
        if a_ids
        else ""
    )


def score_alignments(alignments):
    links = list(map(links_of, alignments))
    counts = Counter(link for doc_links in links for link in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            len(doc_links),
            sum(counts[link] == max_counts[link[0]] for link in doc_links),
            sum(map(counts.get, doc_links)),
        )
        for doc_links in links
    ]


@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(1, 199)), st.sets(st.integers(1, 199)), st.booleans()
        ),
        max_size=5,
    )
)
def test_galloping_search_ranks_match_linear_search(segments):
    a, b = (
        [
            [
                200 * i + end
                for end in sorted(
                    segment[side]
                    | {200, *(range(2 + side, 200, 3) if segment[2] else ())}
                )
            ]
            for i, segment in enumerate(segments)
        ]
        for side in (0, 1)
    )
    flat_a, flat_b = (np.array(sum(side, []), np.int64) for side in (a, b))
    ranks, is_common = mutual_ranks(
        flat_a,
        sizes_to_offsets(list(map(len, a))),
        flat_b,
        sizes_to_offsets(list(map(len, b))),
    )
    assert ranks.tolist() == [sum(flat_b < end) for end in flat_a]
    assert is_common.tolist() == [end in flat_b for end in flat_a]


def test_aligns_word_with_different_token_boundaries(spark, pair):
    (row,) = align_tokens(documents(spark, ["In 2024"]), *pair).collect()
    assert pair[0].pieces.take(row.a_ids).to_pylist() == [b" In", b" 2024"]
    assert pair[1].pieces.take(row.b_ids).to_pylist() == [
        b" In",
        b" ",
        b"2",
        b"0",
        b"2",
        b"4",
    ]
    assert row[3:] == ([1, 2], [1, 6], [0, 1], [0, 5])


def test_chunked_alignment_matches_full_text_alignment(spark, pair, align_whole):
    rng = Random(3)
    parts = [
        *"     \n\t\r  　\u0085\x1c'.1éà漢🙂",
        "'s",
        "the",
        "word",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        " a",
        "a  ",
        "mark▁inside of it",
        "a▁ b",
        random_text(1, 100_000),
        "ab" * 20_000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    docs = documents(spark, texts)
    expected = list(map(align_whole, texts))
    aligned = align_tokens(docs, *pair, slice_bytes=20_000)
    assert to_sorted_tuples(aligned) == to_sorted_tuples(
        (doc_id, *columns) for doc_id, columns in enumerate(expected)
    )
    digests = summarise_alignments(docs, *pair).select("doc_id", "groups_sha256")
    assert to_sorted_tuples(digests) == to_sorted_tuples(
        enumerate(map(digest_of, expected))
    )
    assert not expected[texts.index("mark▁inside of it")][0]


@pytest.mark.parametrize("broadcast_pairs", [1, 300, 10**6])
def test_link_scores_are_independent_of_broadcast_limit(
    spark, pair, align_whole, broadcast_pairs
):
    texts = [*(random_text(seed, 30) for seed in range(12)), "twice", "twice", None, ""]
    ids = [*range(11), None, 20, 20, 21, 22]
    summary_df = summarise_alignments(
        with_conflicting_columns(documents(spark, texts, ids)), *pair
    )
    scored_df = score_links(
        summary_df.selectExpr("doc_id", "pairs", "7 AS row"), broadcast_pairs
    )
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(
        (doc_id, 7, *scores)
        for doc_id, scores in zip(ids, score_alignments(map(align_whole, texts)))
    )


def test_tied_pairs_are_both_marked_best(spark):
    rows = [([(1, 5, 9), (1, 6, 1), (1, 7, 1)],), ([(1, 6, 1), (1, 7, 2), (2, 5, 1)],)]
    summary_df = spark.createDataFrame(
        rows, "pairs array<struct<a_id: int, b_id: int, n_links: int>>"
    )
    assert to_sorted_tuples(pair_counts(summary_df)) == [
        (1, 5, 1, False),
        (1, 6, 2, True),
        (1, 7, 2, True),
        (2, 5, 1, True),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, pair, texts):
    summary_df = summarise_alignments(documents(spark, texts), *pair).select(
        "groups_sha256", "pairs"
    )
    assert to_sorted_tuples(score_links(summary_df)) == [("", 0, 0, 0)] * len(texts)


def test_report_matches_full_text_reference(
    spark, sample_dir, sample_texts, align_whole
):
    alignments = list(map(align_whole, sample_texts.values()))
    expected = [
        (doc_id, *map(len, alignment[:3]), *scores, digest_of(alignment))
        for doc_id, alignment, scores in zip(
            sample_texts, alignments, score_alignments(alignments)
        )
    ]
    assert to_sorted_tuples(
        queries.tokenizer_alignments(spark, sample_dir)
    ) == to_sorted_tuples(expected)
