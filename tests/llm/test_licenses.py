import random
import re
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from itemlake.llm import queries
from itemlake.llm.license_templates import TEMPLATES
from itemlake.llm.licenses import scan_licenses
from itemlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    "mit": b"mit license",
    "apache": b"apache license",
    "gpl": b"general public license",
}
MIT_GRANT = TEMPLATES[0][1].split()


def find_license_mentions(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    return [
        (label, start)
        for start in range(len(words))
        for label, phrase in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def scan(spark, texts):
    return (
        scan_licenses(documents(spark, texts).coalesce(1)).orderBy("doc_id").collect()
    )


@given(
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=4),
    st.text("abcd", max_size=20),
)
def test_matching_statistics_equal_brute_force(sequences, query):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(query), 1):
        assert length == max(
            n
            for n in range(end + 1)
            if any(query[end - n : end] in seq for seq in sequences)
        )
        occurrences = [
            (seq_index, stop)
            for seq_index, seq in enumerate(sequences)
            for stop in range(len(seq) + 1)
            if length and seq[:stop].endswith(query[end - length : end])
        ]
        assert sorted(automaton.places[state]) == occurrences


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(3)
    vocabulary = [
        "MIT",
        "license",
        "License.",
        "apache",
        "general public",
        "the",
        "gnu",
        "under",
        "licensed",
        "zzz",
    ]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    assert [list(map(tuple, row.names)) for row in scan(spark, texts)] == [
        find_license_mentions(text) for text in texts
    ]


def test_detects_every_template_embedded_in_other_text(spark):
    rows = scan(
        spark,
        [
            f"{random_text(1, 7)}\n{text.upper()}\n{random_text(2, 9)}"
            for _, text in TEMPLATES
        ],
    )
    for (label, _), row in zip(TEMPLATES, rows):
        assert (label, 7, row.n_words - 9, 1.0) in map(tuple, row.spans)
        assert set(row.labels) <= {label, "gpl"} and row.score == 1.0


def test_chains_matches_in_edited_but_not_scattered_or_reordered_text(spark):
    edited_words = [word if i % 9 else "zzz zzz" for i, word in enumerate(MIT_GRANT, 1)]
    chunks = [" ".join(MIT_GRANT[i : i + 10]) for i in range(0, len(MIT_GRANT), 10)]
    texts = [
        " ".join(edited_words),
        f" {random_text(1, 30)} ".join(chunks),
        " ".join(reversed(chunks)),
        " ".join(MIT_GRANT * 2),
    ]
    edited, scattered, reordered, duplicated = scan(spark, texts)
    assert (
        edited.labels == ["mit"]
        and len(edited.spans) == 1
        and 0.8 < edited.score < 0.95
    )
    assert scattered.labels == reordered.labels == []
    assert [span.coverage for span in duplicated.spans] == [1.0, 1.0]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(
        spark,
        [None, "", "", random_text(1, 200_000) + " mit license" * 20_000],
        ids=[None, 1, 1, 2],
    )
    result_df = scan_licenses(with_conflicting_columns(docs_df)).selectExpr(
        "doc_id", "n_words", "size(names)", "score"
    )
    assert to_sorted_tuples(result_df) == [
        (1, 0, 0, 0.0),
        (1, 0, 0, 0.0),
        (2, 240_000, 20_000, 0.5),
        (None, 0, 0, 0.0),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    rows = queries.license_findings(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any(
        "cc-by-nc" in row.labels for row in rows
    )
    for row in rows:
        mentions = find_license_mentions(sample_texts[row.doc_id])
        starts = [start for _, start in mentions]
        labels = {label for label, _ in mentions}
        assert row.n_base == len(starts)
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )


def test_labels_creative_commons_variants_and_spdx_identifiers(spark):
    cases = {
        "Licensed CC BY-NC-ND 4.0": ["cc-by-nc-nd"],
        "CC BY-NC-SA or CC BY-NC": ["cc-by-nc", "cc-by-nc-sa"],
        "Creative Commons Attribution-NonCommercial-NoDerivs": ["cc-by-nc-nd"],
        "(CC BY 3.0)": ["cc-by"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "# SPDX-License-Identifier: Apache-2.0": ["apache"],
        "sent cc by mail": [],
    }
    assert [row.labels for row in scan(spark, list(cases))] == list(cases.values())


def test_score_is_max_coverage_over_all_match_chains(spark):
    rng = random.Random(5)
    template_length = 40
    sequences = []
    for _ in range(200):
        starts = sorted(
            rng.choices(range(template_length), k=7),
            key=lambda start: start + rng.gauss(0, 4),
        )
        runs = (
            [
                *range(i, min(i + rng.randint(2, 9), template_length)),
                *[None] * rng.randint(0, 8),
            ]
            for i in starts
        )
        sequences.append([template_pos for run in runs for template_pos in run])

    def compute_max_coverage(sequence):
        diagonals = groupby(
            enumerate(sequence),
            lambda pair: None if pair[1] is None else pair[0] - pair[1],
        )
        runs = [
            (*run[0], len(run))
            for key, run in ((key, list(run)) for key, run in diagonals)
            if key is not None
        ]
        matches = [run for run in runs if run[2] >= 4]

        def compute_max_gain(doc_pos, template_pos, length):
            gains = (
                min(n, next_template_pos + n - template_pos - length)
                + compute_max_gain(next_doc_pos, next_template_pos, n)
                for next_doc_pos, next_template_pos, n in matches
                if 0 <= next_doc_pos - doc_pos - length <= 6
                and -n < next_template_pos - template_pos - length <= 6
            )
            return max(gains, default=0)

        return (
            max((match[2] + compute_max_gain(*match) for match in matches), default=0)
            / template_length
        )

    texts = [
        " ".join(f"w{template_pos}" for template_pos in sequence)
        for sequence in [range(template_length), *sequences]
    ]
    result_df = scan_licenses(
        documents(spark, texts[1:]),
        (),
        [("own", texts[0])],
        max_gap=6,
        min_coverage=0.3,
    )
    expected = [
        coverage * (coverage >= 0.3)
        for coverage in map(compute_max_coverage, sequences)
    ]
    assert [
        row.score for row in result_df.orderBy("doc_id").collect()
    ] == expected and 20 < expected.count(0) < 180
