"""Detect licence names and licence texts in documents, including reflowed or edited copies.

The words of all templates are indexed in one suffix automaton, which is serialized with each task. Streaming a document
through it gives the longest template match ending at each word. Long matches that occur in the same order in the
document and a template are chained, and a chain that covers enough of its template is reported as a licence span.

Words are runs of letters and digits, with A-Z lower-cased. Null text is treated as empty: no words, no labels, score 0.
Rows are processed independently, so duplicate rows and null ids are preserved. Empty input produces empty output.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.llm import arrays, license_templates
from itemlake.llm.suffix_automaton import SuffixAutomaton
from itemlake.llm.texts import ALPHANUMERIC, Words, map_text_slices

# Score for a document that names a licence but contains none of its text.
NAME_SCORE = 0.5
# Templates up to this length must match in full, because partial matches are too ambiguous.
SHORT_TEMPLATE_WORDS = 12

FINDINGS_SCHEMA = (
    "struct<n_words: long, names: array<struct<label: string, first_word: long>>,"
    " spans: array<struct<label: string, first_word: long, end_word: long, coverage: double>>>"
)


def scan_licenses(
    docs: DataFrame,
    names: Sequence[tuple[str, str]] = license_templates.NAMES,
    templates: Sequence[tuple[str, str]] = license_templates.TEMPLATES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``names``, ``spans``, sorted distinct ``labels`` and ``score`` per document.

    ``names`` lists every occurrence of a licence name. ``spans`` lists the chains of matches of at least ``min_match``
    words, at most ``max_gap`` words apart, that cover at least ``min_coverage`` of a template. The score is the highest
    coverage, with a floor of 0.5 if a licence is named. Word offsets are zero-based and spans are half-open.
    """
    scanner = _LicenseScanner(names, templates, min_match, max_gap, min_coverage)
    return (
        docs.select(
            "doc_id", map_text_slices(scanner.scan, FINDINGS_SCHEMA).alias("found")
        )
        .select("doc_id", "found.*")
        .withColumn("labels", F.array_sort(F.array_union("names.label", "spans.label")))
        .withColumn(
            "score",
            F.greatest(
                F.array_max("spans.coverage"), F.signum(F.size("names")) * NAME_SCORE
            ),
        )
    )


class _MatchChain(NamedTuple):
    """An ordered chain of matches against one template, with its word offsets and the number of words covered."""

    end_word: int
    template_end: int
    first_word: int
    n_covered: int


class _LicenseScanner:
    def __init__(
        self,
        names: Sequence,
        templates: Sequence,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.n_names = len(names)
        vocab: dict[bytes, int] = {}
        sequences = [
            [
                vocab.setdefault(word, len(vocab))
                for word in re.findall(ALPHANUMERIC.encode(), text.encode().lower())
            ]
            for _, text in (*names, *templates)
        ]
        if not sequences or not all(sequences):
            raise ValueError(
                "there must be a name or a template, and each needs a word"
            )
        self.labels = pa.array([label for label, _ in (*names, *templates)])
        self.vocabulary = pa.array([word + b" " for word in vocab], pa.large_binary())
        self.automaton = SuffixAutomaton(sequences)
        self.sizes = [len(sequence) for sequence in sequences]
        self.needed = [
            (
                size
                if seq_id < self.n_names or size <= SHORT_TEMPLATE_WORDS
                else min(size, min_match)
            )
            for seq_id, size in enumerate(self.sizes)
        ]
        # For each state, the end positions where a match can reach its minimum length, sorted by that length.
        self.places = [
            sorted(
                (self.needed[seq_id], seq_id, end)
                for seq_id, end in positions
                if end >= self.needed[seq_id]
            )
            for positions in self.automaton.places
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC, lower=True)
        names, spans = [], []
        for (_, seq_id), matches in self._long_matches(words).items():
            if seq_id < self.n_names:
                names += [(match.first_word, seq_id) for match in matches]
            else:
                chains = self._covering_chains(matches, seq_id)
                spans += [
                    (chain.first_word, seq_id, chain.end_word, chain.n_covered)
                    for chain in chains
                ]

        name_starts, name_ids = np.array(sorted(names), np.int64).reshape(-1, 2).T
        starts, seq_ids, ends, n_covered = (
            np.array(sorted(self._most_specific(spans)), np.int64).reshape(-1, 4).T
        )
        name_rows = arrays.struct_array(
            label=self.labels.take(name_ids),
            first_word=name_starts - words.first[words.owner[name_starts]],
        )
        span_rows = arrays.struct_array(
            label=self.labels.take(seq_ids),
            first_word=starts - words.first[words.owner[starts]],
            end_word=ends - words.first[words.owner[starts]],
            coverage=n_covered / np.array(self.sizes)[seq_ids],
        )
        return arrays.struct_array(
            n_words=words.counts,
            names=arrays.list_array(
                np.searchsorted(name_starts, words.first), name_rows
            ),
            spans=arrays.list_array(np.searchsorted(starts, words.first), span_rows),
        )

    def _most_specific(self, spans: list[tuple]) -> list[tuple]:
        """Keep the longest span when short templates start at the same word, e.g. CC BY-NC and CC BY-NC-ND."""
        max_end_by_start = defaultdict(int)
        for first_word, seq_id, end_word, _ in spans:
            if self.sizes[seq_id] <= SHORT_TEMPLATE_WORDS:
                max_end_by_start[first_word] = max(
                    max_end_by_start[first_word], end_word
                )
        return [span for span in spans if span[2] >= max_end_by_start[span[0]]]

    def _long_matches(self, words: Words) -> dict[tuple[int, int], list[_MatchChain]]:
        """Return maximal matches of sufficient length by text and template. Out-of-vocabulary words end a match."""
        tokens = pc.index_in(words.spaced(), self.vocabulary).fill_null(-1).to_numpy()
        starts, ends = arrays.true_runs(np.insert(tokens >= 0, words.first[1:], False))
        min_length = min(self.needed)
        suffix_links = self.automaton.link
        max_lengths = self.automaton.longest
        starts, ends = (
            starts[ends - starts >= min_length],
            ends[ends - starts >= min_length],
        )
        rows = (
            np.searchsorted(words.first + np.arange(len(words.first)), starts, "right")
            - 1
        )

        matches = defaultdict(dict)
        tokens = tokens.tolist()
        for row, start, stop in zip(
            rows.tolist(), (starts - rows).tolist(), (ends - rows).tolist()
        ):
            for end, (state, length) in enumerate(
                self.automaton.matching_statistics(tokens[start:stop]), start + 1
            ):
                # Follow suffix links to find other templates that share a shorter suffix of the match.
                while length >= min_length:
                    for required_length, seq_id, template_end in self.places[state]:
                        if required_length > length:
                            break
                        diagonal = matches[row, seq_id].setdefault(
                            end - template_end, []
                        )
                        if diagonal and diagonal[-1].first_word == end - length:
                            diagonal.pop()
                        if not diagonal or diagonal[-1].end_word < end:
                            diagonal.append(
                                _MatchChain(end, template_end, end - length, length)
                            )
                    state = suffix_links[state]
                    length = max_lengths[state]
        return {
            key: sorted(match for run in runs.values() for match in run)
            for key, runs in matches.items()
        }

    def _covering_chains(
        self, matches: list[_MatchChain], seq_id: int
    ) -> Iterator[_MatchChain]:
        """Yield chains that meet the coverage threshold, keeping the highest coverage where they overlap."""
        template_size, chains = self.sizes[seq_id], []
        for match in matches:
            best = match
            for prev in reversed(chains):
                if match.first_word - prev.end_word > self.max_gap:
                    break
                advance = match.template_end - prev.template_end
                gain = min(match.n_covered, advance, match.end_word - prev.end_word)
                if (
                    gain > 0
                    and advance - match.n_covered <= self.max_gap
                    and prev.n_covered + gain > best.n_covered
                ):
                    best = match._replace(
                        first_word=prev.first_word, n_covered=prev.n_covered + gain
                    )
            chains.append(best)

        best_chain = None
        for chain in (
            chain
            for chain in chains
            if chain.n_covered >= self.min_coverage * template_size
        ):
            if best_chain and chain.first_word >= best_chain.end_word:
                yield best_chain
                best_chain = None
            if not best_chain or chain.n_covered > best_chain.n_covered:
                best_chain = chain
        if best_chain:
            yield best_chain
