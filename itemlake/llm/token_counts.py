"""Count document tokens under a unigram model, tokenising each distinct word and prefix only once.

Each task inserts the distinct pre-tokens of a slice of documents into a trie. The forward scores of the unigram model
depend only on the prefix, so they are computed once per node, level by level. A pre-token's terminal node then holds
its token count, and a document's count is the sum over its pre-tokens. No shuffle is required.

Each text is prefixed with one space and split before each run of spaces and around other whitespace, so no byte is
lost. Null or empty text has no tokens and log probability 0. Ties between segmentations go to the one with the fewest
tokens. Rows are counted independently, so duplicate rows and null ids are preserved. Empty input returns no rows.
"""

import math
import os
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.llm import arrays
from itemlake.llm.texts import map_text_slices

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 8 * 2**20
TRIE_BYTES = 2**18
# Scores are quantised to this step so that their sums are exact and ties are well defined.
SCORE_STEP = 2.0**-16
# Log-probability penalty for byte fallback, relative to the rarest piece, in nats.
FALLBACK_PENALTY = 10.0
# The offset in the Zipf-Mandelbrot law that converts merge ranks to probabilities.
RANK_OFFSET = 256

COUNTS_SCHEMA = "struct<n_pre_tokens: long, n_tokens: long, best_log_prob: double, log_prob: double>"


class UnigramModel:
    """A vocabulary of pieces and their log probabilities. Missing bytes are added as low-probability fallbacks."""

    def __init__(self, pieces: Mapping[bytes, float]):
        fallback_score = min(pieces.values(), default=0.0) - FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)} | dict(pieces)
        self.pieces = {
            piece: round(score / SCORE_STEP) * SCORE_STEP
            for piece, score in scores.items()
            if piece
        }

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> "UnigramModel":
        """Load a SentencePiece model file, by default from the ``TOKENIZER_DIR`` directory.

        BPE models store merge ranks instead of log probabilities. These are converted using Zipf's law, so the
        resulting counts only approximate those of the BPE tokenizer.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        sp = sentencepiece.SentencePieceProcessor(path)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        ids = [
            piece_id
            for piece_id in range(len(sp))
            if not any(check(piece_id) for check in special_checks)
        ]
        ids.sort(key=sp.get_score, reverse=True)
        scores = np.array(sp.get_score(ids))
        if np.array_equal(scores, scores.round()):
            weights = 1 / (np.arange(len(ids)) + RANK_OFFSET)
            scores = np.log(weights / weights.sum())
        return cls(
            {
                piece.replace("▁", " ").encode(): score
                for piece, score in zip(sp.id_to_piece(ids), scores)
            }
        )


def count_tokens(
    docs: DataFrame, model: UnigramModel, keep_cols: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, ``n_pre_tokens``, ``n_tokens``, ``best_log_prob`` and ``log_prob`` for each document.

    ``n_tokens`` and ``best_log_prob`` come from the Viterbi segmentation; ``log_prob`` sums over all segmentations.
    """
    piece_trie = _ReversedPieceTrie(model)
    counts = map_text_slices(
        lambda texts: _count_tokens(texts, piece_trie),
        COUNTS_SCHEMA,
        slice_bytes=SLICE_BYTES,
    )
    return docs.select(
        F.struct(*keep_cols).alias("doc"), counts.alias("counts")
    ).select("doc.*", "counts.*")


def token_totals(
    docs: DataFrame, model: UnigramModel, group_cols: tuple[str, ...] = ("source",)
) -> DataFrame:
    """Aggregate ``n_docs`` and ``n_tokens`` by ``group_cols``, including groups with null keys."""
    agg_exprs = F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    return count_tokens(docs, model, group_cols).groupBy(*group_cols).agg(*agg_exprs)


class _ReversedPieceTrie:
    """A trie of the reversed pieces, stored as sorted edge keys ``256 * node + byte``. Edge i leads to node i + 1."""

    def __init__(self, model: UnigramModel):
        suffixes = {
            piece[::-1][:length]
            for piece in model.pieces
            for length in range(len(piece) + 1)
        }
        suffixes = sorted(suffixes, key=lambda suffix: (len(suffix), suffix))
        node_by_suffix = {suffix: node for node, suffix in enumerate(suffixes)}
        self.edges = np.array(
            [256 * node_by_suffix[suffix[:-1]] + suffix[-1] for suffix in suffixes[1:]]
        )
        self.scores = np.array(
            [model.pieces.get(suffix[::-1], -math.inf) for suffix in suffixes[1:]]
        )

    def pieces_before(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find pieces of up to ``max_lengths`` bytes ending at ``ends``; return end index (sorted), length, score."""
        matches, length = [], 0
        index = np.arange(len(ends))
        node = np.zeros(len(ends), np.int64)
        while len(index):
            length += 1
            edge_keys = 256 * node + data[ends[index] - length]
            edge = np.searchsorted(self.edges[:-1], edge_keys)
            has_edge = self.edges[edge] == edge_keys
            index, edge = index[has_edge], edge[has_edge]
            is_piece = np.isfinite(self.scores[edge])
            can_extend = max_lengths[index] > length
            matches.append(
                (
                    index[is_piece],
                    np.full(is_piece.sum(), length),
                    self.scores[edge[is_piece]],
                )
            )
            index = index[can_extend]
            node = edge[can_extend] + 1
        index, lengths, scores = map(np.concatenate, zip(*matches))
        order = np.argsort(index, kind="stable")
        return index[order], lengths[order], scores[order]


class _PrefixTrie:
    """A trie of sorted, distinct strings. Node 0 is the root and the rest are numbered in breadth-first order.

    ``node_at[p]`` is the node for byte ``p`` of ``data``. ``ends[i]`` is the exclusive end offset of node ``i + 1``.
    """

    def __init__(self, strings: pa.Array):
        self.data, offsets = arrays.flatten_bytes(strings)
        lengths = np.diff(offsets)
        string_index, depth = arrays.expand_ranges(0, lengths)
        # A byte creates a new node unless the previous string shares the prefix up to and including that byte.
        previous_length = np.append(0, lengths)[string_index]
        differs = (depth >= previous_length) | (
            self.data != self.data[np.arange(len(depth)) - previous_length]
        )
        n_differing = arrays.sizes_to_offsets(differs)
        is_new_node = n_differing[1:] > n_differing[offsets[string_index]]

        level_order = np.argsort(
            depth.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        self.node_at = np.empty(len(depth), np.int64)
        self.node_at[level_order] = np.cumsum(is_new_node[level_order])
        self.ends = level_order[is_new_node[level_order]] + 1
        self.depths = depth[self.ends - 1] + 1
        self.terminals = self.node_at[offsets[1:] - 1]


def _forward(
    trie: _PrefixTrie, piece_trie: _ReversedPieceTrie
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Viterbi token count, Viterbi score and marginal log probability of each node's prefix."""
    index, lengths, scores = piece_trie.pieces_before(trie.data, trie.ends, trie.depths)
    sources = np.where(
        lengths < trie.depths[index], trie.node_at[trie.ends[index] - lengths - 1], 0
    )
    piece_offsets = arrays.run_bounds(index)
    n_tokens, best_log_prob, log_prob = np.zeros((3, len(trie.ends) + 1))
    for start, end in pairwise(arrays.run_bounds(trie.depths).tolist()):
        nodes = slice(start + 1, end + 1)
        pieces = slice(piece_offsets[start], piece_offsets[end])
        source = sources[pieces]
        score = scores[pieces]
        group_offsets = piece_offsets[start:end] - pieces.start
        candidates = best_log_prob[source] + score
        best_log_prob[nodes] = np.maximum.reduceat(candidates, group_offsets)
        is_best = candidates == best_log_prob[index[pieces] + 1]
        n_tokens[nodes] = (
            np.minimum.reduceat(
                np.where(is_best, n_tokens[source], np.inf), group_offsets
            )
            + 1
        )
        log_prob[nodes] = np.logaddexp.reduceat(log_prob[source] + score, group_offsets)
    return n_tokens, best_log_prob, log_prob


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened pre-tokens of all texts and the number of pre-tokens per text."""
    data, offsets = arrays.flatten_bytes(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + arrays.sizes_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_other_whitespace = (data >= ord("\t")) & (data <= ord("\r"))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~is_space[:-1]
        | is_other_whitespace[1:]
        | is_other_whitespace[:-1]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, bounds), np.diff(np.searchsorted(bounds, offsets))


def _terminal_values(
    distinct_strings: pa.Array, piece_trie: _ReversedPieceTrie
) -> np.ndarray:
    """Return the three :func:`_forward` results for each string, building one trie per batch of sorted strings."""
    order = pc.sort_indices(distinct_strings).to_numpy()
    values = np.empty((3, len(distinct_strings)))
    for start, end in arrays.portions(
        pc.binary_length(distinct_strings).to_numpy()[order], TRIE_BYTES
    ):
        trie = _PrefixTrie(distinct_strings.take(order[start:end]))
        values[:, order[start:end]] = [
            node_values[trie.terminals] for node_values in _forward(trie, piece_trie)
        ]
    return values


def _count_tokens(texts: pa.Array, piece_trie: _ReversedPieceTrie) -> pa.Array:
    pre_tokens, n_pre_tokens = _pre_tokenize(texts)
    encoded = pre_tokens.dictionary_encode()
    text_indices = np.repeat(np.arange(len(texts)), n_pre_tokens)
    n_tokens, best_log_prob, log_prob = (
        np.bincount(
            text_indices, values[encoded.indices.to_numpy()], len(texts)
        ).astype(float)
        for values in _terminal_values(encoded.dictionary, piece_trie)
    )
    return arrays.struct_array(
        n_pre_tokens=n_pre_tokens,
        n_tokens=n_tokens.astype(np.int64),
        best_log_prob=best_log_prob,
        log_prob=log_prob,
    )
