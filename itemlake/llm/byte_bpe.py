"""Byte-level BPE encoding and decoding with Spark higher-order functions, producing the same token ids as tiktoken.

Each task splits a slice of documents into words and deduplicates them. Spark applies the merges to each distinct word
in rank order, using a literal map for rank lookups, then reassembles each document from the token ids of its words.
Decoding looks up token bytes in a literal array and concatenates them. There is no shuffle, and each distinct word is
encoded once per slice.

Null or empty text yields no tokens. Special token strings are treated as ordinary text. Merges of equal rank are
applied left to right. Rows are encoded independently, so duplicate rows and null ids are preserved, and other columns
are ignored. Long words are merged in segments, with identical results. Empty input yields no rows.
Letter and digit classes come from the ``regex`` module, which may support a newer Unicode version than tiktoken.
"""

import json
import os
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.llm import arrays
from itemlake.llm.texts import dictionary_encode_lists, split_into_chunks, text_slices

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that GPT-2 style vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A chunk matching this pattern is a single word under SPLIT_PATTERN.
_PLAIN_WORD = r"^ ?[A-Za-z]+$"

SLICE_BYTES = 48 * 2**20
SPLIT_BYTES = 2**20
# Long words are merged in segments of this many bytes, each overlapping the last few tokens already encoded.
SEGMENT_BYTES = 128
REOPENED_TOKENS = 8

# While merging, each token is bit-packed into a long, called a *cell*: the rank of merging it with the previous token,
# its position, and its id. The minimum cell of a word therefore identifies the next merge and its position.
_PLACE_SHIFT, _RANK_SHIFT = 20, 43
_MAX_ID = 2**_PLACE_SHIFT - 1
_MAX_PLACE = 2 ** (_RANK_SHIFT - _PLACE_SHIFT) - 1
_ONE_PLACE = 1 << _PLACE_SHIFT
_PLACE_BITS = _MAX_PLACE << _PLACE_SHIFT
_NO_MERGE = _MAX_ID << _RANK_SHIFT
_SLOT_STRIDE = 40503


@dataclass(frozen=True)
class BytePairVocabulary:
    """Maps each token to its rank, which is also its id. All 256 bytes must be tokens so any text can be encoded."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if missing := [byte for byte in range(256) if bytes([byte]) not in self.ranks]:
            raise ValueError(f"the vocabulary has no piece for the bytes {missing}")
        if max(self.ranks.values()) >= _MAX_ID:
            raise ValueError(f"ranks must be below {_MAX_ID}")
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairVocabulary":
        """Load a file with one base64 token and its rank per line, by default from the ``TOKENIZER_DIR`` directory."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as file:
            entries = filter(None, map(bytes.split, file))
            return cls(
                {b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    @property
    def n_slots(self) -> int:
        """The smallest power of two greater than every token id."""
        return 1 << max(self.ranks.values()).bit_length()

    def rank_map(self) -> Column:
        """Build a literal lookup from each mergeable token pair to its rank, packed as the right token's cell.

        Spark map lookups are linear scans, so pairs are hashed into small per-bucket maps keyed by the left id.
        """
        buckets = [{} for _ in range(self.n_slots)]
        for token, rank in self.ranks.items():
            for split_pos in range(1, len(token)):
                left = self.ranks.get(token[:split_pos])
                right = self.ranks.get(token[split_pos:])
                if left is not None and right is not None:
                    buckets[(left * _SLOT_STRIDE ^ right) % len(buckets)][left] = (
                        rank << _RANK_SHIFT | right
                    )
        # Binding the JSON defers parsing to the tasks, which is faster than sending them the parsed maps.
        parsed = _bind(
            _json(buckets), lambda text: F.from_json(text, "array<map<string, long>>")
        )
        return parsed.cast("array<map<long, long>>")

    def piece_array(self) -> Column:
        """Build a literal array of token bytes indexed by token id, with null for unused ids."""
        tokens = {rank: b64encode(token).decode() for token, rank in self.ranks.items()}
        return F.from_json(
            _json([tokens.get(rank) for rank in range(max(tokens) + 1)]),
            "array<binary>",
        )


def encode(
    docs: DataFrame, vocab: BytePairVocabulary, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document. Words are deduplicated per ``slice_bytes`` of text."""

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], slice_bytes):
                yield _dictionary_encode_words(batch[rows], vocab)

    def encode_words(rank_map: Column) -> Column:
        def merge(word: Column) -> Column:
            return _bind(
                word.cast("array<long>"),
                lambda byte_ids: _apply_merges(byte_ids, rank_map, vocab.n_slots),
            )

        def encode_word(word: Column) -> Column:
            ids = F.when(
                F.size(word) > SEGMENT_BYTES,
                _apply_merges_in_segments(word, merge, vocab.piece_array()),
            )
            return F.coalesce(ids, merge(word))

        return F.transform("words", encode_word)

    def assemble_docs(encoded_words: Column) -> Column:
        def assemble_doc(doc: Column) -> Column:
            ids = F.flatten(
                F.transform(
                    doc.word_numbers, lambda word_index: encoded_words[word_index]
                )
            )
            return F.struct(doc.doc_id.alias("doc_id"), ids.alias("ids"))

        return F.transform("docs", assemble_doc)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    slices = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        pretokenize,
        f"words array<array<int>>, docs array<struct<doc_id: {id_type}, word_numbers: array<int>>>",
    )
    return slices.select(
        F.inline(_bind(_bind(vocab.rank_map(), encode_words), assemble_docs))
    )


def decode(ids: Column | str, vocab: BytePairVocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array yields empty bytes; a null or unknown id becomes U+FFFD."""
    # array_join only accepts strings, but casts to and from binary preserve the bytes even if they are invalid UTF-8.
    tokens = F.transform(ids, lambda token_id: F.get(vocab.piece_array(), token_id))
    joined = F.array_join(tokens.cast("array<string>"), "", "\ufffd")
    return F.coalesce(joined, F.lit("")).cast("binary")


def _dictionary_encode_words(
    docs: pa.RecordBatch, vocab: BytePairVocabulary
) -> pa.RecordBatch:
    """Return one row holding the distinct ``words``, as runs of byte ids, and each document as indices into them.

    The default pattern never matches across chunks, so it only needs to run on the distinct chunks.
    """
    texts = docs["text"]
    find_words = regex.compile(vocab.pattern).findall
    is_default_pattern = vocab.pattern == SPLIT_PATTERN

    def split_texts(text_batch: pa.Array) -> pa.ListArray:
        if is_default_pattern:
            return split_into_chunks(text_batch)
        return arrays.list_array(
            np.arange(len(text_batch) + 1), text_batch.cast(pa.binary()).fill_null(b"")
        )

    def split_chunks(chunks: pa.Array) -> pa.ListArray:
        is_plain = (
            pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & is_default_pattern
        )
        words, counts = [], []
        for chunk in chunks.filter(~is_plain).to_numpy(zero_copy_only=False):
            words += (matches := find_words(chunk.decode(errors="replace")))
            counts.append(len(matches))
        plain = chunks.filter(is_plain)
        word_lists = arrays.list_array(
            arrays.sizes_to_offsets([1] * len(plain) + counts),
            pa.concat_arrays([plain, pa.array(words, pa.binary())]),
        )
        return word_lists.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

    distinct, doc_chunks = _split_distinct(texts, split_texts)
    distinct, chunk_words = _split_distinct(distinct, split_chunks)
    distinct, word_runs = _split_distinct(
        distinct, lambda words: _initial_token_runs(words, vocab.ranks)
    )
    chunk_runs = _expand_list_indices(chunk_words, word_runs)
    word_indices = pa.concat_arrays(
        [
            _expand_list_indices(doc_chunks[rows], chunk_runs)
            for rows in text_slices(texts)
        ]
    )
    packed_ids, offsets = arrays.flatten_bytes(distinct)
    columns = {
        "words": arrays.list_array(offsets // 4, packed_ids.view(np.int32)),
        "docs": arrays.struct_array(doc_id=docs["doc_id"], word_numbers=word_indices),
    }
    return pa.record_batch(
        {
            name: arrays.list_array([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _split_distinct(
    values: pa.Array, split_fn: Callable[[pa.Array], pa.ListArray]
) -> tuple[pa.Array, pa.ListArray]:
    """Split and dictionary-encode the values, returning the distinct parts and each value's indices into them."""
    encoded = dictionary_encode_lists(
        split_fn(values[rows]) for rows in text_slices(values, SPLIT_BYTES)
    )
    # Arrow's memory pool retains freed memory, which the executor heap needs while applying merges.
    pa.default_memory_pool().release_unused()
    return encoded


def _expand_list_indices(outer: pa.ListArray, inner: pa.ListArray) -> pa.ListArray:
    """Replace each index in the ``outer`` lists with the values of the corresponding ``inner`` list."""
    gathered = inner.take(outer.flatten())
    offsets = outer.offsets.to_numpy()
    return arrays.list_array(
        gathered.offsets.take(offsets - offsets[0]), gathered.values
    )


def _initial_token_runs(words: pa.Array, ranks: Mapping[bytes, int]) -> pa.ListArray:
    """Convert each word to runs of packed byte ids, splitting at boundaries that no token can span.

    A word that is already in the vocabulary maps directly to its token, regardless of what merging would produce.
    """
    tokens = pa.array(list(ranks), pa.binary())
    data, offsets = arrays.flatten_bytes(words)
    ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)[data]
    is_run_start = ~_mergeable_byte_mask(data, tokens)
    is_run_start[offsets[offsets < len(data)]] = True
    whole_word_ids = pa.array(ranks.values(), pa.int32()).take(
        pc.index_in(words, tokens)
    )
    in_vocab = whole_word_ids.is_valid().to_numpy(zero_copy_only=False)
    ids[offsets[:-1][in_vocab]] = whole_word_ids.drop_null()
    keep_mask = is_run_start | np.repeat(~in_vocab, np.diff(offsets))
    ids = ids[keep_mask]
    run_starts = np.flatnonzero(is_run_start[keep_mask])
    runs = arrays.binary_array(ids, 4 * np.append(run_starts, len(ids))).cast(
        pa.binary()
    )
    return arrays.list_array(arrays.sizes_to_offsets(is_run_start)[offsets], runs)


def _mergeable_byte_mask(data: np.ndarray, tokens: pa.Array) -> np.ndarray:
    """Flag bytes that may merge with the previous byte: the pair is a token, or part of a trigram found in one."""

    def pack_trigrams(values: np.ndarray) -> np.ndarray:
        values = np.append(values, [0, 0]).astype(np.int32)
        return values[:-2] << 16 | values[1:-1] << 8 | values[2:]

    flat, offsets = arrays.flatten_bytes(tokens)
    n_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(flat))
    trigrams = pack_trigrams(flat)
    is_bigram = np.zeros(2**16, bool)
    is_trigram = np.zeros(2**24, bool)
    (
        is_bigram[trigrams[offsets[:-1][np.diff(offsets) == 2]] >> 8],
        is_trigram[trigrams[n_left >= 3]],
    ) = (True, True)
    data_trigrams = pack_trigrams(data)
    is_mergeable = np.zeros(len(data) + 2, bool)
    is_mergeable[2:] = is_trigram[data_trigrams]
    is_mergeable[1:-1] |= is_mergeable[2:] | is_bigram[data_trigrams >> 8]
    return is_mergeable[:-2]


def _apply_merges(word: Column, rank_map: Column, n_slots: int) -> Column:
    """Apply BPE merges to a word's bytes, taking the lowest-ranked merge at each step.

    Each step removes the minimum cell and updates its two neighbours. It uses filter and transform rather than slice
    and concat, because Spark re-boxes every value on each slice and concat.
    """

    def pack_cell(left: Column, right: Column, pos_bits: Column) -> Column:
        """Build the cell for token ``right`` (an id or its previous cell) when preceded by token id ``left``."""
        entry = F.try_element_at(
            rank_map[(left * _SLOT_STRIDE).bitwiseXOR(right).bitwiseAND(n_slots - 1)],
            left,
        )
        return F.coalesce(
            entry, right.bitwiseAND(_MAX_ID).bitwiseOR(_NO_MERGE)
        ).bitwiseOR(pos_bits)

    def merge_at(
        cells: Column, min_cell: Column, pos: Column, prev_pos: Column
    ) -> Column:
        merged_id = F.shiftright(min_cell, _RANK_SHIFT)
        pos_bits = min_cell.bitwiseAND(_PLACE_BITS)
        merged_cell = pack_cell(
            F.get(cells, prev_pos - 1).bitwiseAND(_MAX_ID),
            merged_id,
            pos_bits - _ONE_PLACE,
        )

        def update_cell(cell: Column, index: Column) -> Column:
            neighbour = _if(
                index < pos, merged_cell, pack_cell(merged_id, cell, pos_bits)
            )
            return _if(
                index < prev_pos, cell, _if(index > pos, cell - _ONE_PLACE, neighbour)
            )

        return F.transform(F.filter(cells, lambda cell: cell > min_cell), update_cell)

    def merge_best_pair(cells: Column, _: Column) -> Column:
        def merge_if_possible(min_cell: Column) -> Column:
            merge_pos = (
                F.shiftright(min_cell, _PLACE_SHIFT).bitwiseAND(_MAX_PLACE).cast("int")
            )
            merged = _bind(
                merge_pos,
                lambda pos: _bind(
                    pos - 1, lambda prev: merge_at(cells, min_cell, pos, prev)
                ),
            )
            return _if(min_cell < _NO_MERGE, merged, cells)

        return _bind(F.array_min(cells), merge_if_possible)

    def init_cell(byte_id: Column, pos: Column) -> Column:
        return pack_cell(
            F.get(word, pos - 1), byte_id, F.shiftleft(pos.cast("long"), _PLACE_SHIFT)
        )

    cells = F.aggregate(word, F.transform(word, init_cell), merge_best_pair)
    return F.transform(cells, lambda cell: cell.bitwiseAND(_MAX_ID).cast("int"))


def _apply_merges_in_segments(
    word: Column, merge_fn: Callable[[Column], Column], token_bytes: Column
) -> Column:
    """Return the ids of :func:`_apply_merges` without its quadratic cost, or null if a boundary check fails.

    A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair. The tokens
    before a segment therefore remain valid as long as merging the segment leaves the first overlap token unchanged.
    """

    def merge_segment(ids: Column, start: Column) -> Column:
        n_prefix = F.greatest(F.size(ids) - REOPENED_TOKENS, F.lit(0))
        overlap_ids = F.slice(ids, n_prefix + 1, REOPENED_TOKENS)
        n_overlap_bytes = F.aggregate(
            overlap_ids, F.lit(0), lambda acc, token: acc + F.length(token_bytes[token])
        )
        segment = F.slice(
            word, start - n_overlap_bytes + 1, n_overlap_bytes + SEGMENT_BYTES
        )

        def append_if_valid(new_ids: Column) -> Column:
            return F.when(
                (n_prefix == 0) | (new_ids[0] == ids[n_prefix]),
                F.concat(F.slice(ids, 1, n_prefix), new_ids),
            )

        return _bind(merge_fn(segment), append_if_valid)

    starts = F.sequence(F.lit(0), F.size(word) - 1, F.lit(SEGMENT_BYTES))
    return F.aggregate(starts, F.array().cast("array<int>"), merge_segment)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A plain column would be re-evaluated inside every lambda."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Call SQL's ``if``, which is faster than ``when`` in interpreted mode."""
    return F.call_function("if", condition, then, otherwise)


def _json(values: list) -> Column:
    return F.lit(json.dumps(values, separators=(",", ":")))
