"""Align the output of two tokenizers, A and B, on the same texts for cross-tokenizer distillation.

Each tokenizer produces a sorted list of token end offsets in bytes. The shorter list is located in the longer one by
galloping search. Shared offsets split the tokens into *groups* that cover the same bytes, and the ranks of a token's
boundaries in the other list give the range of tokens it overlaps, its *links*. Each task aligns the distinct chunks in
a slice of documents once and reassembles the documents from them, so neither text nor tokens are shuffled.

A space is prepended to each text for both tokenizers. Null and empty texts have no tokens, nor do texts that fail to
round-trip through either tokenizer. Each row is aligned independently and counts as a separate document, so duplicate
rows and null ids are preserved. Other columns are ignored. Long texts are not truncated. Empty input produces empty
output.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemlake.llm import arrays
from itemlake.llm.corpus import unique_column_name
from itemlake.llm.galloping import mutual_ranks
from itemlake.llm.texts import dictionary_encode_lists, split_into_chunks, text_slices
from itemlake.llm.tokenizer_files import Tokenizer, Tokens
from itemlake.scratch import materialize, materialize_measured

SLICE_BYTES = 48 * 2**20
CHUNKS_PER_PART = 2**14
# Broadcast at most this many of the most frequent id pairs. The rest use a shuffle join.
BROADCAST_PAIRS = 2**20

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_cuts", "b_cuts", "first_b", "last_b")
SUMMARY_TYPES = dict.fromkeys(("n_a", "n_b", "n_groups"), "long") | {
    "groups_sha256": "string",
    "pairs": "array<struct<a_id: int, b_id: int, n_links: int>>",
}
SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


def align_tokens(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, token ids (``a_ids`` and ``b_ids``), alignment groups and links.

    Group ``g`` ends after ``a_cuts[g]`` tokens of A and ``b_cuts[g]`` of B. Token ``i`` of A overlaps B tokens
    ``first_b[i]`` through ``last_b[i]`` (zero-based). Chunks are deduplicated within each ``slice_bytes`` of text.
    """
    return _map_alignments(
        docs,
        a,
        b,
        slice_bytes,
        lambda aligned: aligned,
        dict.fromkeys(ALIGNMENT_COLUMNS, "array<int>"),
    )


def summarise_alignments(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Summarise each :func:`align_tokens` row in the task that computes it, as alignments are far larger than the text.

    ``n_a``, ``n_b`` and ``n_groups`` are token and group counts. ``groups_sha256`` is the hash of the groups serialised
    as ``a1,a2|b1;a3|b2,b3``, or '' if there are none. ``pairs`` lists each linked ``a_id`` and ``b_id`` with its
    ``n_links``.
    """

    def summarise(aligned: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, a_ids, b_ids, a_cuts, b_cuts, first_b, last_b = aligned.columns
        sizes = (
            pc.list_value_length(lists).cast(pa.int64())
            for lists in (a_ids, b_ids, a_cuts)
        )
        digests = _hash_groups(a_ids, b_ids, a_cuts, b_cuts)
        pairs = _count_pairs(a_ids, b_ids, first_b, last_b)
        return pa.record_batch(
            [doc_ids, *sizes, digests, pairs], ["doc_id", *SUMMARY_TYPES]
        )

    return _map_alignments(docs, a, b, slice_bytes, summarise, SUMMARY_TYPES)


def pair_counts(summaries: DataFrame) -> DataFrame:
    """Build the vocabulary mapping from the ``pairs`` column of :func:`summarise_alignments`.

    For each ``a_id`` and ``b_id``, ``n_docs`` is the pair's document frequency and ``is_best`` marks the most frequent
    pair for that ``a_id``, including ties.
    """
    counts = (
        summaries.select(F.inline("pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("n_docs"))
    )
    return counts.withColumn(
        "is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def score_links(
    summaries: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS
) -> DataFrame:
    """Replace the ``pairs`` column of :func:`summarise_alignments` with scores based on corpus-wide link frequency.

    ``n_links`` counts a row's links, ``n_best`` counts those that are the best match for their A id, and ``count_sum``
    sums their ``n_docs``. Pairs with more than ``1 / broadcast_pairs`` of the total count use a broadcast join. Only
    the remaining pairs are shuffled, and none of them is frequent enough to cause skew.
    """
    row_id_col = unique_column_name(summaries, "row")
    indexed = materialize(
        summaries.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    pair_key = (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias(
        "pair"
    )
    counts, metrics = materialize_measured(
        pair_counts(indexed).select(pair_key, "n_docs", "is_best"),
        total=F.sum("n_docs"),
    )
    is_frequent = F.col("n_docs") > (metrics.total or 0) // broadcast_pairs

    n_links = F.col("n_links")
    scores = dict(
        zip(
            SCORE_COLUMNS,
            (
                n_links,
                n_links * F.col("is_best").cast("long"),
                n_links * F.col("n_docs"),
            ),
        )
    )
    partial_scores = materialize(
        indexed.select(F.col(row_id_col).alias("row"), F.inline("pairs"))
        .select("row", pair_key, n_links.cast("long"))
        .join(F.broadcast(counts.filter(is_frequent)), "pair", "left")
        .groupBy("row", F.when(F.col("n_docs").isNull(), F.col("pair")).alias("pair"))
        .agg(*(F.sum(score).alias(name) for name, score in scores.items()))
    )
    rare_scores = (
        partial_scores.join(counts.filter(~is_frequent), "pair")
        .withColumns(scores)
        .select(partial_scores.columns)
    )
    totals = (
        partial_scores.filter("pair IS NULL")
        .union(rare_scores)
        .groupBy(F.col("row").alias(row_id_col))
    )
    totals = totals.agg(*(F.sum(name).alias(name) for name in SCORE_COLUMNS))
    return (
        indexed.drop("pairs", *SCORE_COLUMNS)
        .join(totals, row_id_col, "left")
        .drop(row_id_col)
        .fillna(0, SCORE_COLUMNS)
    )


def _map_alignments(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    slice_bytes: int,
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    output_types: dict[str, str],
) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield from map(postprocess, _align_slice(batch[row_slice], a, b))

    fields_ddl = ", ".join(
        [docs.schema["doc_id"].simpleString(), *map(":".join, output_types.items())]
    )
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        align_batches, f"struct<{fields_ddl}>"
    )


def _align_slice(
    docs: pa.RecordBatch, a: Tokenizer, b: Tokenizer
) -> Iterator[pa.RecordBatch]:
    slices = text_slices(docs["text"])
    chunks, chunk_ids = dictionary_encode_lists(
        split_into_chunks(_prepend_space(docs["text"][row_slice]))
        for row_slice in slices
    )
    aligned = _AlignedChunks(chunks, a, b)
    for row_slice in slices:
        yield pa.record_batch(
            [docs["doc_id"][row_slice], *aligned.gather(chunk_ids[row_slice])],
            ["doc_id", *ALIGNMENT_COLUMNS],
        )


def _prepend_space(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    has_text = np.diff(offsets) > 0
    return arrays.binary_array(
        np.insert(data, offsets[:-1][has_text], ord(" ")),
        offsets + arrays.sizes_to_offsets(has_text),
    )


class _AlignedChunks:
    """Concatenated alignments of distinct chunks. Only chunks that round-trip (``faithful``) have tokens."""

    def __init__(self, chunks: pa.Array, a: Tokenizer, b: Tokenizer):
        starts = range(0, max(len(chunks), 1), CHUNKS_PER_PART)
        batches = (
            _align_chunks(chunks[start : start + CHUNKS_PER_PART], a, b)
            for start in starts
        )
        self.faithful, a_ids, n_a, b_ids, n_b, self.last_b, self.ends_group = map(
            np.concatenate, zip(*batches)
        )
        self.a = Tokens(a_ids, arrays.sizes_to_offsets(n_a))
        self.b = Tokens(b_ids, arrays.sizes_to_offsets(n_b))

    def gather(self, doc_chunks: pa.ListArray) -> list[pa.Array]:
        """Assemble the :func:`align_tokens` columns for documents given as lists of chunk ids."""
        chunk_ids, chunk_offsets = _flatten_with_offsets(doc_chunks)
        n_invalid = np.diff(
            arrays.sizes_to_offsets(~self.faithful[chunk_ids])[chunk_offsets]
        )
        in_valid_doc = np.repeat(n_invalid == 0, np.diff(chunk_offsets))
        n_a, n_b = (
            (tokens.offsets[chunk_ids + 1] - tokens.offsets[chunk_ids]) * in_valid_doc
            for tokens in (self.a, self.b)
        )
        a_chunk_idx, a_idx = arrays.expand_ranges(self.a.offsets[chunk_ids], n_a)
        _, b_idx = arrays.expand_ranges(self.b.offsets[chunk_ids], n_b)
        b_chunk_offsets = arrays.sizes_to_offsets(n_b)
        a_offsets = arrays.sizes_to_offsets(n_a)[chunk_offsets]
        b_offsets = b_chunk_offsets[chunk_offsets]

        b_shift = b_chunk_offsets[:-1] - np.repeat(
            b_offsets[:-1], np.diff(chunk_offsets)
        )
        last_b = self.last_b[a_idx] + b_shift[a_chunk_idx]
        ends_group = self.ends_group[a_idx]
        _, a_positions = arrays.expand_ranges(0, np.diff(a_offsets))
        first_b = np.where(a_positions > 0, np.roll(last_b + ends_group, 1), 0)
        group_offsets = arrays.sizes_to_offsets(ends_group)[a_offsets]
        columns = [
            (a_offsets, self.a.ids[a_idx]),
            (b_offsets, self.b.ids[b_idx]),
            (group_offsets, a_positions[ends_group] + 1),
            (group_offsets, last_b[ends_group] + 1),
            (a_offsets, first_b),
            (a_offsets, last_b),
        ]
        return [
            arrays.list_array(offsets, values.astype(np.int32))
            for offsets, values in columns
        ]


def _align_chunks(
    chunks: pa.Array, a: Tokenizer, b: Tokenizer
) -> tuple[np.ndarray, ...]:
    """Tokenize and align a batch of chunks.

    Returns the round-trip mask, the token ids and per-chunk counts for A and B, and, for each A token, the index within
    its chunk of the last B token it overlaps and whether it ends a group.
    """
    texts = [
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]
    encoded = a.encode(texts), b.encode(texts)
    is_valid = _round_trips(a, encoded[0], chunks) & _round_trips(b, encoded[1], chunks)
    a_tokens, b_tokens = (
        Tokens(
            ids[np.repeat(is_valid, np.diff(offsets))],
            arrays.sizes_to_offsets(np.diff(offsets) * is_valid),
        )
        for ids, offsets in encoded
    )
    ranks, ends_group = mutual_ranks(
        _token_end_offsets(a, a_tokens),
        a_tokens.offsets,
        _token_end_offsets(b, b_tokens),
        b_tokens.offsets,
    )
    last_b = (
        ranks - np.repeat(b_tokens.offsets[:-1], np.diff(a_tokens.offsets))
    ).astype(np.int32)
    return (
        is_valid,
        a_tokens.ids,
        np.diff(a_tokens.offsets),
        b_tokens.ids,
        np.diff(b_tokens.offsets),
        last_b,
        ends_group,
    )


def _round_trips(tokenizer: Tokenizer, tokens: Tokens, chunks: pa.Array) -> np.ndarray:
    """Return whether each chunk's tokens decode back to its original bytes."""
    data, offsets = arrays.flatten_bytes(tokenizer.pieces.take(tokens.ids))
    return pc.equal(
        arrays.binary_array(data, offsets[tokens.offsets]), chunks
    ).to_numpy(zero_copy_only=False)


def _token_end_offsets(tokenizer: Tokenizer, tokens: Tokens) -> np.ndarray:
    return np.cumsum(pc.binary_length(tokenizer.pieces).to_numpy()[tokens.ids])


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _to_global_positions(
    positions: pa.ListArray, row_offsets: np.ndarray
) -> np.ndarray:
    """Convert row-relative token positions to indices into the flattened token array."""
    values, offsets = _flatten_with_offsets(positions)
    return values + np.repeat(row_offsets[:-1], np.diff(offsets))


def _count_pairs(
    a_ids: pa.Array, b_ids: pa.Array, first_b: pa.Array, last_b: pa.Array
) -> pa.Array:
    (a_flat, a_offsets), (b_flat, b_offsets) = _flatten_with_offsets(
        a_ids
    ), _flatten_with_offsets(b_ids)
    overlap_starts = _to_global_positions(first_b, b_offsets)
    n_overlaps = _to_global_positions(last_b, b_offsets) - overlap_starts + 1
    a_idx, b_idx = arrays.expand_ranges(overlap_starts, n_overlaps)
    pairs = a_flat[a_idx].astype(np.int64) << 32 | b_flat[b_idx]
    row_starts = arrays.sizes_to_offsets(n_overlaps)[a_offsets]
    for start, end in pairwise(row_starts.tolist()):
        pairs[start:end].sort()
    is_run_start = np.append(np.diff(pairs, prepend=-1) != 0, True)
    is_run_start[row_starts] = True
    bounds = np.flatnonzero(is_run_start)
    fields = {
        "a_id": pairs[bounds[:-1]] >> 32,
        "b_id": pairs[bounds[:-1]],
        "n_links": np.diff(bounds),
    }
    counts = arrays.struct_array(
        **{name: values.astype(np.int32) for name, values in fields.items()}
    )
    return arrays.list_array(np.searchsorted(bounds, row_starts), counts)


def _hash_groups(
    a_ids: pa.Array, b_ids: pa.Array, a_cuts: pa.Array, b_cuts: pa.Array
) -> pa.Array:
    (a_flat, a_offsets), (b_flat, b_offsets) = _flatten_with_offsets(
        a_ids
    ), _flatten_with_offsets(b_ids)
    group_ends = np.column_stack(
        [
            _to_global_positions(a_cuts, a_offsets),
            _to_global_positions(b_cuts, b_offsets),
        ]
    )
    sizes = np.diff(group_ends, axis=0, prepend=0).ravel()
    is_b_token = np.repeat(np.tile([False, True], len(group_ends)), sizes)
    ids = np.empty(len(is_b_token), np.int64)
    ids[~is_b_token], ids[is_b_token] = a_flat, b_flat

    # Format each id with an extra trailing digit as a placeholder for its separator.
    digits, offsets = arrays.flatten_bytes(
        pa.array(np.maximum(ids, 1) * 10).cast(pa.string())
    )
    buffer = digits.copy()
    side_ends = offsets[np.cumsum(sizes)] - 1
    buffer[offsets[:-1][ids == 0]], buffer[offsets[1:] - 1] = ord("0"), ord(",")
    buffer[side_ends[::2]], buffer[side_ends[1::2]] = ord("|"), ord(";")
    row_bounds = pairwise(offsets[a_offsets + b_offsets].tolist())
    return pa.array(
        [
            sha256(buffer[start : end - 1]).hexdigest() if start < end else ""
            for start, end in row_bounds
        ]
    )
