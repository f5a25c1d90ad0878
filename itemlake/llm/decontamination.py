"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised word n-grams (windows) are broadcast as a hash set. Each task computes a rolling hash over
the words of each document, looks up every window, and verifies each hit against the actual words to rule out hash
collisions. Documents are never shuffled. A benchmark larger than ``max_broadcast_bytes`` is split into blocks of that
size, with one scan per block.

Words are runs of letters and digits, with A-Z lower-cased. A null or empty text has no words and never matches. A
benchmark item without words produces no windows; one without an id still matches but is omitted from ``item_ids``.
Rows are processed independently, so duplicate rows and null ids are preserved. An empty benchmark matches nothing,
and empty input produces empty output.
"""

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.llm import arrays
from itemlake.llm.corpus import replace_text, unique_column_name
from itemlake.llm.texts import ALPHANUMERIC, Words, hash_words, map_text_slices
from itemlake.scratch import materialize, materialize_measured, release

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 * 2**20
# Per-window overhead in the broadcast hash set, excluding the window text and item id.
ENTRY_BYTES = 64

SPANS = (
    "array<struct<first_word: long, end_word: long, start_byte: long, end_byte: long>>"
)
HITS = f"struct<n_words: long, spans: {SPANS}, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched ``spans``, their sorted ``item_ids`` and ``n_hit`` per document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` words forms a single
    window. Spans are maximal and half-open, with zero-based word and UTF-8 byte offsets.
    """
    scanned = _with_hits(
        docs.select("doc_id", "text"), "hits", benchmark, window, max_broadcast_bytes
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned.select("doc_id", "hits.*").withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop documents that contain a benchmark window, or whose id matches a contaminated row in ``originals``.

    Checking ``originals`` catches documents where an earlier edit removed a benchmark question but left its answer.
    """
    if originals is not None:
        original_hits = find_contamination(
            originals, benchmark, window, max_broadcast_bytes
        )
        contaminated_ids = materialize(
            original_hits.filter(F.size("spans") > 0).select("doc_id")
        )
        docs = docs.join(
            contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
        )
    hits_col = unique_column_name(docs, "hits")
    scanned = _with_hits(docs, hits_col, benchmark, window, max_broadcast_bytes)
    return scanned.filter(F.size(F.col(hits_col).spans) == 0).drop(hits_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all documents with each matched span removed, from the start of its first word to the end of its last."""
    hits_col = unique_column_name(docs, "hits")
    spans = F.col(hits_col).spans
    text_bytes = F.col("text").cast("binary")
    clean_segments = F.zip_with(
        F.array_prepend(spans.end_byte, F.lit(0).cast("long")),
        F.array_append(spans.start_byte, F.length(text_bytes).cast("long")),
        lambda start, end: F.substring(
            text_bytes, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    scanned = _with_hits(docs, hits_col, benchmark, window, max_broadcast_bytes)
    return replace_text(
        scanned, F.size(spans) > 0, F.array_join(clean_segments, "")
    ).drop(hits_col)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the distinct windows per ``item_id``, as ``length`` and ``text`` with a space after each word."""
    lowered = F.translate(
        F.col("text").cast("string"), ascii_uppercase, ascii_lowercase
    )
    length = F.least(F.size("words"), F.lit(window))
    text = F.concat(F.array_join(F.slice("words", "start", "length"), " "), F.lit(" "))
    return (
        benchmark.select(
            "item_id",
            F.regexp_extract_all(lowered, F.lit(ALPHANUMERIC), 0).alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn("length", length)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .select(F.col("item_id").cast("string"), "length", text.alias("text"))
        .distinct()
    )


def _with_hits(
    docs: DataFrame,
    hits_col: str,
    benchmark: DataFrame,
    window: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    entry_bytes = F.octet_length(F.concat_ws("", "text", "item_id")) + ENTRY_BYTES
    windows, metrics = materialize_measured(
        benchmark_windows(benchmark, window), n_bytes=F.sum(entry_bytes)
    )
    n_blocks = math.ceil((metrics.n_bytes or 1) / max_broadcast_bytes)
    docs = last_materialized = docs.withColumn(
        hits_col, F.struct(F.lit(0), F.array(), F.array()).cast(HITS)
    )
    for block in range(n_blocks):
        if block:
            # Materialize each scan before starting the next, so executors hold only one block in memory at a time.
            docs = materialize(docs)
            release(last_materialized)
            last_materialized = docs
        block_windows = windows.filter(
            F.pmod(F.xxhash64("text", "item_id"), F.lit(n_blocks)) == block
        )
        docs = docs.withColumn(
            hits_col, _build_scan_column(block_windows, F.col(hits_col))
        )
    return docs


def _build_scan_column(windows: DataFrame, prev_hits: Column) -> Column:
    entries = (
        windows.groupBy("text", "length")
        .agg(F.collect_list("item_id").alias("item_ids"))
        .withColumn("hash", map_text_slices(_whole_text_hashes, "long"))
        .toArrow()
        .sort_by("hash")
        .combine_chunks()
    )
    # A sparse boolean prefilter rejects most windows in one memory access, before the binary search over the hashes.
    prefilter = np.zeros(16 << len(entries).bit_length(), bool)
    prefilter[entries["hash"].to_numpy() & (len(prefilter) - 1)] = True
    hash_set = windows.sparkSession.sparkContext.broadcast(
        (entries, prefilter, entries["length"].unique().to_pylist())
    )
    return map_text_slices(
        lambda texts, hits: _scan(texts, hits, *hash_set.value), HITS, prev_hits
    )


def _window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    n_windows = max(len(word_hashes) - length + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        hashes = (
            hashes * arrays.ODD_MULTIPLIER + word_hashes[offset : offset + n_windows]
        )
    return hashes.view(np.int64)


def _whole_text_hashes(texts: pa.Array) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    word_hashes = hash_words(words.spaced())
    hashes = np.zeros(len(texts), np.int64)
    for length in np.unique(words.counts):
        rows = np.flatnonzero(words.counts == length)
        hashes[rows] = _window_hashes(word_hashes, length)[words.first[rows]]
    return pa.array(hashes)


def _scan(
    texts: pa.Array,
    prev_hits: pa.StructArray,
    entries: pa.Table,
    prefilter: np.ndarray,
    lengths: list,
) -> pa.Array:
    """Find the hits for ``entries`` in each text and merge them with the hits from previous blocks."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    first_words, entry_indices = _find_verified_hits(words, entries, prefilter, lengths)

    item_ids = [set(ids) for ids in prev_hits.field("item_ids").to_pylist()]
    rows, row_entries = np.unique(
        np.stack((words.owner[first_words], entry_indices)), axis=1
    )
    for row, ids in zip(
        rows.tolist(), entries["item_ids"].take(row_entries).to_pylist()
    ):
        item_ids[row].update(ids)

    prev_spans = prev_hits.field("spans").flatten()
    prev_base = np.repeat(words.first[:-1], prev_hits.field("spans").value_lengths())
    starts, ends = arrays.merge_spans(
        np.append(first_words, prev_spans.field("first_word").to_numpy() + prev_base),
        np.append(
            first_words + entries["length"].to_numpy()[entry_indices],
            prev_spans.field("end_word").to_numpy() + prev_base,
        ),
        walls=words.first,
    )
    word_base = words.first[words.owner[starts]]
    byte_base = words.text_starts[words.owner[starts]]
    spans = arrays.struct_array(
        first_word=starts - word_base,
        end_word=ends - word_base,
        start_byte=words.starts[starts] - byte_base,
        end_byte=words.ends[ends - 1] - byte_base,
    )
    return arrays.struct_array(
        n_words=words.counts,
        spans=arrays.list_array(np.searchsorted(starts, words.first), spans),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
    )


def _find_verified_hits(
    words: Words, entries: pa.Table, prefilter: np.ndarray, lengths: list
) -> np.ndarray:
    """Return a 2 x N array with the first word index and the ``entries`` index of every window match."""
    spaced = words.spaced()
    word_hashes, (data, offsets) = hash_words(spaced), arrays.flatten_bytes(spaced)
    text_bytes = data.tobytes()
    entry_hashes = entries["hash"].to_numpy()
    hits = [np.zeros((2, 0), np.int64)]
    for length in lengths:
        hashes = _window_hashes(word_hashes, length)
        starts = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
        starts = starts[words.fits(starts, length)]
        low, high = (
            np.searchsorted(entry_hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        candidates, entry_indices = arrays.expand_ranges(low, high - low)
        starts, expected = (
            starts[candidates],
            entries["text"].take(entry_indices).cast(pa.binary()).to_numpy(),
        )
        is_match = [
            text_bytes[a:b] == text
            for a, b, text in zip(offsets[starts], offsets[starts + length], expected)
        ]
        hits.append(np.stack((starts, entry_indices))[:, np.array(is_match, bool)])
    return np.concatenate(hits, axis=1)
