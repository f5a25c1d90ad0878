"""Exact substring deduplication across documents, using suffix arrays built by bucket-pointer refinement.

A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller
``doc_id``. Windows are matched against the original input and never cross document boundaries. The result is exact:
hashes are only used for partitioning, and the suffix sort compares the actual bytes.

A global suffix array would shuffle many bytes per byte of text. Instead, documents are partitioned into *shards*, and
suffixes into *buckets* by the anchor of their window (see :mod:`itemlake.llm.text_shard`):

1. Count the anchors in each shard, then find those in each bucket that occur in more than one shard.
2. Deduplicate these anchors' segments within each shard and shuffle them to buckets. Sort each bucket's suffixes to
   find windows that occur in an earlier document. To limit skew, a hot anchor's windows are partitioned by content.
3. Sort the suffixes that may be duplicated within each shard, and remove the duplicate spans from its texts.

Each step shuffles one row of arrays per shard-bucket pair, and all three steps reuse the same shuffle of the texts.

Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and a null id is
treated as the largest. Duplicate rows are preserved. Empty input produces empty output.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemlake.llm import arrays
from itemlake.llm.bucket_refinement import Q_GRAM, bucket_pointers
from itemlake.llm.corpus import (
    group_count,
    replace_text,
    explode_copies,
    unique_column_name,
)
from itemlake.llm.text_shard import Segments, TextShard
from itemlake.llm.texts import NON_SPACE, byte_class
from itemlake.scratch import materialize, materialize_measured, release

MIN_BYTES = 50
SHARD_BYTES = 4 * 2**20
HOT_ANCHOR_THRESHOLD = 16_384
SORT_BYTES = 2**17
# Identical rows are salted once their total size exceeds this fraction of a shard.
CROWD_SHARE = 0.25

ANCHORS_SCHEMA = "bucket long, shard long, anchors array<int>, counts array<int>"
SEGMENTS_SCHEMA = (
    "bucket long, shard long, anchors array<int>, starts array<int>, counts array<int>, doc_ids array<long>, "
    "texts binary"
)
WINDOWS_SCHEMA = "shard long, starts array<int>, counts array<int>"
DEDUP_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)

Spans = tuple[np.ndarray, np.ndarray]
SpanAdjuster = Callable[[TextShard, np.ndarray, np.ndarray], Spans]


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, duplicate ``spans`` and remaining bytes (``kept``).

    Spans are maximal half-open byte ranges. ``shard_bytes`` and ``hot_anchor`` (the segment count above which an anchor
    is treated as a hot key) affect performance only.
    """
    result = _deduplicate_substrings(
        docs.select("doc_id", "text"), min_bytes, shard_bytes, hot_anchor
    )
    return result.select(
        "others.doc_id",
        "n_bytes",
        "spans",
        F.coalesce("kept", F.lit(b"")).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_words: bool = False,
    min_words: int = 1,
) -> DataFrame:
    """Remove duplicate substrings from the documents, expanding each span to character boundaries.

    With ``whole_words``, a word is removed only if all its bytes are duplicates, and whitespace before a removed span
    is preserved so that words are never split or merged. Documents reduced to fewer than ``min_words`` words are
    dropped. Documents with nothing to remove are returned unchanged.
    """
    changed_col = unique_column_name(docs, "changed")
    result = _deduplicate_substrings(
        docs,
        min_bytes,
        SHARD_BYTES,
        HOT_ANCHOR_THRESHOLD,
        _align_to_words if whole_words else _align_to_characters,
    ).select(
        F.col("others").withField("text", F.col("kept").cast("string")).alias("doc"),
        (F.size("spans") > 0).alias(changed_col),
    )
    has_min_words = F.col("text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
    result = result.select("doc.*", changed_col).where(
        ~F.col(changed_col) | has_min_words
    )
    return replace_text(result, F.col(changed_col), F.col("text")).drop(changed_col)


def _deduplicate_substrings(
    docs: DataFrame,
    width: int,
    shard_bytes: int,
    hot_anchor: int,
    adjust_spans: SpanAdjuster | None = None,
) -> DataFrame:
    if width < 2 * Q_GRAM:
        raise ValueError(f"min_bytes must be at least {2 * Q_GRAM}")
    sharded, n_groups = _assign_shards(docs, width, shard_bytes)

    def build_shard(table: pa.Table) -> TextShard:
        return TextShard(table, width, n_groups)

    shards = sharded.groupBy("shard")
    anchors = shards.applyInArrow(
        lambda table: _count_anchors(build_shard(table)), ANCHORS_SCHEMA
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        lambda table: _find_shared_anchors(table, hot_anchor), ANCHORS_SCHEMA
    )
    segments = (
        _realias_shards(sharded)
        .cogroup(shared_anchors.groupBy("shard"))
        .applyInArrow(
            lambda table, anchor_table: _emit_segments(
                build_shard(table), anchor_table, hot_anchor
            ),
            SEGMENTS_SCHEMA,
        )
    )
    duplicates = segments.groupBy("bucket").applyInArrow(
        lambda table: _find_duplicate_windows(table, width), WINDOWS_SCHEMA
    )
    # The cast is needed because Spark passes timestamps in the session time zone but only accepts them back in UTC.
    schema = StructType.fromDDL(DEDUP_RESULT_SCHEMA).add(sharded.schema["others"])
    arrow_schema = to_arrow_schema(schema)
    return (
        _realias_shards(sharded)
        .cogroup(duplicates.groupBy("shard"))
        .applyInArrow(
            lambda table, windows: _remove_spans(
                build_shard(table), windows, adjust_spans
            ).cast(arrow_schema),
            schema,
        )
    )


def _assign_shards(
    docs: DataFrame, width: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``doc_id``, binary ``text``, the ``others`` struct and ``shard``, plus the shard count.

    Rows are hash-partitioned on all columns. Identical rows that would skew a shard are salted with a copy number.
    Neither step depends on input order, so a retried task assigns the same rows to each shard.
    """
    text = F.col("text").cast("string").cast("binary")
    others = F.struct("*").withField("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), others.alias("others")
    )
    rows = rows.withColumn("digest", F.xxhash64("text", F.col("others").cast("string")))
    load = F.sum(F.zeroifnull(F.length("text")) + width).alias("load")
    loads, metrics = materialize_measured(
        rows.groupBy("digest").agg(load, F.count("*").alias("n")), load=F.sum("load")
    )
    n_shards = group_count(docs.sparkSession, metrics.load, shard_bytes)
    is_skewed = (F.col("n") > 1) & (
        F.col("load") > CROWD_SHARE * (metrics.load or 0) / n_shards
    )
    skewed_keys = materialize(loads.where(is_skewed).select("digest"))
    release(loads)

    # Compare the caller's columns as JSON, because not every data type is a valid grouping key.
    skewed_counts = (
        rows.join(skewed_keys, "digest", "left_semi")
        .groupBy("digest", "doc_id", "text", F.to_json("others").alias("spelling"))
        .agg(F.any_value("others").alias("others"), F.count("*").alias("count"))
        .drop("spelling")
    )
    salted = explode_copies(skewed_counts, "digest").withColumn(
        "digest", F.xxhash64("digest", "copy")
    )
    combined = rows.join(skewed_keys, "digest", "left_anti").unionByName(
        salted.select(rows.columns)
    )
    return (
        combined.select(
            "doc_id", "text", "others", F.pmod("digest", F.lit(n_shards)).alias("shard")
        ),
        n_shards,
    )


def _realias_shards(df: DataFrame) -> GroupedData:
    """Group by shard with fresh column references, avoiding ambiguity when cogrouping with a derived DataFrame."""
    return df.toDF(*df.columns).groupBy("shard")


def _count_anchors(shard: TextShard) -> pa.Table:
    anchors, counts = np.unique(shard.segments().anchor, return_counts=True)
    return _pack_by_bucket(shard, anchors, counts=counts.astype(np.int32))


def _find_shared_anchors(bucket: pa.Table, hot_anchor: int) -> pa.Table:
    """Return each shard's anchors that also occur in another shard, with total counts capped at ``hot_anchor + 1``."""
    anchors = _flatten_column(bucket, "anchors")
    shards = _repeat_per_value(bucket, "shard")
    codes = arrays.factorize(anchors)
    totals = np.minimum(
        np.bincount(codes, _flatten_column(bucket, "counts")), hot_anchor + 1
    ).astype(np.int32)
    is_shared = (np.bincount(codes) > 1)[codes]
    packed = _pack_by_destination(
        "shard",
        shards[is_shared],
        anchors=anchors[is_shared],
        counts=totals[codes[is_shared]],
    )
    return packed.append_column("bucket", pa.repeat(bucket["bucket"][0], len(packed)))


def _emit_segments(
    shard: TextShard, anchor_table: pa.Table, hot_anchor: int
) -> pa.Table:
    shared_anchors = _repeat_per_value(anchor_table, "bucket") << 32 | _flatten_column(
        anchor_table, "anchors"
    ).view(np.uint32)
    segments = shard.segments()
    segments = shard.without_copies(
        segments.take(_is_in(segments.anchor, shared_anchors))
    )
    is_hot = _is_in(
        segments.anchor,
        shared_anchors[_flatten_column(anchor_table, "counts") > hot_anchor],
    )
    hot_windows = shard.without_copies(shard.single_windows(segments.take(is_hot)))
    segments = Segments(*map(np.append, segments.take(~is_hot), hot_windows))
    segments = segments.take(np.argsort(segments.anchor, kind="stable"))

    compress = zstandard.ZstdCompressor(level=1).compress
    buckets = (
        segments.take(slice(*bounds))
        for bounds in pairwise(arrays.run_bounds(segments.anchor >> 32))
    )
    texts = pa.array(
        [compress(arrays.flatten_bytes(shard.texts(bucket))[0]) for bucket in buckets],
        pa.binary(),
    )
    packed = _pack_by_bucket(
        shard,
        segments.anchor,
        starts=segments.start.astype(np.int32),
        counts=segments.n_windows.astype(np.int32),
        doc_ids=shard.doc_ids[shard.row_at(segments.start)],
    )
    return packed.append_column("texts", texts)


def _find_duplicate_windows(bucket: pa.Table, width: int) -> pa.Table:
    """Sort a bucket's suffixes in batches of anchors and return the runs of windows found in an earlier document."""
    anchors, starts, counts, doc_ids = (
        _flatten_column(bucket, name)
        for name in ("anchors", "starts", "counts", "doc_ids")
    )
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, bucket["texts"].to_pylist())
    )
    texts = arrays.binary_array(data, arrays.sizes_to_offsets(counts + width - 1))
    anchor_order = np.argsort(anchors)
    group_bounds = arrays.run_bounds(anchors[anchor_order])
    # One flag per window, plus a sentinel after each segment so that runs cannot cross segment boundaries.
    flag_offsets = arrays.sizes_to_offsets(counts + 1)
    is_duplicate = np.zeros(flag_offsets[-1], bool)
    for start, end in arrays.portions(
        np.diff(group_bounds), max(SORT_BYTES // width, 1)
    ):
        batch = anchor_order[group_bounds[start] : group_bounds[end]]
        encoded = texts.take(batch).dictionary_encode()
        distinct_data, offsets = arrays.flatten_bytes(encoded.dictionary)
        local_idx, window_offset = arrays.expand_ranges(0, counts[batch])
        pointers = bucket_pointers(distinct_data, width)[
            offsets[encoded.indices.to_numpy()][local_idx] + window_offset
        ]
        window_doc_ids = doc_ids[batch][local_idx]
        is_duplicate[flag_offsets[batch][local_idx] + window_offset] = (
            arrays.group_minimum(pointers, window_doc_ids) < window_doc_ids
        )

    run_starts, run_ends = arrays.true_runs(is_duplicate)
    segment_idx = np.searchsorted(flag_offsets, run_starts, "right") - 1
    return _pack_by_destination(
        "shard",
        _repeat_per_value(bucket, "shard")[segment_idx],
        starts=(starts[segment_idx] + run_starts - flag_offsets[segment_idx]).astype(
            np.int32
        ),
        counts=(run_ends - run_starts).astype(np.int32),
    )


def _align_to_characters(
    shard: TextShard, starts: np.ndarray, ends: np.ndarray
) -> Spans:
    is_continuation = np.append(shard.data & 0xC0 == 0x80, False)
    is_continuation[shard.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return arrays.merge_spans(starts, ends, walls=shard.offsets)


def _align_to_words(shard: TextShard, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Shrink each span so that it begins at the start of a word and does not end mid-word."""
    in_word = np.append(byte_class(NON_SPACE)[shard.data], False)
    is_mid_word = in_word & np.roll(in_word, 1)
    is_mid_word[shard.offsets] = False
    word_starts = np.append(np.flatnonzero(in_word & ~is_mid_word), len(shard.data))
    starts = word_starts[np.searchsorted(word_starts, starts)]
    ends = np.where(
        is_mid_word[ends], word_starts[np.searchsorted(word_starts, ends) - 1], ends
    )
    return starts[starts < ends], ends[starts < ends]


def _remove_spans(
    shard: TextShard, duplicates: pa.Table, adjust_spans: SpanAdjuster | None
) -> pa.Table:
    size = len(shard.data)
    starts = _flatten_column(duplicates, "starts")
    known_duplicates = arrays.coverage_mask(
        size, starts, starts + _flatten_column(duplicates, "counts")
    )
    starts, ends = arrays.true_runs(shard.repeated_windows(known_duplicates))
    starts, ends = arrays.merge_spans(
        starts, ends + shard.width - 1, walls=shard.offsets
    )
    if adjust_spans:
        starts, ends = adjust_spans(shard, starts, ends)

    span_offsets = np.searchsorted(starts, shard.offsets)
    doc_starts = shard.offsets[shard.row_at(starts)]
    remaining = arrays.binary_array(
        shard.data[~arrays.coverage_mask(size, starts, ends)],
        shard.offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets],
    )
    return pa.table(
        {
            "n_bytes": np.diff(shard.offsets),
            "spans": arrays.list_array(
                span_offsets,
                arrays.struct_array(start=starts - doc_starts, end=ends - doc_starts),
            ),
            "kept": pc.if_else(
                shard.rows["text"].is_valid(), remaining.cast(pa.binary()), None
            ),
            "others": shard.rows["others"],
        }
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _pack_by_destination(
    key: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack ``columns`` into one row of arrays per run of equal ``destinations``."""
    bounds = arrays.run_bounds(destinations)
    list_columns = {
        name: arrays.list_array(bounds, values) for name, values in columns.items()
    }
    return pa.table({key: destinations[bounds[:-1]], **list_columns})


def _pack_by_bucket(
    shard: TextShard, sorted_anchors: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    packed = _pack_by_destination(
        "bucket",
        sorted_anchors >> 32,
        anchors=sorted_anchors.astype(np.int32),
        **columns,
    )
    return packed.append_column("shard", pa.repeat(shard.rows["shard"][0], len(packed)))


def _flatten_column(packed: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(packed[name]).to_numpy()


def _repeat_per_value(packed: pa.Table, name: str) -> np.ndarray:
    return np.repeat(
        packed[name].to_numpy(), pc.list_value_length(packed["counts"]).to_numpy()
    )
