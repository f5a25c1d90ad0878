"""Store a few megabytes of documents in one byte buffer and split it into segments for cross-shard comparison.

A *window* is a substring of ``width`` bytes within one document. Its *anchor* (minimizer) is the minimum hash of its
n-grams, so identical windows have the same anchor at any position. A *segment* is a run of windows sharing an anchor.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from itemlake.llm import arrays
from itemlake.llm.bucket_refinement import Q_GRAM, bucket_pointers, q_grams

MAX_GRAM_BYTES = 24
CACHED_POSITIONS = 2**15
MAX_ID = 2**63 - 1


class Segments(NamedTuple):
    anchor: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Segments":
        return self._make(column[indexer] for column in self)


class TextShard:
    """A shard's ``rows``, sorted deterministically so that byte offsets are stable across passes and task retries.

    Each anchor packs a bucket id (less than ``n_buckets``) into its high 32 bits and a hash into its low 32 bits.
    """

    def __init__(self, rows: pa.Table, width: int, n_buckets: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.width, self.n_buckets = width, n_buckets
        self.data, self.offsets = arrays.flatten_bytes(
            self.rows["text"].combine_chunks()
        )
        self.doc_ids = self.rows["doc_id"].fill_null(MAX_ID).to_numpy()
        self._grams = q_grams(self.data)
        self._stretches = sliding_window_view(
            np.append(self.data, np.zeros(2 * width, np.uint8)), 2 * width
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def segments(self) -> Segments:
        """Return segments of at most ``width`` windows, ordered by position and covering each window exactly once."""
        gram_bytes = min(self.width // 2 // Q_GRAM * Q_GRAM, MAX_GRAM_BYTES)
        grams_per_window = self.width - gram_bytes + 1
        ends = np.maximum(self.offsets[:-1], self.offsets[1:] - self.width + 1)
        is_window = arrays.coverage_mask(len(self.data), self.offsets[:-1], ends)
        runs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for start in range(0, len(self.data) - self.width + 1, CACHED_POSITIONS):
            n = min(CACHED_POSITIONS, len(self.data) - self.width + 1 - start)
            grams = self._grams[start : start + n + self.width].astype(np.uint64)
            hashes = _hash_parts(
                grams[i : i + n + grams_per_window - 1]
                for i in range(0, gram_bytes, Q_GRAM)
            )
            minimizers = np.where(
                is_window[start : start + n],
                _sliding_minimum(hashes, grams_per_window) | 1,
                0,
            )
            bounds = arrays.run_bounds(minimizers)
            runs.append((minimizers[bounds[:-1]], start + bounds[:-1], np.diff(bounds)))
        hashes, starts, sizes = map(np.concatenate, zip(*runs))
        run_idx, split_idx = arrays.expand_ranges(
            0, np.where(hashes == 0, 0, -(-sizes // self.width))
        )
        offset = split_idx * self.width
        return Segments(
            self._anchors(hashes[run_idx]),
            starts[run_idx] + offset,
            np.minimum(sizes[run_idx] - offset, self.width),
        )

    def single_windows(self, segments: Segments) -> Segments:
        """Split ``segments`` into single-window segments, each anchored by a hash of the full window."""
        _, starts = arrays.expand_ranges(segments.start, segments.n_windows)
        gram_offsets = (
            min(offset, self.width - Q_GRAM) for offset in range(0, self.width, Q_GRAM)
        )
        hashes = _hash_parts(
            arrays.mix64(self._grams[starts + offset].astype(np.uint64))
            for offset in gram_offsets
        )
        return Segments(self._anchors(hashes), starts, np.ones_like(starts))

    def texts(self, segments: Segments) -> pa.Array:
        lengths = segments.n_windows + self.width - 1
        in_segment = np.arange(2 * self.width) < lengths[:, None]
        return arrays.binary_array(
            self._stretches[segments.start][in_segment],
            arrays.sizes_to_offsets(lengths),
        )

    def without_copies(self, segments: Segments) -> Segments:
        """Sort segments by anchor and deduplicate them by content within each batch, keeping the first occurrence."""
        segments = segments.take(np.lexsort((segments.start, segments.anchor)))
        is_first = np.zeros(len(segments.start), bool)
        for start in range(0, len(is_first), CACHED_POSITIONS):
            codes = arrays.factorize(
                self.texts(segments.take(slice(start, start + CACHED_POSITIONS)))
            )
            is_first[start + np.unique(codes, return_index=True)[1]] = True
        return segments.take(is_first)

    def repeated_windows(self, known_duplicates: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that also occur in an earlier document, in this shard or another.

        ``known_duplicates`` marks the matches found in other shards. Only a window's first occurrence in this shard
        needs to be marked; the flag is propagated to the others.
        """
        doc_ranks = np.unique(self.doc_ids, return_inverse=True)[1].astype(np.int32)
        segments = self.segments()
        if not len(segments.start):
            return known_duplicates
        anchor_codes = arrays.factorize(segments.anchor)
        ranks = doc_ranks[self.row_at(segments.start)]
        n_known = np.add.reduceat(known_duplicates, segments.start, dtype=np.int32)
        may_be_duplicate = (
            arrays.group_minimum(anchor_codes, ranks - (n_known > 0)) < ranks
        )
        is_candidate = (
            np.bincount(anchor_codes, may_be_duplicate & (n_known < segments.n_windows))
            > 0
        )[anchor_codes]
        segments = segments.take(is_candidate)

        ends = segments.start + segments.n_windows
        window_mask = arrays.coverage_mask(len(self.data), segments.start, ends)
        byte_mask = arrays.coverage_mask(
            len(self.data), segments.start, ends + self.width - 1
        )
        pointers = bucket_pointers(self.data[byte_mask], self.width)[
            window_mask[byte_mask]
        ]
        ranks = np.repeat(ranks[is_candidate], segments.n_windows)
        is_duplicate = known_duplicates.copy()
        is_duplicate[window_mask] = (
            arrays.group_minimum(pointers, ranks - known_duplicates[window_mask])
            < ranks
        )
        return is_duplicate

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        return (arrays.mix64(hashes) % np.uint64(self.n_buckets << 32)).astype(np.int64)


def _hash_parts(parts: Iterable[np.ndarray]) -> np.ndarray:
    hashes = 0
    for part in parts:
        hashes = (hashes + part) * arrays.ODD_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
