"""Suffix sorting to a fixed depth by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from itemlake.llm.arrays import run_bounds

Q_GRAM = 8


def q_grams(data: np.ndarray) -> np.ndarray:
    """Return a view of each 8-byte window as a big-endian integer, preserving sort order. The end is zero-padded."""
    padded = np.append(data, np.zeros(Q_GRAM, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket offset in the suffix array sorted by the first ``depth`` bytes (8 or more).

    Two suffixes of at least ``depth`` bytes share a pointer if and only if those bytes are equal. Suffixes are first
    bucketed by q-gram, and each bucket is then refined by sorting on the pointers of later suffixes. Pointers are
    updated in place, so each pass builds on the previous ones and can double the sorted prefix length. Singleton
    buckets are skipped in later passes.
    """
    pointers = np.zeros(len(data) + depth, np.uint32)

    def split_buckets(suffixes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Split buckets by sort key and return the suffixes that remain in non-singleton buckets."""
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bounds = run_bounds(keys[order])
        starts, sizes = bounds[:-1], np.diff(bounds)
        parents = pointers[suffixes[starts]]
        parent_bounds = run_bounds(parents)
        offset_in_parent = starts - np.repeat(
            starts[parent_bounds[:-1]], np.diff(parent_bounds)
        )
        pointers[suffixes] = np.repeat(
            parents + offset_in_parent.astype(np.uint32), sizes
        )
        return suffixes[np.repeat(sizes > 1, sizes)]

    def refine_buckets(suffixes: np.ndarray, sorted_bytes: int) -> None:
        if len(suffixes) and sorted_bytes < depth:
            offset = min(sorted_bytes, depth - sorted_bytes)
            suffixes = split_buckets(
                suffixes,
                pointers[suffixes].astype(np.uint64) << 32
                | pointers[suffixes + offset],
            )
            refine_buckets(suffixes, sorted_bytes + offset)

    refine_buckets(
        split_buckets(
            np.arange(len(data), dtype=np.uint32), q_grams(data).astype(np.uint64)
        ),
        Q_GRAM,
    )
    return pointers[: len(data)]
