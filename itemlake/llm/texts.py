"""Utilities for splitting a text column into words, processed in slices of bounded size."""

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from itemlake.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    portions,
    true_runs,
)

# Word patterns. ALPHANUMERIC excludes A-Z, so it expects lowercased text.
NON_SPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Non-ASCII whitespace characters, plus the SentencePiece space marker (U+2581).
UNICODE_SPACES = (
    *"\x85\xa0\u1680",
    *map(chr, range(0x2000, 0x200B)),
    *"\u2028\u2029\u202f\u205f\u3000",
    "\u2581",
)

SLICE_BYTES = 2**20


def byte_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table marking which of the 256 byte values match ``pattern``."""
    matches = re.compile(pattern).fullmatch
    return np.array([bool(matches(chr(value))) for value in range(256)])


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices that each hold roughly ``slice_bytes`` of text."""
    return [
        slice(*bounds)
        for bounds in portions(
            pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
        )
    ]


def dictionary_encode_lists(
    list_arrays: Iterable[pa.ListArray],
) -> tuple[pa.Array, pa.ListArray]:
    """Dictionary-encode list arrays, returning the shared dictionary and a single array of index lists."""
    list_arrays = list(list_arrays)
    encoded = (
        pa.chunked_array([array.flatten() for array in list_arrays], pa.binary())
        .dictionary_encode()
        .chunks
    )
    indices = pa.concat_arrays(
        [pa.array([], pa.int32()), *(chunk.indices for chunk in encoded)]
    )
    sizes = np.concatenate(
        [np.empty(0, np.int32), *(np.diff(array.offsets) for array in list_arrays)]
    )
    return encoded[-1].dictionary if encoded else pa.array([], pa.binary()), list_array(
        sizes_to_offsets(sizes), indices
    )


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text into byte chunks before every space that follows a visible character and does not end the text.

    Most tokenizers never produce a token across such a boundary, so a chunk tokenizes the same way in any context.
    Null and empty texts have no chunks.
    """
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    may_be_whitespace = np.zeros((256, 256), bool)
    may_be_whitespace[:, : ord(" ") + 1] = True
    for character in UNICODE_SPACES:
        may_be_whitespace[tuple(character.encode()[-2:])] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~may_be_whitespace[data[spaces - 2], data[spaces - 1]]
    is_boundary[offsets - 1], is_boundary[offsets] = False, True
    boundaries = np.flatnonzero(is_boundary)
    return list_array(
        np.searchsorted(boundaries, offsets),
        binary_array(data, boundaries).cast(pa.binary()),
    )


def map_text_slices(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``kernel`` to the ``text`` column and ``extra_cols`` one slice at a time to limit memory usage."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)(
        F.col("text").cast("string"), *extra_cols
    )


class Words:
    """Word offsets for a batch of texts, indexed consecutively across the batch. Null texts have no words.

    ``data`` holds the newline-terminated texts and ``text_starts`` holds their offsets. Word ``i`` is
    ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, pattern: str, lower: bool = False):
        data, offsets = flatten_bytes(texts)
        buffer = np.insert(data, offsets[1:], ord("\n")).tobytes()
        buffer = buffer.lower() if lower else buffer
        self.data = np.frombuffer(buffer, np.uint8)
        self.text_starts = offsets + np.arange(len(offsets))
        self.in_word = np.frombuffer(
            buffer.translate(byte_class(pattern).tobytes()), bool
        )
        self.starts, self.ends = true_runs(self.in_word)
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def spaced(self) -> pa.Array:
        """Return each word with one trailing space, so consecutive words form a normalised phrase in the buffer."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return binary_array(
            data[keep_mask], sizes_to_offsets(self.ends - self.starts + 1)
        )

    def fits(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Return whether each window of ``length`` words at ``window_starts`` lies within a single text."""
        return window_starts + length <= self.first[self.owner[window_starts] + 1]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed once per distinct word."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]
