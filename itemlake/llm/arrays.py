"""Index arithmetic for the NumPy and Arrow arrays that tasks work on."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values after which every bit depends on all others."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when all are laid end to end, followed by the total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of the ranges ``[start, start + size)``: the number of its range, and the member."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (starts - sizes_to_offsets(sizes)[:-1])[owner]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, walls: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that touch are joined unless they meet at one of ``walls``."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    apart = starts[1:] > reach[:-1]
    if walls is not None:
        apart |= (starts[1:] == reach[:-1]) & np.isin(starts[1:], walls)
    return starts[np.append(True, apart)], reach[np.append(apart, True)]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in one of the half-open spans."""
    edges = np.concatenate(
        ([0], np.column_stack(merge_spans(starts, ends)).ravel(), [size])
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def portions(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Index ranges that take in all items, each exceeding ``limit`` by no more than its last item."""
    return list(pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist()))


def group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every value, the smallest one of its group. Groups are small non-negative numbers."""
    smallest = np.full(
        groups.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(smallest, groups, values)
    return smallest[groups]


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Numbers from 0, in order of first appearance, that are equal exactly where the values are."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings laid end to end, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
