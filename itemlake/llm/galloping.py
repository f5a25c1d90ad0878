"""Galloping intersection of sorted lists, vectorised over many pairs of lists."""

import numpy as np

from itemlake.llm import arrays

# Each search resumes where the previous one ended. Restarting after this many values limits the passes on long lists.
RUN_LENGTH = 32


def mutual_ranks(
    a: np.ndarray, a_offsets: np.ndarray, b: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each value in ``a``, return the number of smaller values in ``b`` and whether ``b`` contains it.

    Both arrays must be strictly increasing. The offsets split them into lists, and corresponding lists must end in the
    same value. For each pair, only the shorter list is searched for in the longer; the ranks of the longer list are
    derived by counting.
    """
    a_is_probe = np.diff(a_offsets) <= np.diff(b_offsets)
    a_probe_indices, positions_in_b = _search_lists(
        a, a_offsets, b, b_offsets, a_is_probe
    )
    b_probe_indices, positions_in_a = _search_lists(
        b, b_offsets, a, a_offsets, ~a_is_probe
    )

    is_common = np.zeros(len(a), bool)
    is_common[a_probe_indices] = b[positions_in_b] == a[a_probe_indices]
    is_hit = a[positions_in_a] == b[b_probe_indices]
    is_common[positions_in_a[is_hit]] = True

    ranks = np.zeros(len(a) + 1, np.int64)
    ranks[a_offsets] = b_offsets
    ranks[a_probe_indices] = positions_in_b
    np.maximum.at(ranks, positions_in_a + is_hit, b_probe_indices + 1)
    return np.maximum.accumulate(ranks[:-1]), is_common


def galloping_search(
    values: np.ndarray, targets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the lower bound of each target: the first index in ``[first, last]`` whose value is >= the target.

    Requires ``values[last] >= targets``. The step doubles until it overshoots, then a binary search narrows the range,
    so the cost depends on the distance from ``first``.
    """
    low, high, step = first.copy(), first.copy(), 1
    below_target = np.flatnonzero(values[high] < targets)
    while len(below_target):
        low[below_target] = high[below_target] + 1
        high[below_target] = np.minimum(high[below_target] + step, last[below_target])
        below_target = below_target[values[high[below_target]] < targets[below_target]]
        step = 2 * step
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_smaller = values[mid] < targets[active]
        low[active[is_smaller]], high[active[~is_smaller]] = (
            mid[is_smaller] + 1,
            mid[~is_smaller],
        )
        active = active[low[active] < high[active]]
    return low


def _search_lists(
    probes: np.ndarray,
    probe_offsets: np.ndarray,
    values: np.ndarray,
    value_offsets: np.ndarray,
    mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``probes`` in the lists selected by ``mask``, and their lower bounds in ``values``."""
    list_indices = np.flatnonzero(mask)
    parent_indices, probe_indices = arrays.expand_ranges(
        probe_offsets[list_indices], np.diff(probe_offsets)[list_indices]
    )
    run_offsets = (
        probe_indices - probe_offsets[list_indices][parent_indices]
    ) % RUN_LENGTH
    positions = value_offsets[list_indices][parent_indices]
    last = value_offsets[list_indices + 1][parent_indices] - 1
    for offset in range(run_offsets.max(initial=-1) + 1):
        active = np.flatnonzero(run_offsets == offset)
        positions[active] = galloping_search(
            values,
            probes[probe_indices[active]],
            positions[active - 1 if offset else active],
            last[active],
        )
    return probe_indices, positions
