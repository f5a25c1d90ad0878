"""Self-join 64-bit fingerprints within a Hamming distance by traversing pairs of nodes in a binary trie.

A node pair is pruned as soon as the Hamming distance between its prefixes exceeds the threshold. Spark traverses the
top of the trie until each remaining pair is small enough for one task; the tasks then traverse the rest locally.

Nothing can be pruned this way near the root. However, by the pigeonhole principle, fingerprints that differ in ``d``
bits agree on at least one of ``d + 1`` blocks. One trie is therefore built per block, with the fingerprints rotated to
start with that block, which must match exactly.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.llm.corpus import group_count
from itemlake.scratch import materialize, materialize_measured

BITS = 64
MAX_PAIR_SIZE = 250_000
FRONTIER_PAIRS = 2**16
NODE_PAIR_KEYS = ["trie", "depth", "left", "right"]


def find_spanning_edges(
    points: DataFrame, max_distance: int, max_pair_size: int = MAX_PAIR_SIZE
) -> DataFrame:
    """Return edges (``high``, ``low``) spanning each connected component of fingerprints within ``max_distance``.

    ``points`` must have ``id`` and ``fingerprint`` columns, both unique. Each task returns a spanning forest of the
    close pairs it finds, so the edge count of a dense cluster is linear in its size. No task receives a node pair with
    more than ``max_pair_size`` fingerprints: Spark splits such a pair into its child pairs.
    """
    if not 0 <= max_distance < BITS or max_pair_size < 2:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and max_pair_size at least 2"
        )
    depth = BITS // (max_distance + 1)
    rotations = F.array(
        *(
            _rotate_left(F.col("fingerprint"), block * depth)
            for block in range(max_distance + 1)
        )
    )
    members = points.select(
        "id", F.posexplode(rotations).alias("trie", "key")
    ).withColumns(
        {"depth": F.lit(depth), "left": _prefix(depth), "right": _prefix(depth)}
    )
    ready_dfs, n_members = [], 0
    while True:
        pair_sizes, metrics = materialize_measured(
            members.groupBy(NODE_PAIR_KEYS).count().filter("count > 1"),
            total=F.sum("count"),
            largest=F.max("count"),
        )
        n_members += metrics.total or 0
        ready_dfs.append(
            members.join(
                pair_sizes.filter(F.col("count") <= max_pair_size),
                NODE_PAIR_KEYS,
                "left_semi",
            )
        )
        if (metrics.largest or 0) <= max_pair_size:
            break
        oversized = members.join(
            pair_sizes.filter(F.col("count") > max_pair_size),
            NODE_PAIR_KEYS,
            "left_semi",
        )
        members, depth = (
            materialize(_child_pairs(oversized, depth, max_distance)),
            depth + 1,
        )

    n_tasks = group_count(points.sparkSession, n_members, MAX_PAIR_SIZE)
    task_rows = reduce(DataFrame.unionByName, ready_dfs).withColumn(
        "task", F.pmod(F.xxhash64(*NODE_PAIR_KEYS), F.lit(n_tasks))
    )
    return task_rows.groupBy("task").applyInArrow(
        lambda rows: _spanning_forest(rows, max_distance), "high long, low long"
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(
        F.shiftrightunsigned(bits, (BITS - shift) % BITS)
    )


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", BITS - depth)


def _child_pairs(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Pair each fingerprint's child node with both children of the other node, pruning by ``max_distance``."""
    other_zero_child = F.shiftleft(
        F.when(_prefix(depth) == F.col("left"), F.col("right")).otherwise(
            F.col("left")
        ),
        1,
    )
    own_child = _prefix(depth + 1)
    other_child = F.col("other")
    return (
        members.withColumn(
            "other", F.explode(F.array(other_zero_child, other_zero_child.bitwiseOR(1)))
        )
        .filter(F.bit_count(own_child.bitwiseXOR(other_child)) <= max_distance)
        .withColumns(
            {
                "depth": F.lit(depth + 1),
                "left": F.least(own_child, other_child),
                "right": F.greatest(own_child, other_child),
            }
        )
        .drop("other")
    )


def _spanning_forest(members: pa.Table, max_distance: int) -> pa.Table:
    # Keys under the same node share a sign bit, so signed sort order matches trie order.
    members = members.sort_by(
        [(name, "ascending") for name in (*NODE_PAIR_KEYS, "key")]
    )
    pair_ends = np.any(
        [np.diff(members[name].to_numpy()) != 0 for name in NODE_PAIR_KEYS], axis=0
    )
    ids, id_indices = np.unique(members["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    for first, second in _find_close_leaf_pairs(
        members["key"].to_numpy().view(np.uint64), pair_ends, max_distance
    ):
        _union_sets(roots, id_indices[first], id_indices[second])
    is_non_root = ids != ids[roots]
    return pa.table({"high": ids[is_non_root], "low": ids[roots][is_non_root]})


def _find_close_leaf_pairs(
    keys: np.ndarray, pair_ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for the sorted keys that differ in at most ``max_distance`` bits."""
    n = len(keys)
    depth, zero_child, one_child = _build_compact_trie(keys, pair_ends)
    node_keys = np.append(keys, keys[:-1])
    # Any two leaves diverge at exactly one internal node, so start from the two children of each internal node.
    internal_nodes = n + np.flatnonzero(~pair_ends)
    stack = [(zero_child[internal_nodes], one_child[internal_nodes])]
    while stack:
        a, b = stack.pop()
        if len(a) > FRONTIER_PAIRS:
            stack += zip(np.array_split(a, 2), np.array_split(b, 2))
            continue
        swap = depth[a] > depth[b]
        shallower = np.where(swap, b, a)
        deeper = np.where(swap, a, b)
        distances = np.bitwise_count(
            (node_keys[shallower] ^ node_keys[deeper])
            >> (BITS - depth[shallower]).astype(np.uint64)
        )
        is_match = (distances <= max_distance) & (shallower < n)
        should_expand = (distances <= max_distance) & (shallower >= n)
        yield shallower[is_match], deeper[is_match]
        if should_expand.any():
            stack.append(
                (
                    np.append(
                        zero_child[shallower[should_expand]],
                        one_child[shallower[should_expand]],
                    ),
                    np.tile(deeper[should_expand], 2),
                )
            )


def _build_compact_trie(
    keys: np.ndarray, pair_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's prefix length and children: leaves first, then one internal node per adjacent key pair."""
    n, diff_bits = len(keys), keys[:-1] ^ keys[1:]
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> np.uint64(shift)
    depth = [BITS] * n + np.where(
        pair_ends, -1, BITS - np.bitwise_count(diff_bits).astype(int)
    ).tolist()
    zero_child = [0] * n + list(range(n - 1))
    one_child = [0] * n + list(range(1, n))
    right_spine = []
    for node in range(n, 2 * n - 1):
        while right_spine and depth[right_spine[-1]] > depth[node]:
            zero_child[node] = right_spine.pop()
        if right_spine:
            one_child[right_spine[-1]] = node
        right_spine.append(node)
    return np.array(depth), np.array(zero_child), np.array(one_child)


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a`` and ``b`` in place, so ``roots`` maps each point to the smallest member of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
