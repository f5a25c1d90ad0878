"""Pointer jumping on a forest of any depth, given as rows ``id, up`` with ``up`` null at the roots.

Each iteration follows the current pointers three times, quadrupling the distance they span, and only unresolved
rows continue to the next. Depth d therefore takes at most about log4(d) iterations. Nothing is grouped by tree and
no ancestor lists are built, so one huge or very deep tree is no harder than many small ones. Every iteration is
materialized to the scratch directory so that it survives executor loss. Ids may be of any orderable type.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.scratch import materialize_measured, release

HOPS = 3


def find_roots(
    nodes: DataFrame, weights: Sequence[str] = (), inherit: Sequence[str] = ()
) -> DataFrame:
    """Find each node's ``root``, summing ``weights`` along the path and copying the root's ``inherit`` columns.

    A node's weight belongs to the edge to its parent, so the root's weight is excluded. Every non-null ``up`` must
    reference an existing node. Nodes that lead into a cycle never reach a root and get nulls in all result columns.
    """
    initial_pointers = nodes.selectExpr(
        "id",
        "coalesce(up, id) AS root",
        *(f"if(up IS NULL, 0, {name}) AS {name}" for name in weights),
        *inherit,
        "if(up IS NULL, 0, NULL) AS arrival",
    )
    metric_exprs = {
        "n_moving": F.expr("count_if(arrival IS NULL)"),
        "last_arrival": F.max("arrival"),
    }
    pointers, metrics = materialize_measured(initial_pointers, **metric_exprs)
    resolved_parts = [pointers.filter("arrival = 0")]
    hop = 0
    # Tree depths are contiguous, so once a hop resolves no nodes, all remaining nodes lead into cycles.
    while metrics["n_moving"] and metrics["last_arrival"] == hop:
        active = pointers.filter("arrival IS NULL")
        first_hop = hop + 1
        resolved_targets = pointers.filter("arrival IS NOT NULL").join(
            _distinct_targets(active, "root"), "id", "left_semi"
        )
        for hop in range(first_hop, first_hop + HOPS):
            active = _jump_pointers(active, pointers, hop, weights, inherit)
        pointers, metrics = materialize_measured(
            active.union(resolved_targets), **metric_exprs
        )
        resolved_parts.append(pointers.filter(f"arrival >= {first_hop}"))
    unresolved_ids = pointers.filter("arrival IS NULL").select("id")
    return (
        _union(resolved_parts)
        .drop("arrival")
        .unionByName(unresolved_ids, allowMissingColumns=True)
    )


def subtree_sums(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum ``weights`` over each node and its descendants, counting each node once even if there are cycles.

    An ``up`` that references a missing node also gets an output row.
    """
    tree_sums, unresolved_ids = _propagate_sums(nodes, weights)
    if unresolved_ids is None:
        return tree_sums
    cyclic_nodes, metrics = materialize_measured(
        nodes.join(unresolved_ids, "id", "left_semi"), n_nodes=F.count("*")
    )
    members = _cycle_members(cyclic_nodes, metrics["n_nodes"])
    acyclic_nodes = cyclic_nodes.join(members, "id", "left").withColumn(
        "up", F.when(F.col("cycle").isNull(), F.col("up"))
    )
    branch_sums = _propagate_sums(acyclic_nodes, weights)[0]
    # Cycle members are mutually reachable, so each gets the total of all subtrees rooted on the cycle.
    cycle_sums = (
        branch_sums.join(members, "id").groupBy("cycle").agg(*_sum_aggregates(weights))
    )
    return _union(
        [
            tree_sums,
            branch_sums.join(members, "id", "left_anti"),
            members.join(cycle_sums, "cycle").drop("cycle"),
        ]
    )


def ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``ancestor``, including itself, with their ``distance``. Cycles are traversed once."""
    self_pairs = nodes.select(
        "id", F.col("id").alias("ancestor"), F.lit(0).alias("distance")
    )
    pairs = candidates = self_pairs.union(
        nodes.filter(F.col("up").isNotNull()).select("id", "up", F.lit(1))
    )
    max_distance = 1
    while True:
        shortest_paths = candidates.groupBy("id", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        previous_pairs, (pairs, metrics) = pairs, materialize_measured(
            shortest_paths, farthest=F.max("distance")
        )
        release(previous_pairs)
        if metrics["farthest"] != max_distance:
            return pairs
        frontier = pairs.filter(F.col("distance") == max_distance).alias("node")
        extended_paths = frontier.join(
            pairs.alias("above"), F.expr("node.ancestor = above.id")
        )
        candidates = pairs.union(
            extended_paths.selectExpr(
                "node.id", "above.ancestor", "node.distance + above.distance"
            )
        )
        max_distance *= 2


def _jump_pointers(
    active: DataFrame,
    pointers: DataFrame,
    hop: int,
    weights: Sequence[str],
    inherit: Sequence[str],
) -> DataFrame:
    """Follow the pointers once. ``arrival`` records the hop at which a node reached its root."""
    # Resolved nodes join on their own id, so that a large tree does not skew the join on its root id.
    join_condition = F.expr("if(node.arrival IS NULL, node.root, node.id) = above.id")
    updates = {
        "root": "above.root",
        **{name: f"node.{name} + above.{name}" for name in weights},
        **{name: f"above.{name}" for name in inherit},
        "arrival": f"if(above.arrival IS NULL, NULL, {hop})",
    }
    columns = (
        f"if(node.arrival IS NULL, {value}, node.{name}) AS {name}"
        for name, value in updates.items()
    )
    return (
        active.alias("node")
        .join(pointers.alias("above"), join_condition, "left")
        .selectExpr("node.id", *columns)
    )


def _propagate_sums(
    nodes: DataFrame, weights: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return subtree sums for the acyclic components and the ids that lead into cycles (``None`` if there are none).

    With pointers of length L, each active node holds the sum of the top L levels of its subtree. Propagating it to
    the ancestors at distances L, 2L and 3L extends their sums to 4L levels. A node with no ancestor at distance 4L
    becomes inactive, and any contributions it receives later are added in the final aggregation.
    """
    has_ancestor = F.col("up").isNotNull()
    nodes = nodes.select("id", "up", *weights)
    partial_sums = [nodes.filter(~has_ancestor)]
    active = nodes.filter(has_ancestor)
    n_active = math.inf
    while True:
        ancestor_structs = [
            f"named_struct('id', hop_{hop}, 'up', NULL)" for hop in range(HOPS)
        ]
        contributions = _with_hops(active, HOPS).selectExpr(
            f"inline(array(named_struct('id', id, 'up', hop_{HOPS}), {', '.join(ancestor_structs)}))",
            *weights,
        )
        merged = (
            contributions.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.max("up").alias("up"), *_sum_aggregates(weights))
        )
        merged, metrics = materialize_measured(merged, n_moving=F.count("up"))
        partial_sums.append(merged.filter(~has_ancestor))
        active = merged.filter(has_ancestor)
        if metrics["n_moving"] in (0, n_active):
            sums = _union(partial_sums).groupBy("id").agg(*_sum_aggregates(weights))
            return sums, active.select("id") if metrics["n_moving"] else None
        n_active = metrics["n_moving"]


def _with_hops(active: DataFrame, n_hops: int) -> DataFrame:
    """Add successive pointer targets as ``hop_0``, ``hop_1`` and so on, with nulls beyond the root."""
    paths = active.withColumnRenamed("up", "hop_0")
    for hop in range(n_hops):
        # Completed paths join on their own id to avoid skew from null join keys.
        join_condition = F.expr(f"coalesce(node.hop_{hop}, node.id) = above.id")
        paths = (
            paths.alias("node")
            .join(active.alias("above"), join_condition, "left")
            .selectExpr(
                "node.*", f"if(node.hop_{hop} IS NULL, NULL, above.up) AS hop_{hop + 1}"
            )
        )
    return paths


def _cycle_members(cyclic_nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Return each node on a cycle, with that cycle's lowest id as ``cycle``. All input nodes must lead into cycles."""
    walks = cyclic_nodes.select("id", "up", F.col("id").alias("cycle"))
    walk_length = 1
    # A walk of at least n_nodes steps ends on a cycle, and covers the whole cycle if it started on it.
    while walk_length < n_nodes:
        # Every cycle member is the endpoint of some walk, so nodes that are not endpoints can be pruned.
        extended_walks = walks.join(_distinct_targets(walks, "up"), "id", "left_semi")
        for _ in range(HOPS):
            extended_walks = (
                extended_walks.alias("node")
                .join(walks.alias("above"), F.expr("node.up = above.id"))
                .selectExpr(
                    "node.id", "above.up", "least(node.cycle, above.cycle) AS cycle"
                )
            )
        previous_walks, (walks, metrics) = walks, materialize_measured(
            extended_walks, n_left=F.count("*")
        )
        release(previous_walks)
        walk_length = walk_length * (HOPS + 1)
        n_nodes = metrics["n_left"]
    return walks.join(_distinct_targets(walks, "up"), "id", "left_semi").drop("up")


def _distinct_targets(rows: DataFrame, pointer_col: str) -> DataFrame:
    return rows.selectExpr(f"{pointer_col} AS id").distinct()


def _sum_aggregates(weights: Sequence[str]) -> list:
    return [F.sum(name).alias(name) for name in weights]


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
