"""Multi-source reachability and shortest-path depths in a graph that is nearly a forest."""

from collections.abc import Callable
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.numbers import chunk_start
from itemlake.operators import forest
from itemlake.operators.keys import filter_new_keys
from itemlake.scratch import materialize, materialize_measured, release

# Number of levels traversed with exact id lookups. Deeper levels are looked up in id blocks of the sizes below.
EXACT_LEVELS = 6
BLOCK_SIZES = (10_000, 1_000_000)

# Takes block start ids and a block size, and returns the blocks' outgoing edges (``parent_id``, ``child_id``).
EdgeLookup = Callable[[DataFrame, int], DataFrame]


def traverse_from(sources: DataFrame, lookup_edges: EdgeLookup) -> DataFrame:
    """Compute the same result as :func:`depths_from`, loading only the edges near visited ids.

    Most threads end within a few levels. Beyond that, one pass per level would be slow, so edges are also loaded for
    neighbouring ids, which usually include the replies, and traversed by pointer jumping.
    """
    frontier = visited = materialize(
        sources.select("id").dropna().distinct().withColumn("depth", F.lit(0))
    )
    for depth in range(1, EXACT_LEVELS + 1):
        children = (
            lookup_edges(frontier, 1)
            .selectExpr("child_id AS id", f"{depth} AS depth")
            .dropna()
            .distinct()
        )
        frontier = materialize(filter_new_keys(children, visited, ["id"]))
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)

    seeds = frontier
    depths = frontier
    edges = frontier.selectExpr("id AS parent_id", "id AS child_id").limit(0)
    for size in chain(BLOCK_SIZES, repeat(BLOCK_SIZES[-1])):
        blocks = frontier.select(block_start("id", size).alias("id")).distinct()
        new_edges = (
            lookup_edges(blocks, size)
            .select(edges.columns)
            .join(visited, F.expr("child_id = id"), "left_anti")
        )
        edges = edges.union(materialize(new_edges))
        prev_depths = depths
        depths = materialize(depths_from(seeds, edges))
        outside_blocks = depths.join(
            blocks.toDF("block"), block_start("id", size) == F.col("block"), "left_anti"
        )
        frontier = materialize(filter_new_keys(outside_blocks, prev_depths, ["id"]))
        if frontier.isEmpty():
            return visited.union(
                depths.filter("depth > 0").withColumn(
                    "depth", F.col("depth") + EXACT_LEVELS
                )
            )


def block_start(column: str, size: int) -> Column:
    """Return the first id of the block containing each id in ``column``."""
    return chunk_start(F.col(column), size, first_id=0)


def depths_from(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``id`` reachable from ``sources`` via ``parent_id`` -> ``child_id``, with its minimum ``depth``.

    A node with in-degree 1 belongs to a tree rooted at a *junction*: a source, or a node with in-degree above 1. Trees
    are resolved by pointer jumping, so only hops between junctions take an iteration each.
    """
    sources = sources.select("id").dropna()
    edges = materialize(edges.select("parent_id", "child_id").dropna().distinct())
    endpoints = edges.selectExpr(
        "stack(2, child_id, parent_id, 1, parent_id, NULL, 0) AS (id, up, n)"
    )
    nodes = endpoints.union(sources.selectExpr("id", "NULL", "2")).groupBy("id")
    trees = forest.find_roots(
        nodes.agg(F.expr("if(sum(n) = 1, max(up), NULL) AS up"), F.expr("1 AS steps")),
        ["steps"],
    )
    junctions = trees.filter("id = root").selectExpr("id AS child_id")
    junction_edges = materialize(
        edges.join(junctions, "child_id", "left_semi")
        .join(trees.withColumnRenamed("id", "parent_id"), "parent_id")
        .selectExpr("root", "child_id", "steps + 1 AS steps")
    )
    depths = sources.selectExpr("id AS root", "0 AS depth", "true AS is_new")
    improved = True
    while improved:
        candidates = (
            depths.filter("is_new")
            .join(junction_edges, "root")
            .selectExpr("child_id", "depth + steps", "true")
        )
        min_depths = (
            depths.withColumn("is_new", F.lit(False)).union(candidates).groupBy("root")
        )
        min_depths = min_depths.agg(F.expr("min((depth, is_new)) AS best")).select(
            "root", "best.*"
        )
        prev_depths, (depths, (improved,)) = depths, materialize_measured(
            min_depths, improved=F.max("is_new")
        )
        release(prev_depths)
    return trees.join(depths, "root").selectExpr("id", "depth + steps AS depth")
