"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.operators.skew import aggregate_for_join
from itemlake.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its component, given edges from a ``high`` id to a smaller ``low`` id.

    The minimum node itself gets no row. The number of iterations is logarithmic in the component size. Each step
    aggregates a minimum per node and joins it back, so no task collects all neighbours of a high-degree node.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _has_converged(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_join(edges, ["high"], F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_lowest_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star: any node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, is_high)")
    return (
        endpoints.groupBy("id")
        .agg((F.max("is_high") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
