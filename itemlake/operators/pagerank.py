"""PageRank on the reply graph.

Let A be the transition matrix of the reply graph, scaled by the damping factor. Because both teleportation and the
rank of dangling nodes (authors who never reply) are distributed uniformly, PageRank is the solution of y = 1 + Ay,
normalized to sum to one. Each iteration pushes the residual 1 + Ay - y through the graph several times, then adds
the linear combination of these pushes that minimizes the residual (reduced rank extrapolation; Sidi, 2008). Small
closed groups of authors, which greatly slow the convergence of plain power iteration, add almost no cost.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.operators.skew import aggregate_for_join
from itemlake.scratch import materialize, release

DAMPING = 0.85
PUSHES_PER_PASS = 10

# Push 0 is the residual itself. Adding push k to y reduces the residual by the difference of pushes k and k + 1.
_PUSHES = [f"push_{step}" for step in range(PUSHES_PER_PASS + 1)]
_RESIDUAL_DELTAS = [
    f"({push_col} - {next_col})" for push_col, next_col in zip(_PUSHES, _PUSHES[1:])
]


def pagerank(
    reply_counts: DataFrame, damping: float = DAMPING, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the ``influence`` of each ``author`` from weighted edges. ``tolerance`` bounds the relative errors."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = _transition_edges(reply_counts, damping)
    state = pushes = edges.filter("is_loop").selectExpr(
        "author", "0D AS y", "1D AS push_0"
    )
    l1_norm, max_norm = _residual_norms(state)
    while max_norm > tolerance / 2:
        previous_pushes = pushes
        pushes = materialize(_push_residuals(state, edges))
        release(previous_pushes)
        # Fall back to power iteration (unit weights), which always converges, if extrapolation misses its bound.
        power_iteration_bound = l1_norm * damping**PUSHES_PER_PASS
        for weights in (_least_squares_weights(pushes), [1.0] * PUSHES_PER_PASS):
            y_delta = _weighted_sum_sql(weights, _PUSHES)
            residual_delta = _weighted_sum_sql(weights, _RESIDUAL_DELTAS)
            state = pushes.selectExpr(
                "author", f"y + {y_delta} AS y", f"push_0 - {residual_delta} AS push_0"
            )
            l1_norm, max_norm = _residual_norms(state)
            if l1_norm <= power_iteration_bound:
                break
    return state.select(
        "author", (F.col("y") / state.agg(F.sum("y")).scalar()).alias("influence")
    )


def _transition_edges(reply_counts: DataFrame, damping: float) -> DataFrame:
    """Build edges with their damped transition probability as ``part``, plus a zero-weight self-loop per author."""
    counts = materialize(reply_counts)
    endpoints = counts.selectExpr(
        "stack(2, from_author, n_replies, to_author, 0L) AS (from_author, n_sent)"
    )
    out_degrees = materialize(
        endpoints.groupBy("from_author").agg(F.sum("n_sent").alias("n_sent"))
    )
    self_loops = out_degrees.selectExpr(
        "from_author AS author",
        "from_author AS to_author",
        "0D AS part",
        "true AS is_loop",
    )
    edge_weight = damping * F.col("n_replies") / F.col("n_sent")
    reply_edges = counts.join(out_degrees, "from_author").select(
        "from_author", "to_author", edge_weight, F.lit(False)
    )
    return materialize(self_loops.union(reply_edges))


def _push_residuals(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the residual into ``push_1``, ``push_2`` and so on. Self-loops preserve each author's earlier columns."""
    for step, push_col in enumerate(_PUSHES[1:], start=1):
        passthrough_exprs = (
            f"sum(if(is_loop, {name}, 0D)) AS {name}" for name in ("y", *_PUSHES[:step])
        )
        sums = F.expr(
            f"struct({', '.join(passthrough_exprs)}, sum(part * {_PUSHES[step - 1]}) AS {push_col}) AS sums"
        )
        incoming_sums = aggregate_for_join(
            edges.join(state, "author"), ["to_author"], sums
        )
        state = incoming_sums.selectExpr("to_author AS author", "sums.*")
    return state


def _least_squares_weights(pushes: DataFrame) -> np.ndarray:
    """Solve for the push weights that minimize the residual, using the Gram matrix of the residual and its deltas."""
    vectors = f"array({', '.join(_RESIDUAL_DELTAS)}, push_0)"
    exploded = pushes.selectExpr(
        f"{vectors} AS vectors", f"posexplode({vectors}) AS (line, factor)"
    )
    gram_row = F.expr(
        f"array({', '.join(f'sum(factor * vectors[{column}])' for column in range(len(_PUSHES)))})"
    )
    gram = np.array(
        [
            values
            for _, values in sorted(exploded.groupBy("line").agg(gram_row).collect())
        ]
    )
    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1
    scaled_gram = gram[:-1, :-1] / np.outer(norms, norms)
    return np.linalg.lstsq(scaled_gram, gram[:-1, -1] / norms, rcond=1e-14)[0] / norms


def _residual_norms(state: DataFrame) -> tuple[float, float]:
    """Return the L1 and max norms of the residual. The max norm bounds the relative error of every ``y``."""
    return state.selectExpr(
        "ifnull(sum(abs(push_0)), 0)", "ifnull(max(abs(push_0)), 0)"
    ).collect()[0]


def _weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(f"{weight:.17e} * {term}" for weight, term in zip(weights, terms))
        + ")"
    )
