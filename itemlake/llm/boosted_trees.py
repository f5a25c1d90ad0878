"""Gradient-boosted decision trees with monotonic constraints, for a training set that fits in memory."""

from dataclasses import dataclass

import numpy as np

N_BINS = 64
L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 0.1
MIN_GAIN = 0.01


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays. Leaves point to themselves, so traversal takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            is_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(is_left, self.low[nodes], self.high[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit histogram-based trees, minimizing logistic loss with Newton steps.

    ``constraints`` holds one monotonic constraint per feature: 1 for non-decreasing, -1 for non-increasing and 0 for
    unconstrained. With an empty training set, every prediction is 0.5.
    """
    bin_edges = [_cut_points(column) for column in features.T]
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    margins = np.zeros(len(labels))
    nodes = []
    roots = []

    def grow_tree(
        rows: np.ndarray,
        grad_hess: np.ndarray,
        remaining_depth: int,
        lower: float,
        upper: float,
    ) -> int:
        """Add a subtree with leaf values bounded by ``lower`` and ``upper``, and return the index of its root."""
        node_id = len(nodes)
        leaf_value = (
            learning_rate
            * _newton_step(grad_hess[:, rows].sum(axis=1), lower, upper)[0]
        )
        nodes.append((0, 0.0, node_id, node_id, leaf_value))
        split = remaining_depth and _best_split(
            bins[:, rows], grad_hess[:, rows], constraints, lower, upper
        )
        if not split:
            margins[rows] += leaf_value
            return node_id
        # For a constrained feature, bound both subtrees at the midpoint so deeper splits preserve monotonicity.
        feature, split_bin, midpoint = split
        lower_range = (lower, midpoint)
        upper_range = (midpoint, upper)
        child_bounds = {
            0: [(lower, upper)] * 2,
            1: [lower_range, upper_range],
            -1: [upper_range, lower_range],
        }
        is_left = bins[feature, rows] <= split_bin
        branches = zip(
            (rows[is_left], rows[~is_left]), child_bounds[constraints[feature]]
        )
        children = [
            grow_tree(child_rows, grad_hess, remaining_depth - 1, *bounds)
            for child_rows, bounds in branches
        ]
        nodes[node_id] = (feature, bin_edges[feature][split_bin], *children, 0.0)
        return node_id

    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        grad_hess = np.stack(
            (probabilities - labels, probabilities * (1 - probabilities))
        )
        roots.append(
            grow_tree(np.arange(len(labels)), grad_hess, depth, -np.inf, np.inf)
        )
    return BoostedTrees(np.array(roots), *map(np.array, zip(*nodes)), depth)


def _cut_points(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at the widest gaps and at evenly spaced ranks."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    quantile_indices = np.linspace(
        0, len(gaps) - 1, min(len(gaps), N_BINS * 3 // 4)
    ).astype(int)
    cut_indices = np.union1d(
        quantile_indices, np.argsort(-gaps, kind="stable")[: N_BINS // 4 - 1]
    )
    return distinct[cut_indices] + gaps[cut_indices] / 2


def _newton_step(
    grad_hess_sums: np.ndarray, lower: float, upper: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal bounded leaf value and its loss reduction, given gradient and hessian sums."""
    gradient = grad_hess_sums[0]
    hessian = grad_hess_sums[1] + L2_PENALTY
    value = np.clip(-gradient / hessian, lower, upper)
    return value, -value * (gradient + hessian * value / 2)


def _best_split(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    constraints: np.ndarray,
    lower: float,
    upper: float,
) -> tuple[int, int, float] | None:
    """Return (feature, last left bin, mean leaf value) for the best split that meets the constraints, or None."""
    left = np.cumsum(
        [
            [np.bincount(column, weights, N_BINS) for column in bins]
            for weights in grad_hess
        ],
        axis=2,
    )
    total = left[:, :, -1:]
    (left_value, left_gain), (right_value, right_gain) = (
        _newton_step(s, lower, upper) for s in (left, total - left)
    )
    is_valid = (np.minimum(left[1], total[1] - left[1]) >= MIN_LEAF_HESSIAN) & (
        constraints[:, None] * (right_value - left_value) >= 0
    )
    gains = np.where(
        is_valid, left_gain + right_gain - _newton_step(total, lower, upper)[1], 0
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > MIN_GAIN
        else None
    )
