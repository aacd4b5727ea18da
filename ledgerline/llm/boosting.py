"""Small gradient-boosted trees with monotonic constraints, kept as flat arrays.

All trees are complete binary trees of one depth, so node ``i`` has the
children ``2 i + 1`` and ``2 i + 2`` and scoring a whole matrix takes one array
step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Node arrays of shape (trees, nodes); a row goes right where its feature exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The chance of the positive class for every row of ``x``."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.feature))[None, :]
        node = np.zeros((len(x), len(self.feature)), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.base - self.value[trees, node].sum(1)))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotonic: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit to labels ``y`` of 0 and 1.

    ``monotonic`` has one entry per feature: 1 if the probability may only rise
    with it, -1 if it may only fall, 0 if it is free.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    place = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    nodes = 2 ** (depth + 1) - 1
    model = BoostedTrees(np.zeros((trees, nodes), int), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)), depth, float(np.log(share / (1 - share))))
    score = np.full(len(y), model.base)

    def best(gradient, curvature, rows, low, high):
        """The split of the largest gain that keeps its feature's direction."""
        leaf = lambda g, h: np.clip(-g / (h + penalty), low, high)
        gain = lambda g, h, v: -(g * v + (h + penalty) * v * v / 2)
        total_g, total_h = gradient[rows].sum(), curvature[rows].sum()
        found = (1e-6 + gain(total_g, total_h, leaf(total_g, total_h)), None)
        for j, edge in enumerate(edges):
            g, h = (np.cumsum(np.bincount(place[rows, j], of[rows], len(edge) + 1))[:-1] for of in (gradient, curvature))
            left, right = leaf(g, h), leaf(total_g - g, total_h - h)
            gains = gain(g, h, left) + gain(total_g - g, total_h - h, right)
            gains[(monotonic[j] * (right - left) < 0) | (h < penalty) | (total_h - h < penalty)] = -np.inf
            if len(gains) and gains.max() > found[0]:
                k = int(gains.argmax())
                found = (gains[k], (j, k, left[k], right[k]))
        return found[1]

    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, curvature = chance - y, chance * (1 - chance)
        work = [(0, np.arange(len(y)), -4.0, 4.0)]
        while work:
            node, rows, low, high = work.pop()
            value = np.clip(-gradient[rows].sum() / (curvature[rows].sum() + penalty), low, high)
            if node >= nodes // 2:
                model.value[t, node] = rate * value
                score[rows] += rate * value
                continue
            split = best(gradient, curvature, rows, low, high) if len(rows) else None
            if split is None:  # every row goes left, with the bounds it has
                work += [(2 * node + 1, rows, low, high), (2 * node + 2, rows[:0], low, high)]
                continue
            j, k, left, right = split
            model.feature[t, node], model.threshold[t, node] = j, edges[j][k]
            middle, goes_right = (left + right) / 2, place[rows, j] > k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[monotonic[j]]
            work += [(2 * node + 1, rows[~goes_right], *bounds[0]), (2 * node + 2, rows[goes_right], *bounds[1])]
    return model
