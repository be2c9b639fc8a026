"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays.

All trees are complete and of equal depth. Node ``i`` of a tree has the children ``2 i + 1``
and ``2 i + 2``, so scoring walks all rows down one level at a time without branches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    base: float
    feature: np.ndarray  # tree, inner node
    cut: np.ndarray  # tree, inner node
    value: np.ndarray  # tree, leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total, row = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[row, feature[node]] > cut[node])
            total += value[node - inner]
        return total


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotonic: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, penalty: float = 1.0
) -> Trees:
    """Fit 0/1 labels ``y`` by Newton boosting over histograms.

    ``monotonic`` has +1 for a feature whose growth may only raise the score, -1 for one whose
    growth may only lower it, else 0. A split that breaks this is not taken, and both halves
    are held on their side of the middle value, so that deeper splits cannot break it either.
    """
    inner = 2**depth - 1
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(y):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(c, column) for c, column in zip(cuts, x.T)]
    total = np.full(len(y), model.base)

    def best(g: float, h: float, low, high):
        return np.clip(-g / (h + penalty), low, high)

    def gain(g, h, v):
        return -(g * v + 0.5 * (h + penalty) * v * v)

    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - y, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            found = (1e-6, None, None, None)
            for f, direction in enumerate(monotonic):
                if not len(cuts[f]) or not len(here):
                    continue
                g = np.cumsum(np.bincount(binned[f][here], slope[here], len(cuts[f]) + 1))
                h = np.cumsum(np.bincount(binned[f][here], curve[here], len(cuts[f]) + 1))
                left, right = best(g[:-1], h[:-1], low[at], high[at]), best(g[-1] - g[:-1], h[-1] - h[:-1], low[at], high[at])
                won = gain(g[:-1], h[:-1], left) + gain(g[-1] - g[:-1], h[-1] - h[:-1], right)
                won -= gain(g[-1], h[-1], best(g[-1], h[-1], low[at], high[at]))
                won[(right - left) * direction < 0] = -np.inf
                won[np.minimum(h[:-1], h[-1] - h[:-1]) < 1] = -np.inf
                k = int(np.argmax(won))
                if won[k] > found[0]:
                    found = (won[k], f, k, (left[k] + right[k]) / 2)
            _, f, k, middle = found
            low[2 * at + 1 : 2 * at + 3], high[2 * at + 1 : 2 * at + 3] = low[at], high[at]
            if f is None:  # all rows go left
                node[here] = 2 * at + 1
                continue
            model.feature[tree, at], model.cut[tree, at] = f, cuts[f][k]
            node[here] = 2 * at + 1 + (binned[f][here] > k)
            if monotonic[f]:
                below, above = (2 * at + 1, 2 * at + 2) if monotonic[f] > 0 else (2 * at + 2, 2 * at + 1)
                high[below], low[above] = middle, middle
        g, h = np.bincount(node - inner, slope, inner + 1), np.bincount(node - inner, curve, inner + 1)
        model.value[tree] = rate * best(g, h, low[inner:], high[inner:])
        total += model.value[tree][node - inner]
    return model
