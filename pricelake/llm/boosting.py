"""Gradient-boosted regression trees for two classes, on a table that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of one depth: per tree the feature and bound of every inner node in
    breadth-first order, and the value of every leaf."""

    base: float
    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32) -> Trees:
        """Newton boosting of the logistic loss, with splits at quantiles of each feature."""
        cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], side="left") for f in range(x.shape[1])], axis=1)
        base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        score = np.full(len(x), base)
        inner = 2**depth - 1
        features, bounds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        leaves = np.zeros((trees, inner + 1))
        cells = binned + np.arange(x.shape[1]) * bins
        for t in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(x), np.int64)
            for k in range(inner):
                rows = np.flatnonzero(node == k)
                if len(rows):
                    flat = cells[rows].ravel()
                    sums = [
                        np.bincount(flat, np.repeat(v[rows], x.shape[1]), bins * x.shape[1]).reshape(-1, bins).cumsum(axis=1)
                        for v in (slope, curve)
                    ]
                    (g, h), (all_g, all_h) = (s[:, :-1] for s in sums), (s[:, -1:] for s in sums)
                    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    f, cut = divmod(int(gain.argmax()), bins - 1)
                    if gain[f, cut] > 1e-6:
                        features[t, k], bounds[t, k] = f, cuts[cut, f]
                node[rows] = 2 * k + 1 + (x[rows, features[t, k]] > bounds[t, k])
            node -= inner
            leaves[t] = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, curve, inner + 1) + 1)
            score += leaves[t][node]
        return cls(base, features, bounds, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1."""
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.features.shape[1]
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > bounds[node])
            total += leaves[node - inner]
        return total
