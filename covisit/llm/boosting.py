"""Gradient-boosted decision trees for small feature tables, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BoostedTrees:
    """Binary classifier: trees of fixed depth fitted to the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32):
        self.count, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins)[1:-1]))
                for column in rows.T]
        binned = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T)], axis=1)
        part = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(part / (1 - part)))
        scores = np.full(len(rows), self.base)
        for _ in range(self.count):
            chance = _sigmoid(scores)
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), dtype=np.int64)
            features, limits = np.zeros(2 ** self.depth - 1, dtype=np.int64), np.full(
                2 ** self.depth - 1, np.inf)
            for level in range(self.depth):
                width, first = 2 ** level, 2 ** level - 1
                best = np.zeros(width)
                split = np.full(width, self.bins)
                for f, c in enumerate(cuts):
                    key = node * self.bins + binned[:, f]
                    left = [np.bincount(key, v, width * self.bins).reshape(width, -1).cumsum(axis=1)
                            for v in (slope, curve)]
                    (g, h), (all_g, all_h) = left, (left[0][:, -1:], left[1][:, -1:])
                    gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
                    at = gain[:, :len(c)].argmax(axis=1) if len(c) else np.zeros(width, dtype=int)
                    won = gain[np.arange(width), at] > best + 1e-9 if len(c) else np.zeros(width, bool)
                    best[won] = gain[np.arange(width), at][won]
                    split[won] = at[won]
                    features[first:first + width][won] = f
                    limits[first:first + width][won] = c[at[won]] if len(c) else np.inf
                node = 2 * node + (binned[np.arange(len(rows)), features[first + node]] > split[node])
            size = 2 ** self.depth
            leaves = self.rate * np.bincount(node, slope, size) / (np.bincount(node, curve, size) + 1)
            scores += leaves[node]
            self.trees.append((features, limits, leaves))
        return self

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        scores = np.full(len(rows), self.base)
        for features, limits, leaves in self.trees:
            node = np.zeros(len(rows), dtype=np.int64)
            for level in range(self.depth):
                at = 2 ** level - 1 + node
                node = 2 * node + (rows[np.arange(len(rows)), features[at]] > limits[at])
            scores += leaves[node]
        return _sigmoid(scores)
