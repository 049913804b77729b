"""Gradient-boosted decision trees for yes-or-no questions over small integer features."""

from __future__ import annotations

import numpy as np

#: Features are counts and flags from 0 to this; larger values count as it.
TOP = 31


class BoostedTrees:
    """Trees of one depth; each level of a tree asks one question per node."""

    def __init__(self, depth: int = 4, rounds: int = 40, rate: float = 0.3):
        self.depth, self.rounds, self.rate = depth, rounds, rate
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        x = np.minimum(x, TOP).astype(np.int64)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 1e-3
        self.base = float(np.log(share / (1 - share)))
        margin = np.full(len(x), self.base)
        for _ in range(self.rounds if len(set(y.tolist())) > 1 else 0):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(x, p - y, p * (1 - p))
            self.trees.append(tree)
            margin += self._leaf_values(x, tree)
        return self

    def _grow(self, x: np.ndarray, gradient: np.ndarray, curve: np.ndarray) -> tuple:
        node = np.zeros(len(x), np.int64)
        splits = []
        for level in range(self.depth):
            nodes = 1 << level
            best = np.zeros(nodes) + 1e-6
            feature, limit = np.zeros(nodes, np.int64), np.full(nodes, TOP)
            for f in range(x.shape[1]):
                cell = node * (TOP + 1) + x[:, f]
                size = nodes * (TOP + 1)
                g = np.bincount(cell, gradient, size).reshape(nodes, -1).cumsum(1)
                h = np.bincount(cell, curve, size).reshape(nodes, -1).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                at = gain.argmax(1)
                better = gain[np.arange(nodes), at] > best
                best = np.where(better, gain[np.arange(nodes), at], best)
                feature, limit = np.where(better, f, feature), np.where(better, at, limit)
            splits.append((feature, limit))
            node = node * 2 + (x[np.arange(len(x)), feature[node]] > limit[node])
        leaves = 1 << self.depth
        total = np.bincount(node, gradient, leaves)
        return splits, -self.rate * total / (np.bincount(node, curve, leaves) + 1)

    def _leaf_values(self, x: np.ndarray, tree: tuple) -> np.ndarray:
        splits, values = tree
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for feature, limit in splits:
            node = node * 2 + (x[rows, feature[node]] > limit[node])
        return values[node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        x = np.minimum(x, TOP).astype(np.int64)
        margin = self.base + sum(self._leaf_values(x, t) for t in self.trees)
        return 1 / (1 + np.exp(-margin * np.ones(len(x))))
