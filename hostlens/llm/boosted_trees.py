"""Gradient-boosted decision trees for a yes-or-no label, small enough to send to every task."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Each tree is complete: node i has children 2i + 1 and 2i + 2, and the last level holds values."""

    def __init__(self, trees: int = 40, depth: int = 5, rate: float = 0.3, ridge: float = 5.0):
        self.trees, self.depth, self.rate, self.ridge = trees, depth, rate, ridge
        self._fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
        score = np.zeros(len(y))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, cuts, y - p, p * (1 - p))
            self._fitted.append(tree)
            score += self._values(tree, x)
        return self

    def _grow(self, binned: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray) -> tuple:
        inner = 2**self.depth - 1
        features, limits = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(binned.shape[1], int)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            split = self._best_split(binned[:, rows], gradient[rows], weight[rows]) if len(rows) else None
            right = np.zeros(len(rows), int)
            if split:
                feature, last = split
                features[at], limits[at] = feature, cuts[feature][last]
                right = (binned[feature, rows] > last).astype(int)
            node[rows] = 2 * at + 1 + right
        leaf = node - inner
        values = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + self.ridge)
        return features, limits, self.rate * values

    def _best_split(self, binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, int] | None:
        """Feature and last bin on the left that reduce the loss most."""
        best, split = 1e-6, None
        total, whole_weight = gradient.sum(), weight.sum()
        whole = total**2 / (whole_weight + self.ridge)
        for feature, column in enumerate(binned):
            g = np.cumsum(np.bincount(column, gradient, BINS))[:-1]
            w = np.cumsum(np.bincount(column, weight, BINS))[:-1]
            gain = g**2 / (w + self.ridge) + (total - g) ** 2 / (whole_weight - w + self.ridge) - whole
            # The last bin in use leaves nothing on the right.
            gain = gain[: column.max()]
            if len(gain) and gain.max() > best:
                best, split = gain.max(), (feature, int(gain.argmax()))
        return split

    def _values(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        features, limits, values = tree
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
        return values[node - len(features)]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return sum((self._values(tree, x) for tree in self._fitted), np.zeros(len(x)))
