"""A small random forest in numpy, for tables of a few features that fit one machine."""

from __future__ import annotations

import numpy as np

BINS = 32


class RandomForest:
    """Binary classification trees, each on its own draw of rows and a few features at every split.
    Trained on one label alone, the forest always answers with that label."""

    def __init__(self, trees: int = 40, depth: int = 8, least_rows: int = 3, seed: int = 11):
        self.trees, self.depth, self.least_rows = trees, depth, least_rows
        self.rng = np.random.default_rng(seed)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> "RandomForest":
        self.edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(rows) else np.zeros((rows.shape[1], BINS - 1))
        codes = self._codes(rows)
        self.nodes = []
        for _ in range(self.trees):
            tree: list[list[float]] = []
            draw = self.rng.integers(0, len(rows), len(rows)) if len(rows) else np.zeros(0, int)
            self._grow(tree, codes[draw], labels[draw], self.depth)
            self.nodes.append(np.array(tree))
        return self

    def _codes(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "left") for e, x in zip(self.edges, rows.T)], axis=1)

    def _grow(self, tree: list, codes: np.ndarray, labels: np.ndarray, depth: int) -> int:
        """Append the tree of these rows: feature (-1: a leaf), last bin that goes left, left, right, share of label 1."""
        place, share = len(tree), float(labels.mean()) if len(labels) else 0.0
        tree.append([-1, 0, 0, 0, share])
        if depth == 0 or len(labels) < 2 * self.least_rows or share in (0.0, 1.0):
            return place
        best = (2 * share * (1 - share) * len(labels) - 1e-9, None)
        for feature in self.rng.permutation(codes.shape[1])[:int(codes.shape[1] ** 0.5) + 1]:
            all_left = np.cumsum(np.bincount(codes[:, feature], minlength=BINS))[:-1]
            ones_left = np.cumsum(np.bincount(codes[:, feature], labels, BINS))[:-1]
            all_right, ones_right = len(labels) - all_left, labels.sum() - ones_left
            with np.errstate(divide="ignore", invalid="ignore"):
                impurity = 2 * (ones_left * (1 - ones_left / all_left) + ones_right * (1 - ones_right / all_right))
            impurity[(all_left < self.least_rows) | (all_right < self.least_rows)] = np.inf
            if impurity.min() < best[0]:
                best = float(impurity.min()), (feature, int(impurity.argmin()))
        if best[1]:
            feature, cut = best[1]
            left = codes[:, feature] <= cut
            tree[place][:4] = feature, cut, self._grow(tree, codes[left], labels[left], depth - 1), self._grow(tree, codes[~left], labels[~left], depth - 1)
        return place

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1: the mean share of it in the leaves that a row reaches."""
        codes, total, every = self._codes(rows), np.zeros(len(rows)), np.arange(len(rows))
        for tree in self.nodes:
            at = np.zeros(len(rows), int)
            for _ in range(self.depth):
                feature, cut, left, right = tree[at, :4].astype(int).T
                at = np.where(feature < 0, at, np.where(codes[every, feature] <= cut, left, right))
            total += tree[at, 4]
        return total / len(self.nodes)
