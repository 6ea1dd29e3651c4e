"""Small gradient-boosted trees for binary labels, fitted and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: ``feature`` and ``cut`` by tree and node, ``leaf`` by tree and leaf."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    prior: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))
        total = np.full(len(x), self.prior)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), int)
            while len(node) and node[0] < len(feature):  # all rows stand on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 24) -> BoostedTrees:
    """Fit trees to the logistic loss with second-order steps; cuts are taken at quantiles."""
    options = [(f, c) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, cuts), method="lower"))[:-1]]
    above = np.stack([x[:, f] > c for f, c in options], axis=1).astype(float)
    prior = float(np.log(y.mean() / (1 - y.mean())))
    total, inner = np.full(len(y), prior), 2**depth - 1
    found = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        feature, cut = np.zeros(inner, int), np.full(inner, np.inf)
        for k in range(inner):
            own = node == k
            if own.any():
                right_g, right_h = g[own] @ above[own], h[own] @ above[own]
                all_g, all_h = g[own].sum(), h[own].sum()
                gain = right_g**2 / (right_h + 1) + (all_g - right_g) ** 2 / (all_h - right_h + 1)
                best = int(gain.argmax())
                feature[k], cut[k] = options[best]
                node[own] = 2 * k + 1 + above[own, best].astype(int)
        at = node - inner
        leaf = rate * np.bincount(at, g, inner + 1) / (np.bincount(at, h, inner + 1) + 1)
        total += leaf[at]
        found.append((feature, cut, leaf))
    return BoostedTrees(*(np.stack(part) for part in zip(*found)), prior)
