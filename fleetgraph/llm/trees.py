"""Gradient-boosted trees in numpy, with monotonic constraints.

Trees are grown level by level on binned features and kept as flat node arrays, so a whole batch
walks all its rows through a tree with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Node arrays of shape (trees, nodes): node i has the children 2i + 1 and 2i + 2.

    A row goes left if its feature is at most the threshold.  A node with feature -1 is a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                inner = feature[node] >= 0
                right = x[rows, np.maximum(feature[node], 0)] > threshold[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += value[node]
        return total

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -40, 40)))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64,
               least_weight: float = 5.0, penalty: float = 1.0, monotone: dict[int, int] | None = None) -> Forest:
    """Boost logistic loss.  ``monotone`` maps a feature to 1 (never falls with it) or -1 (never rises)."""
    monotone = monotone or {}
    nodes = 2 ** (depth + 1) - 1
    feature = np.full((trees, nodes), -1)
    threshold, value = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    forest = Forest(feature, threshold, value, bias)
    if not len(y):
        return forest
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], 1)
    margin = np.full(len(y), bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for i in range(nodes):
            if i not in limits:
                continue
            low, high = limits[i]
            own = np.flatnonzero(node == i)
            g, h = slope[own].sum(), curve[own].sum()
            value[t, i] = np.clip(-g / (h + penalty), low, high) * rate
            if i >= nodes // 2:
                continue
            best = (1e-6, -1, 0, 0.0, 0.0)
            for j, cut in enumerate(cuts):
                gl = np.cumsum(np.bincount(binned[own, j], slope[own], len(cut) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[own, j], curve[own], len(cut) + 1))[:-1]
                left = np.clip(-gl / (hl + penalty), low, high)
                right = np.clip(-(g - gl) / (h - hl + penalty), low, high)
                gain = gl**2 / (hl + penalty) + (g - gl)**2 / (h - hl + penalty) - g**2 / (h + penalty)
                allowed = (hl >= least_weight) & (h - hl >= least_weight)
                if j in monotone:
                    allowed &= (right - left) * monotone[j] >= 0
                if allowed.any() and (k := int(np.argmax(np.where(allowed, gain, -np.inf)))) >= 0 and gain[k] > best[0]:
                    best = gain[k], j, k, left[k], right[k]
            _, j, k, left, right = best
            if j < 0:
                continue
            feature[t, i], threshold[t, i] = j, cuts[j][k]
            node[own] = 2 * i + 1 + (binned[own, j] > k)
            middle = (left + right) / 2
            rising = monotone.get(j, 0)
            limits[2 * i + 1] = (middle if rising < 0 else low, middle if rising > 0 else high)
            limits[2 * i + 2] = (middle if rising > 0 else low, middle if rising < 0 else high)
        margin += value[t, node]
    return forest
