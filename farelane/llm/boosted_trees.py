"""Gradient-boosted trees over binned features, stored as flat arrays.

All trees have the same depth. Node ``i`` of a tree has its children at
``2i + 1`` and ``2i + 2``, so a whole matrix of rows walks down one level with
a single array operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Split feature and threshold of each inner node, value of each leaf, and the starting score."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float


def fit(rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.2,
        n_bins: int = 64, ridge: float = 1.0, least_weight: float = 1.0) -> Trees:
    """Fit trees for the log-odds of ``labels`` (0 or 1) by second-order boosting over histograms."""
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1.0)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, n_bins + 1)[1:-1])) if n else np.zeros(1) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], "left") for j in range(width)], axis=1)
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    value, scores = np.zeros((n_trees, inner + 1)), np.full(n, base)
    columns = np.arange(width) * n_bins
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-scores))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count = 2 ** level
            cells = ((node * width * n_bins)[:, None] + columns + binned).ravel()
            shape = (count, width, n_bins)
            g, h = (np.bincount(cells, np.repeat(x, width), count * width * n_bins).reshape(shape).cumsum(2)
                    for x in (gradient, weight))
            total_g, total_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g ** 2 / (total_h + ridge)
            gain[(h < least_weight) | (total_h - h < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(1)
            split_feature, split_bin = best // n_bins, best % n_bins
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            cut = np.where(useful, split_bin, n_bins)
            at = 2 ** level - 1 + np.arange(count)
            feature[tree, at] = split_feature
            threshold[tree, at] = [edges[f][b] if u and b < len(edges[f]) else np.inf
                                   for f, b, u in zip(split_feature, split_bin, useful, strict=True)]
            node = 2 * node + (binned[np.arange(n), split_feature[node]] > cut[node])
        g, h = (np.bincount(node, x, inner + 1) for x in (gradient, weight))
        value[tree] = rate * g / (h + ridge)
        scores += value[tree][node]
    return Trees(feature, threshold, value, base)


def predict(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row."""
    scores, row = np.full(len(rows), trees.base), np.arange(len(rows))
    inner = trees.feature.shape[1]
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value, strict=True):
        node = np.zeros(len(rows), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (rows[row, feature[node]] > threshold[node])
        scores += value[node - inner] if len(node) else 0
    return 1 / (1 + np.exp(-scores))
