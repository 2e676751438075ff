"""Gradient-boosted trees for two classes, fitted to a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth: the column that each inner node
    looks at, the largest value that goes left, and the leaves' values."""

    column: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log odds of the positive class for each row of ``x``."""
        total = np.zeros(len(x))
        for column, limit, value in zip(self.column, self.limit, self.value, strict=True):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < len(column):
                node = 2 * node + 1 + (x[np.arange(len(x)), column[node]] > limit[node])
            total += value[node - len(column)]
        return total


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, smooth: float = 1.0) -> Trees:
    """Each tree follows the gradient of the logistic loss left by those
    before it; ``smooth`` keeps leaves with few rows near zero."""
    inner = 2**depth - 1
    score, grown = np.zeros(len(y)), []
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, 33), method="lower"))[:-1] if len(c) else np.zeros(0) for c in x.T]
    bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        pull, weight = y - p, p * (1 - p)
        column, limit, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = 0.0
            for c, e in enumerate(edges):
                if len(e) and len(rows):
                    g = np.cumsum(np.bincount(bins[c, rows], pull[rows], len(e) + 1))
                    h = np.cumsum(np.bincount(bins[c, rows], weight[rows], len(e) + 1))
                    gain = g**2 / (h + smooth) + (g[-1] - g) ** 2 / (h[-1] - h + smooth) - g[-1] ** 2 / (h[-1] + smooth)
                    k = int(np.argmax(gain[:-1]))
                    if gain[k] > best + 1e-9:
                        best, column[n], limit[n] = gain[k], c, e[k]
            node[rows] = 2 * n + 1 + (x[rows, column[n]] > limit[n])
        leaf = node - inner
        value = rate * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smooth)
        score += value[leaf]
        grown.append((column, limit, value))
    return Trees(*map(np.array, zip(*grown, strict=True)))
