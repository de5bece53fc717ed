"""Small gradient-boosted trees for two classes, fitted on a bounded set of examples."""

from __future__ import annotations

import numpy as np


def grow(x: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int):
    """A regression tree as nested (feature, threshold, left, right), or the value of a leaf."""
    leaf = float(residual.sum() / (hessian.sum() + 1.0))
    best = (1e-6, None, None)
    if depth:
        score = lambda m: residual[m].sum() ** 2 / (hessian[m].sum() + 1.0)
        whole = residual.sum() ** 2 / (hessian.sum() + 1.0)
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for threshold in values[:-1][:: max(1, len(values) // 16)]:
                left = x[:, feature] <= threshold
                best = max(best, (score(left) + score(~left) - whole, feature, float(threshold)), key=lambda b: b[0])
    if best[1] is None:
        return leaf
    left = x[:, best[1]] <= best[2]
    return best[1], best[2], grow(x[left], residual[left], hessian[left], depth - 1), grow(x[~left], residual[~left], hessian[~left], depth - 1)


def value(tree, row) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> list:
    """Trees whose sum, through the logistic function, is the probability of class 1."""
    total, trees = np.zeros(len(y)), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        trees.append(grow(x, rate * (y - p), p * (1 - p), depth))
        total += [value(trees[-1], row) for row in x]
    return trees


def probability(trees: list, row) -> float:
    return float(1 / (1 + np.exp(-sum(value(tree, row) for tree in trees))))
