"""Small gradient-boosted trees on binned features, trained on bounded samples with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


def cut_points(values: np.ndarray) -> list[np.ndarray]:
    """For each feature at most BINS - 1 cut points between its observed values."""
    shares = np.linspace(0, 1, BINS + 1)[1:-1]
    return [np.unique(np.quantile(column, shares)) for column in values.T]


def binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, column, "right") for c, column in zip(cuts, values.T, strict=True)], axis=1).astype(np.uint8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Tree:
    """Node i splits feature[i] at bin cut[i]; feature -1 marks a leaf. Children of i are left[i] and left[i] + 1."""

    feature: list[int]
    cut: list[int]
    left: list[int]
    value: list[float]

    def predict(self, bins: np.ndarray) -> np.ndarray:
        feature, cut, left, value = map(np.asarray, (self.feature, self.cut, self.left, self.value))
        at, rows = np.zeros(len(bins), int), np.arange(len(bins))
        while True:
            inner = feature[at] >= 0
            if not inner.any():
                return value[at]
            right = bins[rows, np.maximum(feature[at], 0)] > cut[at]
            at = np.where(inner, left[at] + right, at)


def grow(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, features: list[int], depth: int, ridge: float = 1.0, least: float = 2.0) -> Tree:
    """One regression tree on loss slopes and curvatures, best split first at every node."""
    tree = Tree([-1], [0], [0], [0.0])
    open_nodes = [(0, np.arange(len(bins)), 0)]
    while open_nodes:
        node, rows, level = open_nodes.pop()
        g, h = slope[rows].sum(), weight[rows].sum()
        tree.value[node] = -g / (h + ridge)
        if level == depth:
            continue
        best = (1e-6, -1, 0)
        for f in features:
            column = bins[rows, f]
            left_g = np.cumsum(np.bincount(column, slope[rows], BINS))[:-1]
            left_h = np.cumsum(np.bincount(column, weight[rows], BINS))[:-1]
            gain = left_g**2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g**2 / (h + ridge)
            gain[(left_h < least) | (h - left_h < least)] = 0
            at = int(gain.argmax())
            best = max(best, (float(gain[at]), f, at))
        if best[1] >= 0:
            _, f, at = best
            child = len(tree.feature)
            tree.feature[node], tree.cut[node], tree.left[node] = f, at, child
            for part in (rows[bins[rows, f] <= at], rows[bins[rows, f] > at]):
                open_nodes.append((len(tree.feature), part, level + 1))
                for column, start in ((tree.feature, -1), (tree.cut, 0), (tree.left, 0), (tree.value, 0.0)):
                    column.append(start)
    return tree


@dataclass
class Boosted:
    """Sum of trees on binned features; ``score`` is the probability of label 1."""

    cuts: list[np.ndarray]
    trees: list[Tree]
    base: float

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = binned(values, self.cuts)
        return sigmoid(self.base + sum((t.predict(bins) for t in self.trees), np.zeros(len(values))))


def boosted(values: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2) -> Boosted:
    cuts = cut_points(values)
    bins, labels = binned(values, cuts), labels.astype(float)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = Boosted(cuts, [], float(np.log(share / (1 - share))))
    total = np.full(len(labels), model.base)
    for _ in range(rounds):
        p = sigmoid(total)
        tree = grow(bins, p - labels, p * (1 - p), list(range(values.shape[1])), depth)
        tree.value = [rate * v for v in tree.value]
        model.trees.append(tree)
        total += tree.predict(bins)
    return model
