"""Gradient-boosted regression trees for one site and fold.

A site's labelled rows are bounded by the calendar (72 a day), so a fit is small and there are
many of them: Spark deals out the fits, and each runs in one task.  The trees are symmetric: all
nodes of a level share one split, which resists overfitting on few rows and makes a tree a short
table.  A missing feature counts as lower than any value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True)
class BoostingPreset:
    """Learner settings; fitting has no random step, so equal rows give equal models."""

    max_trees: int = 1000
    learning_rate: float = 0.05
    depth: int = 7
    patience: int = 50
    l2: float = 3.0
    max_bins: int = 64


@dataclass
class Trees:
    """An ensemble: ``start`` plus, per tree, the value of the leaf that a row falls into.

    Row ``r`` goes right at level ``i`` of tree ``t`` if feature ``features[t, i]`` exceeds ``cuts[t, i]``.
    """

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        filled = np.where(np.isnan(rows), -np.inf, rows)
        out = np.full(len(rows), self.start)
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            leaf = np.zeros(len(rows), np.int64)
            for feature, cut in zip(features, cuts):
                leaf = 2 * leaf + (filled[:, feature] > cut)
            out += leaves[leaf]
        return out


@dataclass
class Fit:
    """Trees up to the best round, the validation RMSE after every round run, and each feature's importance."""

    trees: Trees
    curve: list[float] = field(default_factory=list)
    importance: list[float] = field(default_factory=list)


def _cut_points(column: np.ndarray, bins: int) -> np.ndarray:
    """Values between which a feature can be split, at most ``bins - 1``; the first parts missing values from all others."""
    known = np.unique(column[~np.isnan(column)])
    if not len(known):
        return np.zeros(0)
    middles = (known[1:] + known[:-1]) / 2
    if len(middles) > bins - 2:
        middles = np.unique(np.quantile(column[~np.isnan(column)], np.linspace(0, 1, bins)[1:-1]))
    return np.concatenate([[known[0] - 1], middles[middles > known[0] - 1]])[: bins - 1]


def prediction_changes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How much each level of a symmetric tree changes predictions, summed over the training rows.

    Leaves that differ in one level alone are compared: the squared deviation of their values from
    their common mean, weighted by the rows in each.
    """
    depth = len(values).bit_length() - 1
    values, counts = values.reshape((2,) * depth), counts.reshape((2,) * depth)
    changes = []
    for level in range(depth):
        (a, b), (n, m) = np.moveaxis(values, level, 0), np.moveaxis(counts, level, 0)
        changes.append(((a - b) ** 2 * n * m / np.maximum(n + m, 1)).sum())
    return np.array(changes)


def fit(rows: np.ndarray, labels: np.ndarray, held: np.ndarray, held_labels: np.ndarray, preset: BoostingPreset) -> Fit:
    """Boosts on ``rows`` and stops ``patience`` rounds after the lowest RMSE on the held-out rows."""
    cuts = [_cut_points(column, preset.max_bins) for column in rows.T]
    width = max(map(len, cuts)) + 1
    n_features = len(cuts)
    filled = np.where(np.isnan(rows), -np.inf, rows)
    # A value's bin is the number of cut points below it, shifted into its feature's own range.
    bins = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, filled.T)], axis=1)
    cells = bins + np.arange(n_features) * width
    splits = np.array([[i < len(c) for i in range(width)] for c in cuts]).ravel()

    start = float(labels.mean())
    left, held_at = np.full(len(rows), start), np.full(len(held), start)
    chosen, values, leaves, changes = [], [], [], []
    curve: list[float] = []
    best = 0
    while len(curve) < preset.max_trees and len(curve) - 1 - best < preset.patience:
        residual = labels - left
        leaf = np.zeros(len(rows), np.int64)
        tree = []
        for level in range(preset.depth):
            size = n_features * width
            at = (leaf[:, None] * size + cells).ravel()
            shape = (1 << level, n_features, width)
            sums = np.bincount(at, np.repeat(residual, n_features), size << level).reshape(shape).cumsum(axis=2)
            counts = np.bincount(at, minlength=size << level).reshape(shape).cumsum(axis=2)
            rest, others = sums[:, :, -1:] - sums, counts[:, :, -1:] - counts
            gain = (sums**2 / (counts + preset.l2) + rest**2 / (others + preset.l2)).sum(axis=0).ravel()
            feature, cut = divmod(int(np.argmax(np.where(splits, gain, -1))), width)
            if not len(cuts[feature]):
                break
            tree.append((feature, cuts[feature][cut]))
            leaf = 2 * leaf + (bins[:, feature] > cut)
        n_leaves = 1 << len(tree)
        in_leaf = np.bincount(leaf, minlength=n_leaves)
        value = preset.learning_rate * np.bincount(leaf, residual, n_leaves) / (in_leaf + preset.l2)
        changes.append(prediction_changes(value, in_leaf))
        left = left + value[leaf]
        one = Trees(0.0, np.array([[f for f, _ in tree]], int), np.array([[c for _, c in tree]], float), value[None, :])
        held_at = held_at + one.predict(held)
        chosen.append(one.features[0])
        values.append(one.cuts[0])
        leaves.append(value)
        curve.append(float(np.sqrt(np.mean((held_labels - held_at) ** 2))))
        if curve[-1] < curve[best]:
            best = len(curve) - 1
    kept = best + 1
    importance = np.zeros(n_features)
    for features, change in zip(chosen[:kept], changes):
        np.add.at(importance, features, change)
    whole = importance.sum()
    trees = Trees(start, np.array(chosen[:kept]), np.array(values[:kept]), np.array(leaves[:kept]))
    return Fit(trees, curve, (100 * importance / whole if whole else importance).tolist())
