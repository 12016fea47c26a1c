"""Gradient-boosted trees for a yes-or-no label, with log loss.

A fit is one training loop over rows that tasks keep (:mod:`recurra.functions.together`).
Per level of a tree they add up one table of counts and residuals per node, feature and
bin, whose size doesn't depend on the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.together import ROWS_PER_TASK, Training, train

#: Bins per feature; a split lies between two of them.
BINS = 32
#: Up to so many rows, bins are cut by the exact values, beyond by values on a grid of so many steps.
GRID = 10_000
#: Residuals are rounded to this fraction, so that their sums don't depend on the order of the rows.
UNIT = 2.0**-28


@dataclass
class BoostedTrees:
    """Complete trees of one depth: a row goes right at a node if its feature exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    importances: list[float]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label for rows of features."""
        margin, row = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            margin += leaf[node - len(feature)] if len(node) else 0.0
        return 1 / (1 + np.exp(-2 * margin))


def thresholds(values: np.ndarray, counts: np.ndarray, bins: int = BINS) -> np.ndarray:
    """At most ``bins - 1`` cuts between distinct sorted values, for bins of nearly equal counts."""
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) < bins:
        return middles
    cuts, target, seen = [], counts.sum() / bins, np.cumsum(counts)
    for i, middle in enumerate(middles):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            cuts.append(middle)
            target += counts.sum() / bins
    return np.array(cuts)


def _exact_cuts(values: np.ndarray) -> list[np.ndarray]:
    return [thresholds(*np.unique(column, return_counts=True)) for column in values[:, :-1].T]


def _grid_counts(values: np.ndarray, low: np.ndarray, step: np.ndarray) -> np.ndarray:
    cells = np.clip((values[:, :-1] - low) / step, 0, GRID).astype(np.int64)
    return np.array([np.bincount(column, minlength=GRID + 1) for column in cells.T])


def _cuts(training: Training, n_rows: int, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Thresholds of each feature over all rows; ``low`` and ``high`` are its ends."""
    if n_rows <= GRID:  # all in one task
        return training.total(_exact_cuts)
    step = np.where(high > low, high - low, 1.0) / GRID
    counts = training.total(_grid_counts, low, step)
    return [thresholds(lo + np.flatnonzero(n) * st, n[n > 0]) for lo, st, n in zip(low, step, counts)]


class _Rows(NamedTuple):
    """Training rows: a bin per feature, the label as -1 or 1, the trees' sum so far, what it lacks, and the present node."""

    codes: np.ndarray
    sign: np.ndarray
    margin: np.ndarray
    residual: np.ndarray | None = None
    node: np.ndarray | None = None


def _binned(values: np.ndarray, cuts: list[np.ndarray]) -> _Rows:
    codes = np.array([np.searchsorted(c, column) for c, column in zip(cuts, values.T)], np.uint8)
    return _Rows(codes, 2 * values[:, -1] - 1, np.zeros(len(values)))


def _next_tree(rows: _Rows, first: bool) -> _Rows:
    sign, margin = rows.sign, rows.margin
    residual = np.rint((sign if first else 4 * sign / (1 + np.exp(2 * sign * margin))) / UNIT)
    return rows._replace(residual=residual, node=np.zeros(len(sign), np.int64))


def _node_tables(rows: _Rows, nodes: int) -> np.ndarray:
    """Counts and sums of residuals by feature, node and bin."""
    at = rows.node * BINS
    return np.array([[np.bincount(at + code, weights, nodes * BINS) for code in rows.codes] for weights in (None, rows.residual)])


def _next_level(rows: _Rows, feature: np.ndarray, cut: np.ndarray) -> _Rows:
    n = len(rows.node)
    code = rows.codes.ravel().take((feature * n)[rows.node] + np.arange(n))  # of the feature that the row's node splits
    return rows._replace(node=2 * rows.node + (code > cut[rows.node]))


def _with_tree(rows: _Rows, leaf: np.ndarray) -> _Rows:
    return rows._replace(margin=rows.margin + leaf[rows.node], residual=None, node=None)


def _best_splits(count: np.ndarray, residual: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node the feature and bin whose split lowers the squared error most, that gain, and the means of both sides.

    ``count`` and ``residual`` are sums by node, feature and bin. A node that no split improves
    keeps its rows together on the left.
    """
    n, s = count.cumsum(axis=2), residual.cumsum(axis=2)
    all_n, all_s = n[:, :, -1:], s[:, :, -1:]
    right_n, right_s = all_n - n, all_s - s
    whole = all_s**2 / np.maximum(all_n, 1)
    gain = s**2 / np.maximum(n, 1) + right_s**2 / np.maximum(right_n, 1) - whole
    gain = np.where((n > 0) & (right_n > 0) & (gain > 1e-12 * whole), gain, 0.0)
    nodes = np.arange(len(gain))
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    feature, cut = np.divmod(best, gain.shape[2])
    most = gain[nodes, feature, cut]
    cut = np.where(most > 0, cut, gain.shape[2] - 1)
    sides = [(a[nodes, feature, cut], b[nodes, feature, cut]) for a, b in ((s, n), (right_s, right_n))]
    means = np.stack([a / np.maximum(b, 1) for a, b in sides], axis=1)
    return feature, cut, most, means


def fit_boosted_trees(
    rows: DataFrame, features: list[str], label: str, rounds: int, depth: int, step: float, rows_per_task: int = ROWS_PER_TASK
) -> BoostedTrees:
    """Fit ``rounds`` trees, each to the residuals of those before; all after the first count ``step`` times."""
    ends = rows.agg(
        F.count(F.lit(1)), *(F.min(c) for c in features), *(F.max(c) for c in features), F.count_if(F.greatest(*(F.col(c).isNull() for c in features)))
    ).first()
    n_rows, low, high = ends[0], *np.array(ends[1:-1], float).reshape(2, -1)
    if ends[-1]:
        raise ValueError(f"{ends[-1]} training rows lack a feature")

    def loop(training: Training) -> np.ndarray:
        cuts = _cuts(training, n_rows, low, high)
        training.change(_binned, cuts)
        ends_at = [np.append(c, np.full(BINS - len(c), np.inf)) for c in cuts]
        trees = []
        for k in range(rounds):
            training.change(_next_tree, k == 0)
            tree = []
            for level in range(depth):
                tables = training.total(_node_tables, 1 << level).reshape(2, len(cuts), -1, BINS).swapaxes(1, 2)
                feature, cut, gain, means = _best_splits(tables[0], tables[1] * UNIT)
                tree += [(f, ends_at[f][c], g) for f, c, g in zip(feature, cut, gain)]
                training.change(_next_level, feature, cut)
            leaf = means.ravel() * (step if k else 1.0)
            training.change(_with_tree, leaf)
            trees.append(np.concatenate([*np.array(tree).T, leaf]))
        return np.array(trees)

    trained = train(rows.select(*features, F.col(label).cast("double")), n_rows, loop, max(rows_per_task, GRID))
    feature, threshold, gain, leaf = np.split(trained, np.arange(1, 4) * (2**depth - 1), axis=1)
    feature = feature.astype(np.int64)
    return BoostedTrees(feature, threshold, leaf, np.bincount(feature.ravel(), gain.ravel(), len(features)).tolist())
