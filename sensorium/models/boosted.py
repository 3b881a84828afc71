"""Gradient-boosted regression trees for many targets that share their features.

The forecast models of one sensor, one for each horizon, learn from the same feature rows and
differ only in their labels. The features are therefore put into bins once, and all targets
grow their trees in step: each step splits the best leaf of every target's tree. A leaf's
statistics are a histogram of count and residual sum by feature and bin, and only the smaller
side of a split is counted; the larger one is what remains of the parent.

A tree is a list of splits in the order in which they were made: rows of a leaf whose feature
lies above the threshold move to the next new leaf. Missing features stay.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32              # bin 0 holds missing values
MIN_LEAF_ROWS = 20


class Trees(NamedTuple):
    """Trees of several targets; axes are target, tree, then split or leaf."""

    start: np.ndarray       # mean of the labels, by target
    leaf: np.ndarray        # leaf that a split divides, -1 for none
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray       # what each leaf adds to the prediction


def bin_edges(features: np.ndarray) -> np.ndarray:
    """Quantiles of each feature that separate its bins."""
    edges = np.full((features.shape[1], BINS - 2), np.inf)
    for f, column in enumerate(features.T):
        known = column[~np.isnan(column)]
        if len(known):
            cut = np.unique(np.quantile(known, np.linspace(0, 1, BINS)[1:-1], method="lower"))
            edges[f, :len(cut)] = cut
    return edges


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin of every value: 0 if missing, else one more than the number of edges below it."""
    binned = np.stack([1 + np.searchsorted(edges[f], column) for f, column in enumerate(features.T)], axis=1)
    return np.where(np.isnan(features), 0, binned)


class _Histograms:
    """Count and residual sum by target, feature and bin, packed into one exact number.

    Residuals are rounded to integers whose sum stays below half of ``COUNT``, so one pass
    adds up both, and differences of histograms are exact.
    """

    COUNT = 2.0 ** 32

    def __init__(self, binned: np.ndarray, target: np.ndarray, row: np.ndarray, n_targets: int):
        self.shape = (n_targets, binned.shape[1], BINS)
        place = np.arange(binned.shape[1]) * BINS + binned
        self.index = (target * (binned.shape[1] * BINS))[:, None] + place[row]
        self.limit = 2.0 ** 30 / max(len(binned), 1)

    def load(self, residual: np.ndarray) -> None:
        self.unit = max(np.abs(residual).max(initial=0), 1e-300) / self.limit
        self.packed = np.round(residual / self.unit) + self.COUNT

    def of(self, members: np.ndarray | slice) -> np.ndarray:
        index = self.index[members]
        packed = np.repeat(self.packed[members], index.shape[1])
        return np.bincount(index.ravel(), packed, minlength=int(np.prod(self.shape))).reshape(self.shape)

    def unpack(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = np.floor(packed / self.COUNT + 0.5)
        return count, (packed - count * self.COUNT) * self.unit


def _best_splits(histograms: _Histograms, packed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gain, feature and bin of the best split of each leaf."""
    count, total = histograms.unpack(np.cumsum(packed, axis=2))
    all_count, all_total = count[:, 0, -1], total[:, 0, -1]
    above, rest = all_count[:, None, None] - count, all_total[:, None, None] - total
    gain = total * total / np.maximum(count, 1) + rest * rest / np.maximum(above, 1)
    gain *= np.minimum(count, above) >= MIN_LEAF_ROWS
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    return flat.max(axis=1) - all_total ** 2 / np.maximum(all_count, 1), best // BINS, best % BINS


def boost(binned: np.ndarray, edges: np.ndarray, labels: np.ndarray, train: np.ndarray, trees: int, rate: float,
          leaves: int, depth: int, stops: tuple[int, ...] = ()) -> tuple[Trees, dict[int, np.ndarray]]:
    """Grow ``trees`` trees for every target, all at once.

    ``labels`` and ``train`` have one column for each target; a target learns from its rows marked in
    ``train``. Also returns the predictions of all rows after each number of trees in ``stops``.
    """
    n, n_targets = labels.shape
    each = np.arange(n_targets)
    target, row = np.nonzero(train.T)
    known = labels.T[target, row]
    start = np.bincount(target, known, minlength=n_targets) / np.maximum(train.sum(axis=0), 1)
    predicted = np.repeat(start[:, None], n, axis=1)
    histograms = _Histograms(binned, target, row, n_targets)
    columns = np.ascontiguousarray(binned.T.astype(np.uint8))
    split = np.full((n_targets, trees, leaves - 1), -1)
    feature, threshold = np.zeros_like(split), np.zeros(split.shape)
    value = np.zeros((n_targets, trees, leaves))
    seen = {}
    for tree in range(trees):
        histograms.load(known - predicted[target, row])
        place = np.zeros((n_targets, n), np.int8)
        held = np.zeros((leaves, *histograms.shape))
        held[0] = histograms.of(slice(None))
        best = np.zeros((3, n_targets, leaves))          # gain, feature, bin
        best[:, :, 0] = _best_splits(histograms, held[0])
        level = np.zeros((n_targets, leaves), int)
        for new in range(1, leaves):
            leaf = best[0].argmax(axis=1)
            gain, column, cut = best[:, each, leaf]
            grows = gain > 1e-12
            if not grows.any():
                break
            column, cut = column.astype(int), cut.astype(np.uint8)
            moves = grows[:, None] & (place == leaf.astype(np.int8)[:, None]) & (columns[column] > cut[:, None])
            place[moves] = new
            split[grows, tree, new - 1] = leaf[grows]
            feature[:, tree, new - 1] = column
            threshold[:, tree, new - 1] = np.where(cut > 0, edges[column, np.maximum(cut, 1).astype(int) - 1], -np.inf)
            whole = held[leaf, each]
            below = np.cumsum(histograms.unpack(whole[each, column])[0], axis=1)
            fewer_above = 2 * below[each, cut] >= below[:, -1]
            counted = np.where(fewer_above, new, leaf)
            small = histograms.of(np.flatnonzero(grows[target] & (place[target, row] == counted[target])))
            upper = np.where(fewer_above[:, None, None], small, whole - small)
            held[new, grows] = upper[grows]
            held[leaf[grows], each[grows]] = (whole - upper)[grows]
            level[each, new] = level[each, leaf] = level[each, leaf] + grows
            open_leaf = grows & (level[each, leaf] < depth)
            sides = np.concatenate([upper, whole - upper])
            found = np.array(_best_splits(histograms, sides)).reshape(3, 2, n_targets)
            found[0] *= open_leaf
            best[:, grows, new] = found[:, 0, grows]
            best[:, each[grows], leaf[grows]] = found[:, 1, grows]
        count, total = histograms.unpack(held[:, :, 0].sum(axis=2))
        value[:, tree] = (rate * total / np.maximum(count, 1)).T
        predicted += value[each[:, None], tree, place]
        if tree + 1 in stops:
            seen[tree + 1] = predicted.T.copy()
    return Trees(start, split, feature, threshold, value), seen


def predict(model: Trees, features: np.ndarray) -> np.ndarray:
    """Predictions of every target for raw feature rows, one column for each target."""
    out = np.repeat(model.start[None, :], len(features), axis=0)
    for target in range(len(model.start)):
        for tree in range(model.leaf.shape[1]):
            place = np.zeros(len(features), int)
            for new, leaf in enumerate(model.leaf[target, tree], 1):
                if leaf >= 0:
                    column = features[:, model.feature[target, tree, new - 1]]
                    place[(place == leaf) & (column > model.threshold[target, tree, new - 1])] = new
            out[:, target] += model.value[target, tree, place]
    return out
