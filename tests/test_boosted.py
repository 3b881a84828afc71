"""Boosted trees against plain growth of one tree, on missing values, and as stored forecast models."""

import numpy as np
import pandas as pd

from sensorium.models import boosted as B
from sensorium.plans.common import tables


def plain_tree(x, y, leaves, depth, rate):
    """Grow one tree by trying every split of every leaf on the residuals."""
    groups = [(np.arange(len(y)), 0)]
    while len(groups) < leaves:
        best = (1e-9, None)
        for i, (rows, level) in enumerate(groups):
            if level == depth:
                continue
            for f in range(x.shape[1]):
                for cut in np.unique(x[rows, f])[:-1]:
                    up = x[rows, f] > cut
                    if min(up.sum(), (~up).sum()) >= B.MIN_LEAF_ROWS:
                        r = y[rows]
                        gain = r[up].sum() ** 2 / up.sum() + r[~up].sum() ** 2 / (~up).sum() - r.sum() ** 2 / len(r)
                        if gain > best[0] * (1 + 1e-6):
                            best = (gain, i, f, cut)
        if best[1] is None:
            break
        _, i, f, cut = best
        rows, level = groups[i]
        up = x[rows, f] > cut
        groups[i] = (rows[~up], level + 1)
        groups.append((rows[up], level + 1))
    out = np.zeros(len(y))
    for rows, _ in groups:
        out[rows] = rate * y[rows].mean()
    return out


def test_trees_of_all_targets_equal_plain_growth():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 12, size=(400, 4)).astype(float)
    y = np.stack([x[:, 0] * 2 + x[:, 1] * (x[:, 2] > 5) + rng.normal(size=400), np.sin(x[:, 3]) + rng.normal(size=400)], axis=1)
    edges = B.bin_edges(x)
    for leaves, depth in ((3, 7), (8, 3), (10, 7)):
        model, seen = B.boost(B.to_bins(x, edges), edges, y, np.ones_like(y, bool), 3, 0.5, leaves, depth, (1, 3))
        for k in range(2):
            now = np.full(400, y[:, k].mean())
            for stop in range(1, 4):
                now += plain_tree(x, y[:, k] - now, leaves, depth, 0.5)
                if stop in seen:
                    assert np.allclose(seen[stop][:, k], now, atol=1e-4)
        assert np.allclose(B.predict(model, x), seen[3])


def test_missing_features_and_rows_outside_the_training_part():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 3))
    x[rng.random(900) < 0.3, 1] = np.nan
    y = np.where(np.isnan(x[:, 1]), 4.0, x[:, 0])[:, None]
    train = (np.arange(900) < 700)[:, None]
    edges = B.bin_edges(x)
    _, seen = B.boost(B.to_bins(x, edges), edges, np.where(train, y, np.nan), train, 100, 0.1, 10, 5, (100,))
    assert np.abs(seen[100] - y)[700:].mean() < 0.2
    constant, _ = B.boost(B.to_bins(x, edges), edges, np.ones((900, 1)), train, 2, 0.1, 3, 3)
    assert (constant.leaf == -1).all() and np.allclose(B.predict(constant, x), 1)
