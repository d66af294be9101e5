"""Generalised additive model with pairwise interactions, fitted by cyclic boosting.

Features are cut into bins. Boosting visits one feature at a time and fits a
tree of at most three leaves over its bins to the current residuals, so the
sum of a feature's trees is a lookup table by bin. The pairs of features whose
joint split explains most of what is left get small tables of their own. A
score is the sum of table entries, one per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

_DAMPING = 1.0


@dataclass
class AdditiveModel:
    """Bin edges per feature, and the tables that a row's bins are looked up in."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)], 1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = np.full(len(bins), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + _DAMPING)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + _DAMPING)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a run of bins."""
    if len(gradient) < 2:
        return 0.0, 0
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
    return float(gains.max()), int(gains.argmax()) + 1


def _line_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values by bin of a tree with at most three leaves."""
    cuts = [0, len(gradient)]
    for _ in range(2):
        gain, cut = max((_best_cut(gradient[a:b], weight[a:b])[0], a + _best_cut(gradient[a:b], weight[a:b])[1])
                        for a, b in zip(cuts, cuts[1:]))
        if gain <= 0:
            break
        cuts = sorted({*cuts, cut})
    values = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = _leaf(gradient[a:b].sum(), weight[a:b].sum())
    return values


def _plane_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts both features once."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    if min(g.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    quarters = []
    for x in (g, w):
        low = x[:-1, :-1]
        right, below = x[:-1, -1:] - low, x[-1:, :-1] - low
        quarters.append((low, right, below, x[-1, -1] - low - right - below))
    gains = sum(_gain(a, b) for a, b in zip(*quarters))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    leaves = [float(_leaf(a[i, j], b[i, j])) for a, b in zip(*quarters)]
    values = np.empty_like(gradient)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaves
    return float(gains[i, j] - _gain(g[-1, -1], w[-1, -1])), values


def fit_additive_model(features: np.ndarray, labels: np.ndarray, max_bins: int = 32, cycles: int = 150,
                       max_pairs: int = 8, pair_cycles: int = 50, rate: float = 0.1) -> AdditiveModel:
    """Fit to 0/1 labels. Without rows every score is 0.5; ties and repeated rows need no care."""
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x, quantiles)) if len(x) else np.zeros(0) for x in features.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not len(labels):
        return model
    bins, total = model.bins(features), np.full(len(labels), model.intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(cycles):
        for i, table in enumerate(model.tables):
            g, w = (np.bincount(bins[:, i], x, len(table)) for x in residuals())
            step = rate * _line_tree(g, w)
            table += step
            total += step[bins[:, i]]

    def plane(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        place = bins[:, i] * shape[1] + bins[:, j]
        return _plane_tree(*(np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in residuals()))

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda pair: -plane(*pair)[0])[:max_pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in ranked}
    for _ in range(pair_cycles):
        for (i, j), table in model.pairs.items():
            step = rate * plane(i, j)[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model
