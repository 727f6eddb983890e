"""A generalised additive model with pairwise interactions, as lookup tables over binned features.

Boosting visits the features in turn. At each visit a shallow tree over one
feature's bins is fitted to the gradient of the log loss, and a small part of it
is added to that feature's table. Then the pairs of features whose joint table
explains most of what is left are boosted in the same way. A score is the sum of
one table entry for each feature and pair, put through the logistic function.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
LEAVES = 3
CYCLES = 120
PAIRS = 6
RATE = 0.15
RIDGE = 5.0


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + RIDGE)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Steps for each bin: a tree of ``LEAVES`` leaves over ordered bins, split where it gains most."""
    leaves = [(0, len(g))]
    while len(leaves) < LEAVES:
        best = (1e-9, None, None)
        for k, (a, b) in enumerate(leaves):
            if b - a < 2:
                continue
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            all_g, all_h = g[a:b].sum(), h[a:b].sum()
            gains = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
            at = int(np.argmax(gains))
            if gains[at] > best[0]:
                best = (gains[at], k, a + at + 1)
        if best[1] is None:
            break
        a, b = leaves.pop(best[1])
        leaves += [(a, best[2]), (best[2], b)]
    steps = np.zeros(len(g))
    for a, b in leaves:
        steps[a:b] = g[a:b].sum() / (h[a:b].sum() + RIDGE)
    return steps


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a joint table into four parts: its gain and the steps."""
    sums = np.stack([g, h]).cumsum(axis=1).cumsum(axis=2)
    total = sums[:, -1:, -1:]
    low = sums[:, :-1, :-1]
    right, down = sums[:, :-1, -1:] - low, sums[:, -1:, :-1] - low
    parts = [low, right, down, total - low - right - down]
    gains = sum(_gain(*p) for p in parts)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    steps = np.empty_like(g)
    for (rows, cols), p in zip(
        [(slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(j + 1)), (slice(i + 1, None), slice(j + 1, None))],
        parts,
        strict=True,
    ):
        steps[rows, cols] = p[0, i, j] / (p[1, i, j] + RIDGE)
    return float(gains[i, j] - _gain(*total[:, 0, 0])), steps


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Cuts, tables and pair tables; ``predict`` looks them up."""

    start: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """``x`` has a row per example, ``y`` is 0 or 1. Without examples every score is 0.5."""
        model = cls()
        if not len(y):
            return model
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        model.start = float(np.log(share / (1 - share)))
        for column in x.T:
            model.cuts.append(np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])))
            model.pair_cuts.append(np.unique(np.quantile(column, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])))
        bins = [np.searchsorted(c, v, "right") for c, v in zip(model.cuts, x.T, strict=True)]
        coarse = [np.searchsorted(c, v, "right") for c, v in zip(model.pair_cuts, x.T, strict=True)]
        model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
        score = np.full(len(y), model.start)

        def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = _sigmoid(score)
            return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

        for _ in range(CYCLES):
            for table, at in zip(model.tables, bins, strict=True):
                steps = RATE * _tree(*slopes(at, len(table)))
                table += steps
                score += steps[at]

        joint = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(bins)), 2)}
        shape = (PAIR_BINS, PAIR_BINS)

        def quadrants(at: np.ndarray) -> tuple[float, np.ndarray]:
            return _quadrants(*(s.reshape(shape) for s in slopes(at, PAIR_BINS**2)))

        ranked = sorted(joint, key=lambda pair: -quadrants(joint[pair])[0])
        model.pairs = {pair: np.zeros(shape) for pair in ranked[:PAIRS]}
        for _ in range(CYCLES // 4):
            for pair, table in model.pairs.items():
                steps = RATE * quadrants(joint[pair])[1]
                table += steps
                score += steps.ravel()[joint[pair]]
        return model

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        score = np.full(len(x), self.start)
        for cuts, table, column in zip(self.cuts, self.tables, x.T, strict=False):
            score += table[np.searchsorted(cuts, column, "right")]
        for (i, j), table in self.pairs.items():
            rows = np.searchsorted(self.pair_cuts[i], x[:, i], "right")
            score += table[rows, np.searchsorted(self.pair_cuts[j], x[:, j], "right")]
        return _sigmoid(score)
