"""Ordinal regression with a cumulative logit link over sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelcast.llm.hashed_text import Features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """P(grade >= grades[k + 1]) = sigmoid(weights . x - thresholds[k]), with rising thresholds."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, x: Features) -> np.ndarray:
        """One column per grade but the lowest: the chance of that grade or a higher one."""
        value = x.sum(self.weights[x.index] * x.value)
        return _sigmoid(value[:, None] - self.thresholds)

    def expected(self, tails: np.ndarray) -> np.ndarray:
        return self.grades[0] + tails @ np.diff(self.grades)


def fit(x: Features, y: np.ndarray, size: int, turns: int = 15, rate: float = 0.3, penalty: float = 1e-5,
        batch: int = 256, seed: int = 7) -> OrdinalModel:
    """Maximise the likelihood of the grades: all share the weights, each step up has a threshold.

    Thresholds are kept in order by learning the logarithm of their distances. A single grade gives
    a model that always predicts it; no rows at all give grade 0.
    """
    grades, k = np.unique(y, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades if len(grades) else np.zeros(1), np.zeros(0), np.zeros(size))
    random = np.random.default_rng(seed)
    above = np.clip([(k > g).mean() for g in range(len(grades) - 1)], 1e-3, 1 - 1e-3)
    cuts = -np.log(above / (1 - above))
    lowest, gaps = cuts[0], np.log(np.maximum(np.diff(cuts), 1e-3))
    weights, squares, cut_squares = np.zeros(size), np.full(size, 1e-4), np.full(len(cuts), 1e-2)
    for _ in range(turns):
        order = random.permutation(len(y))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            part, grade = x.take(rows), k[rows]
            cuts = lowest + np.append(0, np.cumsum(np.exp(gaps)))
            value = part.sum(weights[part.index] * part.value)
            # P(grade) = upper - lower, with the tails at the grade's own and the next threshold
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            upper, lower = _sigmoid(value - edges[grade]), _sigmoid(value - edges[grade + 1])
            du, dl = upper * (1 - upper), lower * (1 - lower)
            chance = np.maximum(upper - lower, 1e-9)
            slope = -(du - dl) / chance
            step = np.bincount(part.index, slope[part.row] * part.value, minlength=size)
            touched = np.flatnonzero(step)
            step = step[touched] + penalty * len(rows) * weights[touched]
            squares[touched] += step**2
            weights[touched] -= rate * step / np.sqrt(squares[touched])
            cut_step = (np.bincount(grade, du / chance, minlength=len(grades))[1:]
                        - np.bincount(grade, dl / chance, minlength=len(grades))[:-1])
            steps = np.append(cut_step.sum(), np.cumsum(cut_step[::-1])[::-1][1:] * np.exp(gaps))
            cut_squares += steps**2
            change = rate * steps / np.sqrt(cut_squares)
            lowest, gaps = lowest - change[0], gaps - change[1:]
    return OrdinalModel(grades, lowest + np.append(0, np.cumsum(np.exp(gaps))), weights)
