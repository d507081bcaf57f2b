"""A factorization machine for yes-or-no labels over sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelcast.llm.hashed_text import Features


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of the features' factor products).

    Each feature's value is first multiplied by its ``scale``.
    """

    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> np.ndarray:
        """Log odds of label 1."""
        chosen = self.scale[x.index] > 0
        x = Features(x.index[chosen], x.value[chosen] * self.scale[x.index[chosen]], np.append(0, np.cumsum(chosen))[x.first])
        weight = x.sum(self.weights[x.index] * x.value)
        pairs = np.zeros(len(x))
        for f in self.factors.T:
            part = f[x.index] * x.value
            pairs += x.sum(part) ** 2 - x.sum(part**2)
        return self.bias + weight + pairs / 2

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def pair_relevance(x: Features, y: np.ndarray, size: int, least_chi2: float, most_terms: int = 2048,
                   block: int = 1024) -> np.ndarray:
    """For each feature, how strongly its best pair goes with the label where both features alone tell much less.

    The ``most_terms`` most frequent features are paired; the count bounds the memory of the fit. A pair
    needs a chi-square of twice ``least_chi2``, as there are many, and one and a half times the
    correlation of either feature, or it says nothing that they don't.
    """
    seen = np.bincount(x.index, minlength=size)
    chosen = np.argsort(-seen, kind="stable")[:most_terms]
    chosen = chosen[seen[chosen] > 0]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    both, toxic = (np.zeros((len(chosen), len(chosen)), np.float32) for _ in range(2))
    for start in range(0, len(y), block):
        rows = np.arange(start, min(start + block, len(y)))
        part = x.take(rows)
        known = place[part.index] >= 0
        present = np.zeros((len(rows), len(chosen)), np.float32)
        present[part.row[known], place[part.index[known]]] = 1
        both += present.T @ present
        positive = present[y[rows] == 1]
        toxic += positive.T @ positive
    n, positive = len(y), y.sum()
    spread = np.maximum(both * (n - both) * float(positive * (n - positive)), 1)
    phi = np.abs(n * toxic - both * positive) / np.sqrt(spread)
    single = np.diag(phi).copy()
    phi[(n * phi**2 < 2 * least_chi2) | (phi < 1.5 * np.maximum(single[:, None], single))] = 0
    out = np.zeros(size)
    out[chosen] = phi.max(axis=1, initial=0)
    return out


def relevance(x: Features, y: np.ndarray, size: int, least_chi2: float) -> np.ndarray:
    """Correlation of each feature's presence with the label, alone or in its best pair, without sign
    and as a share of the strongest; 0 where chance explains it."""
    n, positive = len(y), y.sum()
    seen = np.bincount(x.index, minlength=size)
    both = np.bincount(x.index, y[x.row], minlength=size)
    spread = np.maximum(seen * (n - seen) * positive * (n - positive), 1)
    phi = (n * both - seen * positive) / np.sqrt(spread)
    alone = np.where(n * phi**2 >= least_chi2, np.abs(phi), 0.0)
    found = np.maximum(alone, pair_relevance(x, y, size, least_chi2))
    return found / max(found.max(), 1e-9)


def fit(x: Features, y: np.ndarray, size: int, rank: int = 4, turns: int = 30, rate: float = 1.0,
        penalty: float = 1e-6, batch: int = 256, least_chi2: float = 15.0, seed: int = 7) -> FactorizationMachine:
    """Minimise the logistic loss by stochastic steps with a step size per parameter.

    Features are scaled by how strongly they go with the label, and left out below ``least_chi2``, so
    that the many words of a long text don't drown the few that matter. With one label only, the
    model is its share.
    """
    random = np.random.default_rng(seed)
    share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return FactorizationMachine(np.zeros(size), bias, np.zeros(size), np.zeros((size, rank)))
    scale = relevance(x, y, size, least_chi2)
    used = np.flatnonzero(scale)
    factors = np.zeros((size, rank))
    factors[used] = random.normal(0, 0.1, (len(used), rank))
    model = FactorizationMachine(scale, bias, np.zeros(size), factors)
    squares, factor_squares = np.full(size, 1e-2), np.full((size, rank), 1e-2)
    for _ in range(turns):
        order = random.permutation(len(y))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            part = x.take(rows)
            error = model.scores(part) - y[rows]
            model.bias -= rate * error.mean()
            chosen = scale[part.index] > 0
            row, index = part.row[chosen], part.index[chosen]
            value = part.value[chosen] * scale[index]
            touched, place = np.unique(index, return_inverse=True)
            step = np.bincount(place, error[row] * value) + penalty * len(rows) * model.weights[touched]
            squares[touched] += step**2
            model.weights[touched] -= rate * step / np.sqrt(squares[touched])
            for f in range(rank):
                own = factors[index, f] * value
                rest = np.bincount(row, own, minlength=len(rows))[row] - own
                step = np.bincount(place, error[row] * value * rest) + penalty * len(rows) * factors[touched, f]
                factor_squares[touched, f] += step**2
                factors[touched, f] -= rate * step / np.sqrt(factor_squares[touched, f])
    return model
