"""Least squares from distributed moments.

Linear models need only means and the covariance matrix of (features, label): one partially
aggregated pass over the rows, globally or per group, whose result is p x p per group. Solving
that small system happens locally (globally) or in a grouped pandas function over the moments
table (per group: one row per group, never the group's rows).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Moments:
    """n, means and population covariance of features + label (label last)."""
    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray


def _moment_aggs(cols: Sequence[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}"))
    return aggs


def _to_moments(row, cols: Sequence[str]) -> Moments:
    p = len(cols)
    mean = np.array([row[f"_m{i}"] or 0.0 for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"_c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    return Moments(list(cols), int(row["_n"]), mean, cov)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.filter(cond)


def moments(df: DataFrame, features: Sequence[str], label: str | None = None) -> Moments:
    """Moments over rows complete in every column.

    One pass finds the count and means; a second takes the mean of the vector of centred pairwise
    products with MLlib's Summarizer, a single aggregate over one vector column, instead of one
    covariance aggregate per pair.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    cols = list(features) + ([label] if label else [])
    p = len(cols)
    d = complete_rows(df, cols).select([F.col(c).cast("double").alias(c) for c in cols])
    first = d.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["_n"])
    mean = np.array([first[f"_m{i}"] or 0.0 for i in range(p)], dtype=float)
    if n == 0:
        return Moments(cols, 0, mean, np.zeros((p, p)))
    cen = [F.col(c) - F.lit(float(mean[i])) for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    vec = array_to_vector(F.array(*cen, *[cen[i] * cen[j] for i, j in pairs]))
    m = d.select(Summarizer.mean(vec).alias("_v")).first()["_v"].toArray()
    shift = m[:p]
    cov = np.zeros((p, p))
    for k, (i, j) in enumerate(pairs):
        cov[i, j] = cov[j, i] = m[p + k] - shift[i] * shift[j]
    return Moments(cols, n, mean, cov)


def sub_moments(m: Moments, names: Sequence[str]) -> Moments:
    """Moments of some of the columns over the same rows: the matching means and covariance block."""
    idx = [m.names.index(c) for c in names]
    return Moments(list(names), m.n, m.mean[idx], m.cov[np.ix_(idx, idx)])


def solve_ridge(m: Moments, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """(intercept, coefficients) minimising SSE + alpha ||w||^2 with an unpenalised intercept.

    With alpha = 0 this is ordinary least squares, taking the minimum-norm solution when the
    design is singular.
    """
    p = len(m.names) - 1
    sxx = m.cov[:p, :p] * m.n
    sxy = m.cov[:p, p] * m.n
    a = sxx + alpha * np.eye(p)
    w = np.linalg.pinv(a, rcond=1e-12) @ sxy if alpha == 0 else np.linalg.solve(a, sxy)
    intercept = m.mean[p] - m.mean[:p] @ w
    return float(intercept), w


def solve_lasso(m: Moments, alpha: float, l1_ratio: float = 1.0, iters: int = 5000, tol: float = 1e-12) -> tuple[float, np.ndarray]:
    """Elastic net by coordinate descent on the moment matrix.

    Minimises SSE / (2n) + alpha * (l1_ratio ||w||_1 + (1 - l1_ratio) / 2 ||w||^2), intercept free.
    """
    p = len(m.names) - 1
    g = m.cov[:p, :p]
    c = m.cov[:p, p]
    w = np.zeros(p)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(iters):
        delta = 0.0
        for j in range(p):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    intercept = m.mean[p] - m.mean[:p] @ w
    return float(intercept), w


def linear_prediction(intercept: float, coefs: Sequence[float], features: Sequence[str]) -> Column:
    expr = F.lit(float(intercept))
    for b, f in zip(coefs, features):
        expr = expr + F.lit(float(b)) * F.col(f).cast("double")
    return expr


def grouped_coefficients(df: DataFrame, group: str, features: Sequence[str], label: str,
                         min_rows: int = 0, alpha: float = 0.0) -> DataFrame:
    """Per group least-squares (or ridge) coefficients: (group, n, intercept, b_<feature>...).

    One grouped, partially aggregated pass builds each group's moments (a group holding a third of
    the rows is summed by every task); a grouped pandas function then solves each group's p x p
    system from its single moments row. Groups with fewer than ``min_rows`` complete rows are
    dropped.
    """
    cols = list(features) + [label]
    d = complete_rows(df, cols).select(group, *[F.col(c).cast("double").alias(c) for c in cols])
    mom = d.groupBy(group).agg(*_moment_aggs(cols)).filter(F.col("_n") >= min_rows)
    out_schema = T.StructType([mom.schema[group], T.StructField("n", T.LongType()),
                               T.StructField("intercept", T.DoubleType())]
                              + [T.StructField(f"b_{f}", T.DoubleType()) for f in features])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            m = _to_moments(r, cols)
            b0, w = solve_ridge(m, alpha)
            rows.append([r[group], int(r["_n"]), b0] + [float(x) for x in w])
        return pd.DataFrame(rows, columns=[group, "n", "intercept"] + [f"b_{f}" for f in features])

    return mom.groupBy(group).applyInPandas(solve, out_schema)


def predict_grouped(df: DataFrame, coefs: DataFrame, group: str, features: Sequence[str], out: str = "y_pred") -> DataFrame:
    """Join each row to its group's coefficients (one row per group) and predict."""
    j = df.join(coefs.drop("n"), group)
    expr = F.col("intercept")
    for f in features:
        expr = expr + F.col(f"b_{f}") * F.col(f).cast("double")
    return j.withColumn(out, expr).drop("intercept", *[f"b_{f}" for f in features])


def r_squared_of_each(m: Moments) -> np.ndarray:
    """R^2 of regressing each column on all the others (with intercept), from the covariance."""
    p = len(m.names)
    out = np.zeros(p)
    for j in range(p):
        others = [k for k in range(p) if k != j]
        if not others:
            out[j] = 0.0
            continue
        if m.cov[j, j] <= 0:
            out[j] = 1.0
            continue
        sxx = m.cov[np.ix_(others, others)]
        sxy = m.cov[others, j]
        w = np.linalg.pinv(sxx, rcond=1e-12) @ sxy
        out[j] = float(sxy @ w / m.cov[j, j])
    return out


def vif_values(m: Moments, idx: Sequence[int] | None = None) -> list[float]:
    """1 / (1 - R^2) of each chosen column on the other chosen ones; inf when 1 - R^2 <= 1e-12;
    1 for a lone column."""
    idx = list(range(len(m.names))) if idx is None else list(idx)
    if len(idx) == 1:
        return [1.0]
    sub = Moments([m.names[i] for i in idx], m.n, m.mean[idx], m.cov[np.ix_(idx, idx)])
    r2 = r_squared_of_each(sub)
    return [float("inf") if 1.0 - r <= 1e-12 else 1.0 / (1.0 - r) for r in r2]


def vif_prune(m: Moments, max_vif: float = 10.0) -> tuple[list[float], list[float | None], list[int | None]]:
    """Drop the highest VIF (leftmost on a tie) while it exceeds ``max_vif`` and more than one
    column remains. Returns initial VIFs, final VIFs (None if dropped) and drop order (1-based)."""
    p = len(m.names)
    initial = vif_values(m)
    alive = list(range(p))
    order: list[int | None] = [None] * p
    step = 0
    while len(alive) > 1:
        vals = vif_values(m, alive)
        worst = max(range(len(alive)), key=lambda k: (vals[k], -k))
        if not vals[worst] > max_vif:
            break
        step += 1
        order[alive[worst]] = step
        alive.pop(worst)
    final_vals = vif_values(m, alive) if alive else []
    final: list[float | None] = [None] * p
    for k, i in enumerate(alive):
        final[i] = final_vals[k]
    return initial, final, order
