"""Fitted cleaning and encoding: each ``fit_*`` learns its state from training rows in one or two
aggregations (the state is sized by the columns or categories, never by the rows) and each
``apply_*`` turns that state into Column expressions over any frame."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.profile import exact_quantiles
from panelcast.operators.splits import uniform_hash


def fill_constant(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Fill nulls of each column with its sentinel."""
    return df.fillna(values)


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Mean of each column over its non-null, non-NaN values."""
    row = df.agg(*[F.avg(F.when(~F.isnan(F.col(c)), F.col(c))).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact median of each column (mean of the two middle values when the count is even)."""
    q = exact_quantiles(df, columns, [0.5])
    return {c: q[c][0] for c in columns}


def fit_mode(df: DataFrame, column: str):
    """Most frequent non-null value; the smallest one on a tie."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col(column).alias("v"))).alias("b")).first()["b"]
    return None if best is None else best["v"]


def fill_with(df: DataFrame, values: dict[str, object], cast: str | None = None) -> DataFrame:
    """coalesce(column, fitted value), optionally casting the column first."""
    cols = {}
    for c, v in values.items():
        base = F.col(c).cast(cast) if cast else F.col(c)
        cols[c] = F.coalesce(base, F.lit(v).cast(cast) if cast and v is not None else F.lit(v))
    return df.withColumns(cols)


def fit_moments(df: DataFrame, columns: Sequence[str], sample: bool = True) -> dict[str, tuple[float, float]]:
    """(mean, std) of each column; sample or population deviation."""
    sd = F.stddev_samp if sample else F.stddev_pop
    row = df.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), sd(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standard_scale(df: DataFrame, moments: dict[str, tuple[float, float]], centre: bool = True) -> DataFrame:
    """(x - mean) / std, or x / std without centring; a zero or undefined std counts as 1."""
    cols = {}
    for c, (m, s) in moments.items():
        s = 1.0 if s is None or s == 0 or math.isnan(s) else s
        x = F.col(c).cast("double")
        cols[c] = ((x - F.lit(m)) if centre else x) / F.lit(s)
    return df.withColumns(cols)


def fit_robust(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(median, IQR) of each column from exact interpolated quartiles."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    return {c: (q[c][1], None if q[c][0] is None else q[c][2] - q[c][0]) for c in columns}


def robust_scale(df: DataFrame, state: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - median) / IQR; a zero IQR counts as 1."""
    cols = {}
    for c, (med, iqr) in state.items():
        iqr = 1.0 if iqr is None or iqr == 0 else iqr
        cols[c] = (F.col(c).cast("double") - F.lit(med)) / F.lit(iqr)
    return df.withColumns(cols)


def fit_iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple[float, float, float]]:
    """(low fence, median, high fence) of each column: Q1 - k IQR and Q3 + k IQR."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    out = {}
    for c in columns:
        q1, med, q3 = q[c]
        if q1 is None:
            out[c] = (None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1 - k * iqr, med, q3 + k * iqr)
    return out


def replace_outliers(df: DataFrame, fences: dict[str, tuple[float, float, float]]) -> DataFrame:
    """Values strictly outside the fences become the median; nulls stay null."""
    cols = {}
    for c, (lo, med, hi) in fences.items():
        x = F.col(c).cast("double")
        if lo is None:
            cols[c] = x
        else:
            cols[c] = F.when((x < lo) | (x > hi), F.lit(med)).otherwise(x)
    return df.withColumns(cols)


def fit_kept_categories(df: DataFrame, column: str, min_freq: float) -> list:
    """Categories whose share of rows is at least ``min_freq`` (null counts as a category).

    At most 1 / min_freq categories can qualify, so the kept list is bounded.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    kept = counts.filter(F.col("_n") >= min_freq * total).select(column).collect()
    return [r[0] for r in kept if r[0] is not None]


def group_rare(col: Column, kept: Sequence, other: str = "RARE") -> Column:
    return F.when(col.isin(*kept), col).otherwise(F.lit(other)) if kept else F.lit(other)


def fit_vocabulary(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values (category vocabulary)."""
    return sorted(r[0] for r in df.filter(F.col(column).isNotNull()).select(column).distinct().collect())


def one_hot(col: Column, vocabulary: Sequence[str], prefix: str, drop: str = "none") -> dict[str, Column]:
    """0/1 column per vocabulary value; unseen or null values give all zeros.

    ``drop``: 'none', 'first', or 'if_binary' (drop the first only for two values).
    """
    vocab = list(vocabulary)
    if drop == "first" or (drop == "if_binary" and len(vocab) == 2):
        vocab = vocab[1:]
    return {f"{prefix}{v}": F.when(col == v, 1).otherwise(0) for v in vocab}


def label_codes(train: DataFrame, column: str, out: str = "code") -> DataFrame:
    """(value, code): distinct training values numbered from 0 in code-point order.

    The window runs over the distinct values only (one row per category).
    """
    d = train.filter(F.col(column).isNotNull()).select(column).distinct()
    return d.withColumn(out, (F.row_number().over(Window.orderBy(column)) - 1).cast("int"))


def gaussian_fill(df: DataFrame, key: str, moments: dict[str, tuple[float, float]], seed: int) -> DataFrame:
    """Each null becomes a draw from N(mean, std) of its column, by Box-Muller on two seeded hashes
    of (key, column, seed): reruns and repartitioning give the same draws."""
    cols = {}
    for c, (m, s) in moments.items():
        u1 = 1.0 - uniform_hash(F.col(key), seed, f"{c}:u1")
        u2 = uniform_hash(F.col(key), seed, f"{c}:u2")
        z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
        draw = F.lit(m) + F.lit(s if s is not None else 0.0) * z
        cols[c] = F.coalesce(F.col(c).cast("double"), draw)
    return df.withColumns(cols)


@dataclass
class PcaState:
    """Means for filling and centring, and the components (one per row, signed)."""
    columns: list[str]
    means: dict[str, float]
    components: np.ndarray
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))


def fit_pca(df: DataFrame, columns: Sequence[str], k: int = 3) -> PcaState:
    """Principal components of mean-filled, centred columns.

    One aggregation returns the means and the sample covariance of every pair (p(p+1)/2 numbers);
    the eigen-decomposition of that p x p matrix is done locally. Each component is signed so its
    largest-magnitude loading is positive.
    """
    cols = list(columns)
    means = fit_means(df, cols)
    filled = df.select([F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), F.lit(means[c])).alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = filled.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        v = row[f"c{i}_{j}"] or 0.0
        cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T.copy()
    for r in range(comps.shape[0]):
        if comps[r, np.argmax(np.abs(comps[r]))] < 0:
            comps[r] = -comps[r]
    return PcaState(cols, means, comps, vals[order])


def pca_scores(df: DataFrame, state: PcaState, prefix: str = "pc") -> dict[str, Column]:
    """Projection of each row on the components, as Column expressions."""
    centred = [F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), F.lit(state.means[c])) - F.lit(state.means[c])
               for c in state.columns]
    out = {}
    for r in range(state.components.shape[0]):
        expr = F.lit(0.0)
        for w, x in zip(state.components[r], centred):
            expr = expr + F.lit(float(w)) * x
        out[f"{prefix}{r + 1}"] = expr
    return out


@dataclass
class Preprocessor:
    """Fitted state of the automatic preprocessing: medians and robust scales of numeric columns;
    modes, kept categories and vocabularies of text columns."""
    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    robust: dict[str, tuple[float, float]]
    modes: dict[str, object]
    kept: dict[str, list]
    vocab: dict[str, list]

    def output_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}__{v}" for c in self.categorical for v in self.vocab[c]]


def fit_preprocessor(train: DataFrame, label: str, drop: Sequence[str] = (), keys: Sequence[str] = (),
                     rare_min_freq: float = 0.01) -> Preprocessor:
    """Numbers: median fill then robust scaling. Text: mode fill, rare categories grouped, one-hot.
    Leaky or identifier columns in ``drop`` / ``keys`` and the label are left out."""
    from pyspark.sql import types as TT
    skip = set(drop) | set(keys) | {label}
    numeric = [f.name for f in train.schema.fields if f.name not in skip and isinstance(f.dataType, TT.NumericType)]
    categorical = [f.name for f in train.schema.fields if f.name not in skip and isinstance(f.dataType, TT.StringType)]
    medians = fit_medians(train, numeric) if numeric else {}
    filled = fill_with(train, medians, cast="double") if numeric else train
    robust = fit_robust(filled, numeric) if numeric else {}
    modes = {c: fit_mode(train, c) for c in categorical}
    kept = {c: fit_kept_categories(train.fillna({c: modes[c]}) if modes[c] is not None else train, c, rare_min_freq)
            for c in categorical}
    vocab = {c: sorted(set(kept[c]) | {"RARE"}) for c in categorical}
    return Preprocessor(numeric, categorical, medians, robust, modes, kept, vocab)


def apply_preprocessor(df: DataFrame, state: Preprocessor, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the fitted preprocessing; returns ``keep`` columns plus the output features."""
    out = fill_with(df, state.medians, cast="double") if state.numeric else df
    out = robust_scale(out, state.robust) if state.numeric else out
    cols = [F.col(c) for c in keep] + [F.col(c) for c in state.numeric]
    for c in state.categorical:
        filled = F.coalesce(F.col(c), F.lit(state.modes[c]))
        grouped = group_rare(filled, state.kept[c])
        cols += [x.alias(n) for n, x in one_hot(grouped, state.vocab[c], f"{c}__").items()]
    return out.select(*cols)
