"""Whitening of embeddings by shifted Cholesky QR.

The centred rows A are factored into A = Q R without ever forming A's covariance, whose rounding
would bury small components. Each pass adds up the Gram matrix of the rows as they are by now, takes
its Cholesky factor after a small shift, and divides the rows by it. The factors multiply up to R,
a small matrix that holds all variances and components of A; its singular values give them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import stored, table

MOST_PASSES = 6
NEAR = 1e-9
RANK_LIMIT = 1e-13
MADE = [T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())]


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _added_up(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part(rows)`` over all blocks of rows; a part is a matrix.

    Each task sends one matrix, row by row, and each row is added up in a task of its own.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_rows(batch.column("x"), width))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))],
                                             ["i", "sums"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, sums in zip(batch.column("i").to_pylist(), batch.column("sums")):
                total[i] = total.get(i, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(list(total.values()), pa.list_(
            pa.int64() if kind == "long" else pa.float64()))], ["i", "sums"])

    schema = f"i int, sums array<{kind}>"
    found = vectors.mapInArrow(local, schema).repartition("i").mapInArrow(across, schema).collect()
    return np.array([r["sums"] for r in sorted(found, key=lambda r: r["i"])])


def cholesky_factor(gram: np.ndarray) -> np.ndarray:
    """Upper triangular R with R'R = gram + shift; the shift is near rounding and grows only if it must."""
    shift = 100 * len(gram) * np.finfo(float).eps * max(np.linalg.norm(gram, 2), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def principal_axes(gram_of: Callable[[list[np.ndarray]], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (as columns) of tall data, the largest first.

    ``gram_of(factors)`` returns the Gram matrix of the rows after division by each factor in turn.
    """
    factors: list[np.ndarray] = []
    while True:
        gram = gram_of(factors)
        values, vectors = np.linalg.eigh(gram)
        # after two passes a direction is either orthonormal or holds no variance at all
        settled = len(factors) >= 2 and np.all((np.abs(values - 1) < NEAR) | (values < 1e-4))
        if settled or len(factors) == MOST_PASSES:
            break
        factors.append(cholesky_factor(gram))
    r = np.eye(len(gram))
    for factor in factors:
        r = factor @ r
    # what is left of the last Gram matrix: exact for directions without variance too
    r = (vectors * np.sqrt(np.maximum(values, 0))).T @ r
    _, singular, axes = np.linalg.svd(r)
    return singular, axes.T


def whiten(vectors: DataFrame, x: Column, components: int = 16) -> DataFrame:
    """Project the whole-number vectors ``x`` on their leading principal components, scaled to variance 1.

    Means, variances and components are those of the distinct vectors, so copies don't weigh more.
    Returns, for every row and component, the row's columns in ``row``, then ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (sum over dimensions of (n x - sum)^2,
    exact, as decimal), ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (largest deviation of the whitened vectors' covariance from the identity).

    Rows whose ``x`` is null or holds a null are left out. All vectors must have the same length.
    Directions without variance are no components, so there may be fewer than asked for; of a single
    distinct vector, or of none, nothing is returned. A component's sign is arbitrary but the same for all rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns])
    given = vectors.select(row.alias("row"), x.cast("array<long>").alias("x")).filter("forall(x, v -> v is not null)")
    fit = stored(given.select("x").distinct())
    n, width, least = fit.agg(F.count("*"), F.max(F.size("x")), F.min(F.size("x"))).first()
    if width != least:
        raise ValueError(f"vectors of {least} to {width} entries can't be whitened together")
    output = T.StructType([given.schema["row"], *MADE])
    empty = vectors.sparkSession.createDataFrame([], output)
    if n < 2 or not width:
        return empty
    sums = _added_up(fit, width, lambda rows: rows.sum(axis=0, keepdims=True), "long")[0]

    def centred(rows: np.ndarray) -> np.ndarray:
        return (n * rows - sums) / n                            # exact before the division

    def gram_of(factors: list[np.ndarray]) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            q = centred(rows)
            for factor in factors:
                q = np.linalg.solve(factor.T, q.T).T
            return q.T @ q
        return _added_up(fit, width, part, "double")

    singular, axes = principal_axes(gram_of)
    k = min(components, int((singular > RANK_LIMIT * singular[0]).sum()) if singular[0] else 0)
    if not k:
        return empty
    explained = singular[:k] ** 2 / (singular**2).sum()
    projection = axes[:, :k] / (singular[:k] / np.sqrt(n))

    def covariance(rows: np.ndarray) -> np.ndarray:
        w = centred(rows) @ projection
        return w.T @ w / n

    error = float(np.abs(_added_up(fit, width, covariance, "double") - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.num_rows
            rows = _rows(batch.column("x"), width)
            off = n * rows - sums
            if m and float(np.abs(off).max()) ** 2 * width >= 2**62:
                off = off.astype(object)                        # whole numbers of any size
            deviation = pa.array([Decimal(int(v)) for v in (off * off).sum(axis=1)], pa.decimal128(38, 0))
            index = pa.array(np.repeat(np.arange(m), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(index), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, n)), deviation.take(index), pa.array((centred(rows) @ projection).ravel()),
                pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))], output.names)

    return given.mapInArrow(project, output)


def whole_steps(vector: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """floor(scale * c) + offset for every entry c; null if the vector is null or an entry is null or not finite."""
    entries = F.col(f"`{vector}`")
    finite = F.forall(entries, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(entries, lambda v: F.floor(v.cast("double") * scale) + offset))


def whitened_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 16 leading whitened components of every usable embedding, with the quality of the fit."""
    embeddings = table(spark, table_dir, "embeddings").select("vec_id", "embedding")
    return whiten(embeddings, whole_steps("embedding")).select(
        "row.vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened", "explained", "identity_error")
