"""Order-dependent operators that stay distributed: ordinals, lags, leads, trailing means,
group statistics and average ranks.

Spark has no row order, so every operator here orders by explicit columns with a unique
tie-break. None uses a window over a whole entity or a whole table: a single entity may hold a
third of all rows, so rows are numbered inside bounded buckets (an entity's day, a timestamp, a
hash range) and the buckets' running counts, a table with one row per bucket, turn the local
numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000


def ordinal(df: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = (),
            buckets: Sequence[Column] | None = None, out: str = "ordinal") -> DataFrame:
    """0-based position of each row in ``order_cols`` order, within ``partition_cols`` groups.

    ``buckets`` are expressions from coarse to fine that never decrease along the order (for a
    time order: the day, then the exact time). Rows are numbered within the finest bucket; for
    each level, a per-bucket count table gets a running sum of earlier buckets, and the offsets
    are added. Default buckets: the day of the first order column, plus the exact first order
    column when there is no partition (so a global order never puts a whole day in one task).
    """
    first = F.col(order_cols[0])
    if buckets is None:
        buckets = [F.date_trunc("day", first)] if partition_cols else [F.date_trunc("day", first), first]
    names = [f"_ob{i}" for i in range(len(buckets))]
    d = df.withColumns(dict(zip(names, buckets)))
    parts = list(partition_cols)
    w_local = Window.partitionBy(*parts, *names).orderBy(*[F.col(c) for c in order_cols])
    d = d.withColumn("_orn", F.row_number().over(w_local) - 1)
    total = F.col("_orn")
    for level in range(len(names)):
        group = parts + names[: level + 1]
        counts = d.groupBy(*group).agg(F.count(F.lit(1)).alias("_oc"))
        w = (Window.partitionBy(*parts, *names[:level]).orderBy(names[level])
             .rowsBetween(Window.unboundedPreceding, -1))
        counts = counts.withColumn(f"_oo{level}", F.coalesce(F.sum("_oc").over(w), F.lit(0))).drop("_oc")
        d = d.join(counts, group, "left")
        total = total + F.col(f"_oo{level}")
    d = d.withColumn(out, total.cast("bigint"))
    return d.drop("_orn", *names, *[f"_oo{i}" for i in range(len(names))])


def _chunked(df: DataFrame, position: str, back: int, ahead: int, chunk_rows: int) -> DataFrame:
    """Cut each partition into chunks of consecutive positions.

    A row within ``back`` positions of its chunk's end also goes to the next chunk, and one within
    ``ahead`` positions of the start to the chunk before; such copies are flagged ``_borrowed``.
    """
    own = F.floor(F.col(position) / chunk_rows)
    within = F.col(position) - own * chunk_rows
    chunks = F.array_compact(F.array(own, F.when(within >= chunk_rows - back, own + 1), F.when(within < ahead, own - 1)))
    return df.withColumn("_chunk", F.explode(chunks)).withColumn("_borrowed", F.col("_chunk") != own)


def shifted_values(df: DataFrame, value: str, offsets: dict[str, int], partition_cols: Sequence[str],
                   order_cols: Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``value`` k rows earlier (k > 0, lag) or later (k < 0, lead) within each partition.

    Rows are numbered with :func:`ordinal`, cut into chunks of ``chunk_rows`` positions and each
    chunk receives copies of the neighbouring rows it needs, so the window runs per chunk.
    """
    pos = ordinal(df, order_cols, partition_cols, out="_pos")
    d = _chunked(pos, "_pos", max(0, *offsets.values()), max(0, *[-k for k in offsets.values()]), chunk_rows)
    w = Window.partitionBy(*partition_cols, "_chunk").orderBy("_pos")
    cols = {name: (F.lag(value, k) if k > 0 else F.lead(value, -k)).over(w) for name, k in offsets.items()}
    return d.withColumns(cols).filter(~F.col("_borrowed")).drop("_chunk", "_borrowed", "_pos")


def trailing_means(df: DataFrame, value: str, sizes: dict[str, int], partition_cols: Sequence[str],
                   order_cols: Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean of the non-null ``value`` over the current row and the k - 1 rows before it."""
    pos = ordinal(df, order_cols, partition_cols, out="_pos")
    d = _chunked(pos, "_pos", max(sizes.values()) - 1, 0, chunk_rows)
    cols = {}
    for name, k in sizes.items():
        w = Window.partitionBy(*partition_cols, "_chunk").orderBy("_pos").rowsBetween(-(k - 1), 0)
        cols[name] = F.avg(F.col(value).cast("double")).over(w)
    return d.withColumns(cols).filter(~F.col("_borrowed")).drop("_chunk", "_borrowed", "_pos")


def group_stats(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Mean and sample deviation of ``value`` per key: a partially aggregated groupBy."""
    return df.groupBy(*keys).agg(F.avg(value).alias("_g_mean"), F.stddev_samp(value).alias("_g_std"))


def group_zscore(df: DataFrame, value: str, keys: Sequence[str], out: str,
                 stats_from: DataFrame | None = None) -> DataFrame:
    """(x - group mean) / group sample std; just x - mean when the std is 0 or undefined.

    The statistics come from ``stats_from`` (default ``df``) as one row per group and are joined
    back, so no window holds a whole group.
    """
    stats = group_stats(stats_from if stats_from is not None else df, value, keys)
    j = df.join(stats, list(keys), "left")
    centred = F.col(value) - F.col("_g_mean")
    usable = F.col("_g_std").isNotNull() & (F.col("_g_std") != 0) & ~F.isnan(F.col("_g_std"))
    return j.withColumn(out, F.when(usable, centred / F.col("_g_std")).otherwise(centred)).drop("_g_mean", "_g_std")


def average_rank(df: DataFrame, value: str, partition_cols: Sequence[str] = (), descending: bool = False,
                 out: str = "rank", n_buckets: int = 256, relative_error: float = 0.001) -> DataFrame:
    """1-based rank of ``value`` within each partition; ties share their mean rank; nulls stay null.

    Distinct values are counted first (a partial aggregate), so the ranking works on one row per
    distinct value. Those rows are numbered inside value buckets cut at approximate quantiles
    (bounded count, exact result) and the buckets' running counts give each value the number of
    rows before it.
    """
    sign = -1.0 if descending else 1.0
    key = (F.col(value).cast("double") * sign)
    counts = (df.filter(F.col(value).isNotNull()).withColumn("_rk", key)
              .groupBy(*partition_cols, "_rk").agg(F.count(F.lit(1)).alias("_rc")))
    edges = counts.approxQuantile("_rk", [i / n_buckets for i in range(1, n_buckets)], relative_error)
    edges = sorted(set(e for e in edges if e is not None))
    bucket = F.lit(0)
    if edges:
        bucket = F.expr(f"size(filter(array({', '.join(repr(float(e)) for e in edges)}), e -> e < _rk))")
    counts = counts.withColumn("_rb", bucket)
    parts = list(partition_cols)
    w_in = Window.partitionBy(*parts, "_rb").orderBy("_rk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before_in", F.coalesce(F.sum("_rc").over(w_in), F.lit(0)))
    per_bucket = counts.groupBy(*parts, "_rb").agg(F.sum("_rc").alias("_bc"))
    w_b = Window.partitionBy(*parts).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before_b", F.coalesce(F.sum("_bc").over(w_b), F.lit(0))).drop("_bc")
    ranks = counts.join(per_bucket, parts + ["_rb"]).select(
        *parts, "_rk",
        (F.col("_before_b") + F.col("_before_in") + (F.col("_rc") + 1) / 2.0).alias(out))
    return df.withColumn("_rk", key).join(ranks, parts + ["_rk"], "left").drop("_rk")
