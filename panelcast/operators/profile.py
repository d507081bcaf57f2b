"""Profiling: exact quantiles, column descriptions, data dictionaries, duplicate and time-like
columns, histograms and densities. Every statistic is an aggregation; nothing holds a whole
column in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE_COUNT = 128


def unpivot(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), name: str = "feature",
            value: str = "value", as_type: str = "double") -> DataFrame:
    """Long form (ids..., feature, value) of ``columns``, each cast to ``as_type``."""
    parts = ", ".join(f"'{c}', CAST(`{c}` AS {as_type})" for c in columns)
    return df.selectExpr(*[f"`{i}`" for i in ids], f"stack({len(columns)}, {parts}) AS ({name}, {value})")


def exact_quantiles_long(long: DataFrame, probs: Sequence[float], group: Sequence[str] = ("feature",),
                         value: str = "value") -> DataFrame:
    """Exact quantiles with linear interpolation (position p * (n - 1)) of ``value`` per group.

    Steps, all distributed: distinct values are counted (a partial aggregate); approximate
    quantile edges cut each group's distinct values into buckets; running counts are taken inside
    buckets and across the per-bucket totals; finally each target position is matched to the
    distinct value covering it. The target table has one row per (group, probability), so the last
    join is against a table whose size is fixed by the request, not the data.
    Output: (group..., p, q); q is null for a group with no values.
    """
    g = list(group)
    vals = long.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    vals = vals.select(*g, F.col(value).cast("double").alias("_v"))
    counts = vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    fracs = [i / EDGE_COUNT for i in range(1, EDGE_COUNT)]
    edges = vals.groupBy(*g).agg(F.percentile_approx("_v", fracs, 10 * EDGE_COUNT).alias("_edges"))
    c = counts.join(edges, g).withColumn("_b", F.expr("size(filter(_edges, e -> e < _v))")).drop("_edges")
    w_in = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("_cum_in", F.sum("_c").over(w_in))
    per_b = c.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    w_b = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.withColumn("_before", F.coalesce(F.sum("_bc").over(w_b), F.lit(0))).withColumn(
        "_n", F.sum("_bc").over(Window.partitionBy(*g)))
    c = c.join(per_b.drop("_bc"), g + ["_b"]).withColumn("_end", F.col("_before") + F.col("_cum_in")).withColumn(
        "_start", F.col("_end") - F.col("_c"))
    sizes = per_b.select(*g, "_n").distinct()
    probs_df = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    targets = sizes.select(*g, "_n", probs_df).withColumn("_k", F.col("p") * (F.col("_n") - 1))
    targets = (targets.withColumn("_lo", F.floor("_k")).withColumn("_hi", F.ceil("_k"))
               .withColumn("_frac", F.col("_k") - F.col("_lo")))
    pos = targets.select(*g, "p", "_frac", F.explode(F.array(
        F.struct(F.lit(0).alias("which"), F.col("_lo").alias("pos")),
        F.struct(F.lit(1).alias("which"), F.col("_hi").alias("pos")))).alias("_t"))
    pos = pos.select(*g, "p", "_frac", "_t.which", "_t.pos")
    cond = [c[x] == pos[x] for x in g] + [pos["pos"] >= c["_start"], pos["pos"] < c["_end"]]
    hit = pos.join(c.select(*g, "_v", "_start", "_end"), cond, "inner")
    hit = hit.select(*[pos[x] for x in g], "p", "_frac", "which", "_v")
    q = hit.groupBy(*g, "p").agg(
        F.max(F.when(F.col("which") == 0, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("which") == 1, F.col("_v"))).alias("_z"),
        F.first("_frac").alias("_frac"))
    q = q.select(*g, "p", (F.col("_a") + F.col("_frac") * (F.col("_z") - F.col("_a"))).alias("q"))
    everything = long.select(*g).distinct().select(*g, probs_df)
    return everything.join(q, g + ["p"], "left")


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """{column: [quantile per prob]} for a few columns; the result is sized by the request."""
    long = unpivot(df, columns)
    rows = exact_quantiles_long(long, probs).collect()
    out = {c: [None] * len(probs) for c in columns}
    idx = {float(p): i for i, p in enumerate(probs)}
    for r in rows:
        out[r["feature"]][idx[float(r["p"])]] = r["q"]
    return out


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each column, one row each."""
    long = unpivot(df, columns)
    base = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles_long(long, [0.25, 0.5, 0.75]).groupBy("feature").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in
          ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return base.join(q, "feature", "left").select("feature", "count", "mean", "std", "min", "q25", "q50",
                                                  "q75", "max")


def data_dictionary(df: DataFrame, target: str | None = None, examples: int = 3, example_len: int = 30) -> DataFrame:
    """One row per column: Spark type, % missing, distinct non-null count, a few example values,
    and constant, quasi-constant (top value > 99 % of non-null rows), high-cardinality text and
    target flags.

    Values are compared as text in one long (column, value) aggregation; examples are the
    smallest distinct values, chosen with a per-column top-k that Spark limits before shuffling.
    """
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    long = unpivot(df, cols, as_type="string")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    per = counts.groupBy("feature").agg(
        F.sum("_c").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_c")).otherwise(0)).alias("nulls"),
        F.count("value").alias("n_unique"),
        F.max(F.when(F.col("value").isNotNull(), F.col("_c"))).alias("top"))
    w = Window.partitionBy("feature").orderBy("value")
    ex = (counts.filter(F.col("value").isNotNull()).withColumn("_r", F.row_number().over(w))
          .filter(F.col("_r") <= examples)
          .groupBy("feature").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
              F.struct("_r", F.substring("value", 1, example_len).alias("v")))), lambda s: s["v"]), ", ")
              .alias("example_values")))
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c].typeName()))])
    text_cols = [c for c in cols if isinstance(types[c], T.StringType)]
    out = per.join(ex, "feature", "left")
    non_null = F.col("rows") - F.col("nulls")
    return out.select(
        "feature",
        type_map[F.col("feature")].alias("dtype"),
        F.round(100.0 * F.col("nulls") / F.col("rows"), 3).alias("pct_missing"),
        F.col("n_unique").cast("bigint").alias("n_unique"),
        F.coalesce("example_values", F.lit("")).alias("example_values"),
        (F.col("n_unique") <= 1).alias("is_constant"),
        ((F.col("n_unique") > 1) & (F.col("top") / non_null > 0.99)).alias("is_quasi_constant"),
        (F.col("feature").isin(*text_cols) & (F.col("n_unique") > F.greatest(F.lit(100.0), F.col("rows") / 2.0)))
        .alias("is_high_cardinality"),
        (F.col("feature") == F.lit(target)).alias("is_target") if target else F.lit(False).alias("is_target"))


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Columns equal as text to an earlier column on every row (null equals null), with the
    leftmost equal column kept. One pass with one ``bool_and`` per column pair."""
    cols = df.columns
    pairs = [(i, j) for j in range(len(cols)) for i in range(j)]
    if not pairs:
        return df.sparkSession.createDataFrame([], "duplicate string, kept string")
    s = {c: F.col(c).cast("string") for c in cols}
    aggs = [F.bool_and(s[cols[i]].eqNullSafe(s[cols[j]])).alias(f"_e{i}_{j}") for i, j in pairs]
    flags = df.agg(*aggs)
    parts = ", ".join(f"'{cols[j]}', '{cols[i]}', {i}, `_e{i}_{j}`" for i, j in pairs)
    long = flags.selectExpr(f"stack({len(pairs)}, {parts}) AS (duplicate, kept, pos, equal)")
    eq = long.filter(F.col("equal"))
    first = eq.groupBy("duplicate").agg(F.min(F.struct("pos", "kept")).alias("_k"))
    return first.select("duplicate", F.col("_k.kept").alias("kept"))


TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2})?)?$"


def detect_time_columns(df: DataFrame) -> DataFrame:
    """Text, date or timestamp columns whose name mentions date or time and whose every non-null
    value is a timestamp or parses as one (yyyy-MM-dd[ HH:mm[:ss]])."""
    spark = df.sparkSession
    cands = [f for f in df.schema.fields
             if isinstance(f.dataType, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType))
             and ("date" in f.name.lower() or "time" in f.name.lower())]
    if not cands:
        return spark.createDataFrame([], "column_name string")
    checks = []
    for f in cands:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            ok = c.isNull() | (c.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(c).isNotNull())
        else:
            ok = F.lit(True)
        checks.append(F.bool_and(ok).alias(f.name))
    flags = df.agg(*checks)
    parts = ", ".join(f"'{f.name}', `{f.name}`" for f in cands)
    long = flags.selectExpr(f"stack({len(cands)}, {parts}) AS (column_name, ok)")
    return long.filter(F.coalesce(F.col("ok"), F.lit(True))).select("column_name")


def histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram over [min, max], last bin closed, empty bins included, with density
    count / (n * width) (all mass in bin 0 when min = max)."""
    lo, hi, n = df.agg(F.min(value), F.max(value), F.count(value)).first()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint, density double")
    width = (hi - lo) / bins
    b = F.lit(0) if width == 0 else F.least(F.floor((F.col(value) - lo) / width), F.lit(bins - 1))
    counts = df.filter(F.col(value).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    w = width if width > 0 else 1.0
    out = grid.join(counts, "bin", "left").select(
        "bin", (F.lit(float(lo)) + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.lit(float(hi))).otherwise(F.lit(float(lo)) + (F.col("bin") + 1) * width)
        .alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    return out.withColumn("density", F.col("count") / (float(n) * w))


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min - 3h to max + 3h, with
    bandwidth h = sample std * n^(-1/5).

    The values are first reduced to (distinct value, count); each distinct value then spreads its
    kernel over the fixed grid, and the grid points sum the contributions. Work grows with the
    distinct values times the grid size, and no task holds more than its share of values.
    """
    lo, hi, n, sd = df.agg(F.min(value), F.max(value), F.count(value), F.stddev_samp(value)).first()
    spark = df.sparkSession
    if not n or sd is None or sd == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = sd * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    d = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("_x")).agg(
        F.count(F.lit(1)).alias("_c"))
    d = d.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    g = F.lit(start) + F.col("point") * step
    z = (g - F.col("_x")) / h
    contrib = F.col("_c") * F.exp(-0.5 * z * z) / (math.sqrt(2 * math.pi) * h)
    out = d.groupBy("point").agg(F.sum(contrib).alias("_s"))
    return out.select(F.col("point").cast("int"), (F.lit(start) + F.col("point") * step).alias("x"),
                      (F.col("_s") / n).alias("density"))


def hexbin_counts(df: DataFrame, x: str, y: str, gridsize: int, pair: str) -> DataFrame:
    """Counts per non-empty hexagon of (x, y) on a ``gridsize``-wide hexagonal grid.

    Points are scaled to the grid; the nearer centre of two offset rectangular lattices (integer
    and half-integer) is the point's hexagon.
    """
    lo_x, hi_x, lo_y, hi_y = df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    if lo_x is None or lo_y is None:
        return df.sparkSession.createDataFrame(
            [], "pair string, lattice int, i bigint, j bigint, centre_x double, centre_y double, count bigint")
    ny = max(1, int(gridsize / math.sqrt(3)))
    sx = (hi_x - lo_x) / gridsize or 1.0
    sy = (hi_y - lo_y) / ny or 1.0
    px = (F.col(x) - lo_x) / sx
    py = (F.col(y) - lo_y) / sy
    i1, j1 = F.round(px), F.round(py)
    i2, j2 = F.floor(px), F.floor(py)
    d1 = (px - i1) ** 2 + 3.0 * (py - j1) ** 2
    d2 = (px - i2 - 0.5) ** 2 + 3.0 * (py - j2 - 0.5) ** 2
    first = d1 <= d2
    pts = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.when(first, 1).otherwise(2).alias("lattice"),
        F.when(first, i1).otherwise(i2).cast("bigint").alias("i"),
        F.when(first, j1).otherwise(j2).cast("bigint").alias("j"))
    counts = pts.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("count"))
    off = F.when(F.col("lattice") == 2, 0.5).otherwise(0.0)
    return counts.select(F.lit(pair).alias("pair"), "lattice", "i", "j",
                         (F.lit(lo_x) + (F.col("i") + off) * sx).alias("centre_x"),
                         (F.lit(lo_y) + (F.col("j") + off) * sy).alias("centre_y"), "count")
