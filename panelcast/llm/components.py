"""Connected components: among the rows of one batch, and of a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a-b, the smallest node that each node reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked id reaches, as columns ``id`` and ``component``.

    Alternates two steps until nothing changes: link every larger neighbour of an id to the id's
    smallest neighbour, then every smaller one. Both keep components whole and turn each into a
    star around its smallest id after a few passes. Each pass needs an aggregate and a join on the
    id, so a component may be of any size; a star's centre with many neighbours is pre-aggregated.
    Links with a null end are ignored.
    """
    star = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).filter("a != b").distinct())
    star = stored(star)
    before = None
    while True:
        both = star.unionAll(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = large.unionAll(star.join(least, "a").filter("m = b").select("a", "b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        star = stored(small.select("x.*").filter("a != b").distinct())
        now = tuple(star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return star.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                star.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
