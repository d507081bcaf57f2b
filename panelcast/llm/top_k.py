"""Exact search for the most similar vectors, with bounds from segment statistics.

Cut into segments, two vectors can't be closer than the means and standard deviations of their
segments allow. The bounds are computed coarse to fine: few segments first, more for what is left.
Only the survivors' distances are computed in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import table

SEGMENTS = (2, 8, 16)
BLOCK = 4096
QUERY_BLOCK = 1024
#: Queries compared with a block at once; their bounds fit into a core's cache.
QUERY_STEP = 64


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and standard deviations of each row's segments, weighted by the segments' lengths.

    The squared distance of two rows is never below that of their statistics.
    """
    parts = [p for p in np.array_split(x, min(segments, max(1, x.shape[1])), axis=1)]
    return np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)], axis=1)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k rows with the highest inner product for each query; ties go to the smaller id."""
    levels = [segment_statistics(rows, s) for s in SEGMENTS]
    square = (rows**2).sum(axis=1)
    for start in range(0, len(queries), QUERY_STEP):
        part = slice(start, start + QUERY_STEP)
        asking, own = queries[part], (queries[part]**2).sum(axis=1)
        left = ids != query_ids[part, None]
        least = np.full(len(asking), -np.inf)
        for level, (segments, offered) in enumerate(zip(SEGMENTS, levels)):
            asked = segment_statistics(asking, segments)
            # distance**2 = own + square - 2 * product, so a lower bound of one is an upper bound of the other
            most = asked @ offered.T
            most += (square - (offered**2).sum(axis=1)) / 2
            most += ((own - (asked**2).sum(axis=1)) / 2)[:, None]
            if not level and len(ids) > k:
                likely = np.argpartition(np.where(left, -most, np.inf), k - 1, axis=1)[:, :k]
                score = np.einsum("qkd,qd->qk", rows[likely], asking)
                least = np.where(np.take_along_axis(left, likely, axis=1), score, -np.inf).min(axis=1)
            left &= most >= (least - 0.5 - 1e-12 * (own + square.max(initial=0)))[:, None]
        some = np.flatnonzero(left.any(axis=0))
        product = asking @ rows[some].T
        good = left[:, some] & (product >= least[:, None])
        for i, query_id in enumerate(query_ids[part]):
            at = np.flatnonzero(good[i])
            score, found = product[i, at], ids[some[at]]
            best = np.lexsort((found, -score))[:k]
            yield query_id, found[best], score[best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, offered in zip(batch.column("asked"), batch.column("offered")):
                asked, offered = asked.values, offered.values
                vectors = [asked.field("vector"), offered.field("vector")]
                width = max(int(v.value_lengths().to_numpy(zero_copy_only=False).max()) for v in vectors)
                queries, rows = (_matrix(v, width) for v in vectors)
                ids = [x.field("id").to_numpy(zero_copy_only=False) for x in (asked, offered)]
                found = list(search_block(queries, ids[0], rows, ids[1], k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([v for _, v, _ in found]).astype(np.int64)),
                    pa.array(np.rint(np.concatenate([s for _, _, s in found])).astype(np.int64))],
                    ["query_id", "vec_id", "score"])
    return run


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Pack rows into blocks of about ``size`` rows."""
    n = max(1, -(-vectors.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(n)).alias("block")
    return vectors.groupBy(block).agg(F.collect_list(F.struct("id", "vector")).alias(name)), n


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding", scale: int = 64) -> DataFrame:
    """The k vectors with the highest inner product for every row where ``is_query`` holds.

    Components are first turned into whole numbers, floor(scale * x), of up to about ten million, so
    all scores are exact. Rows without an id or vector, or with a null or non-finite component, take
    no part. Shorter vectors count as ending in zeros. A query is never its own result.

    Queries and vectors travel in blocks, and each pair of blocks is searched in a task.
    """
    x = F.transform(F.col(f"`{vector}`"), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = F.forall(F.col(f"`{vector}`"), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.col(f"`{vec_id}`").isNotNull() & usable)
    offered, blocks = _blocks(rows.select(F.col(f"`{vec_id}`").cast("long").alias("id"), x.alias("vector")), BLOCK, "offered")
    asked, _ = _blocks(rows.filter(is_query).select(F.col(f"`{vec_id}`").cast("long").alias("id"), x.alias("vector")),
                       QUERY_BLOCK, "asked")
    asked = asked.select("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = asked.join(offered, "block").select("asked", "offered").mapInArrow(
        _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 most similar vectors for every twentieth embedding."""
    return nearest(table(spark, table_dir, "embeddings"), F.col("vec_id") % 20 == 0)
