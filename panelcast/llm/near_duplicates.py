"""Near-duplicate documents: sketches propose, full sets of word shingles decide.

A document is the set of its distinct five-word shingles. Each set gets a sketch by fast similarity
sketching: in every round, each shingle falls into one hashed coordinate, and a coordinate keeps the
smallest value of the first round that reached it; a second series of rounds fills coordinate i from
all shingles, so none stays empty however small the set. Bands of sketch coordinates bring similar
documents together, whole sketches drop the clearly different, and the full sets confirm each link.

Groups of any size are cut into blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.components import components, local_components
from panelcast.llm.frames import annotate, lists, stored, table
from panelcast.llm.words import LOWER, NOT_SPACE, find_words, mix, span_hashes

SHINGLE = 5
COORDINATES = 168
#: The bands miss a pair right at the threshold with at most this chance.
BAND_MISS = 1e-5
#: Pairs whose sketches agree on a smaller share than this many standard deviations of the estimate
#: below the threshold are dropped.
SKETCH_DEVIATIONS = 4.7
BLOCK_DOCUMENTS = 400
BLOCK_SHINGLES = 400_000
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted 52-bit hashes, and each text's first one.

    A text of fewer words is one shingle; one without words has none.
    """
    words = find_words(texts, NOT_SPACE, LOWER)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    ends = np.cumsum(counts)
    of = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(of)) - np.repeat(ends - counts, counts) + words.first[of]
    shingle = span_hashes(words.hashes, start, np.minimum(start + width, words.first[of + 1]))
    keys = np.sort((of.astype(np.uint64) << np.uint64(52)) | (shingle >> np.uint64(12)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64(2**52 - 1), first


def sketch(sets: np.ndarray, first: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` bytes per set; two sets agree on a coordinate as often as they are similar."""
    n = len(first) - 1
    low = np.full(n * size, _EMPTY)
    of = np.repeat(np.arange(n), np.diff(first))
    open_sets = np.diff(first) > 0
    for turn in range(2 * size):
        if not open_sets.any():
            break
        left = open_sets[of]
        if not left.all():
            sets, of = sets[left], of[left]
        value = mix(sets ^ mix(np.full(1, turn + 1, np.uint64)))
        slot = ((value >> np.uint64(32)) % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(low, of * size + slot, (np.uint64(turn) << np.uint64(32)) | (value & np.uint64(2**32 - 1)))
        open_sets &= (low.reshape(n, size) == _EMPTY).any(axis=1)
    return (mix(low) >> np.uint64(56)).astype(np.uint8).reshape(n, size)


def set_digests(sets: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two sums that are equal for equal sets, as signed integers."""
    out = []
    for salt in (1, 2):
        total = np.append(np.uint64(0), np.cumsum(mix(sets + np.uint64(salt << 53))))
        out.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    return out


def band_rows(percent: int) -> int:
    """The most coordinates a band may have for pairs of this similarity to meet in some band."""
    share = percent / 100
    return max((n for n in range(1, COORDINATES + 1) if (1 - share**n) ** (COORDINATES // n) <= BAND_MISS), default=1)


def _sketches() -> object:
    def work(texts: pa.Array) -> list:
        sets, first = shingle_sets(texts)
        rows = sketch(sets, first)
        data = pa.Array.from_buffers(pa.binary(COORDINATES), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])
        return [np.diff(first), *set_digests(sets, first), data.cast(pa.binary())]
    return work


def _sets() -> object:
    def work(texts: pa.Array) -> list:
        sets, first = shingle_sets(texts)
        return [lists(sets.view(np.int64), first)]
    return work


def paired_blocks(rows: DataFrame, sizes: DataFrame, key: str, member: str) -> DataFrame:
    """Deal each group out over pairs of blocks, so that any two members meet in some ``pair``.

    ``sizes`` has ``blocks`` for every key. A group of one block stays one group; with more, each
    member joins one group per block.
    """
    dealt = rows.join(sizes, key).withColumn("_own", F.pmod(F.xxhash64(member, F.lit(7)), F.col("blocks")))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.withColumn("pair", F.struct(F.least("_own", "_other"), F.greatest("_own", "_other"))).drop(
        "_own", "_other", "blocks")


def _alike(group: dict, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a group whose sketches and sizes allow a link."""
    rows = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(-1, COORDINATES)
    n = np.asarray(group["n"])
    share = percent / 100
    least = COORDINATES * share - SKETCH_DEVIATIONS * np.sqrt(COORDINATES * share * (1 - share))
    a, b = [], []
    for i in range(len(rows) - 1):
        same = (rows[i + 1:] == rows[i]).sum(axis=1) >= least
        low, high = np.minimum(n[i], n[i + 1:]), np.maximum(n[i], n[i + 1:])
        other = np.flatnonzero(same & (100 * low >= percent * high)) + i + 1
        a.append(np.full(len(other), i))
        b.append(other)
    return np.concatenate(a), np.concatenate(b)


def _linked(group: dict, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a group whose full sets are similar enough."""
    sizes = np.array([len(x) for x in group["shingles"]])
    of = np.repeat(np.arange(len(sizes)), sizes)
    values, column, count = np.unique(np.concatenate(group["shingles"]), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    of, column = of[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    width = max(1, 4_000_000 // len(sizes))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sizes), min(width, int(column[-1]) + 1 - start)), np.float32)
        part[of[low:high], column[low:high] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes - common
    return np.nonzero(np.triu(100 * common >= percent * union, 1))


def links_in_groups(groups: DataFrame, find) -> DataFrame:
    """Apply ``find`` to every group of members and return links that connect whatever it links.

    A group yields at most one link per member: to the smallest id that it reaches there.
    """
    def run(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                group = members.values
                columns = {name: group.field(name) for name in group.type.names}
                ids = columns.pop("id").to_numpy(zero_copy_only=False)
                order = np.argsort(ids, kind="stable")
                data = {k: v.take(pa.array(order)) for k, v in columns.items()}
                data = {k: [x.values.to_numpy() for x in v] if pa.types.is_list(v.type) else v.to_pylist()
                        for k, v in data.items()}
                label = local_components(len(ids), *find(data))
                far = np.flatnonzero(label != np.arange(len(ids)))
                a.append(ids[order][far])
                b.append(ids[order][label[far]])
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or none), pa.int64()) for x in (a, b)], ["a", "b"])

    return groups.select("members").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Number of shingles and component of near duplicates of every document, and whether it is kept.

    Two documents are linked when their intersection holds at least ``percent`` % of their union. A component
    is named by its smallest id, which is the document to keep. Documents without words are linked
    with nothing. Rows that share an id count as one document with all of those rows' links; rows
    without an id stay unlinked, without a component, and are kept.
    """
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("digest_1", T.LongType()),
              T.StructField("digest_2", T.LongType()), T.StructField("sketch", T.BinaryType())]
    sketched = stored(annotate(documents, text, fields, _sketches, keep=[doc_id]).select(
        F.col("row").getField(doc_id).cast("long").alias("doc_id"), *[f.name for f in fields]))
    same = ["n_shingles", "digest_1", "digest_2"]
    some = sketched.filter("n_shingles > 0 and doc_id is not null")
    sets = stored(some.groupBy(*same).agg(F.min(F.struct("doc_id", "sketch")).alias("x")).select(
        *same, F.col("x.doc_id").alias("id"), "x.sketch"))

    width = band_rows(percent)
    bands = sets.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(COORDINATES // width)])).alias("band"))
    sizes = bands.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"),
                                      F.count("*").alias("size")).filter("size > 1").drop("size")
    met = paired_blocks(bands, sizes, "band", "id").join(
        sets.select("id", F.col("n_shingles").alias("n"), "sketch"), "id")
    met = met.groupBy("band", "pair").agg(F.collect_list(F.struct("id", "n", "sketch")).alias("members"))
    clusters = stored(components(links_in_groups(met.filter(F.size("members") > 1), partial(_alike, percent=percent))))

    chosen = sets.select("id", "n_shingles").join(clusters, "id")
    sizes = chosen.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    full = annotate(texts.join(clusters, "id"), "text", [T.StructField("shingles", T.ArrayType(T.LongType()))],
                    _sets, keep=["id", "component"]).select("row.*", "shingles")
    full = paired_blocks(full, sizes, "component", "id").groupBy("component", "pair").agg(
        F.collect_list(F.struct("id", "shingles")).alias("members"))
    links = links_in_groups(full.filter(F.size("members") > 1), partial(_linked, percent=percent))

    copies = some.join(sets.select(*same, "id"), same).filter("doc_id != id").select(
        F.col("doc_id").alias("a"), F.col("id").alias("b"))
    found = components(links.unionAll(copies)).withColumnRenamed("id", "doc_id")
    found = sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per document: size of its shingle set, its group of near duplicates, and whether it stays."""
    return near_duplicates(table(spark, table_dir, "documents"), percent=85)
