"""Benchmark decontamination: find documents that hold passages of benchmark texts.

Every run of ``width`` consecutive words of a benchmark text is a pattern. Documents are searched
for all patterns at once with the Wu-Manber method over words: a table of shifts, looked up with
the last two words under the search position, skips positions where no pattern can end; where one
may end, a hash of its last and first words selects the patterns to test, and comparing all words
confirms an occurrence.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import annotate, lists, stored, table
from panelcast.llm.words import ALNUM, LOWER, find_words, mix, word_counts_per_text

WIDTH = 10
BLOCK_CHARS = 20_000_000
_TABLE_BITS = 20
_LANE = 256
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Patterns:
    """All patterns of one length with their shift table and hash buckets."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        """``words``: one pattern a row, as word hashes; ``items``: the benchmark item of each row."""
        self.length = words.shape[1]
        self.block = min(2, self.length)
        self.words, self.items = words, items
        self.furthest = self.length - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, self.furthest, dtype=np.int64)
        for end in range(self.block - 1, self.length):
            slot = self._slot(words[:, end], words[:, end - 1])
            np.minimum.at(self.shift, slot, self.length - 1 - end)
        key = self._key(words[:, -1], words[:, 0], words[:, self.length // 2])
        order = np.argsort(key, kind="stable")
        self.key, self.words, self.items = key[order], words[order], items[order]

    def _slot(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        code = last * _STEP + before if self.block == 2 else last * _STEP
        return (code >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    @staticmethod
    def _key(last: np.ndarray, first: np.ndarray, middle: np.ndarray) -> np.ndarray:
        return mix(last * _STEP + first) + middle

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Positions where a pattern may end. The text is cut into lanes that are searched side by side."""
        begin = np.arange(self.length - 1, len(text), _LANE)
        at, stop, found = begin, np.minimum(begin + _LANE, len(text)), []
        while len(at):
            skip = self.shift[self._slot(text[at], text[at - 1])]
            found.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start position and pattern row of every occurrence in a sequence of word hashes."""
        start = self.candidates(text) - self.length + 1
        key = self._key(text[start + self.length - 1], text[start], text[start + self.length // 2])
        low, high = np.searchsorted(self.key, key), np.searchsorted(self.key, key, side="right")
        count = high - low
        start = np.repeat(start, count)
        row = np.arange(len(start)) + np.repeat(low - (np.cumsum(count) - count), count)
        for k in range(self.length):
            same = text[start + k] == self.words[row, k]
            start, row = start[same], row[same]
        return start, row


def build_patterns(texts: list[str | None], width: int = WIDTH) -> list[Patterns]:
    """Patterns of a list of benchmark texts, by length; a text of fewer words is one pattern."""
    words = find_words(pa.array(texts, pa.string()), ALNUM, LOWER)
    n = words.counts
    out = []
    for length in range(1, width + 1):
        chosen = np.flatnonzero(n >= width) if length == width else np.flatnonzero(n == length)
        if len(chosen):
            count = n[chosen] - length + 1
            item = np.repeat(chosen, count)
            start = np.arange(len(item)) + np.repeat(words.first[chosen] - (np.cumsum(count) - count), count)
            out.append(Patterns(words.hashes[start[:, None] + np.arange(length)], item))
    return out


def search(texts: pa.Array, patterns: list[Patterns]) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Word count of each text, its hit stretches of words as start, end pairs, and the items found."""
    words = find_words(texts, ALNUM, LOWER)
    n = len(words.first) - 1
    where, length, item = [], [], []
    for p in patterns:
        start, row = p.occurrences(words.hashes)
        inside = (np.searchsorted(words.first, start, side="right")
                  == np.searchsorted(words.first, start + p.length - 1, side="right"))
        where.append(start[inside])
        length.append(np.full(inside.sum(), p.length))
        item.append(p.items[row[inside]])
    where, length, item = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64)
                           for x in (where, length, item))
    of = np.searchsorted(words.first, where, side="right") - 1
    spans, span_first = merge_spans(of, where - words.first[of], length, n)
    pairs = np.unique(np.stack([of, item]), axis=1) if len(of) else np.zeros((2, 0), np.int64)
    return words.counts, lists(spans, span_first), lists(pairs[1], np.searchsorted(pairs[0], np.arange(n + 1)))


def merge_spans(of: np.ndarray, start: np.ndarray, length: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Union of stretches per text, flattened to start, end pairs, with each text's first entry."""
    if not len(of):
        return np.zeros(0, np.int64), np.zeros(n + 1, np.int64)
    order = np.lexsort((start, of))
    of, start, end = of[order], start[order], (start + length)[order]
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(of * far + end)
    new = np.ones(len(of), dtype=bool)
    new[1:] = of[1:] * far + start[1:] > reach[:-1]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(of) - 1)
    pairs = np.stack([start[new], reach[last] - of[last] * far], axis=1)
    return pairs.ravel(), 2 * np.searchsorted(of[new], np.arange(n + 1))


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", width: int = WIDTH, keep: list[str] | None = None,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Annotate every document with the benchmark passages that it holds.

    Adds ``n_words``, ``n_hit`` (words inside a found passage) and ``items`` (ids of the benchmark
    texts found, as sorted strings) beside the struct ``row`` of the document's columns. The
    patterns travel to the tasks in blocks of at most about ``block_chars`` characters; a larger
    benchmark takes more passes over the documents, never a larger broadcast.

    Null and wordless documents have no hits, null and wordless items no patterns. Repeated item ids
    count once; items without an id count as hits but aren't listed.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"),
                             F.col(f"`{item_text}`").cast("string").alias("text")).filter("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(T.LongType())),
              T.StructField("found", T.ArrayType(T.LongType()))]
    done = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        ids = spark.sparkContext.broadcast(([r.item for r in rows], build_patterns([r.text for r in rows], width)))
        fields[2] = T.StructField("found", T.ArrayType(T.StringType()))

        def make(ids=ids):
            names, patterns = ids.value
            names = pa.array(names, pa.string())

            def work(texts: pa.Array) -> list:
                n, spans, found = search(texts, patterns)
                return [n, spans, pa.ListArray.from_arrays(found.offsets, names.take(found.values))]

            return work

        if done is None:
            done = annotate(documents, text, fields, make, keep if blocks == 1 else None)
            done = done.select("row", "n_words", "spans", "found")
        else:
            done = done.withColumn("text", F.col("row").getField(text))
            done = annotate(done, "text", fields, make).select(
                "row.row", "n_words", F.concat("row.spans", "spans").alias("spans"),
                F.concat("row.found", "found").alias("found"))
        if blocks > 1 and block < blocks - 1:
            done = stored(done)
    return done.select("row", "n_words", hit_words(F.col("spans")).alias("n_hit"),
                       F.array_sort(F.array_distinct(F.array_compact("found"))).alias("items"))


def hit_words(spans):
    """Words covered by a flat list of start, end pairs, whatever their order and overlaps."""
    pairs = F.transform(F.filter(spans, lambda x, i: i % 2 == 0), lambda s, i: F.struct(
        s.alias("start"), F.element_at(spans, (2 * i + 2).cast("int")).alias("end")))
    return F.aggregate(
        F.array_sort(pairs), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, p: F.struct((a.n + F.greatest(p.end - F.greatest(p.start, a.reach), F.lit(0))).alias("n"),
                              F.greatest(a.reach, p.end).alias("reach")), lambda a: a.n)


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per document: its words, how many lie in benchmark passages, and which items they are from."""
    found = contamination(table(spark, table_dir, "documents"), table(spark, table_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
