"""Repeated passages: remove stretches of words that an earlier document holds as well.

Recompression names stretches of words consistently in all documents. A window of words can only
repeat in another document if that document holds both of the window's anchors, so anchors that one
document alone holds rule most windows out. What is left is decided by the windows' own hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import annotate, free_shuffle_files, lists, stored, table
from panelcast.llm.recompression import window_anchors
from panelcast.llm.words import find_words, window_hashes, word_counts_per_text

WINDOW = 50


def _windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, hash and start (in its text) of every window, and each text's first window."""
    words = find_words(texts)
    hashes, first = window_hashes(words.hashes, words.first, width)
    start = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    return window_anchors(words.hashes, width)[:, start + np.repeat(words.first[:-1], np.diff(first))], hashes, start, first


def anchor_names(width: int):
    """Distinct anchors of each text's windows."""
    def work(texts: pa.Array) -> list:
        anchors, _, _, first = _windows(texts, width)
        of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        fresh = np.ones(anchors.shape, dtype=bool)
        fresh[:, 1:] = (anchors[:, 1:] != anchors[:, :-1]) | (of[1:] != of[:-1])
        of, names = np.concatenate([of[f] for f in fresh]), np.concatenate([a[f] for a, f in zip(anchors, fresh)])
        order = np.lexsort((names, of))
        of, names = of[order], names[order]
        new = np.append(True, (names[1:] != names[:-1]) | (of[1:] != of[:-1])) if len(of) else np.zeros(0, bool)
        return [lists(names[new].view(np.int64), np.searchsorted(of[new], np.arange(len(first))))]
    return work


def candidate_windows(width: int):
    """Hash and start of the windows whose anchors are both among the names given with the text."""
    def work(texts: pa.Array, names: pa.Array) -> list:
        anchors, hashes, start, first = _windows(texts, width)
        found = np.zeros(len(hashes), dtype=bool)
        for i, shared in enumerate(names):
            part = slice(first[i], first[i + 1])
            shared = np.sort(shared.values.to_numpy().view(np.uint64))
            at = np.minimum(np.searchsorted(shared, anchors[:, part]), len(shared) - 1)
            found[part] = (shared[at] == anchors[:, part]).all(axis=0)
        runs = np.append(0, np.cumsum(found))[first]
        return [lists(hashes[found].view(np.int64), runs), lists(start[found], runs)]
    return work


def without_windows(width: int):
    """Words of each text, how many the windows at the given starts cover, and the remaining text."""
    def work(texts: pa.Array, starts: pa.Array) -> list:
        words = find_words(texts)
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        sizes = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        begin = starts.flatten().to_numpy() + np.repeat(words.first[:-1], sizes)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + width, -1)
        kept = np.cumsum(edge)[:-1] == 0
        n_kept = word_counts_per_text(kept, words.first)
        start, size = words.start[kept], words.end[kept] - words.start[kept] + 1
        after = np.cumsum(size)
        source = np.arange(after[-1] if len(after) else 0) + np.repeat(start - (after - size), size)
        text = np.append(words.data, np.uint8(32))[source]
        text[after - 1] = 32
        cut = np.append(0, after)[np.append(0, np.cumsum(n_kept))]
        data = text.tobytes()
        remaining = [data[a:max(a, b - 1)] for a, b in zip(cut[:-1], cut[1:])]
        return [words.counts, words.counts - n_kept, pa.array(remaining, pa.binary()).cast(pa.string())]
    return work


def repeated_windows(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """Starts of the windows of ``documents`` (doc_id, digest, text) that a smaller doc_id holds too."""
    names = annotate(documents, "text", [T.StructField("names", T.ArrayType(T.LongType()))],
                     lambda: anchor_names(width), keep=["doc_id", "digest"])
    names = stored(names.filter(F.size("names") > 0).select("row.*", F.explode("names").alias("name")))
    shared = names.groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = names.join(shared.filter("low < high").select("name"), "name")
    shared = stored(shared.groupBy("doc_id", "digest").agg(F.collect_list("name").alias("names")))

    found = annotate(documents.join(shared, ["doc_id", "digest"]), "text", [
        T.StructField("hashes", T.ArrayType(T.LongType())), T.StructField("starts", T.ArrayType(T.LongType()))],
        lambda: candidate_windows(width), keep=["doc_id", "digest"], also=("names",))
    windows = stored(found.select("row.*", F.explode(F.arrays_zip("hashes", "starts")).alias("x")).select(
        "doc_id", "digest", F.col("x.hashes").alias("hash"), F.col("x.starts").cast("int").alias("start")))
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return stored(windows.join(first.filter("low < high").drop("high"), "hash").filter("doc_id > low")
                  .groupBy("doc_id", "digest").agg(F.collect_list("start").alias("starts")))


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words found in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``remaining``, the kept words joined by single
    spaces. Documents without words give an empty text. Documents without an id keep all words and
    take none from others. Rows that repeat an id are judged one by one; none is earlier than the other.
    """
    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    texts = texts.withColumn("digest", F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int"))   # tells apart rows with one id
    covered = repeated_windows(texts, width)
    free_shuffle_files(documents.sparkSession)
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
              T.StructField("remaining", T.StringType())]
    out = annotate(texts.join(covered, ["doc_id", "digest"], "left"), "text", fields,
                   lambda: without_windows(width), keep=["doc_id"], also=("starts",))
    return out.select("row.doc_id", "n_words", "n_removed", "remaining")


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per document: its words, those in passages of earlier documents, and a hash of the rest."""
    out = remove_repeats(table(spark, table_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("remaining", 256).alias("kept_sha256"))
