"""Scoring texts by language models learned from part of the corpus: a unigram baseline and a
probabilistic suffix tree."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import annotate, lists, stored, table, tally, training_row
from panelcast.llm.suffix_tree import grow, key_filter, may_hold, runs

#: Words and runs of words that make up at least this share of all tokens go to every task, five
#: million of each length at most; all others are joined.
FREQUENT_SHARE = 2e-7


def score_texts(documents: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document by what ``training`` (rows with the same text column) teaches.

    Returns a row per document: its id in ``row``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (suffix tree), both
    log10 probabilities of the whole text. A null or wordless text is its end token alone. Repeated
    rows are scored each; without training rows all words are equally unlikely.
    """
    counts = stored(tally(training, text, lambda texts: runs(texts, 0)[0][0]))
    total, kinds = counts.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    tree = grow(training, text, counts, total, kinds)
    words = counts.select("key", F.col("n").alias("times"), F.log10(F.col("n") + 1.0).alias("base"))
    known = stored(words.join(tree, "key", "full").select(
        "key", F.coalesce("times", "n").alias("n"), "base", F.coalesce("gain", F.lit(0.0)).alias("gain")))
    often = F.col("n") >= FREQUENT_SHARE * total
    frequent = known.filter(often).toArrow().sort_by("key")
    shared = documents.sparkSession.sparkContext.broadcast((      # with a last row that no key equals
        np.append(frequent["key"].to_numpy(), np.int64(2**63 - 1)), np.append(frequent["base"].to_numpy(), np.nan),
        np.append(frequent["gain"].to_numpy(), 0).astype(np.float32), key_filter(known.filter("base is null"))))
    del frequent

    def score():
        keys, base, gains, others = shared.value

        def work(texts):
            found, within, first = runs(texts)
            n = len(found[0])
            known, base_gain, gain, rare, place = np.zeros(n, np.int64), np.zeros(n), np.zeros(n), [], []
            for size, key in enumerate(found):
                some = np.flatnonzero(within[size] & may_hold(others, key)) if size else np.arange(n)
                key = key[some].view(np.int64)
                order = np.argsort(key)                      # looking up keys in order is faster
                some, key = some[order], key[order]
                at = np.searchsorted(keys[:-1], key)
                hit = keys[at] == key
                rare.append(key[~hit])
                place.append(some[~hit])
                some, at = some[hit], at[hit]
                if not size:
                    known[some] = ~np.isnan(base[at])
                    base_gain[some] = np.nan_to_num(base[at])
                gain[some] += gains[at]
            rare, place = np.concatenate(rare), np.concatenate(place)
            order = np.argsort(place)
            start = first[:-1]
            if not len(start):
                return [known, known, gain, gain, lists(rare, first)]
            return [np.diff(first), np.add.reduceat(known, start), np.add.reduceat(base_gain, start), np.add.reduceat(gain, start),
                    lists(rare[order], np.searchsorted(place[order], first))]
        return work

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()), T.StructField("base", T.DoubleType()),
              T.StructField("gain", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))]
    scored = stored(annotate(documents, text, fields, score, [doc_id]).withColumn("place", F.monotonically_increasing_id()))
    rare = scored.select("place", F.explode("rare").alias("key")).join(known.filter(~often).drop("n"), "key")
    rare = rare.groupBy("place").agg(F.count("base").alias("rare_known"), F.sum("base").alias("rare_base"), F.sum("gain").alias("rare_gain"))
    nothing = F.lit(0)
    base_score = (F.col("base") + F.coalesce("rare_base", nothing)
                  - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1))))
    return scored.drop("rare").join(rare, "place", "left").select(
        "row", "n_tokens", (F.col("known") + F.coalesce("rare_known", nothing)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base_score.alias("base_score"),
        (base_score + F.col("gain") + F.coalesce("rare_gain", nothing)).alias("score"))


def text_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per document with its scores; one seventh of the documents is held out from training."""
    documents = table(spark, table_dir, "documents")
    learnt = training_row(F.col("doc_id"), 7, 2)
    out = score_texts(documents, documents.filter(learnt))
    return out.select("row.doc_id", (~training_row(F.col("row.doc_id"), 7, 2)).alias("held_out"),
                      "n_tokens", "n_known", "train_tokens", "base_score", "score")
