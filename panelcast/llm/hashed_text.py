"""Hashed text features for classifiers, and bounded samples of labelled rows to fit them on."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import annotate, lists
from panelcast.llm.words import ALNUM, LOWER, SAME, find_words, mix

BITS = 18


@dataclass
class Features:
    """Sparse rows: row i has ``value`` at ``index`` from first[i] to first[i + 1]."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def take(self, rows: np.ndarray) -> Features:
        size = np.diff(self.first)[rows]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[rows] - (ends - size), size)
        return Features(self.index[at], self.value[at], np.append(0, ends))

    def sum(self, per_entry: np.ndarray) -> np.ndarray:
        """Sum of a value per entry over each row."""
        return np.bincount(self.row, per_entry, minlength=len(self))


def grouped(of: np.ndarray, key: np.ndarray, n: int, bits: int = BITS) -> Features:
    """Distinct hashed keys of each row with their counts."""
    code = (of.astype(np.uint64) << np.uint64(bits)) | (key >> np.uint64(64 - bits))
    code, count = np.unique(code, return_counts=True)
    first = np.searchsorted(code, np.arange(n + 1, dtype=np.uint64) << np.uint64(bits))
    return Features((code & np.uint64(2**bits - 1)).astype(np.int64), count.astype(np.float64), first)


def terms(texts: pa.Array) -> Features:
    """Presence of each lower-cased word."""
    words = find_words(texts, ALNUM, LOWER)
    out = grouped(words.text_of, words.hashes, len(words.first) - 1)
    out.value[:] = 1.0
    return out


#: Letters, digits and other signs look alike within their kind; white space ends a word.
_SHAPE = SAME.copy()
_SHAPE[97:123] = _SHAPE[128:] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")


def styled_terms(texts: pa.Array) -> Features:
    """How a text is made up: shares of its words, of their first and last signs, and of repeats.

    Each family of features sums to one before the square root is taken, so texts of any length are
    comparable.
    """
    words = find_words(texts)
    n, of = len(words.first) - 1, words.text_of
    kind = _SHAPE[words.data].astype(np.uint64)
    last, first = kind[words.end - 1], kind[words.start]
    again = np.zeros(len(of), np.uint64)
    for gap in (1, 2):
        again[gap:] |= ((words.hashes[gap:] == words.hashes[:-gap]) & (of[gap:] == of[:-gap])).astype(np.uint64)
    size = np.minimum(words.end - words.start, 20).astype(np.uint64)
    families = [words.hashes, mix(first * np.uint64(256) + last + np.uint64(1 << 20)),
                mix(again + np.uint64(1 << 21)), mix(size + np.uint64(1 << 22))]
    out = grouped(np.concatenate([of] * len(families)), np.concatenate(families), n)
    out.value[:] = np.sqrt(out.value / np.maximum(np.repeat(words.counts, np.diff(out.first)), 1))
    return out


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int,
                    features: Callable[[pa.Array], Features], doc_id: str = "doc_id",
                    text: str = "text") -> tuple[Features, np.ndarray]:
    """Features and labels of about ``most`` labelled documents at most, chosen by a hash of their ids.

    Rows without an id or label are left out; a document with several labels counts once with each.
    """
    known = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{label}`").cast("double").alias("label")).dropna()
    share = min(1.0, most / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def work(part: pa.Array) -> list:
        x = features(part)
        return [lists(x.index.astype(np.int32), x.first), lists(x.value.astype(np.float32), x.first)]

    rows = annotate(texts.join(F.broadcast(known), "doc_id"), "text", [
        T.StructField("index", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.FloatType()))],
        lambda: work, keep=["doc_id", "label"]).select("row.*", "index", "value").toArrow()
    return _in_order(rows)


def _in_order(rows: pa.Table) -> tuple[Features, np.ndarray]:
    """Features and labels in the order of ids. Batches are put in place one by one, which needs no second copy."""
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    size = pc.list_value_length(rows["index"]).to_numpy()
    first = np.append(0, np.cumsum(size[order]))
    place = np.empty(len(order), np.int64)
    place[order] = first[:-1]
    index, value = np.empty(first[-1], np.int32), np.empty(first[-1], np.float32)
    done = 0
    for batch in rows.to_batches():
        own = slice(done, done + batch.num_rows)
        ends = np.cumsum(size[own])
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(place[own] - (ends - size[own]), size[own])
        index[at], value[at] = (batch.column(c).flatten().to_numpy() for c in ("index", "value"))
        done += batch.num_rows
    return Features(index, value, first), rows["label"].to_numpy()[order]
