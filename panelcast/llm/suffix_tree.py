"""A probabilistic suffix tree over the words of texts.

The tree's states are contexts: the last one or two words before the next one, or the start of the
text. A context stays when it occurs often enough and when the distribution of the next word
diverges from that of the context one word shorter by more than it costs to state, and it states only
the next words that pay for themselves. Each distribution is smoothed by the shorter one, and the shortest by the words' own add-one shares. A word is scored
by the longest context that the tree has at its place.

The tree is a table, so it grows with the texts and no process holds all of it. Sums make it so: with
``m`` the share that a context leaves to the shorter one, a word's probability is the shorter
context's times ``m``, and more if the word was seen there. Both factors depend on one run of words
only. A text's score is thus the sum of one gain per run of one to three words in it, and runs
without a row in the table gain nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import slices, stored
from panelcast.llm.words import LOWER, find_words

#: Words in the longest context.
DEPTH = 2
#: Occurrences that a context needs, and those that a next word needs to be stated with it.
LEAST_COUNT = 50
LEAST_NEXT = 3
#: Stands for the end of a text, and as a context for its start.
END = np.uint64(1)
#: Bits of a key filter (16 MB), and of each part that Spark puts together.
FILTER_BITS, PART_BITS = 27, 15
_MOST_HELD = 2_000_000


def runs(texts: pa.Array, depth: int = DEPTH) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Keys of the runs of 1, 2 .. ``depth`` + 1 words that end at each word, which of them lie within
    one text, and each text's first word. Every text has an end sign as its last word."""
    words = find_words(texts, fold=LOWER)
    first = words.first + np.arange(len(words.first))
    key = np.insert(words.hashes, words.first[1:], END)
    place = np.arange(len(key)) - np.repeat(first[:-1], np.diff(first))
    keys, within = [key], [np.ones(len(key), dtype=bool)]
    for size in range(1, depth + 1):
        keys.append(joined(np.append(END, keys[-1][:-1]), keys[-1], size))
        within.append(place >= size - 1)
    return keys, within, first


def joined(context: np.ndarray, shorter: np.ndarray, size: int) -> np.ndarray:
    """Key of a run from those of all but its last and all but its first word; ``size`` is the context's."""
    turn = np.uint64(7 * size)
    return ((context << turn) | (context >> (np.uint64(64) - turn))) ^ shorter


def joined_column(context: str, shorter: str, size: int):
    """:func:`joined` for columns."""
    turned = F.shiftleft(context, 7 * size).bitwiseOR(F.shiftrightunsigned(context, 64 - 7 * size))
    return turned.bitwiseXOR(F.col(shorter))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of every ``key`` set. Other keys may share a bit, so it only
    saves work before an exact join."""
    slot = F.col("key").bitwiseAND(F.lit(2**FILTER_BITS - 1))
    parts = keys.groupBy(F.shiftright(slot, PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(2**PART_BITS - 1))).alias("bits")).toArrow()
    out = np.zeros((2 ** (FILTER_BITS - PART_BITS), 2**PART_BITS // 8), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
        out[part] = np.frombuffer(bits.as_py(), np.uint8)
    return out.ravel()


def may_hold(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the filter."""
    slot = key & np.uint64(2**FILTER_BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_runs(training: DataFrame, column: str, size: int, level: DataFrame) -> DataFrame:
    """Count the next words after contexts of ``size`` words: ``context``, ``shorter`` (key of the run
    without its first word) and ``n``. ``level`` counts the runs of ``size`` words; runs with a part
    too rare are left out early where the filters show it."""
    shared = training.sparkSession.sparkContext.broadcast(
        (key_filter(level.filter(F.col("n") >= LEAST_COUNT)), key_filter(level.filter(F.col("n") >= LEAST_NEXT))))

    def add_up(held: list[tuple]) -> tuple:
        context, shorter, n = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((shorter, context))               # equal contexts in a row take less room in the shuffle
        context, shorter = context[order], shorter[order]
        start = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (shorter[1:] != shorter[:-1])))
        return context[start], shorter[start], np.add.reduceat(n[order], start)

    def batch(found: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["context", "shorter", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, nexts = shared.value
        held, many = [], 0
        for part in slices(batches, column):
            keys, within, _ = runs(part.column(column), size)
            context, shorter = np.append(END, keys[size - 1][:-1]), keys[size - 1]
            some = within[size] & may_hold(contexts, context)
            some[some] = may_hold(nexts, shorter[some])
            if some.any():
                held.append((context[some], shorter[some], np.ones(np.count_nonzero(some), np.int64)))
                many += len(held[-1][0])
            if many > _MOST_HELD:
                held = [add_up(held)]
                many = len(held[0][0])
                if many > _MOST_HELD / 2:
                    yield batch(held[0])
                    held, many = [], 0
        if held:
            yield batch(add_up(held))

    text = training.select(F.col(f"`{column}`").cast("string").alias(column))
    counted = text.mapInArrow(count, "context long, shorter long, n long")
    return counted.groupBy("context", "shorter").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_NEXT)


def grow(training: DataFrame, column: str, words: DataFrame, total: int, kinds: int) -> DataFrame:
    """The tree learned from the texts, as the gain (log10) of each run of words.

    ``words`` counts the single words by ``key`` and ``n``; ``total`` and ``kinds`` are its sum and
    its rows. Returns ``key``, ``n`` (occurrences) and ``gain``, a row per run that gains or loses.
    """
    level = words.select("key", "n", ((F.col("n") + 1) / F.lit(float(total + kinds + 1))).alias("p"))
    gains = []
    for size in range(1, DEPTH + 1):
        contexts = level.filter(F.col("n") >= LEAST_COUNT).select(F.col("key").alias("context"), F.col("n").alias("total"))
        shorter = level.select(F.col("key").alias("shorter"), F.col("p").alias("before"))
        more = F.col("n") * F.log(F.col("n") / F.col("total") / F.col("before"))
        seen = stored(count_runs(training, column, size, level).join(contexts, "context").join(shorter, "shorter").select(
            "context", joined_column("context", "shorter", size).alias("key"), "n", "total", "before",
            (more > F.log("total") / 2).alias("pays")))
        states = seen.filter("pays").groupBy("context").agg(
            F.first("total").alias("total"), F.sum("n").alias("stated"), F.count("*").alias("kinds"),
            F.sum("before").alias("before"), F.sum(more).alias("divergence"))
        rest = F.col("total") - F.col("stated")
        unseen = F.when(rest > 0, rest * F.log(rest / F.col("total") / F.greatest(1 - F.col("before"), F.lit(1e-9)))).otherwise(0.0)
        states = stored(states.filter(F.col("divergence") + unseen > F.col("kinds") * F.log("total") / 2).select(
            "context", (F.col("total") + F.col("kinds")).alias("size"), (rest + F.col("kinds")).alias("left"), "total"))
        share = F.col("left") / F.col("size")
        p = F.when(F.col("pays"), F.col("n")).otherwise(0) / F.col("size") + share * F.col("before")
        level = stored(seen.drop("total").join(states.drop("total"), "context", "left").select(
            "key", "n", F.coalesce(p, "before").alias("p"), F.when(F.col("pays"), F.log10(p / F.col("before") / share)).alias("gain")))
        gains += [level.filter("gain is not null").select("key", "n", "gain"),
                  states.select(F.col("context").alias("key"), F.col("total").alias("n"), F.log10(share).alias("gain"))]
    return reduce(DataFrame.unionAll, gains).groupBy("key").agg(F.max("n").alias("n"), F.sum("gain").alias("gain"))
