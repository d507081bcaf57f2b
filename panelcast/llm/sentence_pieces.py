"""SentencePiece encoding and decoding: a lattice of vocabulary pieces over every distinct word.

Texts are cut before each space that follows another character, as no piece runs on over such a
place. Each distinct word of a batch is exploded into its substrings of bounded length, these are
joined to the piece table by hash, the edges found are grouped by the word and by where they end,
and a Viterbi fold over the ends keeps the best way to each. The piece table has a fixed size and
goes to every task; texts stay where they are.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import annotate, lists, table
from panelcast.llm.words import BYTE, running_sums, span_hashes, text_buffer

MODEL = "piece_bpe_32k.model"
SPACE = 32
#: A vocabulary of merges has ranks, not probabilities; the r-th piece counts as this much likelier than rarer ones.
RANK_OFFSET = 200.0
_FILTER_BITS = 22


@dataclass
class Pieces:
    """The vocabulary: bytes of every piece, and a table from hashes of pieces to ids and scores."""

    data: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    def __post_init__(self):
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)      # rules most other substrings out at once
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    @property
    def longest(self) -> int:
        return int(np.diff(self.first)[self.ids].max()) if len(self.ids) else 1

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes that are pieces, by position, and the place of each in the table."""
        rows = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
        same = self.keys[at] == hashes[rows]
        return rows[same], at[same]


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts, scores, byte_ids = [], [], np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        else:
            hidden = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            texts.append(b"" if hidden else piece.replace("▁", " ").encode())
        scores.append(model.get_score(i))
    sizes = np.array([len(t) for t in texts])
    first = np.append(0, np.cumsum(sizes))
    data = np.frombuffer(b"".join(texts), np.uint8)
    ids = np.setdiff1d(np.flatnonzero(sizes), byte_ids)
    score = np.array(scores)[ids]
    if (score == np.round(score)).all():                     # merge ranks
        score = -np.log(RANK_OFFSET - score)
    keys = span_hashes(BYTE[data], first[ids], first[ids + 1])
    order = np.argsort(keys)
    return Pieces(data, first, keys[order], ids[order], score[order], byte_ids)


def best_pieces(data: np.ndarray, first: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best path through each word's lattice, and each word's first one.

    Bytes outside every piece are edges of their own, worse than any piece.
    """
    symbols = BYTE[data]
    total = running_sums(symbols)
    size, longest = np.diff(first), pieces.longest
    word_end = np.repeat(first[1:], size)
    edge = np.full((longest, len(data)), -np.inf, np.float32)        # by length - 1 and last byte
    start = np.arange(len(data))
    for length in range(1, longest + 1):
        start = start[start + length <= word_end[start]]
        rows, at = pieces.join(span_hashes(symbols, start, start + length, total))
        edge[length - 1, start[rows] + length - 1] = pieces.scores[at]
    edge[0] = np.maximum(edge[0], 3 * pieces.scores.min())

    best, taken = np.zeros(len(data) + 1), np.zeros(len(data), np.int64)
    words = np.flatnonzero(size)
    for end in range(int(size.max(initial=0))):
        words = words[size[words] > end]
        last = first[words] + end
        lengths = np.arange(min(end + 1, longest))
        before = last[None, :] - lengths[:, None]
        ways = np.where(before == first[words], 0.0, best[before - 1]) + edge[lengths[:, None], last]
        choice = ways.argmax(axis=0)
        best[last], taken[last] = ways[choice, np.arange(len(words))], choice + 1

    ends, last = [], first[1:][size > 0]
    begin = first[:-1][size > 0]
    while len(last):
        ends.append(last)
        last = last - taken[last - 1]
        going = last > begin
        last, begin = last[going], begin[going]
    ends = np.sort(np.concatenate(ends)) if ends else np.zeros(0, np.int64)
    start = ends - taken[ends - 1]
    ids = pieces.byte_ids[data[start]]
    rows, at = pieces.join(span_hashes(symbols, start, ends, total))
    ids[rows] = pieces.ids[at]
    return ids.astype(np.int32), np.searchsorted(ends, first, side="right")


class WordMemory:
    """Best paths of words met before in the same task, up to ``most`` bytes of them."""

    def __init__(self, pieces: Pieces, most: int = 16_000_000):
        self.pieces, self.most = pieces, most
        self.clear()

    def clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def paths(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Place in ``first`` of each distinct word, given by its hash, first byte and size."""
        if len(self.ids) * 4 > self.most:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        first = np.append(0, np.cumsum(size[new]))
        words = data[np.arange(first[-1]) + np.repeat(start[new] - first[:-1], size[new])]
        ids, runs = best_pieces(words, first, self.pieces)
        place = np.arange(len(new)) + len(self.first) - 1
        self.first = np.append(self.first, runs[1:] + len(self.ids))
        self.ids = np.append(self.ids, ids)
        out = self.place[at] if len(self.keys) else np.zeros(len(keys), np.int64)
        out[new] = place
        everything = np.append(self.keys, keys[new])
        order = np.argsort(everything, kind="stable")
        self.keys, self.place = everything[order], np.append(self.place, place)[order]
        return out


def encode(texts: pa.Array, memory: WordMemory) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and each text's first one. A text starts with an added space."""
    data, offsets = text_buffer(texts)
    some = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][some], SPACE)
    offsets = offsets + np.append(0, np.cumsum(some))
    space = data == SPACE
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = space[1:] & ~space[:-1]
    begins[offsets[:-1][some]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))[:len(start)]
    keys, sample, word = np.unique(span_hashes(BYTE[data], start, end), return_index=True, return_inverse=True)
    place = memory.paths(keys, data, start[sample], (end - start)[sample])[word]
    count = np.diff(memory.first)[place]
    total = np.append(0, np.cumsum(count))
    out = memory.ids[np.arange(total[-1]) + np.repeat(memory.first[place] - total[:-1], count)]
    return out, total[np.searchsorted(start, offsets)]


def decode(ids: np.ndarray, first: np.ndarray, pieces: Pieces) -> pa.Array:
    """The texts that lists of piece ids stand for."""
    size = np.diff(pieces.first)[ids]
    total = np.append(0, np.cumsum(size))
    data = pieces.data[np.arange(total[-1]) + np.repeat(pieces.first[ids] - total[:-1], size)]
    cut = total[first]
    spaces = cut[:-1][np.diff(cut) > 0]                      # the one added before each text
    data = np.delete(data, spaces)
    offsets = cut - np.searchsorted(spaces, cut)
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def model_path(path: str | None = None) -> str:
    """The given model file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded(documents: DataFrame, text: str = "text", path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Encode whole texts; returns the document's columns in ``row``, ``pieces`` (ids) and ``exact``.

    ``exact`` says that decoding the ids gives the text again. Null and empty texts have no pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_pieces(model_path(path)))

    def make():
        pieces = shared.value
        memory = WordMemory(pieces)

        def work(texts: pa.Array) -> list:
            ids, first = encode(texts, memory)
            back = decode(ids, first, pieces)
            return [lists(ids, first), pc.equal(back, texts.fill_null("").cast(pa.large_string()))]
        return work

    return annotate(documents, text, [T.StructField("pieces", T.ArrayType(T.IntegerType())),
                                      T.StructField("exact", T.BooleanType())], make, keep)


def decoded(rows: DataFrame, ids: str = "pieces", path: str | None = None) -> DataFrame:
    """Add ``text``, decoded from a column of piece ids, beside the other columns. Null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(load_pieces(model_path(path)))
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(f"`{ids}`").alias("ids"))

    def run(batches):
        pieces = shared.value
        for batch in batches:
            column = batch.column("ids")
            first = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            texts = decode(column.flatten().to_numpy(), first, pieces).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"])

    return packed.mapInArrow(run, T.StructType([packed.schema["row"], T.StructField("text", T.StringType())]))


def encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per document: its piece ids, their number, and whether they decode to the same text."""
    out = encoded(table(spark, table_dir, "documents"), keep=["doc_id"])
    return out.select("row.doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "exact")
