"""Removal of lines that many documents repeat, such as menus, footers and licence notes.

Each line's key is hashed. The hashes are range-partitioned, with documents in falling order behind
each hash, so one pass over sorted rows sees a line's documents one after the other and keeps the
first. A very common line is dealt over many partitions; what its partitions found is put together
from one small row each. The result is a bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import annotate, stored, table

WHITE_SPACE = " \t\n\v\f\r"
PARTITION_ROWS = 1_000_000


def line_key(line: str) -> str:
    """The line without white space at its ends."""
    return line.strip(WHITE_SPACE)


def _hashed_lines(least_chars: int):
    """Map documents to one row per long line: two halves of a 128-bit hash, document, text hash, line number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, row, place = [], [], []
            for i, text in enumerate(batch.column("text")):
                for j, line in enumerate((text.as_py() or "").split("\n")):
                    key = line_key(line)
                    if len(key) >= least_chars:
                        digests.append(hashlib.md5(key.encode().lower()).digest())      # bytes lower-case A-Z only
                        row.append(i)
                        place.append(j)
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc").take(row),
                 batch.column("text_hash").take(row), pa.array(place, pa.int32())], ["h1", "h2", "doc", "text_hash", "line"])
    return run


def _first_documents(least_documents: int):
    """Read sorted lines and pass on those to drop (kind 0).

    The first and the last hash of a partition may go on in its neighbours. Their lines are passed on
    undecided (kind 1), with a row (kind 2) that holds their greatest document and, as ``line``, how
    many documents hold them here.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        h1, h2, doc = (rows.column(c).to_numpy() for c in ("h1", "h2", "doc"))
        new_hash = np.append(True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1]))
        new_doc = new_hash | np.append(True, doc[1:] != doc[:-1])
        start = np.flatnonzero(new_hash)
        documents = np.add.reduceat(new_doc.astype(np.int64), start)
        run_of = np.cumsum(new_hash) - 1
        edge = (run_of == 0) | (run_of == run_of[-1])
        dropped = ~edge & (documents[run_of] >= least_documents) & (doc != doc[start][run_of])
        chosen = np.flatnonzero(edge | dropped)
        out = rows.take(pa.array(chosen)).append_column("kind", pa.array(edge[chosen].astype(np.int32)))
        yield from out.to_batches(max_chunksize=100_000)
        ends = np.unique([0, len(start) - 1])
        first = start[ends]
        yield pa.RecordBatch.from_arrays(
            [pa.array(h1[first]), pa.array(h2[first]), pa.array(doc[first]), pa.array(np.zeros(len(ends), np.int64)),
             pa.array(documents[ends].astype(np.int32)), pa.array(np.full(len(ends), 2, np.int32))], out.schema.names)
    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = []
        for lines in batch.column("lines"):
            lines = lines.values.to_numpy()
            keep = np.ones(-(-(lines.max() + 1) // 8) * 8, dtype=bool)       # whole bytes, so no line is dropped by padding
            keep[lines] = False
            made.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text_hash"), pa.array(made, pa.binary())],
                                         ["doc", "text_hash", "keep"])


def keep_bitmaps(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = 20,
                 least_documents: int = 3) -> DataFrame:
    """Which lines stay, for every document that loses some: ``doc``, ``text_hash`` and ``keep``.

    Lines are equal if they are so without white space at their ends and with A-Z in lower case. A line
    of ``least_chars`` characters or more that ``least_documents`` documents hold is dropped from all
    but the one with the greatest id, which keeps all its copies. ``keep`` is a zlib-compressed
    bitmap, first line in the highest bit; lines beyond its end stay.

    Ids are whole numbers. Null texts have no lines, and documents without an id take no part. Rows
    that share an id count as one document; the text's hash tells them apart. Other columns don't matter.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.xxhash64(f"`{text}`").alias("text_hash"),
                             F.col(f"`{text}`").cast("string").alias("text")).filter("doc is not null and text is not null")
    line = "h1 long, h2 long, doc long, text_hash long, line int"
    lines = stored(texts.mapInArrow(_hashed_lines(least_chars), line))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // PARTITION_ROWS))
    order = ["h1", "h2", F.desc("doc")]
    found = stored(lines.repartitionByRange(parts, *order).sortWithinPartitions(*order, "line")
                   .mapInArrow(_first_documents(least_documents), line + ", kind int"))
    # at most two rows a partition, so this side may be broadcast at any size of the data
    common = (found.filter("kind = 2").groupBy("h1", "h2").agg(F.max("doc").alias("last"), F.sum("line").alias("n"))
              .filter(F.col("n") >= least_documents).drop("n"))
    dropped = found.filter("kind = 0").select("doc", "text_hash", "line").unionAll(
        found.filter("kind = 1").join(F.broadcast(common), ["h1", "h2"]).filter("doc != last")
        .select("doc", "text_hash", "line"))
    per_document = dropped.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("lines"))
    return per_document.mapInArrow(_bitmaps, "doc long, text_hash long, keep binary")


def _apply():
    def run(texts: pa.Array, bitmaps: pa.Array) -> list:
        total, dropped, kept = [], [], []
        for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
            lines = (text or "").split("\n")
            total.append(len(lines))
            if bitmap is not None:
                keep = np.ones(len(lines), dtype=bool)
                bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
                keep[:len(bits)] = bits
                lines = list(compress(lines, keep))
            dropped.append(total[-1] - len(lines))
            kept.append("\n".join(lines))
        return [pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]
    return run


def without_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """Every document with its kept lines: its columns in ``row``, then ``n_lines`` (before), ``n_dropped``, ``kept``.

    See :func:`keep_bitmaps` for the rule and its limits. Null and empty texts are one empty line.
    """
    bitmaps = keep_bitmaps(documents, doc_id, text, **limits)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    whole = documents.select(row.alias("row"), F.col(f"`{doc_id}`").cast("long").alias("doc"),
                             F.xxhash64(f"`{text}`").alias("text_hash"), F.col(f"`{text}`").alias("text"))
    joined = whole.join(bitmaps, ["doc", "text_hash"], "left")
    fields = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
              T.StructField("kept", T.StringType())]
    return annotate(joined, "text", fields, _apply, keep=["row"], also=("keep",)).select(
        F.col("row.row").alias("row"), "n_lines", "n_dropped", "kept")


def repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines of each document before and after dropping repeated ones, and the hash of the text that stays."""
    documents = table(spark, table_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(documents).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
