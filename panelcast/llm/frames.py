"""Shared helpers of the text operators: reading tables, batchwise text functions, stored steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.words import text_buffer
from panelcast.session import ensure_checkpoint_dir

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and return a DataFrame that reads it.

    Later steps, and tasks repeated after a lost executor, then start from the files.
    """
    spark, schema = df.sparkSession, df.schema
    free_shuffle_files(spark)
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    del df                                                   # it would keep the step's shuffle files
    free_shuffle_files(spark)
    return spark.read.schema(schema).parquet(path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of finished steps now, not when the driver's memory fills up.

    Spark removes them once nothing refers to the step, so its listeners must have seen the end first.
    """
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    spark.sparkContext._jvm.System.gc()


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text; a longer text stands alone."""
    for batch in batches:
        sizes = np.diff(text_buffer(batch.column(column))[1])
        start = 0
        while start < batch.num_rows:
            total = np.cumsum(sizes[start:start + SLICE_ROWS])
            n = max(1, int(np.searchsorted(total, SLICE_BYTES, side="right")))
            yield batch.slice(start, n)
            start += n


def annotate(df: DataFrame, column: str, fields: list[T.StructField],
             make: Callable[[], Callable[..., list]], keep: list[str] | None = None,
             also: tuple[str, ...] = ()) -> DataFrame:
    """Compute new columns from a text column, batch by batch and without a shuffle.

    ``make`` runs once per task and returns a function from an Arrow text array to one array per
    field; it also gets the columns named in ``also``. The result has the input's columns (or those in ``keep``) in the struct ``row``, so new
    names never clash with old ones, and the new columns beside it.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in (df.columns if keep is None else keep)]).alias("row")
    packed = df.select(row, F.col(f"`{column}`").cast("string").alias("text"),
                       *[F.col(f"`{c}`").alias(f"also_{i}") for i, c in enumerate(also)])
    schema = T.StructType([packed.schema["row"], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for part in slices(batches, "text"):
            made = work(*part.columns[1:])
            yield pa.RecordBatch.from_arrays([part.column("row"), *map(as_array, made)], names)

    return packed.mapInArrow(run, schema)


def as_array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def lists(values: np.ndarray | pa.Array, first: np.ndarray) -> pa.Array:
    """A list array whose i-th list is values[first[i]:first[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), as_array(values))


def training_row(id_column, folds: int, held_out: int):
    """True where crc32 of the id, written as text, leaves another remainder than ``held_out``."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(folds)) != held_out, F.lit(True))


def tally(df: DataFrame, column: str, keys: Callable[[pa.Array], np.ndarray], most: int = 2_000_000) -> DataFrame:
    """Count 64-bit keys taken from a text column, as columns ``key`` and ``n``.

    Each task adds up its own counts first and passes them on when it holds ``most`` keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have, held = [], 0

        def counts() -> tuple[np.ndarray, np.ndarray]:
            key, n = (np.concatenate(x) for x in zip(*have))
            order = np.argsort(key)
            key, n = key[order], n[order]
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            return key[start], np.add.reduceat(n, start)

        for part in slices(batches, column):
            key, n = np.unique(keys(part.column(column)), return_counts=True)
            if len(key):
                have.append((key.view(np.int64), n))
                held += len(key)
            if held > most:
                have = [counts()]
                held = len(have[0][0])
                if held > most / 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in have[0]], ["key", "n"])
                    have, held = [], 0
        if have:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in counts()], ["key", "n"])

    text = df.select(F.col(f"`{column}`").cast("string").alias(column))
    return text.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
