"""Writers: headed CSV, Parquet tables, one output per segment, prediction exports."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.functions.names import normalize_columns


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV files under ``path``, replacing what is there."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table under ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet") -> str:
    """One output folder per value of ``column`` (``column=value``); readers prune by folder."""
    df.write.mode("overwrite").partitionBy(column).format(fmt).option("header", True).save(path)
    return path


def write_if_rows(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` only when it has at least one row; returns whether it has.

    An output that an earlier run left under ``path`` is then replaced by an empty one, so it never
    passes for this run's. The emptiness probe reads at most one row (``limit(1)``), not the whole result.
    """
    has_rows = df.limit(1).count() > 0
    if has_rows or _exists(df.sparkSession, path, fmt):
        df.write.mode("overwrite").format(fmt).option("header", True).save(path)
    return has_rows


def _exists(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException:
        return False
    return True


def with_key(df: DataFrame, key: str, name: str = "KEY") -> DataFrame:
    """Tag every row with a constant key such as ``Validation`` or ``Final``."""
    return df.withColumn(name, F.lit(key))


def export_predictions(df: DataFrame, path: str, key: str,
                       columns: tuple[str, ...] = ("observed_at", "attraction", "y_pred")) -> str:
    """Time, entity, prediction and a constant ``KEY``, as headed CSV."""
    return write_csv(with_key(df.select(*columns), key), path)


#: Quotes inside quoted text are doubled; text may hold line breaks, which are kept as they are.
CSV_TEXT = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def load_dataset(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV (``.csv``, ``.txt``) or Parquet (``.parquet``, ``.pq``), chosen by extension in any case.

    Column names are normalised; two columns with one name are an error, and so is another extension.
    With a ``schema``, its columns are found by name and cast, further ones are left out, and those the
    file lacks are left to the caller. Without one, CSV types are inferred, which costs an extra pass.

    CSV has a header, and an empty field is missing. If a folder of CSV files has differing headers,
    reading fails rather than mixing columns up. As text may hold line breaks, each CSV file is read by
    one task: large feeds should come as many files.
    """
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext in (".csv", ".txt"):
        reader = spark.read.options(**CSV_TEXT, enforceSchema=False, inferSchema=schema is None)
        found = reader.csv(path)
        text = [f.name for f in found.schema if isinstance(f.dataType, StringType)]
        found = found.withColumns({c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in text})
    elif ext in (".parquet", ".pq"):
        found = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported file type {ext!r} for {path!r}")
    found = normalize_columns(found)
    if schema is None:
        return found
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return found.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields if f.name in found.columns])


def multi_file_scan(spark: SparkSession, paths: dict[str, str], tag: str = "source",
                    schema: StructType | str | None = None) -> DataFrame:
    """Read several files into one frame, by column name, with a column naming each input.

    A column that only some files have is null for the others, and so is one of the ``schema`` that none has.
    """
    frames = [load_dataset(spark, p, schema).withColumn(tag, F.lit(name)) for name, p in paths.items()]
    if schema is not None:
        fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        frames.insert(0, spark.createDataFrame([], StructType([*fields, StructField(tag, StringType())])))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
