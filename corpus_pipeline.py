"""The corpus pipeline: from raw documents to clean, encoded training text.

Each stage takes the documents that the one before kept, and the folder with the other tables. All
stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import contamination
from panelcast.llm.frames import stored, table
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.personal_data import mask, personal_data
from panelcast.llm.quality import quality_grades
from panelcast.llm.sentence_pieces import encoded


def keep_good(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be rated good, null and empty texts among them."""
    return quality_grades(documents, table(spark, table_dir, "labels")).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that share both id and text one stays. Rows without an id all stay.
    """
    found = near_duplicates(documents).filter("doc_id is not null").groupBy("doc_id").agg(
        F.first("kept").alias("kept"), F.count("*").alias("n"))
    once = documents.join(found.filter("not kept or n > 1"), "doc_id", "left_anti")
    repeated = documents.join(found.filter("kept and n > 1"), "doc_id", "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark text."""
    return contamination(documents, table(spark, table_dir, "benchmark")).filter("n_hit = 0").select("row.*")


def mask_personal_data(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters anew; null texts stay null."""
    spans = F.array_sort(F.concat("plain_spans", "vouched_spans"))
    row = F.col("row").withField("text", mask(F.col("row.text"), spans))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.length(mask(F.col("row.text"), spans)).cast(documents.schema["n_chars"].dataType))
    return personal_data(documents).select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Encode each text; one row per document with its piece ids."""
    return encoded(documents, keep=["doc_id"]).select(
        "row.doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "exact")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each but the last is written before the next one reads it."""
    documents = table(spark, table_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, table_dir))
    return STAGES[-1][1](spark, documents, table_dir)
