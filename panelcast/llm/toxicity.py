"""Toxicity scores by a factorization machine over the words of a text.

Beside a weight per word, the model learns how pairs of words act together, so that an insult next
to the mention of a group can weigh more than both apart.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm import factorization_machine
from panelcast.llm.frames import annotate, table, training_row
from panelcast.llm.hashed_text import BITS, labelled_sample, terms

#: Labelled documents to learn from, at most.
SAMPLE = 20_000
THRESHOLD = 0.7


def toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
             sample: int = SAMPLE, keep: list[str] | None = None) -> DataFrame:
    """Learn from the labelled documents and score all of them from 0 to 1 by their text alone.

    Returns the document's columns in ``row`` and ``score``. Null and wordless texts get the score
    of a text without any telling word.
    """
    x, y = labelled_sample(documents, labels, label, sample, terms, doc_id, text)
    model = documents.sparkSession.sparkContext.broadcast(factorization_machine.fit(x, y, 1 << BITS))

    def make():
        fitted = model.value

        def work(texts: pa.Array) -> list:
            return [fitted.scores(terms(texts))]
        return work

    return annotate(documents, text, [T.StructField("score", T.DoubleType())], make, keep)


def toxic_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per document with its score; a third of the documents is held out from learning."""
    labels = table(spark, table_dir, "labels").filter(training_row(F.col("doc_id"), 3, 1))
    scored = toxicity(table(spark, table_dir, "documents"), labels, keep=["doc_id"])
    return scored.select("row.doc_id", (~training_row(F.col("row.doc_id"), 3, 1)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
