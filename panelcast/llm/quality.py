"""Quality grades by ordinal regression on rated documents.

All grades share one set of weights over hashed text features, and rising thresholds separate each
grade from the next. A document gets an expected grade and the chance of reaching a wanted grade.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.llm import ordinal
from panelcast.llm.frames import annotate, table
from panelcast.llm.hashed_text import BITS, labelled_sample, styled_terms

#: Rated documents to learn from, at most.
SAMPLE = 20_000
#: Chance of the wanted grade from which a document is kept.
THRESHOLD = 0.6


def quality_grades(documents: DataFrame, ratings: DataFrame, grade: str = "quality", wanted: float | None = None,
                   doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE, threshold: float = THRESHOLD,
                   keep: list[str] | None = None) -> DataFrame:
    """Learn from the ratings, whatever their number of grades, and grade all documents.

    Returns the document's columns in ``row`` with ``expected_grade``, ``tail_probability`` (of a
    grade of ``wanted``, by default the second lowest, or higher) and ``kept``. Null and wordless
    texts are never kept. Ratings of a single grade tell nothing apart: all other texts are kept.
    """
    x, y = labelled_sample(documents, ratings, grade, sample, styled_terms, doc_id, text)
    model = documents.sparkSession.sparkContext.broadcast(ordinal.fit(x, y, 1 << BITS))

    def make():
        fitted = model.value
        step = 0 if wanted is None else max(0, int((fitted.grades[1:] < wanted).sum()))

        def work(texts: pa.Array) -> list:
            features = styled_terms(texts)
            tails = fitted.tails(features)
            chance = tails[:, min(step, tails.shape[1] - 1)] if tails.shape[1] else (features.first[1:] >= 0) * 1.0
            some = features.first[1:] > features.first[:-1]
            return [fitted.expected(tails), chance * some, some & (chance >= threshold)]
        return work

    fields = [T.StructField("expected_grade", T.DoubleType()), T.StructField("tail_probability", T.DoubleType()),
              T.StructField("kept", T.BooleanType())]
    return annotate(documents, text, fields, make, keep)


def graded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per document: expected quality grade, chance of good quality, and whether it is kept."""
    out = quality_grades(table(spark, table_dir, "documents"), table(spark, table_dir, "labels"), keep=["doc_id"])
    return out.select("row.doc_id", "expected_grade", "tail_probability", "kept")
