"""The corpus pipeline on a small invented corpus with odd rows, stage by stage and as a whole."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from panelcast.llm.sentence_pieces import decoded

SCHEMA = "doc_id long, text string, n_chars int, row string, kept boolean"       # the last two clash with operators' names
GOOD = "the river carried old boats past quiet villages while farmers gathered late summer wheat before evening rain".split()


def good(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(GOOD, n)) + f" page{seed}"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Rated good and bad texts, then the rows that each stage has to act on."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: good(i) if i % 2 else "CLICK!! $$$ WIN!! " * 15 + str(i) for i in range(400)}
    texts |= {500: good(1), 501: good(600) + " " + good(601, 12), 502: "Write to me@mail.example " + good(602),
              503: None, 504: "", 505: good(603), 506: good(604, 20000)}
    rows = [(i, t, len(t or ""), "x", None) for i, t in texts.items()]
    rows += [rows[-2], (None, good(605), 1, None, None), (None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", good(601, 12)), (None, None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_stages_act_on_their_documents_and_leave_others_alone(spark, corpus):
    documents, kept = corpus_pipeline.table(spark, corpus, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        schema = documents.schema.simpleString()
        documents = corpus_pipeline.stored(stage(spark, documents, corpus))
        assert documents.schema.simpleString() == schema
        kept[name] = [r.doc_id for r in documents.select("doc_id").collect()]
    clean = {i for i in range(400) if i % 2}
    assert sorted(kept["quality"], key=str) == sorted([*clean, 500, 501, 502, 505, 505, 506, None], key=str)
    assert sorted(kept["near_duplicates"], key=str) == sorted([*clean, 501, 502, 505, 506, None], key=str)
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {501}
    assert sorted(kept["personal_data"], key=str) == sorted(kept["decontamination"], key=str)
    masked = documents.filter("doc_id = 502").first()
    assert masked.text == "Write to [EMAIL] " + good(602) and masked.n_chars == len(masked.text)

    pieces = corpus_pipeline.run(spark, corpus)
    back = {r["row"].doc_id: r.text for r in decoded(pieces).collect()}
    assert back == {r.doc_id: r.text for r in documents.collect()}


def test_stages_take_an_empty_table(spark, corpus):
    documents = corpus_pipeline.table(spark, corpus, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, corpus).count() == 0
