"""Text operators against brute force on small invented rows, odd ones included."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.decontamination import contamination
from panelcast.llm.near_duplicates import COORDINATES, band_rows, near_duplicates
from panelcast.llm.personal_data import mask, personal_data, spans_text
from panelcast.llm.quality import quality_grades
from panelcast.llm.repeated_passages import remove_repeats
from panelcast.llm.sentence_pieces import decoded, encoded
from panelcast.llm.top_k import nearest
from panelcast.llm.toxicity import toxicity
from panelcast.llm.url_filters import judge_urls

SCHEMA = "doc_id long, text string, row string, n_words int"      # the last two clash with operators' names


def words(n: int, seed: int, kinds: int = 500) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, kinds, n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, runs of one word, nulls, empty and long texts."""
    base, passage = words(300, 1), words(70, 2)
    near = base.replace(base.split()[150], "other", 1)
    out = [base, near, base, base + " tail", words(100, 3) + " " + passage, passage + " " + words(80, 4), None, "", " \n",
           "one two", "One  TWO", "same " * 120, "same " * 90 + "end", words(20000, 5), words(49, 6), words(49, 6)]
    return [(i, t, "x", 1) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def test_contamination(spark, documents, texts):
    items = [("a", texts[0][1][:200]), ("b", "one TWO"), (None, "w1"), ("c", None), ("b", "one two"), ("d", "!!")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    cut = lambda t: re.findall("[0-9a-z]+", (t or "").lower())
    patterns = {}
    for name, text in items:
        w = cut(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            patterns.setdefault(tuple(w[i:i + 10]), set()).update([name] if name else [])
    want = {}
    for i, text, *_ in texts:
        w, hit, found = cut(text), set(), set()
        for p, names in patterns.items():
            for k in range(len(w) - len(p) + 1):
                if w[k] == p[0] and tuple(w[k:k + len(p)]) == p:
                    hit.update(range(k, k + len(p)))
                    found |= names
        want[i] = (len(w), len(hit), sorted(found))
    for block in (10**6, 150):                                      # in one pass and in several
        got = contamination(documents, bench, block_chars=block).collect()
        assert {r["row"].doc_id: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want


def test_near_duplicates(documents, texts):
    sets = {}
    for i, text, *_ in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates(documents.limit(0)).count() == 0


def test_near_duplicates_down_to_the_given_similarity(spark):
    rows = []
    for i in range(40):                                             # 196 shingles; a changed word takes five of them
        base = words(200, 1000 + i, 10**6).split()
        near = [f"new{k}" if k % 40 == 20 and k < 40 * (4 + i % 2) else w for k, w in enumerate(base)]
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(near))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for found, gone in ((near_duplicates(docs, percent=85), set()), (near_duplicates(docs), {*range(1, 80, 4)})):
        assert {r.doc_id for r in found.filter("not kept").collect()} == gone
    for percent in (75, 80, 85):
        width = band_rows(percent)
        assert (1 - (percent / 100) ** width) ** (COORDINATES // width) <= 1e-5


def test_repeated_passages(documents, texts):
    split = {i: (t or "").split() for i, t, *_ in texts}
    first = {}
    for i, w in split.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    want = {}
    for i, w in split.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.remaining) for r in remove_repeats(documents).collect()}
    assert got == want
    assert remove_repeats(documents.limit(0)).count() == 0


def test_pieces_decode_to_the_text(documents, texts):
    rows = encoded(documents)
    assert rows.filter("not exact").count() == 0
    back = decoded(rows.select("row.doc_id", "pieces")).collect()
    assert {r["row"].doc_id: r["text"] for r in back} == {i: t or "" for i, t, *_ in texts}


def test_personal_data_by_pattern_and_by_context(spark):
    # Invented people and numbers: the context "pager number" is known from three phone numbers.
    rows = [f"Call the pager number +1 (555) 010-99{i}0 now." for i in range(4)]
    rows += ["Call the pager number 5550-1234 now.", "Page 5550-9999 of the book", None, "", "é😀 me@mail.example 10.0.0.256"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    both = F.array_sort(F.concat("plain_spans", "vouched_spans"))
    got = {r.doc_id: r for r in personal_data(df).select("row.doc_id", spans_text(both).alias("s"), mask(F.col("row.text"), both).alias("m")).collect()}
    assert got[0].s == "phone:22:39" and got[0].m == "Call the pager number [PHONE] now."
    assert got[4].m == "Call the pager number [PHONE] now."
    assert [got[i].s for i in (5, 6, 7)] == ["", "", ""] and got[8].m == "é😀 [EMAIL] 10.0.0.256"


def test_personal_data_in_spaced_and_rewritten_notation_is_masked_whole(spark):
    # Invented people and numbers: both contexts are known from plain cases.
    rows = [f"The pager number +1 (555) 010-99{i} rings, write to p{i}@mail.example now." for i in range(10, 30)]
    hidden = ["0171 555 1234", "(555) 010-9990", "0171.555.1234", "01 71 55 51 23", "(0171) 555 - 1235"]
    rewritten = ["jo.do (at) mail.example", "jo [at] mail [dot] example", "jo at mail dot example"]
    rows += [f"The pager number {x} rings 10.0.0.1 twice" for x in hidden] + [f"Please write to {x} now" for x in rewritten]
    rows += ["Please write to us at home now", "In 2023 45 people came"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    both = F.array_sort(F.concat("plain_spans", "vouched_spans"))
    got = [r.m for r in personal_data(df).orderBy("row.doc_id").select(mask(F.col("row.text"), both).alias("m")).collect()]
    assert got[20:25] == ["The pager number [PHONE] rings [IP] twice"] * 5
    assert got[25:28] == ["Please write to [EMAIL] now"] * 3 and got[28:] == rows[28:]


def test_personal_data_beside_clashing_columns(spark):
    """Columns named like the operator's own come back as they were. All identifiers are made up."""
    rows = [(i, f"The pager number +1 (555) 010-99{i} rings.", "a", 1, "b", "c") for i in range(10, 20)]
    rows += [(20, "The pager number 5550-1234 rings.", "a", 1, "b", "c"), (21, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, plain_spans string, vouched_spans int, _id string, _digest string")
    got = {r["row"].doc_id: r for r in personal_data(df).collect()}
    assert sorted(tuple(r["row"]) for r in got.values()) == sorted(rows)
    assert len(got[10].plain_spans) == 1 and len(got[20].vouched_spans) == 1 and got[21].plain_spans == []


def test_url_rules(spark):
    urls = ["http://a.b.org/x/y", "HTTP://B.org/x?q", "b.org/x", None, "x://borg/x", "x://b.org", "x://c.a.b.org/x/yz#f"]
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("a.b.org", "/x/y", "allow"), (None, "/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r["row"].page_id: (r.rule, r.verdict) for r in got} == {
        0: ("a.b.org/x/y", "allow"), 1: ("b.org/x", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"),
        5: (None, "allow"), 6: ("a.b.org/x/y", "allow")}


def test_nearest_vectors(spark):
    x = np.random.default_rng(3).normal(size=(300, 12)).astype(float)
    x[50:90] = x[50]                                                # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (920, [1.0, None]), (940, [float("nan")] * 12)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7)
    whole = np.floor(64 * x)
    want = set()
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:7]
        want |= {(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_classifiers_on_held_out_rows(spark):
    # Invented texts: an insult marks toxic ones, the share of shouted words the grade from 0 to 2.
    rows, labels = [], []
    for i in range(900):
        grade, toxic = i % 3, int(i % 4 == 0)
        w = words(60, i).split()
        w[:(2 - grade) * 25] = [x.upper() + "!!" for x in w[:(2 - grade) * 25]]
        rows.append((i, " ".join(w + ["wretch"] * toxic)))
        labels.append((i, grade, toxic))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, grade int, toxic int").filter("doc_id < 600")
    scores = {r["row"].doc_id: r.score for r in toxicity(docs, known).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(600, 900)]) > 0.97 and scores[1000] == scores[1001]
    got = {r["row"].doc_id: r for r in quality_grades(docs, known, "grade", wanted=2).collect()}
    assert np.mean([round(got[i].expected_grade) == i % 3 for i in range(600, 900)]) > 0.95
    assert np.mean([got[i].kept == (i % 3 == 2) for i in range(600, 900)]) > 0.95 and not got[1000].kept


def test_toxicity_of_a_pair_whose_terms_are_harmless_alone(spark):
    """Made-up words: zorb and flim are as common in clean texts as in toxic ones; only their pair tells."""
    random = np.random.default_rng(3)
    have = random.integers(0, 2, (2400, 2)).astype(bool)
    toxic = have[:, 0] == have[:, 1]                                # texts with neither keep both words neutral
    rows = [(i, " ".join([words(30, i, 60), *np.array(["zorb", "flim"])[have[i]]])) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(1600)], "doc_id long, toxic int")
    score = np.array([r.score for r in toxicity(docs, labels).orderBy("row.doc_id").collect()])[1600:]
    held = toxic[1600:]
    assert (score[held][:, None] > score[~held]).mean() > 0.9
